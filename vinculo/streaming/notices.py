"""Streaming jobs for notices. None uses a watermark: notices arriving years late still count."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from vinculo import schemas
from vinculo.functions.dates import truncate_to_month
from vinculo.functions.numbers import total
from vinculo.operators.dedup import keep_last
from vinculo.plans import reports
from vinculo.plans.hierarchy import with_hierarchy
from vinculo.plans.identifiers import with_id_validation
from vinculo.plans.notices import is_corporate, prepare_notices
from vinculo.plans.registry import JOIN_KEY, link_notices
from vinculo.plans.updates import version_order
from vinculo.sources.outputs import Output
from vinculo.sources.upsert_table import UpsertTable
from vinculo.streaming.sinks import StreamingJob, append_idempotently, merge_once

_REPORTED_AT_COLUMN = "ultima_atualizacao_relatorio"


def stream_linked_notices(
    infractions: DataFrame, companies: DataFrame, hierarchy: DataFrame, output: Output
) -> StreamingJob:
    """Append each incoming notice, enriched with its industry code and section.

    Each micro-batch is linked with a batch join, because a stream-static join cannot salt hot keys.
    """

    def write_batch(notices: DataFrame, batch_id: int) -> None:
        linked = with_hierarchy(link_notices(notices, companies), hierarchy).select(
            "src_order",
            "ano",
            "cnpj_pad",
            col("cnae_fiscal_principal").alias("primary_cnae_code"),
            col("cod_secao").alias("cnae_section_code"),
        )
        append_idempotently(output, linked, batch_id)

    notices = prepare_notices(infractions).select(
        "src_order", "ano", "cnpj_pad", *JOIN_KEY
    )
    return StreamingJob(notices, output, write_batch)


def stream_coverage(
    infractions: DataFrame, companies: DataFrame, output: Output
) -> StreamingJob:
    """Merge each batch's counts into the year-by-state report, rewriting it in full each time."""
    report = UpsertTable(output, reports.add_up_coverage, max_pending=0)

    def write_batch(notices: DataFrame, batch_id: int) -> None:
        counts = reports.count_linked_notices(notices, companies, "ano", "state_abbr")
        merge_once(report, reports.coverage_by_year_state(counts), batch_id)

    notices = prepare_notices(infractions).select(*JOIN_KEY, "ano", "uf")
    return StreamingJob(notices, output, write_batch)


def stream_notice_updates(updates: DataFrame, output: Output) -> StreamingJob:
    """Upsert each notice's latest status and amount; read the result with ``current_notices``.

    Processed update ids are stored in a separate table to deduplicate redelivered updates.
    """
    notice_table = _get_notice_table(output)
    processed_ids = UpsertTable(
        Output(output.spark, f"{output.folder}/taken_ids"), lambda ids: ids
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        new_updates = batch.dropDuplicates(["update_id"])
        if processed_ids.output.exists():
            # Ids mostly increase, so a range filter lets Parquet skip nearly all earlier ones.
            min_id, max_id = batch.agg(F.min("update_id"), F.max("update_id")).first()
            processed_in_range = processed_ids.read().filter(
                col("update_id").between(min_id, max_id)
            )
            new_updates = new_updates.join(processed_in_range, "update_id", "left_anti")
        # Write the ids last, so a replay after a failure between the writes finds the same updates.
        merge_once(notice_table, new_updates.withColumn("n_versions", lit(1)), batch_id)
        merge_once(processed_ids, new_updates.select("update_id"), batch_id)

    projected_updates = updates.select(
        "update_id",
        *schemas.NOTICE_KEY,
        "situacao_debito",
        "valor_auto",
        _REPORTED_AT_COLUMN,
    )
    return StreamingJob(projected_updates, output, write_batch)


def current_notices(output: Output) -> DataFrame:
    """Read the table maintained by ``stream_notice_updates``."""
    return _get_notice_table(output).read().drop(_REPORTED_AT_COLUMN)


def follow_id_quality(
    infractions: DataFrame, output: Output, quarantine: Output
) -> StreamingJob:
    """Maintain counts of null, valid and invalid corporate ids per reporting month.

    Rows with a null or invalid id are copied to ``quarantine``, with their ``fault``, for review.
    """
    is_null = col("candidate").isNull()
    is_valid = col("fault").isNull()
    conditions = {
        "n": True,
        "n_null": is_null,
        "n_valid": is_valid,
        "n_invalid": ~is_null & ~is_valid,
    }
    indicator_cols = [
        lit(condition).cast("bigint").alias(name)
        for name, condition in conditions.items()
    ]

    def sum_by_month(counts: DataFrame) -> DataFrame:
        return counts.groupBy("report_month").agg(
            *(total(name).alias(name) for name in conditions)
        )

    report = UpsertTable(output, sum_by_month, max_pending=0)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            append_idempotently(quarantine, batch.filter(~is_valid), batch_id)
            counts = batch.select(
                truncate_to_month(_REPORTED_AT_COLUMN).alias("report_month"),
                *indicator_cols,
            )
            merge_once(report, counts, batch_id)
        finally:
            batch.unpersist()

    return StreamingJob(
        with_id_validation(infractions.filter(is_corporate()), "cpf_cnpj"),
        output,
        write_batch,
    )


def _get_notice_table(output: Output) -> UpsertTable:
    def combine(versions: DataFrame) -> DataFrame:
        aggregations = {"n_versions": total("n_versions")}
        order = version_order("update_id")
        return keep_last(versions, schemas.NOTICE_KEY, order, aggregations, packed=True)

    return UpsertTable(output, combine)
