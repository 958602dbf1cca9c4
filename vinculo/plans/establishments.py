"""Transformations for the establishment registry, which stores each CNPJ in three columns.

Functions that take ``establishments`` expect one row per ID, as returned by
``deduplicate_establishments``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    equal_null,
    length,
    lit,
    min_by,
    struct,
    when,
)

from vinculo import schemas
from vinculo.functions.cnae import cnae_division, normalize_cnae
from vinculo.functions.cnpj import CNPJ_LENGTH, cnpj_root, compose_cnpj, link_key
from vinculo.functions.dates import parse_compact_date
from vinculo.functions.numbers import total
from vinculo.functions.text import (
    digits_only,
    empty_to_null,
    is_present,
    first_non_null_name,
    zero_pad,
)
from vinculo.operators.aggregates import count_by, merge_summaries
from vinculo.operators.columns import add_suffix
from vinculo.operators.dedup import keep_first
from vinculo.operators.joins import join_on, salted_join, split_join
from vinculo.plans.notices import is_corporate
from vinculo.plans.registry import JOIN_KEY

CLOSED_STATUS = "08"


def deduplicate_establishments(df: DataFrame) -> DataFrame:
    """Keep the first row in source order per complete ID (``link_key``), adding its ``n_rows``."""
    return keep_first(_with_link_key(df), JOIN_KEY, "src_order", {"n_rows": count("*")})


def deduplicate_dump_records(records: DataFrame) -> DataFrame:
    """Keep the first parsed dump record per complete ID, ordered by file name and record number."""
    return keep_first(
        _with_link_key(records), JOIN_KEY, struct("file_name", "record_no"), packed=True
    )


def to_lookup_table(establishments: DataFrame) -> DataFrame:
    """Build the published lookup table, suffixing attributes to set them apart from notice columns."""
    attributes = schemas.ESTABLISHMENT_ATTRIBUTES
    table = establishments.select(
        col("link_key").alias("cnpj"), "matriz_filial", *attributes
    )
    return add_suffix(table, attributes, "_estab")


class EstablishmentLink:
    """Corporate infractions of any date, joined to establishment attributes on ``cnpj``.

    Row counts are observed during the first action on ``rows``, so ``totals`` needs no extra pass.
    """

    def __init__(self, infractions: DataFrame, lookup_table: DataFrame) -> None:
        self._corporate = _prepare_corporate_rows(infractions)
        self._before = Observation()
        self._after = Observation()
        observed = self._corporate.observe(
            self._before, count("*").alias("rows_before")
        )
        lookup = lookup_table.withColumnRenamed("cnpj", "link_key").withColumn(
            "hit", lit(True)
        )
        linked = split_join(
            observed, lookup, JOIN_KEY, spread_by="src_order", census=self._corporate
        )
        metrics = (count("hit").alias("matched_rows"), count("*").alias("rows_after"))
        self.rows = linked.observe(self._after, *metrics).drop(*JOIN_KEY, "hit")

    def totals(self) -> dict[str, int]:
        """Return the input, matched and output row counts."""
        totals = self._before.get | self._after.get
        # A stage retried after executor loss double-counts its rows, so recount on a mismatch.
        if totals["rows_before"] != totals["rows_after"]:
            totals["rows_before"] = self._corporate.count()
        return totals


def audit_establishment_link(
    infractions: DataFrame, establishments: DataFrame
) -> DataFrame:
    """Compute join totals from per-key counts, including the fan-out duplicate IDs would cause."""
    corporate = _prepare_corporate_rows(infractions)
    join_totals = join_on(
        count_by(corporate, *JOIN_KEY),
        establishments.select(*JOIN_KEY, "n_rows"),
        JOIN_KEY,
    ).agg(
        total("n", col("n_rows").isNotNull()).alias("matched_rows"),
        total("n").alias("rows_after"),
        total(col("n") * coalesce("n_rows", lit(1))).alias("rows_if_repeats_kept"),
    )
    return merge_summaries(count_by(corporate, name="rows_before"), join_totals)


def link_with_fallback(
    notices: DataFrame, companies: DataFrame, establishments: DataFrame
) -> DataFrame:
    """Look up each notice's CNAE code in the registry, then its establishment, then its head office."""
    code = normalize_cnae("cnae_fiscal_principal")
    coded = establishments.filter(is_present("cnae_fiscal_principal"))
    codes_by_id = join_on(
        companies.select(*JOIN_KEY, code.alias("registry")),
        coded.select(*JOIN_KEY, code.alias("establishment")),
        JOIN_KEY,
        "full",
    )
    codes_by_root = (
        coded.filter(
            (col("matriz_filial") == "1") & (length("link_key") == CNPJ_LENGTH)
        )
        .groupBy(cnpj_root("link_key").alias("root"))
        .agg(min_by(code, "link_key").alias("head_office"))
    )
    keyed = notices.select("src_order", *JOIN_KEY, cnpj_root("link_key").alias("root"))
    linked = salted_join(keyed, codes_by_id, JOIN_KEY, spread_by="src_order")
    linked = salted_join(
        linked, codes_by_root, ["root"], spread_by="src_order", census=keyed
    )

    sources = ("registry", "establishment", "head_office")
    return linked.select(
        "src_order",
        first_non_null_name(*sources).alias("code_source"),
        coalesce(*sources).alias("primary_cnae_code"),
    )


def opening_date() -> Column:
    """Return the establishment's opening date, or null if the date is invalid."""
    return parse_compact_date("data_inicio_atividade")


def closing_date() -> Column:
    """Return the establishment's closing date, or null if it is not closed or the date is invalid."""
    return when(
        _normalized_status() == CLOSED_STATUS,
        parse_compact_date("data_situacao_cadastral"),
    )


def find_timeline_conflicts(notices: DataFrame, establishments: DataFrame) -> DataFrame:
    """Find notices dated before their establishment opened or after it closed, with the gap in days."""
    lifespans = establishments.select(
        *JOIN_KEY, opening_date().alias("opened"), closing_date().alias("closed")
    )
    days_early = datediff("opened", "data_auto")
    days_late = datediff("data_auto", "closed")
    notice_dates = notices.select("src_order", *JOIN_KEY, "data_auto")
    return (
        salted_join(notice_dates, lifespans, JOIN_KEY, "inner", spread_by="src_order")
        .filter((days_early > 0) | (days_late > 0))
        .select(
            "src_order",
            when(days_early > 0, "before_opening")
            .otherwise("after_closing")
            .alias("finding"),
            "opened",
            "closed",
            when(days_early > 0, days_early).otherwise(days_late).alias("days_off"),
        )
    )


def compute_citation_rates(notices: DataFrame, establishments: DataFrame) -> DataFrame:
    """Compute the share of establishments with at least one notice, by state and CNAE division."""
    population = establishments.select(
        *JOIN_KEY,
        col("uf").alias("state_abbr"),
        cnae_division("cnae_fiscal_principal").alias("division"),
    )
    return (
        join_on(population, count_by(notices, *JOIN_KEY), JOIN_KEY)
        .groupBy("state_abbr", "division")
        .agg(
            count("*").alias("n_establishments"),
            count("n").alias("n_cited"),
            total("n").alias("n_notices"),
        )
        .withColumn("prop_cited", col("n_cited") / col("n_establishments"))
    )


def diff_establishments(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return IDs added or removed between snapshots, or whose status, CNAE code or state changed."""
    tracked_columns = {
        "status": _normalized_status(),
        "code": normalize_cnae("cnae_fiscal_principal"),
        "uf": empty_to_null("uf"),
    }
    attributes = struct(*(value.alias(name) for name, value in tracked_columns.items()))
    joined = join_on(
        old.select(*JOIN_KEY, attributes.alias("old")),
        new.select(*JOIN_KEY, attributes.alias("new")),
        JOIN_KEY,
        "full",
    )
    change_type = (
        when(col("old").isNull(), "added")
        .when(col("new").isNull(), "removed")
        .otherwise("changed")
    )
    return joined.filter(~equal_null("old", "new")).select(
        col("link_key").alias("cnpj"),
        change_type.alias("change"),
        *(
            col(side)[name].alias(f"{side}_{name}")
            for name in tracked_columns
            for side in ("old", "new")
        ),
    )


def _prepare_corporate_rows(infractions: DataFrame) -> DataFrame:
    """Select corporate rows, keyed by their digits-only ``cnpj``. Leading zeros are not restored."""
    corporate = infractions.filter(is_corporate()).withColumn(
        "cnpj", digits_only("cpf_cnpj")
    )
    return corporate.withColumn("link_key", link_key("cnpj"))


def _with_link_key(df: DataFrame) -> DataFrame:
    cnpj = compose_cnpj(*schemas.ESTABLISHMENT_ID_PARTS)
    keyed = df.filter(cnpj.isNotNull()).withColumn("link_key", link_key(cnpj))
    return keyed.drop(*schemas.ESTABLISHMENT_ID_PARTS)


def _normalized_status() -> Column:
    return zero_pad(empty_to_null("situacao_cadastral"), len(CLOSED_STATUS))
