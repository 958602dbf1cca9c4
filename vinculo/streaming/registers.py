"""Streaming jobs for the registries, which arrive as many files and in any order."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from vinculo.functions.numbers import total
from vinculo.operators.dedup import keep_first
from vinculo.plans.registry import JOIN_KEY, standardize_registry, to_lookup_table
from vinculo.sources.delimited_files import write_parsed_records
from vinculo.sources.file_order import with_source_order
from vinculo.sources.outputs import Output
from vinculo.sources.upsert_table import UpsertTable
from vinculo.sources.wrapped_dump import WrappedDump
from vinculo.streaming.sinks import (
    StreamingJob,
    build_batch_metadata,
    is_batch_committed,
    merge_once,
)
from vinculo.streaming.sources import read_text_stream


def stream_registry(registry: DataFrame, output: Output) -> StreamingJob:
    """Maintain one row per company; read the result with ``read_current_companies``.

    The table stores each row's source order, so the earliest row is kept even if it arrives late.
    """
    standardized = standardize_registry(registry).withColumn("n_rows", lit(1))
    return StreamingJob(
        standardized, output, partial(merge_once, _get_company_table(output))
    )


def read_current_companies(output: Output) -> DataFrame:
    """Read the lookup table maintained by ``stream_registry``, with the row count for each id."""
    return to_lookup_table(_get_company_table(output).read().drop("src_order"))


def stream_dump_files(
    folder: str,
    output: Output,
    encoding: str = "UTF-8",
    max_files_per_batch: int | None = None,
) -> StreamingJob:
    """Repair, parse and append each new dump file in a folder, storing rejects separately."""

    def write_batch(lines: DataFrame, batch_id: int) -> None:
        _append_dump(with_source_order(lines, folder), output, batch_id)

    lines = read_text_stream(output.spark, folder, encoding, max_files_per_batch)
    return StreamingJob(lines, output, write_batch)


def stream_dump_lines(lines: DataFrame, output: Output) -> StreamingJob:
    """Like ``stream_dump_files``, but for a stream of lines. No file may span two batches."""
    return StreamingJob(
        lines, output, lambda batch, batch_id: _append_dump(batch, output, batch_id)
    )


def _append_dump(lines: DataFrame, output: Output, batch_id: int) -> None:
    if not is_batch_committed(output, batch_id):
        dump = WrappedDump(lines)
        write_parsed_records(
            dump.screened(), output, build_batch_metadata(batch_id), append=True
        ).compact()
        dump.warn_of_tails()


def _get_company_table(output: Output) -> UpsertTable:
    def combine(df: DataFrame) -> DataFrame:
        return keep_first(df, JOIN_KEY, "src_order", {"n_rows": total("n_rows")})

    return UpsertTable(output, combine)
