"""Streaming jobs that process all available files and then stop.

When rerun with the same ``out_dir``, a job processes only new files. ``batch_files`` is the number
of files per micro-batch, which bounds the work lost to an interruption. To run a stream
continuously instead, call ``start`` on its ``vinculo.streaming`` feed with a trigger interval.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vinculo.jobs.workspace import Workspace
from vinculo.runtime.scratch import materialize_if_expensive
from vinculo.sources.delimited_files import read_accepted
from vinculo.sources.tables import is_raw_text
from vinculo.streaming import notices, registers
from vinculo.streaming.sources import read_table_stream

BATCH_FILES = 1_000


def stream_link_notices(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_files: int = BATCH_FILES,
) -> DataFrame:
    """Join incoming notices to the registry and hierarchy, and append them to a table.

    Returns that table: one row per notice, with its primary CNAE code and section.
    """
    work = Workspace(spark, data_dir, out_dir)
    stream_df = _read_input_stream(work, "infractions", batch_files)
    output = work.output("linked_notices")
    feed = notices.stream_linked_notices(
        stream_df, materialize_if_expensive(work.companies), work.hierarchy, output
    )
    return feed.drain().read()


def stream_coverage_by_year_state(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_files: int = BATCH_FILES,
) -> DataFrame:
    """Incrementally update the coverage report by year and state, including all late notices.

    After each micro-batch, the stored report equals the batch job's result on the notices so far.
    """
    work = Workspace(spark, data_dir, out_dir)
    stream_df = _read_input_stream(work, "infractions", batch_files)
    output = work.output("live_coverage")
    return (
        notices.stream_coverage(
            stream_df, materialize_if_expensive(work.coded_ids), output
        )
        .drain()
        .read()
    )


def stream_latest_notice(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_files: int = BATCH_FILES,
) -> DataFrame:
    """Maintain each notice's latest debt status and amount, handling stale and duplicate updates.

    Returns the most recently reported row for each notice in the update feed, with a version count.
    """
    work = Workspace(spark, data_dir, out_dir)
    stream_df = _read_input_stream(work, "infraction_updates", batch_files)
    feed = notices.stream_notice_updates(stream_df, work.output("live_notices"))
    return notices.current_notices(feed.drain())


def stream_id_quality(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_files: int = BATCH_FILES,
) -> DataFrame:
    """Count null, valid and invalid ids per reporting month, and save the rows that fail validation.

    A spike in one month suggests an upstream change. Failing rows are written to ``faulty_ids``.
    """
    work = Workspace(spark, data_dir, out_dir)
    stream_df = _read_input_stream(work, "infractions", batch_files)
    outputs = map(work.output, ("live_id_quality", "faulty_ids"))
    return notices.follow_id_quality(stream_df, *outputs).drain().read()


def stream_registry_dimension(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_files: int = BATCH_FILES,
) -> DataFrame:
    """Maintain the deduplicated company lookup table as registry rows arrive in any order.

    The result equals that of ``prepare_registry``, plus a row count for each CNPJ.
    """
    work = Workspace(spark, data_dir, out_dir)
    stream_df = _read_input_stream(work, "registry", batch_files)
    feed = registers.stream_registry(stream_df, work.output("live_companies"))
    return registers.read_current_companies(feed.drain())


def stream_repair_dump(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_files: int = BATCH_FILES,
    encoding: str = "UTF-8",
) -> DataFrame:
    """Repair, parse and append each malformed establishment file as it arrives.

    ``batch_files`` applies only to raw text files. Parquet input is processed in a single batch,
    because the lines of one dump file may span several Parquet files.
    """
    work = Workspace(spark, data_dir, out_dir)
    path = work.path("establishment_dump")
    output = work.output("live_establishment_records")
    if is_raw_text(path):
        feed = registers.stream_dump_files(path, output, encoding, batch_files)
    else:
        feed = registers.stream_dump_lines(
            _read_input_stream(work, "establishment_dump"), output
        )
    return read_accepted(feed.drain()).drop("src_order")


def _read_input_stream(
    work: Workspace, name: str, batch_files: int | None = None
) -> DataFrame:
    return read_table_stream(work.spark, work.path(name), name, batch_files)
