"""Tests that streams match batch results for any batching and crashes before or after a commit."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, xxhash64

from tests.builders import make_arrow_table, make_company, write_tables
from tests.comparison import assert_matches_sql, assert_same_rows, run_query
from tests.odd_tables import make_edge_case_tables
from tests.stops import crash_after_commit, crash_before_commit
from vinculo.jobs import streams
from vinculo.jobs.catalog import JOBS
from vinculo.jobs.sql import load_sql
from vinculo.operators.columns import MissingColumnsError
from vinculo.sources.delimited_files import read_rejected
from vinculo.sources.outputs import Output
from vinculo.sources.upsert_table import UpsertTable
from vinculo.streaming import notices, registers
from vinculo.streaming.sinks import merge_once
from vinculo.streaming.sources import read_table_stream


def prepare_landing_dir(data_dir: Path, streamed_table: str) -> Path:
    """Write all edge-case tables but the streamed one, and return its empty landing directory."""
    for name, rows in make_edge_case_tables().items():
        if name != streamed_table:
            pq.write_table(make_arrow_table(name, rows), data_dir / f"{name}.parquet")
    landing_dir = data_dir / f"{streamed_table}.parquet"
    landing_dir.mkdir()
    return landing_dir


@pytest.mark.parametrize(
    ("job", "streamed", "output"),
    [
        ("stream_link_notices", "infractions", "linked_notices"),
        ("stream_coverage_by_year_state", "infractions", "live_coverage"),
        ("stream_id_quality", "infractions", "live_id_quality"),
        ("stream_latest_notice", "infraction_updates", "live_notices"),
        ("stream_registry_dimension", "registry", "live_companies"),
    ],
)
def test_stream_processes_rows_exactly_once(
    spark, odd_dir, tmp_path, job, streamed, output
):
    landing_dir = prepare_landing_dir(tmp_path, streamed)
    rows = make_edge_case_tables()[streamed]

    def write_batches(*batch_ids: int) -> None:
        for batch_id in batch_ids:
            pq.write_table(
                make_arrow_table(streamed, rows[batch_id::4]),
                landing_dir / f"{batch_id}.parquet",
            )

    def run_job():
        return JOBS[job](spark, str(tmp_path), f"{tmp_path}/out", batch_files=1)

    assert run_job().isEmpty()
    write_batches(0, 1, 2)
    for crash in (
        crash_before_commit(f"{output}/v000002"),
        crash_after_commit(f"{output}/v000004"),
    ):
        with crash, pytest.raises(StreamingQueryException):
            run_job()
    write_batches(3)
    assert_matches_sql(run_job(), odd_dir, load_sql(job))

    if job == "stream_id_quality":
        invalid_rows = (
            Output(spark, f"{tmp_path}/out/faulty_ids")
            .read()
            .select("src_order")
            .collect()
        )
        validity_sql = load_sql("notice_id_validity")
        expected_sql = f"SELECT src_order FROM ({validity_sql}) WHERE NOT is_valid"
        assert_same_rows(invalid_rows, run_query(odd_dir, expected_sql))


def test_stream_repairs_each_dump_file_exactly_once(spark, tmp_path):
    lines = sorted(
        make_edge_case_tables()["establishment_dump"],
        key=lambda line: line["src_order"],
    )
    reference_dir = write_tables(tmp_path / "table", establishment_dump=lines)
    for line in lines:
        path = tmp_path / "establishment_dump" / line["file_name"]
        path.parent.mkdir(parents=True, exist_ok=True)
        with path.open("ab") as file:
            file.write(f"{line['line_text']}\n".encode())

    def run_job():
        return streams.stream_repair_dump(spark, str(tmp_path), f"{tmp_path}/out", 3)

    with crash_after_commit("v000002"), pytest.raises(StreamingQueryException):
        run_job()
    assert_matches_sql(run_job(), reference_dir, load_sql("scan_establishments"))

    rejected_df = read_rejected(
        Output(spark, f"{tmp_path}/out/live_establishment_records")
    )
    expected_sql = (
        f"SELECT * EXCLUDE (source, src_order) FROM ({load_sql('rejected_records')})"
    )
    assert_matches_sql(rejected_df.drop("src_order"), reference_dir, expected_sql)


def test_running_stream_upserts_late_row_with_lower_source_order(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    output = Output(spark, f"{tmp_path}/companies")
    stream_df = read_table_stream(spark, str(landing_dir), "registry")
    query = registers.stream_registry(stream_df, output).start("200 milliseconds")
    try:
        for n_rows, (src_order, code) in enumerate([(9, "late"), (1, "early")], 1):
            staged_file = tmp_path / f"{code}.parquet"
            rows = [make_company("191", code, src_order=src_order)]
            pq.write_table(make_arrow_table("registry", rows), staged_file)
            (landing_dir / staged_file.name).hardlink_to(staged_file)
            query.processAllAvailable()
            companies_df = registers.read_current_companies(output)
            assert_same_rows(
                companies_df.collect(), [("00000000000191", code, None, n_rows)]
            )
    finally:
        query.stop()


def test_id_quality_stream_reads_each_notice_once_and_is_stateless(
    spark, odd_dir, tmp_path
):
    stream_df = read_table_stream(
        spark, f"{odd_dir}/infractions.parquet", "infractions"
    )
    outputs = (Output(spark, f"{tmp_path}/{name}") for name in ("quality", "faulty"))
    query = notices.follow_id_quality(stream_df, *outputs).start()
    query.awaitTermination()
    (progress,) = query.recentProgress
    assert (
        progress.numInputRows == len(make_edge_case_tables()["infractions"])
        and not progress.stateOperators
    )


def test_read_table_stream_raises_on_missing_column(spark, tmp_path):
    pq.write_table(
        make_arrow_table("registry", []).drop_columns("src_order"),
        tmp_path / "0.parquet",
    )
    with pytest.raises(MissingColumnsError):
        read_table_stream(spark, str(tmp_path), "registry")


def test_small_batches_are_appended_until_max_pending_is_exceeded(spark, tmp_path):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("n").alias("n"))

    def make_batch(size: int):
        return spark.range(size).select(xxhash64("id").alias("key"), lit(1).alias("n"))

    table = UpsertTable(Output(spark, str(tmp_path)), sum_by_key, max_pending=2)
    version_counts = []
    for batch_id, size in enumerate([5_000, 1, 1, 1]):
        merge_once(table, make_batch(size), batch_id)
        merge_once(table, make_batch(size), batch_id)
        version_counts.append(len(table.output.live_paths()))
        assert tuple(table.read().agg(count("*"), F.max("n")).first()) == (
            5_000,
            batch_id + 1,
        )
    assert version_counts == [1, 2, 3, 1]
