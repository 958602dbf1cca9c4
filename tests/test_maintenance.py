"""Tests for incremental merges: idempotency, split batches and crash recovery."""

from __future__ import annotations

import pytest

from tests.builders import notice, write_table, write_tables
from tests.comparison import assert_matches_sql, assert_same_rows, run_query
from tests.odd_tables import make_edge_case_tables
from tests.shuffles import traffic
from tests.stops import SimulatedCrash, crash_before_commit
from vinculo.jobs import maintenance
from vinculo.jobs.sql import load_sql
from vinculo.sources.outputs import Output


def test_registry_merge_recovers_from_crash_and_is_idempotent(spark, odd_dir, tmp_path):
    with crash_before_commit("company_lookup/v000002"), pytest.raises(SimulatedCrash):
        maintenance.merge_registry_extract(spark, odd_dir, str(tmp_path))
    stored_df = Output(spark, f"{tmp_path}/company_lookup").read()
    assert_matches_sql(stored_df, odd_dir, load_sql("prepare_registry"))

    merged_df = maintenance.merge_registry_extract(spark, odd_dir, str(tmp_path))
    assert_matches_sql(merged_df, odd_dir, load_sql("merge_registry_extract"))

    rerun_df = maintenance.merge_registry_extract(spark, odd_dir, str(tmp_path))
    assert_same_rows(
        rerun_df.drop("action").collect(), merged_df.drop("action").collect()
    )
    assert {row.action for row in rerun_df.collect()} == {"kept", "unchanged"}


def test_notice_merge_is_independent_of_batch_boundaries(spark, odd_dir, tmp_path):
    tables = make_edge_case_tables()
    data_dir = tmp_path / "data"
    out_dir = f"{tmp_path}/out"
    write_tables(data_dir, **tables)
    with crash_before_commit("current_notices/v000002"), pytest.raises(SimulatedCrash):
        maintenance.merge_notice_updates(spark, str(data_dir), out_dir)
    stored_df = Output(spark, f"{out_dir}/current_notices").read()
    assert {row.origin for row in stored_df.collect()} == {"snapshot"}

    updates = tables["infraction_updates"]
    for batch in (updates[100:], updates[:120], updates[100:]):
        write_table(data_dir, "infraction_updates", batch)
        merged_df = maintenance.merge_notice_updates(spark, str(data_dir), out_dir)
    assert_matches_sql(merged_df, odd_dir, load_sql("merge_notice_updates"))


def test_merge_shuffles_large_table_once_then_only_updates(as_if_large, tmp_path):
    rows = [notice(str(i)) for i in range(2_000)]
    updates = [notice(str(i), update_id=i) for i in range(1_990, 2_010)]
    data_dir = write_tables(
        tmp_path / "data", infractions=rows, infraction_updates=updates
    )
    for shuffle_limit in (2_100, 100):
        with traffic(as_if_large) as metrics:
            merged_df = maintenance.merge_notice_updates(
                as_if_large, data_dir, f"{tmp_path}/out"
            )
            origins = [row.origin for row in merged_df.collect()]
        assert metrics["shuffled_rows"] < shuffle_limit
        assert (origins.count("snapshot"), origins.count("update")) == (1_990, 20)


def test_bucketed_merge_keeps_null_keys_and_duplicates_across_crashes_and_rewrites(
    spark, odd_dir, tmp_path
):
    session = spark.newSession()
    tables = make_edge_case_tables()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    data_dir = tmp_path / "data"
    out_dir = f"{tmp_path}/it's 100% new"
    write_tables(data_dir, **tables)
    output = Output(session, f"{out_dir}/current_notices")
    updates = tables["infraction_updates"]
    session.conf.set("spark.sql.shuffle.partitions", "2")
    with crash_before_commit("current_notices/v000002"), pytest.raises(SimulatedCrash):
        maintenance.merge_notice_updates(session, str(data_dir), out_dir)
    assert {row.origin for row in output.read().collect()} == {"snapshot"}

    session.conf.set("spark.sql.shuffle.partitions", "3")
    original_coalesce = session.conf.get(
        "spark.sql.adaptive.coalescePartitions.enabled"
    )
    for batch in (updates, [], updates * 2, updates, updates[:120], updates[100:]):
        write_table(data_dir, "infraction_updates", batch)
        merged_df = maintenance.merge_notice_updates(session, str(data_dir), out_dir)
        assert_matches_sql(merged_df, odd_dir, load_sql("merge_notice_updates"))
    assert output.live_numbers()[0] > 1
    assert not session.catalog.listTables("default", "vinculo*")
    assert (
        session.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
        == original_coalesce
    )


@pytest.mark.parametrize(
    ("job", "output"),
    [
        ("merge_registry_extract", "company_lookup"),
        ("merge_notice_updates", "current_notices"),
    ],
)
def test_small_batch_does_not_rewrite_stored_rows(
    spark, odd_dir, tmp_path, job, output
):
    getattr(maintenance, job)(spark, odd_dir, str(tmp_path))
    assert Output(spark, f"{tmp_path}/{output}").live_numbers() == [1, 2]


def test_release_append_is_idempotent_and_keeps_ids_stable(spark, tmp_path):
    data_dir = tmp_path / "data"
    out_dir = f"{tmp_path}/out"
    write_tables(data_dir, **make_edge_case_tables())
    with crash_before_commit("release/v000002-append"), pytest.raises(SimulatedCrash):
        maintenance.append_release_increment(spark, str(data_dir), out_dir)

    expected = run_query(data_dir, load_sql("append_release_increment"))
    for _ in range(2):
        appended_df = maintenance.append_release_increment(
            spark, str(data_dir), out_dir
        )
        assert_same_rows(appended_df.collect(), expected)

    write_table(
        data_dir,
        "infraction_updates",
        [notice("191", num_ai="LATER", update_id=-(2**63))],
    )
    extended_df = maintenance.append_release_increment(spark, str(data_dir), out_dir)
    (new_row,) = extended_df.exceptAll(appended_df).collect()
    assert new_row.record_id == f"BRINF_{len(expected) + 1:06d}"
    assert Output(spark, f"{out_dir}/release").live_numbers() == [1, 3, 4]
