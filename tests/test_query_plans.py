"""Tests for the physical plan properties that the jobs rely on to scale."""

from __future__ import annotations

import contextlib
import io
import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, nullifzero

from tests.builders import notice, table
from vinculo import schemas
from vinculo.jobs.catalog import JOBS
from vinculo.jobs.workspace import Workspace
from vinculo.plans import release, reports
from vinculo.plans.notices import prepare_notices
from vinculo.plans.registry import link_notices, prepare_companies
from vinculo.sources.delimited_files import screen_registry


def get_query_plan(df: DataFrame) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "1000")
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def get_shuffle_keys(plan: str) -> list[str]:
    """Return the partitioning columns of each hash shuffle, without Spark's expression IDs."""
    matches = re.findall(r"Exchange hashpartitioning\((.*), \d+\), ", plan)
    return sorted(re.sub(r"#\d+L?", "", keys) for keys in matches)


def test_coverage_prunes_columns_and_aggregates_before_join(as_if_large, odd_dir):
    workspace = Workspace(as_if_large, odd_dir)
    counts_df = reports.count_linked_notices(
        workspace.notices, workspace.companies, "ano", "state_abbr"
    )
    plan = get_query_plan(reports.coverage_by_year_state(counts_df))
    assert "EqualTo(enquadramento_juridico,CNPJ)" in plan
    assert "GreaterThanOrEqual(data_auto,1981-01-01)" in plan
    assert (
        "<data_auto:date,uf:string,cpf_cnpj:string,enquadramento_juridico:string>"
        in plan
    )
    assert "cnae_fiscal_secundaria" not in plan
    assert get_shuffle_keys(plan) == [
        "link_key",
        "link_key",
        "link_key, ano, uf",
        "year, state_abbr",
    ]


def test_coverage_deduplicates_registry_without_sort_aggregate(as_if_large, odd_dir):
    assert "SortAggregate" not in get_query_plan(
        JOBS["coverage_by_year"](as_if_large, odd_dir)
    )


def test_release_salts_lookups_that_are_too_large_to_broadcast(
    spark, as_if_large, odd_dir
):
    def get_release_plan(session) -> str:
        ws = Workspace(session, odd_dir)
        municipalities_df = ws.table("municipalities")
        return get_query_plan(
            release.build_release(
                ws.notices, ws.companies, ws.hierarchy, municipalities_df
            )
        )

    small_plan = get_release_plan(spark)
    large_plan = get_release_plan(as_if_large)
    assert "BroadcastHashJoin" in small_plan and "_salt" not in small_plan
    assert "Broadcast" not in large_plan and "link_key, _salt" in get_shuffle_keys(
        large_plan
    )
    assert (
        "geom" not in small_plan + large_plan
        and "Python" not in small_plan + large_plan
    )


def test_broadcast_semi_join_filters_large_registry_before_shuffle(spark):
    notices_df = prepare_notices(
        table(spark, "infractions", map(notice, ["7", None, "99999999"]))
    )
    registry_df = spark.range(2_000_000).select(
        col("id").alias("src_order"),
        nullifzero("id").cast("string").alias("cnpj_receita"),
        *(col("id").cast("string").alias(name) for name in schemas.INDUSTRY_CODES),
    )
    linked_df = link_notices(notices_df, prepare_companies(registry_df))
    assert re.search(
        "partial_min_by.*BroadcastHashJoin .*LeftSemi",
        get_query_plan(linked_df),
        re.DOTALL,
    )
    assert dict(linked_df["src_order", "cnae_fiscal_principal"].collect()) == {
        1: "7",
        2: "0",
        3: None,
    }


def count_table_scans(table_name: str, df: DataFrame) -> int:
    return len(re.findall(rf"FileScan .*/{table_name}\.parquet", get_query_plan(df)))


def test_large_dump_is_scanned_and_shuffled_once_after_its_summary(
    as_if_large, odd_dir
):
    dump = Workspace(as_if_large, odd_dir).dump
    assert count_table_scans("establishment_dump", dump.report()) == 0
    assert count_table_scans("establishment_dump", dump.screened()) == 1
    plan_above_scan = get_query_plan(dump.records()).partition(
        "establishment_dump.parquet"
    )[0]
    assert "Broadcast" not in plan_above_scan
    assert get_shuffle_keys(plan_above_scan) == ["file_name, block"]


def test_validation_summary_scans_notices_once(as_if_large, odd_dir):
    assert (
        count_table_scans(
            "infractions", JOBS["validation_summary"](as_if_large, odd_dir)
        )
        == 1
    )


def test_large_release_scans_notices_once_after_collecting_stats(as_if_large, odd_dir):
    workspace = Workspace(as_if_large, odd_dir)
    release_df = release.build_release(
        workspace.notices, workspace.companies, workspace.hierarchy
    )
    assert count_table_scans("infractions", release_df) == 1


def test_registry_lines_are_parsed_once_and_never_shuffled(spark, odd_dir):
    workspace = Workspace(spark, odd_dir)
    plan = get_query_plan(
        screen_registry(workspace.table("registry_lines")).filter("problem IS NULL")
    )
    assert get_shuffle_keys(plan) == ["file_name"] and "partial_min_by" in plan
    assert plan.count("regexp_extract_all") == 1


@pytest.mark.parametrize("job", ["top_offenders_by_state", "audit_sample"])
def test_rankings_apply_window_group_limit_before_shuffle(as_if_large, odd_dir, job):
    assert re.search(
        r"WindowGroupLimit .*Partial", get_query_plan(JOBS[job](as_if_large, odd_dir))
    )


@pytest.mark.parametrize(
    "job",
    [
        "enforcement_episodes",
        "establishment_link_audit",
        "frequent_link_keys",
        "id_typo_candidates",
        "link_registry_as_of",
        "link_with_fallback",
        "repeat_offence_history",
        "validate_cnpj",
        "validation_summary",
    ],
)
def test_plan_has_no_cartesian_product_nested_loop_join_or_python_udf(
    as_if_large, odd_dir, job
):
    plan = get_query_plan(JOBS[job](as_if_large, odd_dir))
    assert not re.search("CartesianProduct|NestedLoopJoin|Python", plan)


def test_nowcast_scans_notices_once_and_sorts_only_daily_counts(as_if_large, odd_dir):
    nowcast_df = JOBS["late_report_nowcast"](as_if_large, odd_dir)
    assert count_table_scans("infractions", nowcast_df) == 1
    _, plan_below_exchange = get_query_plan(nowcast_df).split(
        "Exchange SinglePartition"
    )
    assert len(get_shuffle_keys(plan_below_exchange)) == 2
    assert re.search(r"Aggregate\(.*", plan_below_exchange)[0].endswith(
        "functions=[count(1)])"
    )


@pytest.mark.parametrize("session", ["spark", "as_if_large"])
def test_control_matching_never_sorts_or_shuffles_cases_with_peers_column(
    request, session, odd_dir, capsys
):
    controls_df = JOBS["matched_control_establishments"](
        request.getfixturevalue(session), odd_dir
    )
    controls_df.explain("formatted")
    node_inputs = re.findall(
        r"\) (?:Sort|Exchange)\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    assert node_inputs and not [
        cols for cols in node_inputs if "peers#" in cols and "first_notice#" in cols
    ]
