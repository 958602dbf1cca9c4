"""Tests for shuffle and scan volume when writing the release outputs. All notices are synthetic."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import length

from tests.builders import make_company, make_df, notice, write_tables
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.shuffles import traffic
from vinculo import schemas
from vinculo.jobs import publishing, steps
from vinculo.jobs.sql import load_sql
from vinculo.jobs.workspace import Workspace
from vinculo.operators import numbering
from vinculo.plans.establishments import EstablishmentLink
from vinculo.runtime.scratch import materialize
from vinculo.sources.csv_files import read_by_manifest
from vinculo.sources.outputs import MANIFEST_FILE, Output

N_NOTICES, TEXT_LENGTH = 2_000, 4_000
TEXT_BYTES = N_NOTICES * TEXT_LENGTH


@pytest.fixture(scope="module")
def few_broadcasts(spark):
    """Return a session whose broadcast threshold fits small aggregates but not the registry."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    return session


@pytest.fixture(scope="module")
def wordy_dir(tmp_path_factory) -> str:
    """Write notices spanning many blocks, made up mostly of text that a shuffle can't compress."""
    rng = random.Random(5)
    ids = [str(rng.randrange(10**13, 10**14)) for _ in range(N_NOTICES)]
    notices = [
        notice(
            key,
            src_order=100 * n,
            enquadramento_legal=rng.randbytes(TEXT_LENGTH // 2).hex(),
        )
        for n, key in enumerate(ids)
    ]
    rng.shuffle(notices)
    registry = [make_company(key, key[:7]) for key in ids[100:]]
    return write_tables(
        tmp_path_factory.mktemp("wordy"), infractions=notices, registry=registry
    )


def test_export_shuffles_text_once_with_large_registry(
    few_broadcasts, wordy_dir, tmp_path
):
    with traffic(few_broadcasts) as metrics:
        year_counts = steps.sink_gzip_csv(
            few_broadcasts, wordy_dir, str(tmp_path)
        ).collect()
    assert_same_rows(year_counts, [(2000, N_NOTICES)])
    assert metrics["shuffled_bytes"] < 1.3 * TEXT_BYTES
    exported_df = Output(few_broadcasts, f"{tmp_path}/{publishing.RELEASE_CSV}").read()
    assert_matches_sql(exported_df, wordy_dir, load_sql("export_release_csv"))


def test_number_and_attach_keeps_duplicates_and_bounds_partition_size(
    spark, monkeypatch
):
    monkeypatch.setattr(numbering, "ROWS_PER_RANGE", 10)
    sort_keys = sorted([-(2**63), 2**63 - 1, 0, *range(-(2**40), 2**40, 2**33)])
    df = make_df(spark, zip(sort_keys), "place bigint").repartition(3)
    extra_columns_df = df.selectExpr("place", "string(place) AS text")
    result = numbering.number_and_attach(
        df, extra_columns_df, df, "place", "number", start=7
    )
    assert result.collect() == [
        (key, str(key), n) for n, key in enumerate(sort_keys, 7)
    ]
    partition_sizes_df = (
        result.selectExpr("spark_partition_id() AS run").groupBy("run").count()
    )
    assert max(size for _, size in partition_sizes_df.collect()) <= 11


def test_number_and_attach_scans_large_key_table_once(as_if_large):
    keys_df = materialize(as_if_large.range(50_000))
    with traffic(as_if_large) as metrics:
        numbering.number_and_attach(keys_df, keys_df, keys_df, "id", "number")
    assert 50_000 <= metrics["read_rows"] < 51_000


def test_manifest_reader_counts_null_and_duplicate_records_once(as_if_large, tmp_path):
    text_expr = "CASE id % 3 WHEN 0 THEN 'same' WHEN 1 THEN '' END AS text"
    df = as_if_large.range(0, 3_000, 1, 3).selectExpr("id div 6 AS key", text_expr)
    Output(as_if_large, str(tmp_path)).write_csv(df, compression="gzip")
    with traffic(as_if_large) as metrics:
        result = read_by_manifest(as_if_large, f"{tmp_path}/{MANIFEST_FILE}", df.schema)
    # Allow two scans: one to parse the files and one to compute their sizes.
    assert metrics["read_rows"] < 2.1 * 3_000
    expected = [
        (n + 1, n // 1_000 + 1, n // 6, ("same", "", None)[n % 3]) for n in range(3_000)
    ]
    assert_same_rows(result.collect(), expected)


@pytest.mark.parametrize("scattered", [False, True])
def test_release_is_sorted_only_if_out_of_order(
    few_broadcasts, wordy_dir, tmp_path, scattered
):
    spark = few_broadcasts
    workspace = Workspace(spark, wordy_dir, f"{tmp_path}/100% new+old")
    release_df = publishing.release(workspace, workspace.companies, workspace.hierarchy)
    if scattered:
        release_df = workspace.publish_table(
            publishing.RELEASE, release_df.repartition(3, "taxpayer_id")
        )
    with traffic(spark) as metrics:
        publishing.publish_ordered_release_csv(workspace, release_df)
    assert (metrics["shuffled_rows"] >= N_NOTICES) == scattered

    manifest_path = f"{workspace.output(publishing.RELEASE_CSV).folder}/{MANIFEST_FILE}"
    result = read_by_manifest(spark, manifest_path, schemas.RELEASE)[
        "position", "record_id"
    ]
    assert_same_rows(
        result.collect(), [(n, f"BRINF_{n:06d}") for n in range(1, N_NOTICES + 1)]
    )


@pytest.mark.parametrize("n_rare", [0, 400, N_NOTICES])
def test_large_lookup_join_shuffles_text_only_for_rare_keys(spark, tmp_path, n_rare):
    session = spark.newSession()
    rng = random.Random(6)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "50k")
    hot_keys = rng.choices([None, "", "7", "8", "99999999"], k=N_NOTICES - n_rare)
    ids = [*hot_keys, *map(str, range(49_900, 49_900 + n_rare))]
    rows = [
        notice(key, enquadramento_legal=rng.randbytes(TEXT_LENGTH // 2).hex())
        for key in ids
    ]
    infractions_df = Workspace(session, write_tables(tmp_path, infractions=rows)).table(
        "infractions"
    )
    lookup_df = materialize(
        session.range(50_000).selectExpr("string(id) AS cnpj", "id AS site")
    )

    with traffic(session) as metrics:
        link = EstablishmentLink(infractions_df, lookup_df)
        joined_df = materialize(link.rows)
    assert metrics["shuffled_bytes"] < (n_rare + 300) * TEXT_LENGTH

    expected_sites = [int(key) if key and int(key) < 50_000 else None for key in ids]
    assert joined_df.columns == [*infractions_df.columns, "cnpj", "site"]
    assert_same_rows(
        joined_df.select(
            "src_order", "cnpj", "site", length("enquadramento_legal")
        ).collect(),
        [
            (n, *pair, TEXT_LENGTH)
            for n, pair in enumerate(zip(ids, expected_sites, strict=True), 1)
        ],
    )
    expected_counts = {"rows_before": N_NOTICES, "rows_after": N_NOTICES}
    assert link.totals() == expected_counts | {
        "matched_rows": N_NOTICES - expected_sites.count(None)
    }
