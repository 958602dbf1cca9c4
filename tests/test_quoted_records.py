"""Test that block-wise CSV parsing matches a sequential parse. The malformed input is synthetic."""

from __future__ import annotations

import gzip
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import assert_same_rows, connect_duckdb, run_query
from tests.shuffles import traffic
from tests.test_query_plans import get_query_plan, get_shuffle_keys
from tests.test_repaired_files import parse_sequentially
from vinculo import schemas
from vinculo.jobs import ingestion
from vinculo.sources import quoted_lines, quoted_records
from vinculo.sources.delimited_files import read_accepted, read_rejected
from vinculo.sources.quoted_records import QuotedCsvReader
from vinculo.sources.tables import read_table

LINES = ['"', '";"', '";"""', 'a;"b', 'c";d', 'c"', "é", "x;y", '"";NA']
LINES += ['a""b', "", "p;q\r", '"x"y']
FIELDS = schemas.ESTABLISHMENT_FIELDS


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(LINES), min_size=1, max_size=25), st.integers(1, 9))
def test_any_batch_size_matches_sequential_parse(lines, batch_size):
    batches = [
        pa.array(lines[start : start + batch_size])
        for start in range(0, len(lines), batch_size)
    ]
    parsed_rows = [
        row
        for columns in quoted_lines.parse_batches(batches, ";", [0, 1], 1)
        for row in zip(*(column.to_pylist() for column in columns))
    ]
    records, rejects = parse_sequentially(
        {"": "\n".join([";".join(FIELDS[:2]), *lines, ""])}
    )
    assert_same_rows(
        [
            (line_index + 2, first, second, raw)
            for line_index, first, second, _, raw in parsed_rows
        ],
        [(*row[1:4], None) for row in records]
        + [(line_no, None, None, raw) for _, line_no, raw in rejects],
    )
    assert quoted_lines.summarize_block(batches, ";") == quoted_lines.summarize_block(
        [pa.array(lines)], ";"
    )


@pytest.mark.parametrize(
    ("block_bits", "broadcast"), [(0, 10_000), (2, 10_000), (3, 0)]
)
def test_records_can_span_any_number_of_blocks(
    as_if_large, tmp_path, monkeypatch, block_bits, broadcast
):
    monkeypatch.setattr(quoted_records, "BLOCK_BITS", block_bits)
    monkeypatch.setattr(quoted_records, "MAX_BROADCAST_BLOCKS", broadcast)
    rng = random.Random(block_bits)
    files = {
        "chaos": "\n".join(["cep;uf", *rng.choices(LINES, k=500), ""]),
        "chains": "\n".join(
            ["uf", *rng.choices(['"', '"""', "x", 'x"'], [9, 3, 3, 1], k=200)]
        ),
        "records inside": 'uf;cep\na;"' + "\nx;y" * 40 + '"\nb;"\n' + "x;y\n" * 40,
        "odd header": 'uf;"\nx";y\n',
    }
    for name, text in {**files, "nothing": ""}.items():
        (tmp_path / name).write_bytes(text.encode())
    files["packed.gz"] = files["chaos"]
    (tmp_path / "packed.gz").write_bytes(gzip.compress(files["chaos"].encode()))

    parsed = QuotedCsvReader(as_if_large, str(tmp_path), ";", FIELDS).parse()
    records, rejects = parse_sequentially(files)
    assert_same_rows(read_accepted(parsed).collect(), records)
    assert_same_rows(read_rejected(parsed).drop("problem").collect(), rejects)


def test_only_block_boundary_lines_are_shuffled_and_records_are_written_once(
    as_if_large, tmp_path
):
    csv_dir = tmp_path / "registry.csv"
    header = ",".join(schemas.REGISTRY_FIELDS)
    csv_dir.mkdir()
    for name, numbers in {"b": range(5_001, 10_001), "a": range(1, 5_001)}.items():
        records = (f'{number},1,"a\nb\nc"' for number in numbers)
        (csv_dir / name).write_text("\r\n".join([header, "", *records]))
    n_splits = as_if_large.read.text(str(csv_dir)).rdd.getNumPartitions()

    with traffic(as_if_large) as metrics:
        rows = read_table(as_if_large, str(tmp_path), "registry").collect()
    assert_same_rows(rows, [(n, str(n), "1", "a\nb\nc") for n in range(1, 10_001)])
    assert n_splits > 9 and metrics["shuffled_rows"] < 20 * n_splits
    assert metrics["written_rows"] < 10_000 + 20 * n_splits
    block_local_df = QuotedCsvReader(
        as_if_large, str(csv_dir), ",", schemas.REGISTRY_FIELDS
    ).own_records()
    assert get_shuffle_keys(get_query_plan(block_local_df)) == []


def test_second_scan_keeps_input_splits_when_partition_size_changes(spark, tmp_path):
    (tmp_path / "file").write_text("uf\n" + '"a\nb"\n' * 5_000)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "9001")
    reader = QuotedCsvReader(session, str(tmp_path), ";", ["uf"])
    session.conf.set("spark.sql.files.maxPartitionBytes", "7001")
    assert [row.uf for row in read_accepted(reader.parse()).collect()] == [
        "a\nb"
    ] * 5_000


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("", []),
        ("cnpjReceita,{}\n", []),
        ("\ufeffcnpjReceita,{}\n7,8,9", [(1, "7", "8", "9")]),
        ("cnpjReceita,{},src_order\n7,8,9,-40\n", [(-40, "7", "8", "9")]),
    ],
)
def test_read_table_handles_empty_file_bom_and_explicit_src_order(
    spark, tmp_path, text, expected
):
    (tmp_path / "registry.csv").write_bytes(
        text.format(",".join(schemas.INDUSTRY_CODES)).encode()
    )
    assert_same_rows(read_table(spark, str(tmp_path), "registry").collect(), expected)


def test_supplied_snapshot_round_trips_through_csv(as_if_large, supplied, tmp_path):
    data_dir = supplied / "sf0.001"
    fields = schemas.TABLES["infractions"][1:]
    with connect_duckdb(data_dir) as conn:
        export_sql = "SELECT * EXCLUDE (src_order) FROM infractions ORDER BY src_order"
        conn.sql(f"COPY ({export_sql}) TO '{tmp_path}/infractions.csv' (HEADER)")
    select_exprs = (
        (
            f"nullif(nullif({field.name}, ''), 'NA')"
            if field.dataType.typeName() == "string"
            else field.name
        )
        for field in fields
    )
    expected_sql = f"SELECT rank() OVER (ORDER BY src_order), {', '.join(select_exprs)} FROM infractions"
    actual_df = ingestion.scan_infractions(as_if_large, str(tmp_path))
    assert_same_rows(actual_df.collect(), run_query(data_dir, expected_sql))
