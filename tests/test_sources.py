"""Tests for schema-enforced table reads and atomic output writes."""

from __future__ import annotations

import csv
import gzip
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, lit

from tests.builders import make_arrow_table, notice, write_table, write_tables
from tests.comparison import assert_matches_sql, assert_same_rows
from vinculo import cli, schemas
from vinculo.jobs import ingestion, release
from vinculo.jobs.sql import load_sql
from vinculo.operators.aggregates import union_by_name
from vinculo.operators.columns import MissingColumnsError
from vinculo.runtime.scratch import (
    CHECKPOINT_DIR_SETTING,
    materialize,
    scratch_scope,
    get_checkpoint_dir,
)
from vinculo.sources.outputs import Output
from vinculo.sources.tables import read_table
from vinculo.sources.yearly_table import YearPartitionedTable


def read_sorted_ids(output: Output) -> list[int]:
    return sorted(row.id for row in output.read().collect())


def files_below(directory: Path) -> dict[Path, bytes]:
    return {path: path.read_bytes() for path in directory.rglob("*") if path.is_file()}


def test_read_table_raises_on_missing_columns_or_table(spark, tmp_path):
    incomplete_table = make_arrow_table("infractions", []).drop_columns(["uf", "moeda"])
    pq.write_table(incomplete_table, tmp_path / "infractions.parquet")
    with pytest.raises(
        MissingColumnsError, match="infractions lacks the columns uf, moeda"
    ):
        read_table(spark, str(tmp_path), "infractions")
    with pytest.raises(FileNotFoundError, match="registry"):
        read_table(spark, str(tmp_path), "registry")


def test_read_table_accepts_source_column_names_and_numeric_codes(spark, tmp_path):
    source_table = (
        make_arrow_table("infractions", [notice(None, num_ai="7-D")])
        .drop_columns("cpf_cnpj")
        .append_column("cpfCnpj", pa.array([11222333000181.0]))
        .append_column("unrelated", pa.array([1]))
        .rename_columns(
            {"num_ai": "numAI", "nome_municipio_geobr": "nomeMunicipio_geobr"}
        )
    )
    pq.write_table(source_table, tmp_path / "infractions.parquet")
    row = read_table(spark, str(tmp_path), "infractions").first()
    assert (row.cpf_cnpj, row.num_ai, len(row)) == ("11222333000181", "7-D", 17)


def test_csv_source_order_follows_file_order(spark, tmp_path):
    (tmp_path / "registry.csv").write_bytes(
        b"data_referencia,cnpj_receita,cnae_fiscal_principal,cnae_fiscal_secundaria\r\n"
        b'2020-03-01,00191,0111301,"1,\n2"\r\n'
        b"never,NA,,\r\n"
    )
    assert_same_rows(
        read_table(spark, str(tmp_path), "registry").collect(),
        [
            (1, "00191", "0111301", "1,\n2", date(2020, 3, 1)),
            (2, None, None, None, None),
        ],
    )


def test_semicolon_delimited_establishments_map_columns_by_header(spark, tmp_path):
    header = ["complemento", *reversed(schemas.ESTABLISHMENT_FIELDS)]
    fields = ['"a;""b""\nc"', '"São"', '""', "NA", *['"007"'] * 9]
    text = "\n".join(map(";".join, [header, fields, fields]))
    (tmp_path / "establishments.csv").write_bytes(text.encode("latin-1"))
    df = read_table(spark, str(tmp_path), "establishments", encoding="latin-1")
    assert df.columns == ["src_order", *schemas.ESTABLISHMENT_FIELDS]
    assert_same_rows(
        df.collect(), [(n, *["007"] * 9, None, None, "São") for n in (1, 2)]
    )


def test_csv_read_across_splits_rejects_malformed_lines(as_if_large, tmp_path, caplog):
    records = [f'{number},1,"a\nb,""c"""' for number in range(6_000)]
    records[3_000] = '3000,stray"quote,x'
    header = '"cnpjReceita",cnae_fiscal_principal,cnae_fiscal_secundaria'
    (tmp_path / "registry.csv").write_text("\n".join([header, *records]))
    assert as_if_large.read.text(f"{tmp_path}/registry.csv").rdd.getNumPartitions() > 5

    rows = (
        read_table(as_if_large, str(tmp_path), "registry")
        .orderBy("src_order")
        .collect()
    )
    expected = [
        (str(number), "1", 'a\nb,"c"') for number in range(6_000) if number != 3_000
    ]
    assert [row[1:] for row in rows] == expected
    assert "1 malformed lines" in caplog.text
    assert_same_rows(
        ingestion.rejected_records(as_if_large, str(tmp_path)).collect(),
        [("registry", "registry.csv", 6_002, "stray_quote", records[3_000])],
    )


def test_manifest_lists_only_latest_export_in_order(spark, odd_dir, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    previous_data_dir = write_tables(tmp_path / "data", infractions=[notice("1")])
    for data_dir in (previous_data_dir, odd_dir):
        result = release.export_release_in_order(session, data_dir, f"{tmp_path}/out")
    assert_matches_sql(
        result.drop("position", "part_no"), odd_dir, load_sql("export_release_csv")
    )

    export_dir, records = tmp_path / "out" / "release_csv", []
    for part_no, name in enumerate(
        (export_dir / "MANIFEST.txt").read_text().splitlines(), 1
    ):
        with gzip.open(export_dir / name, "rt", encoding="utf-8", newline="") as file:
            records += [
                (part_no, record["record_id"]) for record in csv.DictReader(file)
            ]
    assert part_no > 1
    assert [record_id for _, record_id in records] == [
        f"BRINF_{n + 1:06d}" for n in range(len(records))
    ]
    expected = [(position, *record) for position, record in enumerate(records, 1)]
    assert_same_rows(result["position", "part_no", "record_id"].collect(), expected)


def test_appends_are_compacted_without_relisting_previous_versions(
    spark, tmp_path, capsys
):
    output = Output(spark, str(tmp_path))
    with mock.patch.object(
        output.files, "names_in", wraps=output.files.names_in
    ) as listing_spy:
        for batch_id in range(6):
            batch_df = spark.range(batch_id, batch_id + 1).withColumn(
                "side", lit("ab"[batch_id % 2])
            )
            output.write(
                batch_df, {"batch": batch_id}, append=True, split_by="side"
            ).compact(fan_in=2)
    assert listing_spy.call_args_list.count(mock.call(output.folder)) == 2
    assert sorted(row.id for row in output.read("b").collect()) == [1, 3, 5]
    assert output.note()["batch"] == 5

    cli.main(["versions", str(tmp_path)])
    live_versions = [Path(path).name for path in capsys.readouterr().out.split()]
    assert live_versions == ["v000007-append", "v000010-append"]


def test_read_returns_latest_full_version_and_later_appends(spark, tmp_path):
    output = Output(spark, str(tmp_path))
    assert not output.exists()
    output.write(spark.range(0, 2)).write(spark.range(2, 3), append=True)
    snapshot_df = output.read()
    assert read_sorted_ids(output) == [0, 1, 2]

    output.write(snapshot_df.filter("id = 2")).write(spark.range(9, 10), append=True)
    assert read_sorted_ids(output) == [2, 9]
    assert snapshot_df.count() == 3
    assert [Path(path).name for path in output.stale_paths()] == [
        "v000001",
        "v000002-append",
    ]


def test_failed_write_leaves_output_unchanged(spark, tmp_path):
    output = Output(spark, str(tmp_path)).write(spark.range(2))
    failing_df = spark.range(0, 100, 1, 4).filter(assert_true(col("id") < 99).isNull())
    with pytest.raises(PySparkException):
        output.write(failing_df)
    with pytest.raises(KeyboardInterrupt), output.new_version() as path:
        spark.range(5).write.parquet(path)
        raise KeyboardInterrupt
    assert read_sorted_ids(output) == [0, 1]
    assert read_sorted_ids(output.write(spark.range(2, 3), append=True)) == [0, 1, 2]


def test_ingestion_preserves_all_values(spark, odd_dir, tmp_path):
    ingestion.ingest_infractions(spark, odd_dir, str(tmp_path))
    landed_table = YearPartitionedTable(Output(spark, f"{tmp_path}/landed_infractions"))
    assert_same_rows(
        union_by_name(landed_table.kept(), landed_table.excluded())
        .drop("ano", "disposition")
        .collect(),
        read_table(spark, odd_dir, "infractions").collect(),
    )
    assert list(tmp_path.glob("*/*/kept/ano=1981/*.parquet"))


def test_reloading_one_year_leaves_other_partitions_unchanged(spark, tmp_path):
    def make_rows(start_order: int, *years: int | None) -> list:
        days = [date(year, 1, 1) if year else None for year in years]
        return [
            notice("1", data_auto=day, src_order=n)
            for n, day in enumerate(days, start_order)
        ]

    data_dir = tmp_path / "data"
    out_dir = str(tmp_path / "out")
    ingestion.ingest_infractions(
        spark,
        write_tables(data_dir, infractions=make_rows(1, 2000, 2001, 2002, 1970, None)),
        out_dir,
    )
    files_before = files_below(tmp_path / "out")

    write_table(data_dir, "infractions", make_rows(11, 2000, 2001))
    ingestion.ingest_infractions(spark, str(data_dir), out_dir, year=2001)
    result = ingestion.ingest_infractions(spark, str(data_dir), out_dir, year=2002)
    assert_same_rows(
        result.collect(),
        [
            (1, 2000, "kept"),
            (12, 2001, "kept"),
            (4, 1970, "outside_window"),
            (5, None, "no_date"),
        ],
    )
    assert files_before.items() <= files_below(tmp_path / "out").items()
    assert ingestion.ingest_infractions(spark, str(data_dir), out_dir).count() == 2


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(CHECKPOINT_DIR_SETTING, str(tmp_path))
    unscoped_df = materialize(session.range(3))
    with scratch_scope():
        materialize(session.range(3))
        assert len(list(tmp_path.iterdir())) == 2
    assert len(list(tmp_path.iterdir())) == 1 and unscoped_df.count() == 3


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_SETTING):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
