"""Tests that multiline record parsing matches a sequential parser. Malformed input is synthetic."""

from __future__ import annotations

import random
import re

import pytest

from tests.builders import make_line_rows, quote, wrap, write_tables
from tests.comparison import assert_same_rows, run_query
from tests.shuffles import traffic
from vinculo import schemas
from vinculo.jobs import ingestion, publishing
from vinculo.jobs.sql import load_sql
from vinculo.jobs.workspace import Workspace
from vinculo.runtime.scratch import materialize
from vinculo.sources import repaired_files
from vinculo.sources.delimited_files import read_accepted, read_rejected
from vinculo.sources.outputs import Output
from vinculo.sources.repaired_files import parse_repaired_files, write_repaired_files

FIELD_PATTERN = r'("(?:[^"]|"")*+"|[^";\n]*+);'


def parse_fields(record: str) -> list[str]:
    if not re.fullmatch(f"(?:{FIELD_PATTERN})*", f"{record};"):
        return []
    raw_fields = re.findall(FIELD_PATTERN, f"{record};")
    return [
        field[1:-1].replace('""', '"') if field[:1] == '"' else field
        for field in raw_fields
    ]


def parse_sequentially(files: dict[str, str]) -> tuple[list[tuple], list[tuple]]:
    """Parse each file line by line and return the valid records and the rejected lines."""
    records, rejects = [], []
    for name, text in files.items():
        lines = text.removesuffix("\n").split("\n")
        start = 1
        header = lines[0].split(";")
        while start < len(lines):
            for end in range(start + 1, len(lines) + 1):
                if len(fields := parse_fields("\n".join(lines[start:end]))) == len(
                    header
                ):
                    value_by_column = dict(reversed(list(zip(header, fields))))
                    values = (
                        value_by_column.get(field)
                        for field in schemas.ESTABLISHMENT_FIELDS
                    )
                    normalized = (
                        None if value in ("", "NA") else value for value in values
                    )
                    records.append((name, start + 1, *normalized))
                    start = end
                    break
            else:
                rejects.append((name, start + 1, lines[start]))
                start += 1
    return records, rejects


def test_scans_directory_of_files_without_a_dump(as_if_large, tmp_path):
    rng = random.Random(8)
    lines = [
        '"',
        '";"',
        'a;"b',
        'c";d',
        'c"',
        "plain",
        "x;y",
        '"x";"y"',
        'a""b',
        "",
        "p;q\r",
    ]
    valid_records = (
        ";".join(quote(f"{n}\n;" * (n % 3) + "x" * 20) for _ in "ab")
        for n in range(900)
    )
    files = {
        "chaos.csv": "\n".join(["cep;uf", *rng.choices(lines, k=400), ""]),
        "chained.csv": "cep;uf\n" + '";"""\n' * 7,
        "lone quotes.csv": "uf\n" + '"\n' * 7,
        "many splits.csv": "\n".join(["uf;cep", *valid_records]),
        "header.csv": "uf\n",
    }
    (tmp_path / "files").mkdir()
    for name, text in files.items():
        (tmp_path / "files" / name).write_bytes(text.encode())

    out_dir = f"{tmp_path}/out"
    result = ingestion.scan_repaired_files(
        as_if_large, str(tmp_path), out_dir, f"{tmp_path}/files"
    )
    records, rejects = parse_sequentially(files)
    assert_same_rows(result.collect(), records)
    rejected_df = read_rejected(
        Output(as_if_large, f"{out_dir}/{publishing.REPAIRED_FILE_RECORDS}")
    )
    assert_same_rows(rejected_df.drop("problem").collect(), rejects)


def test_chunked_files_parse_the_same_as_whole_files(spark, odd_dir, tmp_path):
    repaired_df = materialize(Workspace(spark, odd_dir).dump.repaired())
    write_repaired_files(repaired_df, f"{tmp_path}/files", records_per_piece=2)
    whole_files_sql = f"""
        SELECT file_name, string_agg(record || chr(10), '' ORDER BY record_no)
        FROM ({load_sql("repair_wrapped_csv")}) GROUP BY ALL
    """
    records, _ = parse_sequentially(dict(run_query(odd_dir, whole_files_sql)))
    parsed = parse_repaired_files(spark, f"{tmp_path}/files")
    assert_same_rows(read_accepted(parsed).collect(), records)


def test_scan_returns_all_valid_records_of_supplied_dump(spark, supplied):
    data_dir = str(supplied / "sf0.01")
    scanned_df = ingestion.scan_repaired_files(spark, data_dir).drop("line_no")
    valid_records_sql = (
        f"SELECT * EXCLUDE (record_no) FROM ({load_sql('scan_establishments')})"
    )
    assert_same_rows(scanned_df.collect(), run_query(data_dir, valid_records_sql))


# These src_order gaps give 262 lines per chunk and 16 per block; only case 1 allows such chunks.
@pytest.mark.parametrize(("min_mean", "n_pieces"), [(1, range(8, 20)), (25_000, [3])])
def test_dump_with_sparse_source_order_is_repaired_into_chunks(
    as_if_large, tmp_path, monkeypatch, min_mean, n_pieces
):
    monkeypatch.setattr(repaired_files, "MIN_MEAN_RECORDS", min_mean)
    rng = random.Random(9)
    long_record = 'a;"' + "x;y\n" * 700 + '"'
    samples = ["x;y", '"a\nb";c', '"\n\n";"\n"', '";"""', 'a;"b', 'c";d', 'c"', ""]
    records = [*rng.choices(samples, k=600), long_record, *rng.choices(samples, k=600)]
    dump = "\n".join(["cep,uf", *(f"{quote(record)},NA" for record in records), '"cut'])
    lines = make_line_rows(
        large=dump, header="uf,cep", quoted='"cep",uf,"NA"\n1;2;3,NA,NA'
    )
    sparse_lines = [
        line | {"src_order": 1_000 * n} for n, line in enumerate(lines, -900)
    ]
    data_dir = write_tables(tmp_path / "data", establishment_dump=sparse_lines)
    result = ingestion.scan_repaired_files(as_if_large, data_dir, f"{tmp_path}/out")

    files = {"large": "\n".join(["cep;uf", *records, ""]), "header": "uf;cep\n"}
    files["quoted"] = '"cep";uf;"NA"\n1;2;3\n'
    for name, text in files.items():
        chunk_paths = sorted(tmp_path.glob(f"out/*/*/file_name={name}/piece=*/part-*"))
        headers, _, bodies = zip(
            *(path.read_text().partition("\n") for path in chunk_paths)
        )
        assert {f"{header}\n{''.join(bodies)}" for header in headers} == {text}
    assert len(list(tmp_path.glob("out/*/*/file_name=*/piece=*"))) in n_pieces
    expected, _ = parse_sequentially(files)
    assert_same_rows(result.collect(), expected)
    assert_same_rows(run_query(data_dir, load_sql("scan_repaired_files")), expected)


# When even the file list isn't broadcast, summarizing the dump requires an extra shuffle.
@pytest.mark.parametrize(("planned", "n_shuffles"), [("spark", 1), ("as_if_large", 2)])
def test_file_write_reuses_repair_partitioning_without_intermediate_table(
    request, tmp_path, planned, n_shuffles
):
    session = request.getfixturevalue(planned)
    dump = "\n".join(
        ["cep,uf", *(wrap([str(number), "PA"]) for number in range(5_000))]
    )
    data_dir = write_tables(tmp_path, establishment_dump=make_line_rows(large=dump))
    with traffic(session) as metrics:
        rows = ingestion.scan_repaired_files(session, data_dir)[
            "line_no", "cep"
        ].collect()
    assert_same_rows(rows, [(number + 2, str(number)) for number in range(5_000)])
    assert (
        metrics["shuffled_rows"] < 5_500 * n_shuffles
        and metrics["written_rows"] < 10_500
    )
