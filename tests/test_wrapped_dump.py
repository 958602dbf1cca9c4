"""Tests for repairing the wrapped dump, using synthetic, deliberately malformed files."""

from __future__ import annotations

import gzip
import random
from pathlib import Path

import pytest

from tests.builders import make_line_rows, table, wrap
from tests.comparison import assert_same_rows, run_query
from vinculo.jobs import ingestion, publishing
from vinculo.jobs.sql import load_sql
from vinculo.sources.delimited_files import read_rejected
from vinculo.sources.file_order import read_lines
from vinculo.sources.outputs import Output
from vinculo.sources.repaired_files import write_repaired_files
from vinculo.sources.wrapped_dump import WrappedDump

MALFORMED_DUMP = '''cnpj_basico,cep,uf
"""1"";""x"";""y""",NA,NA
"""2"";""l1
l2"";""""",NA,NA
3;p;q,NA,NA,NA
"""4"";""u,NA,NA v"";""w""",NA,NA
"""5"";""stray""quote"";""w""",NA,NA
6;short,NA,NA
"""7"";""cut
'''
REPAIRED_RECORDS = [
    "cnpj_basico;cep;uf",
    '"1";"x";"y"',
    '"2";"l1\nl2";""',
    "3;p;q,NA",
    '"4";"u,NA,NA v";"w"',
    '"5";"stray"quote";"w"',
    "6;short",
]


def write_dump(data_dir: Path, **files: bytes) -> str:
    (data_dir / "establishment_dump").mkdir()
    for name, content in files.items():
        (data_dir / "establishment_dump" / name).write_bytes(content)
    return str(data_dir)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_text_files_are_repaired_reported_and_written(
    spark, tmp_path, caplog, line_end
):
    files = {
        "cut": MALFORMED_DUMP.replace("\n", line_end).encode(),
        "no_final_line_feed": f"a,b{line_end}1;2,NA".encode(),
        "only_header": f"a,b{line_end}".encode(),
    }
    out_dir = tmp_path / "out"
    repaired_df = ingestion.repair_wrapped_csv(
        spark, write_dump(tmp_path, **files), str(out_dir)
    )

    expected = {
        "cut": REPAIRED_RECORDS,
        "no_final_line_feed": ["a;b", "1;2"],
        "only_header": ["a;b"],
    }
    assert_same_rows(
        repaired_df.collect(),
        [
            (name, *record)
            for name, records in expected.items()
            for record in enumerate(records)
        ],
    )
    repaired_dir = Path(Output(spark, f"{out_dir}/{publishing.REPAIRED_FILES}").path())
    for name, records in expected.items():
        (part_file,) = repaired_dir.glob(f"file_name={name}/*/part-*")
        assert part_file.read_bytes().decode() == "\n".join(records) + "\n"
    assert_same_rows(
        Output(spark, f"{out_dir}/{publishing.REPAIR_REPORT}").read().collect(),
        [
            ("cut", 3, 6, 1, True),
            ("no_final_line_feed", 2, 1, 0, False),
            ("only_header", 2, 0, 0, False),
        ],
    )
    assert [
        message.split()[0] for message in caplog.messages if "inside" in message
    ] == ["cut"]


def test_malformed_records_are_quarantined_with_position_and_valid_records_kept(
    spark, tmp_path
):
    data_dir = write_dump(tmp_path, cut=MALFORMED_DUMP.encode())
    records_df = ingestion.scan_establishments(spark, data_dir, f"{tmp_path}/out")
    assert_same_rows(
        records_df.select("record_no", "cep", "uf", "municipio").collect(),
        [(1, "x", "y", None), (2, "l1\nl2", None, None), (3, "p", "q,NA", None)]
        + [(4, "u,NA,NA v", "w", None)],
    )
    output = Output(spark, f"{tmp_path}/out/{publishing.ESTABLISHMENT_RECORDS}")
    assert_same_rows(
        read_rejected(output).collect(),
        [
            ("cut", 5, None, "stray_quote", REPAIRED_RECORDS[5]),
            ("cut", 6, None, "field_count", REPAIRED_RECORDS[6]),
            ("cut", None, 9, "unterminated", '"""7"";""cut'),
        ],
    )


def test_wrap_and_repair_round_trips_across_input_splits(as_if_large, tmp_path):
    rng = random.Random(5)
    alphabet = ["a", "ç", ";", '"', ",", "\n", " ", "\\"]
    rows = [
        (str(n), "x" + "".join(rng.choices(alphabet, k=8)), "PA")
        for n in range(1, 9_001)
    ]
    text = "\n".join(["cnpj_basico,cep,uf", *map(wrap, rows)])
    assert text.count("\n") > 2**14
    records_df = ingestion.scan_establishments(
        as_if_large, write_dump(tmp_path, big=text.encode())
    )
    assert_same_rows(
        records_df.select("record_no", "cnpj_basico", "cep", "uf").collect(),
        [(int(row[0]), *row) for row in rows],
    )


def test_large_file_is_written_as_ordered_chunks_with_headers(spark, tmp_path):
    dump = WrappedDump(
        table(spark, "establishment_dump", make_line_rows(cut=MALFORMED_DUMP))
    )
    write_repaired_files(dump.repaired(), f"{tmp_path}/files", records_per_piece=4)
    chunks = [
        path.read_text() for path in sorted(tmp_path.glob("files/*/piece=*/part-*"))
    ]
    header = REPAIRED_RECORDS[0]
    assert chunks == [
        "\n".join([header, *records, ""])
        for records in (REPAIRED_RECORDS[1:5], REPAIRED_RECORDS[5:])
    ]


@pytest.mark.parametrize(
    ("encoding", "text"),
    [("UTF-8", "São 𝒜"), ("latin-1", "São João"), ("cp1252", "“Açaí” – €")],
)
def test_read_lines_decodes_given_encoding(spark, tmp_path, encoding, text):
    (tmp_path / "file").write_bytes(text.encode(encoding))
    assert_same_rows(
        read_lines(spark, f"{tmp_path}/file", encoding).collect(), [(1, "file", text)]
    )


def test_read_lines_rejects_encodings_with_non_ascii_line_feed(spark, tmp_path):
    with pytest.raises(ValueError, match="UTF-16"):
        read_lines(spark, str(tmp_path), "UTF-16")


def test_read_lines_orders_by_file_name_then_position(spark, tmp_path):
    (tmp_path / "sub").mkdir()
    (tmp_path / "sub" / "a b+ç%.csv").write_bytes(
        b"\xef\xbb\xbfwith mark\n\nlone\rreturn"
    )
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress(b"packed\n"))
    file_name = "sub/a b+ç%.csv"
    assert_same_rows(
        read_lines(spark, str(tmp_path)).collect(),
        [
            (1, "b.csv.gz", "packed"),
            (2, file_name, "with mark"),
            (3, file_name, ""),
            (4, file_name, "lone\rreturn"),
        ],
    )


def test_valid_records_round_trip_through_semicolon_csv(spark, odd_dir):
    expected = run_query(odd_dir, load_sql("scan_establishments"))
    assert_same_rows(ingestion.sink_repaired_csv(spark, odd_dir).collect(), expected)
