"""Tests for per-file CSV date and number formats. The rates and malformed values are synthetic."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest

from tests.builders import make_df
from tests.comparison import assert_same_rows, connect_duckdb, run_query
from tests.shuffles import traffic
from vinculo import schemas
from vinculo.jobs import ingestion, validation
from vinculo.jobs.sql import load_sql
from vinculo.sources.notations import parse_in_both_formats
from vinculo.sources.tables import read_table


def write_rate_files(
    data_dir: Path, separator: str = ";", **files: list[tuple[str, str]]
) -> str:
    """Write currency rate CSV files from (date, rate) pairs, using each file name as the currency."""
    (data_dir / "currency_rates.csv").mkdir()
    for name, rates in files.items():
        lines = [
            ('"moeda"', "validFrom", "unitsPerReal"),
            *((name, *rate) for rate in rates),
        ]
        text = "\r\n".join(map(separator.join, lines))
        (data_dir / "currency_rates.csv" / name).write_bytes(text.encode())
    return str(data_dir)


@pytest.mark.parametrize(
    ("column", "cases"),
    [
        (
            "valor_auto",
            {
                "1.234": (1.234, 1_234.0),
                "0.234": (0.234, None),
                "1.2345": (1.2345, None),
                " -1.234.567,89 ": (None, -1_234_567.89),
                "1,5E+20": (None, 1.5e20),
                "500": (500.0, 500.0),
                **dict.fromkeys(
                    ["1,234.5", "12.34,5", "1,2,3", " ", "R$ 5", None], (None,) * 2
                ),
            },
        ),
        (
            "data_auto",
            {
                "3/04/2020": (date(2020, 4, 3), date(2020, 3, 4)),
                "31/12/1999 23:59": (date(1999, 12, 31), None),
                "12/31/1999": (None, date(1999, 12, 31)),
                "2020-02-29": (date(2020, 2, 29),) * 2,
                **dict.fromkeys(
                    ["30/02/2020", "01/02/20", "01/02/20201", "never"], (None,) * 2
                ),
            },
        ),
        (
            "ultima_atualizacao_relatorio",
            {
                "04/11/2018 00:30": (
                    datetime(2018, 11, 4, 0, 30),
                    datetime(2018, 4, 11, 0, 30),
                ),
                "2018-11-04T00:30:01": (datetime(2018, 11, 4, 0, 30, 1),) * 2,
                "04/11/2018 25:00": (None, None),
            },
        ),
    ],
)
def test_each_format_parses_only_matching_values(as_if_large, column, cases):
    raw_df = make_df(as_if_large, zip(cases), f"{column} string")
    parsed_df = raw_df.select(
        column, *parse_in_both_formats(schemas.TABLES["infractions"][column])
    )
    assert {row[0]: row[1:] for row in parsed_df.collect()} == cases


def test_infers_format_per_file_and_reports_unparseable_values(
    as_if_large, tmp_path, caplog
):
    rng = random.Random(11)
    ambiguous_row = ("03/04/2020", "1.234")
    days = [date(1980, 1, 1) + timedelta(rng.randrange(15_000)) for _ in range(1_500)]
    rates = [(day, rng.randrange(10**9) / 100) for day in days]
    swap_separators = str.maketrans(",.", ".,")
    data_dir = write_rate_files(
        tmp_path,
        brazilian=[ambiguous_row, ("30/02/2020", "2.5")]
        + [
            (f"{day:%d/%m/%Y}", f"{rate:,.2f}".translate(swap_separators))
            for day, rate in rates
        ],
        english=[ambiguous_row, ("31/01/2020", "2,5")]
        + [(f"{d:%m/%d/%Y}", str(n)) for d, n in rates],
        undecided=[ambiguous_row, ("NA", "")],
    )
    expected = [(name, *rate) for name in ("brazilian", "english") for rate in rates]
    expected += [(name, None, None) for name in ("brazilian", "english", "undecided")]
    expected += [
        ("brazilian", date(2020, 4, 3), 1_234.0),
        ("english", date(2020, 3, 4), 1.234),
    ]
    expected += [("undecided", date(2020, 4, 3), 1.234)]
    rates_df = read_table(as_if_large, data_dir, "currency_rates")
    assert_same_rows(rates_df.drop("src_order").collect(), expected)
    assert "has 4 unreadable values" in caplog.text
    assert_same_rows(
        ingestion.rejected_records(as_if_large, data_dir).drop("source").collect(),
        [
            ("brazilian", 3, "unreadable_valid_from", "30/02/2020"),
            ("brazilian", 3, "unreadable_units_per_real", "2.5"),
            ("english", 3, "unreadable_valid_from", "31/01/2020"),
            ("english", 3, "unreadable_units_per_real", "2,5"),
        ],
    )


def test_ambiguous_file_falls_back_to_format_of_other_files(spark, tmp_path):
    data_dir = write_rate_files(
        tmp_path, a=[("03/04/2020", "1.234")], b=[("03/13/2020", "0,5")]
    )
    assert_same_rows(
        read_table(spark, data_dir, "currency_rates").collect(),
        [(1, "a", date(2020, 3, 4), 1_234.0), (2, "b", date(2020, 3, 13), 0.5)],
    )


@pytest.mark.parametrize("separator", ["\t", "|"])
def test_infers_separator_from_header(spark, tmp_path, separator):
    data_dir = write_rate_files(tmp_path, separator, real=[("1/7/1994", "2.750,0")])
    rates_df = read_table(spark, data_dir, "currency_rates")
    assert_same_rows(rates_df.collect(), [(1, "real", date(1994, 7, 1), 2_750.0)])


def test_brazilian_csv_gives_same_report_and_scans_without_shuffle(
    as_if_large, supplied, tmp_path
):
    data_dir = supplied / "sf0.001"
    export_sql = """
        SELECT * REPLACE (
            strftime(data_auto, '%d/%m/%Y') AS data_auto,
            replace(valor_auto::TEXT, '.', ',') AS valor_auto
        ) FROM infractions
    """
    with connect_duckdb(data_dir) as conn:
        conn.sql(
            f"COPY ({export_sql}) TO '{tmp_path}/infractions.csv' (HEADER, DELIMITER ';')"
        )
        conn.sql(f"COPY registry TO '{tmp_path}/registry.parquet'")
    report_df = validation.coverage_by_year_state(as_if_large, str(tmp_path))
    # The CSV reader treats an empty ID or state as null.
    normalized_sql = """
        SELECT * REPLACE (nullif(nullif(cpf_cnpj, ''), 'NA') AS cpf_cnpj, nullif(uf, '') AS uf)
        FROM infractions
    """
    expected_sql = f"WITH infractions AS ({normalized_sql}) FROM ({load_sql('coverage_by_year_state')})"
    assert_same_rows(report_df.collect(), run_query(data_dir, expected_sql))
    with traffic(as_if_large) as metrics:
        fines_df = ingestion.scan_infractions(as_if_large, str(tmp_path))[
            "src_order", "valor_auto"
        ]
        actual = fines_df.collect()
    assert_same_rows(
        actual, run_query(data_dir, "SELECT src_order, valor_auto FROM infractions")
    )
    assert metrics["shuffled_rows"] == 0
