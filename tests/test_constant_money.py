"""Hand-computed tests for converting fines to constant reais, using synthetic rates and prices."""

from __future__ import annotations

import math
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from tests.builders import make_arrow_table, make_company, notice, write_tables
from tests.comparison import assert_same_rows
from vinculo.jobs import analysis

CONVERSION_TABLES = {
    "currency_rates": [
        {"moeda": "Real", "valid_from": date(1994, 7, 1), "units_per_real": 1.0},
        {"moeda": "Cruzeiro", "valid_from": date(1990, 4, 1), "units_per_real": 10.0},
        {"moeda": "Cruzeiro", "valid_from": date(1970, 1, 1), "units_per_real": 100.0},
    ],
    "price_index": [
        {"year_month": 197701, "price_level": 10.0, "fiscal_unit_reais": 0.5},
        {"year_month": 202001, "price_level": 80.0, "fiscal_unit_reais": 2.0},
        {"year_month": 202002, "price_level": 0.0},
        {"year_month": 202512, "price_level": 100.0},
        {"year_month": 202601},
    ],
}


def make_fine(
    notice_date: date | None,
    currency: str | None,
    amount: float | None,
    **columns: object,
):
    return notice(
        "191", data_auto=notice_date, moeda=currency, valor_auto=amount, **columns
    )


def test_every_row_is_converted_or_has_failure_reason(spark, tmp_path):
    cases = [
        (make_fine(date(1977, 1, 1), "CRUZEIRO ", 500.0), 5.0, 50.0, "price_index"),
        (make_fine(date(1990, 3, 31), "Cruzeiro", 500.0), 5.0, 50.0, "price_index"),
        (make_fine(date(1990, 4, 1), None, 500.0), 50.0, 500.0, "price_index"),
        (make_fine(date(2020, 2, 9), "Unidade fiscal", 4.0), 8.0, 10.0, "price_index"),
        (
            make_fine(date(2026, 1, 5), "", -3.0, enquadramento_juridico="CPF"),
            -3.0,
            -3.0,
            "price_index",
        ),
        (make_fine(date(2201, 2, 1), "Real", 7.0), 7.0, 7.0, "price_index"),
        (make_fine(date(1976, 12, 31), "Cruzeiro", 700.0), 7.0, None, "no_price_level"),
        (make_fine(date(1994, 6, 30), "Real", 7.0), None, None, "unknown_currency"),
        (make_fine(date(1969, 12, 31), " ", 7.0), None, None, "unknown_currency"),
        (make_fine(None, "Real", 7.0), None, None, "no_date"),
        (make_fine(date(2020, 1, 1), "Conto", 7.0), None, None, "unknown_currency"),
        (make_fine(date(2020, 1, 1), "Real", math.inf), None, None, "no_amount"),
    ]
    data_dir = write_tables(
        tmp_path, infractions=[case[0] for case in cases], **CONVERSION_TABLES
    )
    converted_df = analysis.explained_fine_amounts(spark, data_dir)
    assert {row.base_month for row in converted_df.collect()} == {202512}
    assert_same_rows(
        converted_df[
            "src_order", "nominal_reais", "constant_reais", "method"
        ].collect(),
        [(src_order, *case[1:]) for src_order, case in enumerate(cases, 1)],
    )
    with pytest.raises(ValueError, match="202002"):
        analysis.harmonize_fine_amounts(spark, data_dir, base_month=202002)


def test_hundredfold_increase_is_preserved_with_and_without_price_index(
    spark, tmp_path
):
    rows = [
        make_fine(date(2020, 1, 1), "Real", 1e3),
        make_fine(date(2025, 12, 1), "Real", 1e5),
    ]
    pq.write_table(
        make_arrow_table("infractions", rows), tmp_path / "infractions.parquet"
    )
    indexed_dir = write_tables(
        tmp_path / "indexed", infractions=rows, **CONVERSION_TABLES
    )

    def convert_fines(data_dir: str, **options: int) -> list:
        result_df = analysis.explained_fine_amounts(spark, data_dir, **options)
        return result_df["constant_reais", "method"].collect()

    assert_same_rows(
        convert_fines(str(tmp_path)), [(x, "inflation_not_removed") for x in (1e3, 1e5)]
    )
    fines_in_2020_reais = convert_fines(indexed_dir, base_month=202001)
    assert_same_rows(fines_in_2020_reais, [(x, "price_index") for x in (1e3, 8e4)])


def test_fine_collection_uses_latest_version_of_each_notice(spark, tmp_path):
    def make_version(
        notice_number: str,
        report_year: int,
        status: str,
        amount=80.0,
        currency="Real",
        **columns,
    ):
        columns |= {
            "num_ai": notice_number,
            "ultima_atualizacao_relatorio": datetime(report_year, 1, 1),
        }
        return make_fine(
            date(2020, 1, 1), currency, amount, situacao_debito=status, **columns
        )

    data_dir = write_tables(
        tmp_path,
        infractions=[
            *(
                make_version(notice_number, 2022, "Open")
                for notice_number in ("paid", "stale", "refiled")
            ),
            make_version("unconverted", 2022, "Quitado", currency="Conto"),
            make_version("warning", 2022, "Quitado", amount=0.0),
        ],
        infraction_updates=[
            *[make_version("paid", 2023, "Quitado", amount=240.0, update_id=1)] * 2,
            make_version("stale", 2021, "Quitado", update_id=2),
            make_version(
                "refiled", 2023, "Open", enquadramento_juridico="CPF", update_id=3
            ),
        ],
        registry=[make_company("191", "1")],
        cnae_dictionary=[{"cod_cnae": "1", "cod_secao": "A"}],
        **CONVERSION_TABLES,
    )
    result_df = analysis.fine_collection_by_section(spark, data_dir)
    assert_same_rows(result_df.collect(), [(2020, "A", 4, 2, 1, 1, 400.0, 300.0, 0.75)])
