"""Tests for the release and its reports, using nine synthetic notices with hand-computed results."""

from __future__ import annotations

import csv
import gzip
import math
from datetime import date
from pathlib import Path

import pytest

from tests.builders import make_company, notice, write_tables
from tests.comparison import assert_same_rows, run_query
from vinculo import schemas
from vinculo.jobs import linkage, publishing, release, validation
from vinculo.jobs.catalog import JOBS
from vinculo.jobs.sql import load_sql
from vinculo.sources.outputs import Output

NOTICES = [
    (date(1980, 12, 31), "CNPJ", "11222333000181", "CE", "2304400", "N0"),
    (date(1981, 1, 1), "CNPJ", "11.222.333/0001-81", "CE", "2304400", "N1"),
    (date(1981, 6, 15), "CNPJ", "11222333000181", "CE", "", "N1"),
    (date(2000, 3, 10), "CNPJ", "1234567000195", "PA", "1501402", "N2"),
    (date(2000, 4, 1), "CNPJ", "191", "PA", None, "N3"),
    (date(2000, 5, 5), "CPF", "000.000.000-00", "PA", "1501402", "N4"),
    (date(2025, 12, 31), "CNPJ", "11222333000182", "MT", "9999999", "N5"),
    (date(2026, 1, 1), "CNPJ", "11222333000181", "CE", "2304400", "N6"),
    (None, "CNPJ", "11222333000181", "CE", "2304400", "N7"),
]

EXPECTED = {
    "row_count_funnel": [(9, 8, 6, 5)],
    "match_diagnostics": [
        ("rows", True, 4, 0.8),
        ("rows", False, 1, 0.2),
        ("ids", True, 3, 0.75),
        ("ids", False, 1, 0.25),
    ],
    "coverage_overall": [(5, 3, 2, 0.6)],
    "coverage_unique_keys": [(4, 2, 2, 0.5)],
    "coverage_by_year": [(1981, 1.0), (2000, 0.5), (2025, 0.0)],
    "annual_match_share": [(1981, True, 2, 1.0), (2000, True, 1, 0.5)],
    "validation_summary": [(5, 5, 1.0, 4, 3, 0.6, 5, 3, 0.6, 2, 0.4, 4, 1)],
    "unmatched_examples": [
        (1, "191", "00000000000191"),
        (2, "11222333000182", "11222333000182"),
    ],
    "top_cnae_sections": [("Farming", 2)],
    "state_counts_complete": [
        ("AC", None, None),
        ("CE", 2, None),
        ("MT", 1, None),
        ("PA", 2, None),
    ],
}


@pytest.fixture(scope="module")
def nine_dir(tmp_path_factory) -> str:
    columns = (
        "data_auto enquadramento_juridico cpf_cnpj uf codigo_municipio num_ai".split()
    )
    return write_tables(
        tmp_path_factory.mktemp("nine"),
        infractions=[dict(zip(columns, row, strict=True)) for row in NOTICES],
        registry=[
            make_company(
                "11222333000181", "111301", cnae_fiscal_secundaria="0111302,4711301"
            ),
            make_company("11.222.333/0001-81", "4711301"),
            make_company("1234567000195", "9999999"),
            make_company("191", None),
        ],
        cnae_dictionary=[
            {"cod_cnae": "111301", "cod_secao": "A", "nm_secao": "Farming"},
            {"cod_cnae": "4711301", "cod_secao": "G", "nm_secao": "Trade"},
        ],
        states=[{"abbrev_state": state} for state in ("AC", "CE", "MT", "PA")],
    )


def read_single_file_lines(spark, out_dir: Path, name: str) -> list[str]:
    (path,) = Path(Output(spark, f"{out_dir}/{name}").path()).glob("part-*")
    return path.read_text().splitlines()


@pytest.mark.parametrize("job", EXPECTED)
def test_report_matches_expected_rows(spark, nine_dir, job):
    assert_same_rows(JOBS[job](spark, nine_dir).collect(), EXPECTED[job])


def test_release_keeps_raw_ids_and_numbers_rows_in_source_order(spark, nine_dir):
    release_df = release.build_release(spark, nine_dir)
    assert release_df.schema == schemas.RELEASE
    assert_same_rows(
        release_df.select(
            "record_id", "taxpayer_id", "primary_cnae_code", "cnae_section_code"
        ).collect(),
        [
            ("BRINF_000001", "11.222.333/0001-81", "0111301", "A"),
            ("BRINF_000002", "11222333000181", "0111301", "A"),
            ("BRINF_000003", "1234567000195", "9999999", None),
            ("BRINF_000004", "191", None, None),
            ("BRINF_000005", "11222333000182", None, None),
        ],
    )


def test_rerun_overwrites_export_and_writes_one_sorted_file_per_report(
    spark, odd_dir, nine_dir, tmp_path
):
    validation.publish_validation_reports(spark, odd_dir, str(tmp_path))
    validation.publish_validation_reports(spark, nine_dir, str(tmp_path))

    assert read_single_file_lines(spark, tmp_path, "diag_valid_cnpj") == [
        "n_raw,n_pad,valid_pad,n",
        "14,14,true,2",
        "3,3,false,1",
        "13,14,true,1",
        "14,14,false,1",
    ]
    assert read_single_file_lines(spark, tmp_path, "qualidade_geral") == [
        "total_rows,rows_with_primary_cnae,rows_without_primary_cnae,prop_with_primary_cnae",
        "5,3,2,0.6",
    ]
    assert read_single_file_lines(spark, tmp_path, "qualidade_ano_uf") == [
        "year,state_abbr,n,n_with_primary_cnae,prop_with_primary_cnae",
        "1981,CE,2,2,1.0",
        "2000,PA,2,1,0.5",
        "2025,MT,1,0,0.0",
    ]

    exported_rows = []
    for path in Path(Output(spark, f"{tmp_path}/{publishing.RELEASE_CSV}").path()).glob(
        "part-*"
    ):
        with gzip.open(path, "rt", newline="") as file:
            header, *rows = csv.reader(file)
        assert header == schemas.RELEASE.names
        exported_rows += rows
    assert len(exported_rows) == 5
    assert sorted(exported_rows)[1][:4] == ["1981-06-15", "NA", "", "N1"]


@pytest.mark.parametrize(
    ("job", "order"),
    [
        ("coverage_by_year_state", "year, state_abbr NULLS LAST"),
        ("cnpj_validity_report", "n DESC, n_raw NULLS LAST, valid_pad"),
        ("records_per_year", "ano"),
        ("top_cnae_sections", "n DESC, cnae_section_description NULLS LAST"),
        ("sort_report", "n DESC, uf NULLS LAST"),
    ],
)
def test_reports_have_expected_sort_order(spark, odd_dir, job, order):
    expected = run_query(odd_dir, f"SELECT * FROM ({load_sql(job)}) ORDER BY {order}")
    assert list(map(tuple, JOBS[job](spark, odd_dir).collect())) == expected


def test_data_dictionary_uses_column_minimum_as_example(spark, odd_dir, tmp_path):
    columns = zip(*run_query(odd_dir, load_sql("build_release")), strict=True)
    expected = {}
    for name, values in zip(schemas.RELEASE.names, columns, strict=True):
        non_empty_values = [value for value in values if value not in (None, "")]
        if name == "fine_amount":
            assert min(filter(math.isfinite, non_empty_values)) == -12.345
            non_empty_values = ["-12.35"]
        expected[name] = str(min(non_empty_values))

    entries = validation.data_dictionary(spark, odd_dir, str(tmp_path)).collect()
    assert [(entry.variable, entry.example) for entry in entries] == list(
        expected.items()
    )
    non_string_types = {
        entry.variable: entry.type for entry in entries if entry.type != "string"
    }
    assert non_string_types == {
        "infraction_date": "date",
        "fine_amount": "double",
        "ano": "int",
    }
    assert sum(entry.description is not None for entry in entries) == 10
    assert len(read_single_file_lines(spark, tmp_path, "data_dictionary")) == 27


@pytest.mark.parametrize(
    ("amounts", "example"),
    [
        ([], None),
        ([math.nan], None),
        ([-0.001], "0.00"),
        ([1e21], "1000000000000000000000.00"),
    ],
)
def test_data_dictionary_formats_amounts_as_fixed_point(
    spark, tmp_path, amounts, example
):
    data_dir = write_tables(
        tmp_path, infractions=[notice("1", valor_auto=x) for x in amounts]
    )
    examples = dict(
        validation.data_dictionary(spark, data_dir)["variable", "example"].collect()
    )
    assert len(examples) == 26 and examples["fine_amount"] == example


@pytest.mark.parametrize(("match_nulls", "code"), [(True, "111301"), (False, None)])
def test_null_join_keys_match_only_when_enabled(spark, tmp_path, match_nulls, code):
    data_dir = write_tables(
        tmp_path, infractions=[notice(None)], registry=[make_company("", "111301")]
    )
    linked_df = linkage.link_registry(spark, data_dir, match_nulls)
    assert_same_rows(linked_df.collect(), [(1, None, match_nulls, code, None)])


def test_registry_prefilter_keeps_only_referenced_rows(as_if_large, odd_dir, tmp_path):
    notice_keys = {
        cnpj_pad for _, cnpj_pad, _ in run_query(odd_dir, load_sql("flag_membership"))
    }
    key_by_src_order = dict(
        run_query(odd_dir, f"SELECT src_order, id FROM ({load_sql('keyed_registry')})")
    )
    registry_rows = run_query(
        odd_dir, "SELECT * EXCLUDE (data_referencia) FROM registry"
    )
    expected = [row for row in registry_rows if key_by_src_order[row[0]] in notice_keys]
    assert 0 < len(expected) < len(registry_rows)

    extract_df = linkage.registry_prefilter(as_if_large, odd_dir, str(tmp_path))
    assert_same_rows(extract_df.collect(), expected)
    assert Output(as_if_large, f"{tmp_path}/registry_extract").read().count() == len(
        expected
    )
