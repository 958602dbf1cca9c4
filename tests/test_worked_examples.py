"""Tie-breaking and boundary cases for the jobs, checked against hand-computed rows."""

from __future__ import annotations

from datetime import date

import pytest

from tests.builders import make_company, make_line_rows, notice, wrap, write_tables
from tests.comparison import assert_same_rows
from vinculo.jobs.catalog import JOBS

parse_date = date.fromisoformat


@pytest.fixture
def check(spark, tmp_path):
    def run_and_compare(job: str, expected: list[tuple], **tables: list) -> None:
        assert_same_rows(
            JOBS[job](spark, write_tables(tmp_path, **tables)).collect(), expected
        )

    return run_and_compare


def make_cnpj(root: int, branch: int = 1) -> str:
    return f"{root:08d}{branch:04d}00"


def make_establishment(
    root: int, branch: int = 1, code: str | None = None, **columns: str | None
) -> dict:
    """Build an establishment registry row whose CNPJ parts have no leading zeros."""
    cnpj_parts = {"cnpj_basico": str(root), "cnpj_ordem": str(branch), "cnpj_dv": "0"}
    return {**cnpj_parts, "cnae_fiscal_principal": code, **columns}


def make_lifecycle_columns(
    opened: str | None, closed: str | None = None, status: str = "8"
) -> dict:
    date_columns = {"data_inicio_atividade": opened, "data_situacao_cadastral": closed}
    return {**date_columns, "situacao_cadastral": status}


def make_notices(taxpayer_id: str | None, *dates: str) -> list:
    return [notice(taxpayer_id, data_auto=parse_date(date_str)) for date_str in dates]


def make_dump_text(*records: str) -> str:
    header = (
        "cnpj_basico,cnpj_ordem,cnpj_dv,situacao_cadastral,cnae_fiscal_principal,uf"
    )
    return "\n".join([header, *(wrap(record.split("|")) for record in records)])


def test_establishment_link_keeps_first_record_and_does_not_pad_notice_ids(
    spark, tmp_path
):
    dump_lines = make_line_rows(
        b=make_dump_text("1|1|0|||late"),
        a=make_dump_text("1|1|0|||first", "01|1|0|||second"),
    )
    notices = [
        notice("00.000.001/0001-00", data_auto=None),
        *map(notice, ["1000100", "none", None]),
        notice(make_cnpj(1), enquadramento_juridico="CPF"),
    ]
    data_dir = write_tables(
        tmp_path / "data", infractions=notices, establishment_dump=dump_lines
    )
    linked_df = JOBS["link_establishments"](spark, data_dir, f"{tmp_path}/out")
    assert_same_rows(
        linked_df["src_order", "cnpj", "uf_estab"].collect(),
        [
            (1, "00000001000100", "first"),
            (2, "1000100", None),
            (3, "", None),
            (4, None, None),
        ],
    )
    (totals_path,) = tmp_path.glob("out/establishment_link_totals/*/part-*")
    assert totals_path.read_text() == "rows_before,matched_rows,rows_after\n4,1,4\n"


def test_fallback_tries_registry_then_establishment_then_head_office(check):
    check(
        "link_with_fallback",
        [
            (1, "registry", "0000011"),
            (2, "establishment", "0000022"),
            (3, "head_office", "0000033"),
            (4, "none", None),
        ],
        infractions=[
            *map(
                notice,
                [make_cnpj(1), make_cnpj(2), make_cnpj(3, 9), make_cnpj(3, 9) + "0"],
            )
        ],
        registry=[
            make_company(make_cnpj(1), "11"),
            make_company(make_cnpj(2), ""),
            make_company(make_cnpj(2), "99"),
        ],
        establishments=[
            make_establishment(1, code="98"),
            make_establishment(2, code="22"),
            make_establishment(3, 4, "97", matriz_filial="1"),
            make_establishment(3, 3, "33", matriz_filial="1"),
            make_establishment(3, 2, "", matriz_filial="1"),
            make_establishment(3, 1, "96", matriz_filial="2"),
        ],
    )


def make_company_versions(
    taxpayer_id: str | None, *versions: tuple[str | None, str | None]
) -> list:
    return [
        make_company(
            taxpayer_id, code, data_referencia=date_str and parse_date(date_str)
        )
        for date_str, code in versions
    ]


def test_as_of_join_includes_snapshot_date_and_keeps_first_record_on_ties(check):
    versions = [
        ("2000-01-01", "1"),
        ("2000-01-01", "2"),
        ("2005-01-01", ""),
        (None, "3"),
    ]
    check(
        "link_registry_as_of",
        [
            (1, "earliest", parse_date("2000-01-01"), "0000001"),
            (2, "as_of", parse_date("2000-01-01"), "0000001"),
            (3, "as_of", parse_date("2005-01-01"), None),
            (4, "none", None, None),
        ],
        infractions=make_notices("7", "1999-12-31", "2004-12-31", "2005-01-01")
        + [notice(None)],
        registry=make_company_versions("007", *versions)
        + make_company_versions(None, ("2000-01-01", "4")),
    )


def test_timeline_check_treats_opening_and_closing_dates_as_inclusive(check):
    opened = parse_date("2000-01-10")
    closed = parse_date("2010-01-10")
    check(
        "notice_timeline_check",
        [
            (1, "before_opening", opened, closed, 1),
            (4, "after_closing", opened, closed, 2),
            (5, "before_opening", closed, opened, 5),
        ],
        infractions=make_notices(
            make_cnpj(1), "2000-01-09", "2000-01-10", "2010-01-10", "2010-01-12"
        )
        + make_notices(make_cnpj(2), "2010-01-05")
        + make_notices(make_cnpj(3), "1999-01-01", "2020-01-01"),
        establishments=[
            make_establishment(1, **make_lifecycle_columns("20000110", "20100110")),
            make_establishment(1, **make_lifecycle_columns("19000101")),
            make_establishment(
                2, **make_lifecycle_columns("20100110", "20000110", "08")
            ),
            make_establishment(
                3, **make_lifecycle_columns("20010229", "20100110", "02")
            ),
        ],
    )


def test_code_history_starts_new_period_when_code_reappears(check):
    codes = ["1", "01", "", None, "1"]
    versions = [(f"{year}-01-01", code) for year, code in enumerate(codes, 2000)]
    check(
        "registry_code_history",
        [
            (
                "00000000000007",
                parse_date("2000-01-01"),
                parse_date("2002-01-01"),
                "0000001",
                2,
            ),
            (
                "00000000000007",
                parse_date("2002-01-01"),
                parse_date("2004-01-01"),
                None,
                2,
            ),
            ("00000000000007", parse_date("2004-01-01"), None, "0000001", 1),
        ],
        registry=make_company_versions("7", *versions, ("2001-01-01", "9"), (None, "9"))
        + make_company_versions("", *versions),
    )


def test_panel_fills_missing_years_and_skips_placeholder_ids(check):
    yearly_rows = [
        (2000, 2, 2, None),
        (2001, 0, 2, 1),
        (2002, 1, 3, 2),
        (2003, 1, 4, 1),
    ]
    check(
        "company_year_panel",
        [("00000000000007", *row) for row in yearly_rows],
        infractions=make_notices(
            "7", "2000-12-31", "2000-12-31", "2003-01-01", "2026-01-01"
        )
        + make_notices("0.007", "2002-06-01")
        + make_notices("000", "2001-01-01"),
    )


def test_five_year_lookback_spans_1826_days_and_excludes_same_day(check):
    history = [
        (None, 0, 0),
        (None, 0, 0),
        (parse_date("2000-01-01"), 2, 2),
        (parse_date("2004-12-31"), 3, 1),
    ]
    check(
        "repeat_offence_history",
        [
            (src_order, "00000000000007", *prior)
            for src_order, prior in enumerate(history, 1)
        ],
        infractions=make_notices(
            "7", "2000-01-01", "2000-01-01", "2004-12-31", "2005-01-01"
        ),
    )


def test_relink_classifies_changes_and_ignores_description_edits(check):
    new_registry_csv = (
        "cnpj_receita,cnae_fiscal_principal\n1,10\n2,NA\n3,20\n4,30\n5,010"
    )
    check(
        "relink_release",
        [
            ("BRINF_000001", "gained", None, "0000010", None, "A"),
            ("BRINF_000002", "lost", "0000010", None, "A", None),
            ("BRINF_000003", "recoded", "0000010", "0000020", "A", None),
            ("BRINF_000004", "section_changed", "0000030", "0000030", "B", "C"),
        ],
        infractions=[*map(notice, "12345")],
        registry=[
            make_company("2", "10"),
            make_company("3", "10"),
            make_company("4", "30"),
            make_company("5", "10"),
        ],
        cnae_dictionary=[
            {"cod_cnae": "10", "cod_secao": "A"},
            {"cod_cnae": "30", "cod_secao": "B"},
        ],
        registry_lines=make_line_rows(extract=new_registry_csv),
        cnae_lines=make_line_rows(
            edition="cod_cnae#nm_cnae#cod_secao\n10#reworded#A\n30#moved#C"
        ),
    )


def test_change_detection_ignores_leading_zeros_and_empty_vs_null(check):
    new_dump = make_dump_text(
        "1|1|0|02|0000011|", "2|1|0|8|11|PA", "4|1|0|||", "4|1|0|2|11|PA"
    )
    check(
        "establishment_changes",
        [
            (make_cnpj(2), "changed", "02", "08", "0000011", "0000011", "PA", "PA"),
            (make_cnpj(3), "removed", None, None, None, None, "CE", None),
            (make_cnpj(4), "added", None, None, None, None, None, None),
        ],
        establishments=[
            make_establishment(1, code="11", situacao_cadastral="2"),
            make_establishment(2, code="11", situacao_cadastral="02", uf="PA"),
            make_establishment(3, uf="CE"),
        ],
        establishment_dump=make_line_rows(new=new_dump),
    )


def test_entity_type_conflict_requires_id_matching_only_the_other_type(check):
    check(
        "entity_type_conflicts",
        [
            (1, "CNPJ", "person_as_company", True),
            (2, "CNPJ", "person_as_company", False),
            (3, None, "company_not_declared", True),
        ],
        infractions=[
            notice("12345678909"),
            notice("123.456.789-00", data_auto=None),
            notice("11222333000181", enquadramento_juridico=None),
            *map(notice, ["11222333000181", "00000000191", "12345"]),
            notice("00000000191", enquadramento_juridico="CPF"),
        ],
    )


def test_municipality_is_suggested_only_for_unambiguous_match(check):
    names_by_code = {1500011: "Óbidos", 1500021: "Vila", 1500022: "Vila"}
    check(
        "municipality_code_suggestions",
        [
            (2, " 01500021.0", "reformatted", 1500021),
            (3, "150001", "six_digits", 1500011),
            (4, "150002", "name_in_state", 1500011),
            (5, None, "none", None),
            (6, "", "none", None),
        ],
        infractions=[
            notice("1", codigo_municipio=code, nome_municipio=name, uf=state)
            for code, name, state in [
                ("1500011", None, None),
                (" 01500021.0", "OBIDOS", "PA"),
                ("150001", None, None),
                ("150002", "OBIDOS", "PA"),
                (None, "Vila", "PA"),
                ("", "OBIDOS", "CE"),
            ]
        ],
        municipalities=[
            {"code_muni": code, "name_muni": name, "abbrev_state": "PA"}
            for code, name in names_by_code.items()
        ],
    )


def test_matched_control_is_active_on_notice_date_with_nearest_opening_date(check):
    def make_peer(
        root: int, opened: str | None, closed: str | None = None, uf="PA", code="111301"
    ):
        return make_establishment(
            root, code=code, uf=uf, **make_lifecycle_columns(opened, closed)
        )

    expected = [
        (make_cnpj(1), parse_date("2005-01-01"), make_cnpj(10), 0),
        (make_cnpj(2), parse_date("2005-01-02"), make_cnpj(11), 10),
        (make_cnpj(3), parse_date("2007-01-01"), make_cnpj(13), 1_096),
        (make_cnpj(4), parse_date("1999-12-22"), make_cnpj(12), 10),
        (make_cnpj(5), parse_date("2005-01-01"), None, None),
        (make_cnpj(6), parse_date("2005-01-01"), None, None),
    ]
    check(
        "matched_control_establishments",
        expected,
        infractions=[
            n
            for row in expected
            for n in make_notices(row[0], str(row[1]), "2020-01-01")
        ],
        establishments=[
            *(make_peer(root, "20000101") for root in (1, 2, 3, 4)),
            make_peer(5, None),
            make_peer(6, "20000101", uf=""),
            make_peer(7, "20000101", uf=""),
            make_peer(8, "20000101", code="4711301"),
            make_peer(9, "20000101", "20041231"),
            make_peer(10, "20000101", "20050101", code="0199999"),
            make_peer(11, "20000111", "20060101"),
            make_peer(12, "19991222", "20060101"),
            make_peer(13, "20030101"),
            make_peer(14, "19900101"),
        ],
    )


def test_survival_curve_drops_on_repeat_offences_and_censors_closures(check):
    check(
        "recidivism_curves",
        [
            (None, 0, 5, 0, 1, 1.0),
            (None, 10, 4, 1, 1, 0.75),
            (None, 30, 2, 1, 1, 0.375),
        ],
        infractions=[
            row
            for root in range(1, 6)
            for row in make_notices(make_cnpj(root), *["2025-12-01"] * 2)
        ]
        + make_notices(make_cnpj(2), "2025-12-11", "2025-12-12")
        + make_notices(make_cnpj(4), "2025-12-31")
        + make_notices("0", "2000-01-01"),
        establishments=[
            make_establishment(1, **make_lifecycle_columns(None, "20251201")),
            make_establishment(2, **make_lifecycle_columns(None, "20251205")),
            make_establishment(3, **make_lifecycle_columns(None, "20251211")),
            make_establishment(5, **make_lifecycle_columns(None, "20251130")),
        ],
    )
