"""Tests for column expressions, using hand-computed cases and Python reference implementations."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date, datetime
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import lit, transform, when

from tests.builders import (
    make_df,
    make_wkb_multipolygon,
    quote,
    make_wkb_square,
    make_valid_cnpj,
)
from vinculo.functions import cnae, cnpj, currency, dates, names, numbers, text
from vinculo.functions.check_digits import CPF_WEIGHTS, is_valid_id, pack_digits
from vinculo.functions.delimited import (
    Dialect,
    strip_carriage_return,
    unwrap_record,
    strip_ends,
)
from vinculo.functions.geometry import wkb_vertices

few_examples = settings(max_examples=8, deadline=None, database=None, derandomize=True)


def evaluate_column(
    spark: SparkSession, column: Column, values: Sequence, data_type: str = "string"
) -> list:
    """Evaluate the expression for each input value, supplied as column ``x``."""
    return [
        row[0]
        for row in make_df(spark, zip(values), f"x {data_type}")
        .select(column)
        .collect()
    ]


def check(
    spark: SparkSession, column: Column, cases: dict, data_type: str = "string"
) -> None:
    assert (
        dict(
            zip(
                cases,
                evaluate_column(spark, column, list(cases), data_type),
                strict=True,
            )
        )
        == cases
    )


def test_normalize_cnpj_pads_without_truncating(spark):
    cases = {
        "11.222.333/0001-81": "11222333000181",
        "191": "00000000000191",
        "112223330001810": "112223330001810",
        "n/a": "00000000000000",
        "١٢٣4": "00000000000004",
        None: None,
    }
    check(spark, cnpj.normalize_cnpj("x"), cases)


def test_restore_leading_zero_only_pads_thirteen_digit_ids(spark):
    cases = {"1234567000195": "01234567000195", "191": "191", "": "", None: None}
    check(spark, cnpj.restore_leading_zero("x"), cases)


def test_cnpj_validation_error_reports_first_failed_rule(spark):
    cases = {
        "11222333000181": None,
        "00000007000103": None,
        "00000009000100": None,
        "11222333000171": "first_check",
        "11222333000182": "second_check",
        "00000000000000": "repeated_digit",
        "112223330001810": "length",
        "": "length",
        None: "missing",
    }
    check(spark, cnpj.cnpj_validation_error("x", pack_digits("x")), cases)


def test_is_valid_cnpj_rejects_non_digit_input(spark):
    # Hexadecimal "c" is 12, which is congruent to 1 modulo 11, so it passes the checksums.
    invalid = [
        "c1222333000181",
        "<1222333000181",
        "-1222333000181",
        "1122233300018\n",
        "",
        None,
    ]
    check(
        spark,
        cnpj.is_valid_cnpj("x"),
        {"11222333000181": True, **dict.fromkeys(invalid, False)},
    )


def test_is_valid_id_supports_cpf_weights(spark):
    # Synthetic CPFs built from simple digit sequences; they do not belong to real people.
    cases = {
        "12345678909": True,
        "12345678919": False,
        "12345678908": False,
        "1" * 11: False,
    }
    check(spark, is_valid_id("x", CPF_WEIGHTS), cases)


@few_examples
@given(st.lists(st.integers(0, 10**12 - 1), min_size=5, max_size=20))
def test_exactly_one_pair_of_check_digits_is_valid(spark, prefixes):
    ids = [
        f"{prefix:012d}{check_digits:02d}"
        for prefix in prefixes
        for check_digits in range(100)
    ]
    expected = [
        i == make_valid_cnpj(int(i[:8]), int(i[8:12])) and len(set(i)) > 1 for i in ids
    ]
    assert evaluate_column(spark, cnpj.is_valid_cnpj("x"), ids) == expected


@few_examples
@given(st.lists(st.text("0123456789./- a٣\n", max_size=25), min_size=20))
def test_normalize_cnpj_preserves_digits_and_is_idempotent(spark, raw_values):
    normalized = evaluate_column(spark, cnpj.normalize_cnpj("x"), raw_values)
    assert normalized == [
        "".join(c for c in value if c in "0123456789").zfill(14) for value in raw_values
    ]
    assert evaluate_column(spark, cnpj.normalize_cnpj("x"), normalized) == normalized


def test_compose_cnpj_requires_all_three_parts(spark):
    parts = [
        ("7", "1", "3"),
        ("123456789", "1", "00"),
        ("7", "", "3"),
        (None, "1", "3"),
    ]
    df = make_df(spark, parts, "a string, b string, c string")
    composed = [row[0] for row in df.select(cnpj.compose_cnpj("a", "b", "c")).collect()]
    assert composed == ["00000007000103", "123456789000100", None, None]


def test_cnae_codes_are_padded_without_stripping_punctuation(spark):
    check(
        spark,
        cnae.normalize_cnae("x"),
        {"111301": "0111301", "47.11-3": "47.11-3", "": None},
    )
    secondary_cases = {
        " 111301,0111301,, 47 ,": ["0111301", "0000047"],
        "": [],
        None: [],
    }
    check(spark, cnae.parse_secondary_codes("x"), secondary_cases)


def test_number_to_code_formats_doubles_as_digit_strings(spark):
    cases = {11222333000181.0: "11222333000181", 191.0: "191", math.inf: None}
    check(spark, text.number_to_code("x"), cases, "double")


def test_format_record_id_pads_to_at_least_six_digits(spark):
    cases = {
        1: "BRINF_000001",
        999_999: "BRINF_999999",
        3_000_000_000: "BRINF_3000000000",
    }
    check(spark, text.format_record_id("x"), cases, "bigint")


def test_is_present_never_returns_null(spark):
    check(spark, text.is_present("x"), {None: False, "": False, " ": True, "NA": True})


def test_finite_or_null_replaces_nan_and_infinity(spark):
    values = [-1.5, math.nan, math.inf, -math.inf, None]
    assert evaluate_column(spark, numbers.finite_or_null("x"), values, "double") == [
        -1.5,
        *[None] * 4,
    ]


def test_parse_compact_date_returns_null_for_invalid_dates(spark):
    invalid_cases = dict.fromkeys(
        ["20010229", "18991231", "0", "2000011", "20000101\n", "２0000101"]
    )
    check(
        spark,
        dates.parse_compact_date("x"),
        {"20000229": date(2000, 2, 29), **invalid_cases},
    )


def test_truncate_to_month_ignores_session_time_zone(as_if_large):
    cases = {datetime(2020, 3, 1, 0, 5): date(2020, 3, 1)}
    check(as_if_large, dates.truncate_to_month("x"), cases, "timestamp_ntz")


def test_strip_ends_preserves_multibyte_characters(spark):
    cases = {"(çã😀),": "çã😀", "(),": "", "(": "", "": "", None: None}
    check(spark, strip_ends("x", 1, 2), cases)


def test_unwrap_record_removes_one_quote_at_each_end(spark):
    cases = {
        '"""1"";""x"""': '"1";"x"',
        "3;p": "3;p",
        '"': "",
        '"""': '"',
        'a"""b"': 'a""b',
    }
    check(spark, unwrap_record("x"), cases)
    check(spark, strip_carriage_return("x"), {"a\r\r": "a\r", "\r": "", "a\rb": "a\rb"})


@few_examples
@given(
    st.lists(
        st.lists(st.text('a;", \n\\é', max_size=6), min_size=1, max_size=5), min_size=10
    )
)
def test_quoted_fields_round_trip(spark, records):
    dialect = Dialect(";")
    lines = [";".join(map(quote, fields)) for fields in records]
    assert (
        evaluate_column(spark, transform(dialect.split("x"), dialect.unquote), lines)
        == records
    )


def split_strictly(record: str) -> list[str] | None:
    """Split on delimiters outside quotes, returning None if any field is incorrectly quoted."""
    fields = [""]
    for character in record:
        if character == ";" and fields[-1].count('"') % 2 == 0:
            fields.append("")
        else:
            fields[-1] += character
    values = [
        field[1:-1].replace('""', '"') if '"' in field else field for field in fields
    ]
    is_well_formed = all(
        field in (value, quote(value))
        for field, value in zip(fields, values, strict=True)
    )
    return values if is_well_formed else None


def split_leniently(record: str) -> list[str]:
    values, rest = [], f"{record};"
    while rest:
        is_quoted = rest.startswith('"') and '";' in rest[1:]
        value, rest = rest[1:].split('";', 1) if is_quoted else rest.split(";", 1)
        values.append(value)
    return values


@pytest.mark.parametrize(
    ("doubled", "split"), [(True, split_strictly), (False, split_leniently)]
)
def test_split_matches_python_reference_for_all_short_records(spark, doubled, split):
    records = ["".join(chars) for n in range(8) for chars in product('a;"\n', repeat=n)]
    dialect = Dialect(";", doubled_quotes=doubled)
    fields = dialect.split("x")
    values = when(dialect.covers(fields, "x"), transform(fields, dialect.unquote))
    assert evaluate_column(spark, values, records) == list(map(split, records))


def test_stray_quotes_are_detected_in_fields_of_any_length(spark):
    dialect = Dialect(";")
    long_field = quote('say "no"; ' * 30_000)
    lines = [
        "",
        ";",
        f"{long_field};b",
        'a"b;c',
        '"a"b;c',
        'a;"b',
        ';"',
        f'{long_field}";b',
    ]
    assert (
        evaluate_column(spark, dialect.covers(dialect.split("x"), "x"), lines)
        == [True] * 3 + [False] * 5
    )


def test_lenient_dialect_keeps_inner_quotes(spark):
    dialect = Dialect("#", doubled_quotes=False, trim_spaces=True)
    cases = {
        '"a#b"# c #""d""': ["a#b", "c", '"d"'],
        '"open#x': ['"open', "x"],
        '"#': ['"', ""],
    }
    check(spark, transform(dialect.split("x"), dialect.unquote), cases)


def test_name_variants_normalize_to_same_core_tokens(spark):
    variants = [
        "SERRARIA AÇAÍ S/A",
        "açaí  serraria Ltda. - ME",
        'Serraria Acai S.A., "FILIAL"',
    ]
    assert (
        evaluate_column(spark, names.core_name_tokens("x"), variants)
        == [["ACAI", "SERRARIA"]] * 3
    )
    check(spark, names.core_name_tokens("x"), {None: [], "NA": []})
    check(spark, names.name_tokens("x"), {"b  ç, B": ["B", "Ç,"], None: []})


@pytest.mark.parametrize(
    ("name", "day", "code", "reais"),
    [
        ("Cruzeiro", date(1985, 1, 1), "BRB", 1e-9),
        (" cruzado ", date(1995, 1, 1), "BRC", 1e-6),
        ("CRUZEIRO", date(1990, 3, 16), "BRE", 1e-3),
        ("Cruzeiro", None, "CRUZEIRO", None),
        ("", date(1994, 6, 30), "BRR", 1.0),
        (None, date(1994, 7, 1), "BRL", 2750.0),
        ("Real", None, "BRL", 2750.0),
        (None, None, None, None),
        ("Unidade fiscal", date(2000, 1, 1), "UNIDADE FISCAL", None),
    ],
)
def test_currency_is_resolved_from_label_and_date(spark, name, day, code, reais):
    resolved_code = currency.resolve_currency_code(
        currency.normalize_currency_label("name"), "day"
    )
    df = make_df(spark, [(name, day)], "name string, day date")
    result = df.select(
        resolved_code, currency.to_nominal_reais(lit(2750.0), resolved_code)
    ).first()
    assert tuple(result) == (code, pytest.approx(reais))


def test_wkb_vertices_supports_both_byte_orders(spark):
    geometries = [
        make_wkb_square(0, 0),
        make_wkb_multipolygon(make_wkb_square(0, 0, ">"), make_wkb_square(5, 5)),
    ]
    invalid_wkb = [
        None,
        b"",
        b"text",
        make_wkb_square(0, 0)[:-8],
        make_wkb_multipolygon(make_wkb_multipolygon()),
    ]
    polygon, multipolygon, *invalid_results = evaluate_column(
        spark, wkb_vertices("x"), geometries + invalid_wkb, "binary"
    )
    assert polygon == [[0, 0], [1, 0], [1, 1], [0, 1], [0, 0]]
    assert multipolygon == polygon + [[x + 5, y + 5] for x, y in polygon]
    assert invalid_results == [None] * len(invalid_wkb)
