"""Cast CSV text to typed values, detecting the number and date formats of each file.

``1.234`` may use a decimal point or a thousands separator, and ``03/04/2020`` may be in April or
March. Each file's format is chosen by majority vote among the values that parse in only one format.
A file with no such evidence follows the majority of the table's other files, falling back to
decimal points and day-first dates. ISO dates are accepted in any file. Values that cannot be parsed
in their file's format become null and are reported.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    inline,
    instr,
    isnotnull,
    lit,
    nullifzero,
    regexp_replace,
    sign,
    struct,
    translate,
    trim,
    when,
)
from pyspark.sql.types import DateType, DoubleType, StructField, TimestampNTZType

from vinculo.operators.joins import salted_join
from vinculo.runtime.scratch import materialize

# For each type with two formats, the flag column that marks files using the alternate format.
_FORMAT_FLAG_BY_TYPE = {
    DoubleType(): "decimal_comma",
    DateType(): "month_first",
    TimestampNTZType(): "month_first",
}
_FORMAT_FLAGS = sorted(set(_FORMAT_FLAG_BY_TYPE.values()))

_DECIMAL_COMMA_PATTERN = (
    r"\A[+-]?(?:[1-9]\d{0,2}(?:\.\d{3})++|\d++)(?:,\d++)?(?:[eE][+-]?\d++)?\z"
)
_DAY = r"(\d\d?)"
_MONTH = r"(0?[1-9]|1[0-2])"
_YEAR = r"(\d{4})(?!\S)"


def parse_in_both_formats(field: StructField) -> tuple[Column, Column]:
    """Cast the field's string column to its data type, in the default and alternate formats."""
    text = trim(field.name)
    data_type = field.dataType
    if data_type == DoubleType():
        decimal_point = when(~text.contains(","), text)
        decimal_comma = when(
            text.rlike(_DECIMAL_COMMA_PATTERN), translate(text, ",.", ".")
        )
        return decimal_point.try_cast(data_type), decimal_comma.try_cast(data_type)
    if data_type in _FORMAT_FLAG_BY_TYPE:
        day_first = _to_year_first(text, rf"\A{_DAY}/{_MONTH}/{_YEAR}", "$3-$2-$1")
        month_first = _to_year_first(text, rf"\A{_MONTH}/{_DAY}/{_YEAR}", "$3-$1-$2")
        return day_first.try_cast(data_type), month_first.try_cast(data_type)
    return text.try_cast(data_type), text.try_cast(data_type)


def detect_formats(records: DataFrame, fields: Sequence[StructField]) -> list[dict]:
    """Return ``n_files`` and ``n_unreadable`` per combination of format votes (at most nine)."""
    if not fields:
        return []
    grouped = _compute_file_format_votes(records, fields).groupBy(*_FORMAT_FLAGS)
    totals = grouped.agg(
        count("*").alias("n_files"), F.sum("n_unreadable").alias("n_unreadable")
    )
    return [row.asDict() for row in totals.collect()]


class FormatParser:
    """Parser for ``fields`` in records that have ``file_name`` and ``line_no`` columns.

    ``detected_formats`` is the result of ``detect_formats`` for those records. Unless the files use
    conflicting formats, casting is a plain projection and needs no join.
    """

    def __init__(
        self, fields: Sequence[StructField], detected_formats: Sequence[dict]
    ) -> None:
        self._fields = fields
        self._in_use = detected_formats
        self.n_unreadable = sum(group["n_unreadable"] for group in detected_formats)

    def typed(self, records: DataFrame) -> DataFrame:
        """Return the records with each field cast to its data type."""
        typed_columns = {field.name: _parse_value(field) for field in self._fields}
        return self._with_flags(records).withColumns(typed_columns).drop(*_FORMAT_FLAGS)

    def unreadable(self, records: DataFrame) -> DataFrame:
        """Return one row per value that ``typed`` cannot parse, naming the column in ``problem``."""
        parse_errors = (
            struct(
                lit(f"unreadable_{field.name}").alias("problem"),
                when(_parse_value(field).isNull(), col(field.name)).alias("raw_text"),
            )
            for field in self._fields
        )
        exploded_df = self._with_flags(records).select(
            "file_name", "line_no", inline(array(*parse_errors))
        )
        return exploded_df.filter(isnotnull("raw_text"))

    def _with_flags(self, records: DataFrame) -> DataFrame:
        majority_flags = {
            flag: lit(sum(group[flag] * group["n_files"] for group in self._in_use) > 0)
            for flag in _FORMAT_FLAGS
        }
        if not any(
            {-1, 1} <= {group[flag] for group in self._in_use} for flag in _FORMAT_FLAGS
        ):
            return records.withColumns(majority_flags)
        votes_df = materialize(
            _compute_file_format_votes(records, self._fields).drop("n_unreadable")
        )
        file_flags = {
            flag: coalesce(nullifzero(flag) > 0, majority_flags[flag])
            for flag in _FORMAT_FLAGS
        }
        return salted_join(
            records, votes_df, ["file_name"], spread_by="line_no"
        ).withColumns(file_flags)


def _compute_file_format_votes(
    records: DataFrame, fields: Sequence[StructField]
) -> DataFrame:
    """Return each file's ``n_unreadable`` and its vote per flag: 1 for, -1 against, 0 undecided."""
    vote_margins = dict.fromkeys(_FORMAT_FLAGS, lit(0))
    n_default_failures = lit(0)
    for field in fields:
        n_default, n_alternate = map(count, parse_in_both_formats(field))
        n_default_failures += count(field.name) - n_default
        if flag := _FORMAT_FLAG_BY_TYPE.get(field.dataType):
            vote_margins[flag] += n_alternate - n_default
    n_recovered = reduce(
        add, (greatest(margin, lit(0)) for margin in vote_margins.values())
    )
    votes = (
        sign(margin).cast("int").alias(flag) for flag, margin in vote_margins.items()
    )
    return records.groupBy("file_name").agg(
        *votes, (n_default_failures - n_recovered).alias("n_unreadable")
    )


def _parse_value(field: StructField) -> Column:
    default_value, alternate_value = parse_in_both_formats(field)
    flag = _FORMAT_FLAG_BY_TYPE.get(field.dataType)
    return (
        when(col(flag), alternate_value).otherwise(default_value)
        if flag
        else default_value
    )


def _to_year_first(text: Column, pattern: str, replacement: str) -> Column:
    """Rewrite slash-separated dates that match ``pattern`` in year-first order.

    Other dates starting with a day or month and a slash become null. All other text is unchanged.
    """
    is_slash_date = instr(text, "/").between(2, 3)
    reordered = regexp_replace(text, pattern, replacement)
    return when(~is_slash_date, text).when(text.rlike(pattern), reordered)
