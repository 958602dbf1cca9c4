"""Column expressions for string codes and identifiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    greatest,
    length,
    lit,
    lpad,
    regexp_replace,
    substr,
    when,
)

RECORD_ID_PREFIX = "BRINF_"
RECORD_ID_DIGITS = 6


def as_column(value: Column | str) -> Column:
    """Accept a column or its name, as Spark's own functions do."""
    return col(value) if isinstance(value, str) else value


def digits_only(text: Column | str) -> Column:
    """Remove everything except ASCII digits, including digits from other scripts."""
    return regexp_replace(text, "[^0-9]+", "")


def zero_pad(text: Column | str, width: int) -> Column:
    """Left-pad with zeros.

    Unlike plain ``lpad``, this never truncates, which could turn an overlong id into a valid one.
    """
    return lpad(text, greatest(length(text), lit(width)), "0")


def is_present(text: Column | str) -> Column:
    """Check that a string is neither null nor empty. Whitespace counts as present; never null."""
    text = as_column(text)
    return text.isNotNull() & (text != "")


def empty_to_null(text: Column | str) -> Column:
    """Replace empty strings with null."""
    text = as_column(text)
    return when(text != "", text)


def first_non_null_name(*columns: str) -> Column:
    """Return the name of the first non-null column, or ``none`` if all are null."""
    names = (when(col(name).isNotNull(), name) for name in columns)
    return coalesce(*names, lit("none"))


def number_to_code(number: Column | str) -> Column:
    """Cast a numeric code to a string without scientific notation or a trailing ``.0``."""
    return as_column(number).try_cast("decimal(38,0)").cast("string")


def format_record_id(number: Column | str, prefix: str = RECORD_ID_PREFIX) -> Column:
    """Format a record number as its published id. Numbers wider than the padding are kept whole."""
    return concat(
        lit(prefix), zero_pad(as_column(number).cast("string"), RECORD_ID_DIGITS)
    )


def parse_record_id(record_id: Column | str) -> Column:
    """Extract the record number from an id produced by ``format_record_id``."""
    return substr(record_id, lit(len(RECORD_ID_PREFIX) + 1)).try_cast("bigint")
