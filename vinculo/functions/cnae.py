"""Expressions for the CNAE, a seven-digit industry code whose first two digits are its division."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    lit,
    split,
    substring,
    transform,
    trim,
)

from vinculo.functions.text import as_column, empty_to_null, zero_pad

CNAE_LENGTH = 7
DIVISION_LENGTH = 2


def normalize_cnae(code: Column | str) -> Column:
    """Zero-pad a code to seven digits. Empty strings become null; spaces and punctuation remain."""
    return zero_pad(empty_to_null(code), CNAE_LENGTH)


def cnae_division(code: Column | str) -> Column:
    """Return the two-digit division of a padded or unpadded code."""
    return substring(normalize_cnae(code), 1, DIVISION_LENGTH)


def parse_secondary_codes(code_list: Column | str) -> Column:
    """Parse a comma-separated list into a non-null array of distinct, normalized codes."""
    tokens = split(coalesce(as_column(code_list), lit("")), ",")
    codes = array_remove(transform(tokens, lambda token: trim(token)), "")
    return array_distinct(transform(codes, lambda code: zero_pad(code, CNAE_LENGTH)))
