"""Expressions for the CNPJ, an establishment ID: 8 root, 4 branch and 2 check digits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, length, lit, substring, when

from vinculo.functions.check_digits import (
    CNPJ_WEIGHTS,
    id_validation_error,
    is_valid_id,
)
from vinculo.functions.text import as_column, digits_only, empty_to_null, zero_pad

PART_LENGTHS = ROOT_LENGTH, BRANCH_LENGTH, CHECK_LENGTH = 8, 4, 2
CNPJ_LENGTH = sum(PART_LENGTHS)


def normalize_cnpj(raw_id: Column | str) -> Column:
    """Strip non-digits and zero-pad to 14. Null stays null; text without digits gives 14 zeros."""
    return zero_pad(digits_only(raw_id), CNPJ_LENGTH)


def link_key(cnpj: Column | str) -> Column:
    """Build a join key from a normalized CNPJ, replacing null with an empty string.

    Missing IDs then match in a plain equi-join, which can reuse the partitioning of a preceding
    ``groupBy``; a null-safe join would shuffle both sides again. Reverse with ``empty_to_null``.
    """
    return coalesce(as_column(cnpj), lit(""))


def restore_leading_zero(digits: Column | str) -> Column:
    """Pad conservatively: prepend a zero only when the ID is exactly one digit short."""
    digits = as_column(digits)
    is_one_digit_short = length(digits) == CNPJ_LENGTH - 1
    return when(is_one_digit_short, concat(lit("0"), digits)).otherwise(digits)


def compose_cnpj(
    root: Column | str, branch: Column | str, check_digits: Column | str
) -> Column:
    """Zero-pad and concatenate the three CNPJ parts; null if any part is null or empty."""
    return concat(
        zero_pad(empty_to_null(root), ROOT_LENGTH),
        zero_pad(empty_to_null(branch), BRANCH_LENGTH),
        zero_pad(empty_to_null(check_digits), CHECK_LENGTH),
    )


def cnpj_root(cnpj: Column | str) -> Column:
    """Return the root (parent company) of a normalized CNPJ; null unless it has 14 characters."""
    return when(length(cnpj) == CNPJ_LENGTH, substring(cnpj, 1, ROOT_LENGTH))


def is_company_id(raw_id: Column | str) -> Column:
    """Check that an ID is neither null nor a placeholder (all zeros or text without digits)."""
    raw_id = as_column(raw_id)
    return raw_id.isNotNull() & raw_id.rlike("[1-9]")


def cnpj_validation_error(digits: Column | str, packed: Column | str) -> Column:
    """Return the first failed validation rule, or null; ``packed`` is ``pack_digits(digits)``."""
    return id_validation_error(digits, packed, CNPJ_WEIGHTS)


def is_valid_cnpj(text: Column | str) -> Column:
    """Check that text is 14 ASCII digits, not all equal, with valid check digits. Never null."""
    return is_valid_id(text, CNPJ_WEIGHTS)
