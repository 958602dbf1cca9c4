"""Validation of taxpayer IDs that end in two modulo-11 check digits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    conv,
    forall,
    lit,
    repeat,
    shiftright,
    substring,
    when,
)

from vinculo.functions.text import as_column

Weights = tuple[Sequence[int], Sequence[int]]

# Official weights for the first and second check digits: CNPJ (companies) and CPF (individuals).
CNPJ_WEIGHTS = (
    (5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2),
    (6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2),
)
CPF_WEIGHTS = ((10, 9, 8, 7, 6, 5, 4, 3, 2), (11, 10, 9, 8, 7, 6, 5, 4, 3, 2))

_MAX_PACKED_DIGITS = 15


def pack_digits(digits: Column | str) -> Column:
    """Pack a digit string into a non-null bigint, four bits per digit, by parsing it as hex.

    Extracting digits with bit shifts is several times faster than taking substrings.
    """
    packed = conv(substring(digits, 1, _MAX_PACKED_DIGITS), 16, 10).try_cast("bigint")
    return coalesce(packed, lit(0))


def id_validation_error(
    digits: Column | str, packed: Column | str, weights: Weights
) -> Column:
    """Return the first validation rule that a digit string fails, or null for a valid ID.

    ``packed`` is referenced once per digit, so it should be a precomputed ``pack_digits`` column.
    """
    digits = as_column(digits)
    length = len(weights[1]) + 1
    values = [
        shiftright(packed, 4 * position).bitwiseAND(15)
        for position in reversed(range(length))
    ]
    return (
        when(digits.isNull(), "missing")
        .when(F.length(digits) != length, "length")
        .when(digits == repeat(substring(digits, 1, 1), length), "repeated_digit")
        .when(~_is_check_digit_valid(values, weights[0]), "first_check")
        .when(~_is_check_digit_valid(values, weights[1]), "second_check")
    )


def is_valid_id(text: Column | str, weights: Weights) -> Column:
    """Check whether arbitrary text is a valid ID, in one self-contained, non-null expression."""
    # Bind the packed value to a lambda variable in place of a precomputed column.
    passes_checks = forall(
        array(pack_digits(text)),
        lambda n: id_validation_error(text, n, weights).isNull(),
    )
    return passes_checks & ~as_column(text).rlike("[^0-9]")


def _is_check_digit_valid(values: Sequence[Column], weights: Sequence[int]) -> Column:
    """Validate the check digit that follows the weighted digits."""
    weighted_sum = sum(
        value * weight for value, weight in zip(values, weights, strict=False)
    )
    # Equivalent to 11 minus the remainder, except that remainders 0 and 1 both give 0.
    return values[len(weights)] == weighted_sum * 10 % 11 % 10
