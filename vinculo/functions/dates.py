"""Column expressions for dates."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, trunc, when

from vinculo.functions.text import as_column


def is_within_years(date_col: Column | str, first_year: int, last_year: int) -> Column:
    """Check whether a date falls within an inclusive range of years.

    Compares the date directly, because a filter on ``year(date_col)`` prevents Parquet predicate
    pushdown.
    """
    return as_column(date_col).between(date(first_year, 1, 1), date(last_year, 12, 31))


def parse_compact_date(text: Column | str) -> Column:
    """Parse ``yyyymmdd``. Placeholders, invalid dates and years before 1900 return null."""
    text = as_column(text)
    iso_date = concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return when(
        text.rlike(r"\A[0-9]{8}\z") & (text >= "1900"), iso_date.try_cast("date")
    )


def truncate_to_month(timestamp_ntz: Column | str) -> Column:
    """Truncate a ``TIMESTAMP_NTZ`` to the first of its month, regardless of session time zone."""
    return trunc(as_column(timestamp_ntz).cast("date"), "month")
