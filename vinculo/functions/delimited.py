"""Strict parsing of delimited records.

Spark's CSV reader is lenient about stray quotes, and in multi-line mode one can cause subsequent
records to be merged into a field. These expressions validate each record independently, so
malformed records can be quarantined.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    lit,
    octet_length,
    regexp_extract_all,
    repeat,
    replace,
    substring,
    trim,
    when,
)

from vinculo.functions.text import as_column

NULL_TOKEN = "NA"
_QUOTE = '"'


@dataclass(frozen=True)
class Dialect:
    """Delimiter and quoting rules for a file format.

    With ``doubled_quotes``, a field either has no quotes or is quoted with inner quotes doubled.
    Otherwise, a quoted field ends at the first quote followed by a separator, and any other quotes
    are literal.
    """

    separator: str
    doubled_quotes: bool = True
    trim_spaces: bool = False

    def header_names(self, header: Column | str) -> Column:
        return F.split(header, re.escape(self.separator))

    def split(self, record: Column | str) -> Column:
        """Split a record into fields, keeping quotes and stopping at the first malformed field."""
        separator = re.escape(self.separator)
        # Possessive quantifiers avoid recursion in Java's regex engine, so field length is unbounded.
        if self.doubled_quotes:
            field_pattern = f'"[^"]*+(?:""[^"]*+)*+"|[^"{separator}]*+'
        else:
            field_pattern = f'"(?s:.*?)"|[^{separator}]*+'
        terminated_record = concat(as_column(record), lit(self.separator))
        return regexp_extract_all(
            terminated_record, lit(rf"\G({field_pattern}){separator}"), 1
        )

    def covers(self, fields: Column | str, record: Column | str) -> Column:
        """Check whether ``split`` consumed the entire record."""
        return octet_length(concat_ws(self.separator, fields)) == octet_length(record)

    def unquote(self, field: Column) -> Column:
        """Return the unquoted value of a field produced by ``split``."""
        inner = strip_ends(field, 1, 1)
        if self.doubled_quotes:
            text = when(field.startswith(_QUOTE), _unescape_quotes(inner)).otherwise(
                field
            )
        else:
            text = when(field.like('"%"'), inner).otherwise(field)
        return trim(text) if self.trim_spaces else text


def token_to_null(text: Column | str) -> Column:
    """Convert empty strings and ``NULL_TOKEN`` to null."""
    text = as_column(text)
    return when(~text.isin("", NULL_TOKEN), text)


def strip_ends(
    text: Column | str, n_leading: Column | int, n_trailing: Column | int
) -> Column:
    """Remove the given numbers of leading and trailing ASCII characters.

    Slices bytes, because slicing a string would scan all of its characters twice.
    """
    remaining_length = octet_length(text) - (n_leading + n_trailing)
    return substring(
        as_column(text).cast("binary"), n_leading + 1, remaining_length
    ).cast("string")


def strip_carriage_return(line: Column | str) -> Column:
    """Remove the trailing carriage return left when CRLF text is split on line feeds."""
    line = as_column(line)
    return when(line.endswith("\r"), strip_ends(line, 0, 1)).otherwise(line)


def wrapper_suffix(n_columns: Column | str) -> Column:
    """Build the ``,NA`` padding that follows a record wrapped in the first field of a CSV row."""
    return repeat(lit(f",{NULL_TOKEN}"), as_column(n_columns) - 1)


def unwrap_record(wrapped: Column | str) -> Column:
    """Strip the wrapper's enclosing quotes, where present, and unescape doubled inner quotes."""
    wrapped = as_column(wrapped)
    n_leading = wrapped.startswith(_QUOTE).cast("int")
    n_trailing = wrapped.endswith(_QUOTE).cast("int")
    return _unescape_quotes(strip_ends(wrapped, n_leading, n_trailing))


def _unescape_quotes(text: Column) -> Column:
    return replace(text, lit(_QUOTE * 2), lit(_QUOTE))
