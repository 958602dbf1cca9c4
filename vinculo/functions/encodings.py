"""Decode text in UTF-8 or any single-byte, ASCII-compatible encoding.

Latin-1 is the only such single-byte encoding that Spark decodes. It maps all 256 bytes to distinct
characters, so others, such as Windows-1252, are read as Latin-1 and then translated.
"""

from __future__ import annotations

import codecs

from pyspark.sql import Column
from pyspark.sql.functions import decode, make_valid_utf8, translate

UTF_8, LATIN_1 = "UTF-8", "ISO-8859-1"

_ASCII = bytes(range(128))
_ABOVE_ASCII = bytes(range(128, 256))


def get_spark_charset(encoding: str) -> str:
    """Return the charset Spark should use to read files in the given Python encoding."""
    if codecs.lookup(encoding).name == "utf-8":
        return UTF_8
    characters = (_ASCII + _ABOVE_ASCII).decode(encoding, errors="replace")
    if len(characters) != 256 or not characters.startswith(_ASCII.decode()):
        raise ValueError(
            f"{encoding} is neither UTF-8 nor a one-byte extension of ASCII"
        )
    return LATIN_1


def recode(text: Column, encoding: str) -> Column:
    """Translate text read with ``get_spark_charset(encoding)`` to its ``encoding`` characters."""
    source_chars, target_chars = (
        _ABOVE_ASCII.decode(e, "replace")
        for e in (get_spark_charset(encoding), encoding)
    )
    return (
        text
        if source_chars == target_chars
        else translate(text, source_chars, target_chars)
    )


def decode_line(raw_line: Column, encoding: str) -> Column:
    """Decode a line from Spark's text reader, which passes the file's bytes through unchanged."""
    if get_spark_charset(encoding) == UTF_8:
        return make_valid_utf8(raw_line)
    return recode(decode(raw_line.cast("binary"), LATIN_1), encoding)
