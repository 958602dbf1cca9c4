"""CSV tables that are parsed once and cached until their source files change.

Parsing writes a columnar cache of the accepted and rejected records. The cache key is a hash of
each file's path, size and modification time plus the read options, so a changed table never hits a
stale entry. The cache lasts for the application, or persists across applications in the directory
set by ``spark.vinculo.parsedTables``.

Each parse attempt writes to its own directory, which is visible only once committed. Applications
can therefore share the cache without locks, and an interrupted write is never read.

The separator is inferred from a header. Dates and numbers are parsed as described in ``notations``.
"""

from __future__ import annotations

import hashlib
import logging
import re
import string
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import regexp_replace, translate
from pyspark.sql.types import BinaryType, StringType, StructField

from vinculo import schemas
from vinculo.operators.aggregates import union_by_name
from vinculo.runtime.filesystem import FileSystem
from vinculo.runtime.scratch import get_application_dir
from vinculo.sources.delimited_files import read_accepted, read_rejected
from vinculo.sources.file_order import scan_lines
from vinculo.sources.notations import FormatParser, detect_formats
from vinculo.sources.outputs import Output
from vinculo.sources.quoted_records import (
    QuotedCsvReader,
    get_missing_fields,
    read_ordered_records,
)

log = logging.getLogger(__name__)

PARSED_CACHE_SETTING = "spark.vinculo.parsedTables"

# Increment whenever the cached content changes, to invalidate persisted cache entries.
_CACHE_FORMAT_VERSION = 2

_WORD_BOUNDARY = "(?<=[a-z])(?=[A-Z])"

_SEPARATORS = ",;\t|#"


class CsvTable:
    """A snapshot of one of ``schemas.TABLES``, loaded from a CSV file or directory when opened."""

    def __init__(
        self, spark: SparkSession, path: str, name: str, encoding: str = "UTF-8"
    ) -> None:
        self._path = path
        self._copy = _get_or_create_parsed_cache(spark, path, name, encoding)
        self._notations = FormatParser(
            _get_non_text_fields(name), self._copy.note()["notations"]
        )

    def records(self) -> DataFrame:
        """Return the typed schema columns present in every file, always including ``src_order``."""
        message = "%s has %d %s; rejected_records lists them"
        if (rejected_df := read_rejected(self._copy)).inputFiles():
            log.warning(message, self._path, rejected_df.count(), "malformed lines")
        if self._notations.n_unreadable:
            log.warning(
                message, self._path, self._notations.n_unreadable, "unreadable values"
            )
        missing_fields = get_missing_fields(self._copy)
        records = (
            read_ordered_records(self._copy)
            if "src_order" in missing_fields
            else read_accepted(self._copy)
        )
        return self._notations.typed(records).drop(*missing_fields - {"src_order"})

    def rejects(self) -> DataFrame:
        """Return malformed lines and unparseable values, with their position and reject reason."""
        rejected_df = read_rejected(self._copy).drop("src_order")
        if not self._notations.n_unreadable:
            return rejected_df
        return union_by_name(
            rejected_df, self._notations.unreadable(read_accepted(self._copy))
        )


def snake_case(name: str) -> str:
    """Convert a publisher's camelCase name to the snake_case form used in the schemas."""
    return re.sub(_WORD_BOUNDARY, "_", name).lower()


def _get_or_create_parsed_cache(
    spark: SparkSession, path: str, name: str, encoding: str
) -> Output:
    expected_columns = schemas.TABLES[name].names
    # Compute the key before parsing, so files modified during the parse cause a later cache miss.
    cache_key = (
        _CACHE_FORMAT_VERSION,
        FileSystem(spark, path).stamp(path),
        expected_columns,
        encoding,
    )
    cache_root = (
        spark.conf.get(PARSED_CACHE_SETTING, None) or get_application_dir(spark)
    ).rstrip("/")
    cache_dir = (
        f"{cache_root}/{name}-{hashlib.sha256(repr(cache_key).encode()).hexdigest()}"
    )
    for attempt in sorted(FileSystem(spark, cache_dir).names_in(cache_dir)):
        if (cached := Output(spark, f"{cache_dir}/{attempt}")).exists():
            log.info("%s is unchanged; reading its copy in %s", path, cache_dir)
            return cached
    separator = _separator(spark, path, expected_columns, encoding)
    reader = QuotedCsvReader(
        spark,
        path,
        separator,
        expected_columns,
        encoding=encoding,
        lenient=True,
        header=_normalize_header,
    )
    return reader.parse(
        Output(spark, f"{cache_dir}/{uuid.uuid4().hex}"),
        lambda records: {
            "notations": detect_formats(records, _get_non_text_fields(name))
        },
    )


def _separator(
    spark: SparkSession, path: str, expected_columns: list[str], encoding: str
) -> str:
    """Infer the separator that yields the most expected columns, reading a single header line."""
    first_row = scan_lines(spark.read, path, encoding).filter("_split = 0").first()
    header = (
        snake_case(first_row.line_text).replace('"', "").removesuffix("\r")
        if first_row
        else ""
    )
    return max(
        _SEPARATORS,
        key=lambda sep: len(set(header.split(sep)).intersection(expected_columns)),
    )


def _get_non_text_fields(name: str) -> list[StructField]:
    return [
        field
        for field in schemas.TABLES[name]
        if field.dataType not in (StringType(), BinaryType())
    ]


def _normalize_header(header: Column) -> Column:
    # Avoid ``lower``: it needs Unicode tables, which take seconds to load on a fresh JVM.
    underscored = regexp_replace(translate(header, '"', ""), _WORD_BOUNDARY, "_")
    return translate(underscored, string.ascii_uppercase, string.ascii_lowercase)
