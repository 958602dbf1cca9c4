"""Parse delimited records using each file's own header, and flag malformed records.

The parsers return one row per record with its position, the requested fields, and a ``problem``
column that is null for valid records. Rejected records keep their original text in ``raw_text``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    get,
    lit,
    min_by,
    size,
    transform,
    when,
)

from vinculo import schemas
from vinculo.functions.delimited import Dialect, strip_carriage_return, token_to_null
from vinculo.operators.columns import with_column_once
from vinculo.operators.joins import salted_join
from vinculo.runtime.scratch import materialize_if_expensive
from vinculo.sources.outputs import CommitMetadata, Output

REGISTRY_DIALECT = Dialect(",", trim_spaces=True)
HIERARCHY_DIALECT = Dialect("#", doubled_quotes=False, trim_spaces=True)

_POSITION_COLUMNS = ("file_name", "record_no", "line_no", "src_order")


def screen_registry(lines: DataFrame) -> DataFrame:
    """Parse the comma-delimited lines of a registry extract."""
    return parse_lines(lines, REGISTRY_DIALECT, schemas.REGISTRY_FIELDS)


def screen_hierarchy(lines: DataFrame) -> DataFrame:
    """Parse the ``#``-delimited lines of the industry hierarchy."""
    return parse_lines(lines, HIERARCHY_DIALECT, schemas.HIERARCHY_FIELDS)


def parse_lines(lines: DataFrame, dialect: Dialect, fields: Sequence[str]) -> DataFrame:
    """Parse files that have a header and one record per line; empty lines are skipped."""
    lines = lines.filter(~col("line_text").isin("", "\r"))
    headers = materialize_if_expensive(extract_headers(lines))
    records = lines.select(
        "file_name", "src_order", strip_carriage_return("line_text").alias("record")
    )
    return parse_records(records, "src_order", headers, dialect, fields)


def extract_headers(lines: DataFrame) -> DataFrame:
    """Return each file's first line as ``header`` and its position as ``header_order``."""
    return lines.groupBy("file_name").agg(
        F.min("src_order").alias("header_order"),
        strip_carriage_return(min_by("line_text", "src_order")).alias("header"),
    )


def parse_records(
    records: DataFrame,
    order_col: str,
    headers: DataFrame,
    dialect: Dialect,
    fields: Sequence[str],
) -> DataFrame:
    """Split each ``record`` that follows its file's header by ``order_col``, and select ``fields``.

    If a header repeats a field, the first occurrence is used. Fields missing from it are null.
    """
    header_names = dialect.header_names("header")
    field_indices = transform(
        lit(list(fields)), lambda name: array_position(header_names, name) - 1
    )
    layouts = headers.select(
        "file_name",
        "header_order",
        size(header_names).alias("n_fields"),
        field_indices.alias("places"),
    )
    joined_df = salted_join(
        records, layouts, ["file_name"], "inner", spread_by=order_col
    )
    data_rows = joined_df.filter(col(order_col) > col("header_order"))

    reject_reason = when(~dialect.covers("pieces", "record"), "stray_quote").when(
        size("pieces") != col("n_fields"), "field_count"
    )
    values = transform(
        "places", lambda index: dialect.unquote(get("pieces", index.cast("int")))
    )
    parsed_df = with_column_once(data_rows, "pieces", dialect.split("record"))
    parsed_df = with_column_once(
        parsed_df.withColumn("problem", reject_reason), "texts", values
    )
    return parsed_df.select(
        *records.drop("record").columns,
        *(
            token_to_null(col("texts")[index]).alias(name)
            for index, name in enumerate(fields)
        ),
        "problem",
        when(col("problem").isNotNull(), col("record")).alias("raw_text"),
    )


def filter_accepted(parsed_df: DataFrame) -> DataFrame:
    """Return the valid records."""
    return parsed_df.filter(col("problem").isNull()).drop("problem", "raw_text")


def filter_rejected(parsed_df: DataFrame) -> DataFrame:
    """Return the position, reject reason and raw text of each malformed record."""
    position_cols = [name for name in _POSITION_COLUMNS if name in parsed_df.columns]
    return parsed_df.filter(col("problem").isNotNull()).select(
        *position_cols, "problem", "raw_text"
    )


def write_parsed_records(
    parsed_df: DataFrame,
    output: Output,
    metadata: CommitMetadata | None = None,
    *,
    append: bool = False,
) -> Output:
    """Write accepted and rejected records as two partitions, in one pass and one commit."""
    status = when(col("problem").isNull(), "accepted").otherwise("rejected")
    with_status_df = parsed_df.withColumn("status", status)
    return output.write(with_status_df, metadata, append=append, split_by="status")


def read_accepted(output: Output) -> DataFrame:
    """Read the valid records written by ``write_parsed_records``."""
    return filter_accepted(output.read("accepted"))


def read_rejected(output: Output) -> DataFrame:
    """Read the rejected records written by ``write_parsed_records``."""
    return filter_rejected(output.read("rejected"))
