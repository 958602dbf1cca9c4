"""Write the repaired dump as semicolon-delimited files, and read them without the original dump."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    greatest,
    lit,
    lpad,
    regexp_extract,
    sequence,
    when,
)

from vinculo import schemas
from vinculo.operators.aggregates import union_by_name
from vinculo.runtime.scratch import materialize
from vinculo.sources.file_order import percent_decode
from vinculo.sources.outputs import Output
from vinculo.sources.quoted_records import QuotedCsvReader
from vinculo.sources.wrapped_dump import HEADER_RECORD_NO, REPAIRED_DIALECT, WrappedDump

RECORDS_PER_CHUNK = 250_000
MIN_MEAN_RECORDS = 25_000

# Spark writes an empty file name to the default Hive partition.
_CHUNK_PATH_PATTERN = (
    r"\Afile_name=(?:__HIVE_DEFAULT_PARTITION__|([^/]+))/piece=\d+/[^/]+\z"
)


def repair_and_write_dump(dump: WrappedDump, path: str) -> None:
    """Repair a dump and write it like ``write_repaired_files``, reusing the repair shuffle.

    The records are materialized and reshuffled only if the chunks would otherwise be too small.
    """
    if dump.fills_pieces(MIN_MEAN_RECORDS):
        _write_chunks(dump.pieces().withColumnRenamed("offset", "piece"), path)
    else:
        write_repaired_files(materialize(dump.repaired()), path)


def write_repaired_files(
    repaired: DataFrame, path: str, records_per_piece: int = RECORDS_PER_CHUNK
) -> None:
    """Write materialized ``WrappedDump.repaired`` rows as UTF-8 semicolon-delimited files.

    Each file is split into chunks under ``file_name=<name>/piece=<number>``, so large files are
    written in parallel. Every chunk starts with the header and preserves record order.
    """
    is_header = col("record_no") == HEADER_RECORD_NO
    chunk_id = floor(greatest(col("record_no") - 1, lit(0)) / records_per_piece)
    last_chunks = repaired.groupBy("file_name").agg(F.max(chunk_id).alias("last_piece"))
    headers = (
        repaired.filter(is_header)
        .join(last_chunks, "file_name")
        .withColumn("piece", explode(sequence(lit(0), "last_piece")))
        .drop("last_piece")
    )
    chunked = union_by_name(
        headers, repaired.filter(~is_header).withColumn("piece", chunk_id)
    )
    _write_chunks(chunked.repartition("file_name", "piece"), path)


def parse_repaired_files(
    spark: SparkSession, path: str, output: Output | None = None
) -> Output:
    """Parse a folder of whole or chunked semicolon-delimited files into the linkage fields.

    Records are identified by ``file_name`` and ``line_no``, where the header is line 1. Chunks are
    read as their original file. Records and rejects are written directly to ``output``, if given.
    """
    separator = REPAIRED_DIALECT.separator
    fields = schemas.ESTABLISHMENT_FIELDS
    return QuotedCsvReader(
        spark, path, separator, fields, whole_name=_original_file_name
    ).parse(output)


def _write_chunks(df: DataFrame, path: str) -> None:
    """Write one text file per chunk. All rows of a ``piece`` must be in the same partition."""
    (
        df.withColumn("piece", lpad(col("piece").cast("string"), 15, "0"))
        .sortWithinPartitions("file_name", "piece", "record_no")
        .select("file_name", "piece", "record")
        .write.partitionBy("file_name", "piece")
        .text(path)
    )


def _original_file_name(path: Column) -> Column:
    name = percent_decode(regexp_extract(path, _CHUNK_PATH_PATTERN, 1))
    return when(path.rlike(_CHUNK_PATH_PATTERN), name).otherwise(path)
