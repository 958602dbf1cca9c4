"""Streaming sources for files that arrive in a landing directory."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from vinculo import schemas
from vinculo.runtime.filesystem import FileSystem
from vinculo.sources.file_order import scan_lines
from vinculo.sources.tables import conform_to_schema

# By default, Spark silently skips files more than a week older than the newest file it has seen.
_MAX_FILE_AGE = "36500d"


def read_table_stream(
    spark: SparkSession,
    path: str,
    table_name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files for ``table_name``, conformed to its declared schema.

    If files already exist, their schema is validated before the stream starts.
    """
    try:
        source_schema = spark.read.parquet(path).schema
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        source_schema = schemas.TABLES[table_name]
    return conform_to_schema(
        _create_stream_reader(spark, max_files_per_trigger)
        .schema(source_schema)
        .parquet(_resolve_watch_path(spark, path)),
        table_name,
    )


def read_text_stream(
    spark: SparkSession,
    path: str,
    encoding: str = "UTF-8",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the lines of incoming text files.

    Each micro-batch contains whole files, as ``with_source_order`` requires.
    """
    return scan_lines(
        _create_stream_reader(spark, max_files_per_trigger),
        _resolve_watch_path(spark, path),
        encoding,
    )


def _create_stream_reader(
    spark: SparkSession, max_files_per_trigger: int | None
) -> DataStreamReader:
    reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
    return (
        reader.option("maxFilesPerTrigger", max_files_per_trigger)
        if max_files_per_trigger
        else reader
    )


def _resolve_watch_path(spark: SparkSession, path: str) -> str:
    """Convert a single-file path to a glob, since Spark only watches directories and globs."""
    parent_dir, separator, file_name = path.rpartition("/")
    return (
        f"{parent_dir}{separator}{{{file_name}}}"
        if FileSystem(spark, path).is_file(path)
        else path
    )
