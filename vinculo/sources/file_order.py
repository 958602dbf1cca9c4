"""Read files while tracking each row's source position, since Spark does not preserve row order."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    parse_url,
    regexp_replace,
    replace,
    spark_partition_id,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from vinculo.functions.encodings import decode_line
from vinculo.operators.numbering import with_prefix_sums
from vinculo.runtime.filesystem import FileSystem
from vinculo.runtime.scratch import materialize


def read_lines(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """Read a text file or directory into ``src_order``, ``file_name`` and ``line_text`` columns.

    Lines are split on line feeds, so lines from a CRLF file keep their carriage return.
    """
    return with_source_order(scan_lines(spark.read, path, encoding), path)


def scan_lines(
    reader: DataFrameReader | DataStreamReader, path: str, encoding: str
) -> DataFrame:
    """Read and decode lines without numbering them. Unlike ``read_lines``, supports streaming."""
    raw_df = with_split_metadata(
        reader.text(path, lineSep="\n", recursiveFileLookup=True)
    )
    return raw_df.withColumn("line_text", decode_line(col("value"), encoding)).drop(
        "value"
    )


def with_split_metadata(scan_df: DataFrame) -> DataFrame:
    """Add the source file path and split offset to each row of a file scan."""
    return scan_df.select(
        "*",
        col("_metadata.file_path").alias("_file"),
        col("_metadata.file_block_start").alias("_split"),
    )


def pin_scan_partitions(scan_df: DataFrame) -> DataFrame:
    """Pin a file scan's partitioning for all later actions, without materializing its rows.

    Spark otherwise recomputes split sizes for each action, based on the executors available.
    """
    spark = scan_df.sparkSession
    java_rdd = scan_df._jdf.javaRDD()
    return DataFrame(
        spark._jsparkSession.createDataFrame(java_rdd, scan_df._jdf.schema()), spark
    )


def read_one_split_per_task(parquet_df: DataFrame) -> DataFrame:
    """Re-read a Parquet table with one split per task, assigned the same way in every action.

    Spark otherwise bin-packs files into tasks by size. The caller's session config is unchanged.
    """
    session = parquet_df.sparkSession.newSession()
    for key, value in (
        parquet_df.sparkSession.conf.getAll.items() - session.conf.getAll.items()
    ):
        session.conf.set(key, value)
    max_partition_bytes = session.conf.get("spark.sql.files.maxPartitionBytes")
    session.conf.set("spark.sql.files.openCostInBytes", max_partition_bytes)
    return session.read.schema(parquet_df.schema).parquet(*_list_input_dirs(parquet_df))


def get_partition_start_numbers(
    df: DataFrame, row_number: Column
) -> dict[int, int] | None:
    """Map each partition ID to its first ``row_number``; ``None`` if any is not consecutive."""
    numbered_df = df.select(
        spark_partition_id().alias("partition"),
        row_number.alias("number"),
        (row_number - monotonically_increasing_id()).alias("shift"),
    )
    is_consecutive = (count("number") == count("*")) & (
        F.min("shift") == F.max("shift")
    )
    starts_df = numbered_df.groupBy("partition").agg(
        when(is_consecutive, F.min("number"))
    )
    starts = dict(starts_df.collect())
    return None if None in starts.values() else starts


def with_source_order(scan_df: DataFrame, root: str) -> DataFrame:
    """Add ``file_name``, relative to ``root``, and ``src_order``, by file name and then position.

    A task reads each split sequentially, so a counter assigned during the scan only needs to be
    offset by the row count of earlier splits. The scan is materialized first because Spark may
    split the files differently on a second read. Only the summary, one row per split, is sorted.
    """
    materialized_df = materialize(
        scan_df.withColumn("_counter", monotonically_increasing_id())
    )
    split_stats = (
        materialized_df.groupBy("_file", "_split")
        .agg(count("*").alias("size"), F.max("_counter").alias("last"))
        .withColumn("file_name", relative_path(scan_df.sparkSession, "_file", root))
    )
    split_offsets = (
        with_prefix_sums(split_stats, ["file_name", "_split"], {"earlier": "size"})
        .withColumn("_shift", col("earlier") + col("size") - col("last"))
        .drop("earlier", "size", "last")
    )
    return materialized_df.join(materialize(split_offsets), ["_file", "_split"]).select(
        (col("_counter") + col("_shift")).alias("src_order"),
        "file_name",
        *scan_df.drop("_file", "_split").columns,
    )


def percent_decode(path: Column) -> Column:
    """Decode the ``%XX`` escapes in a path, treating plus signs as literals."""
    return url_decode(replace(path, lit("+"), lit("%2B")))


def relative_path(spark: SparkSession, uri_col: str, root: str) -> Column:
    """Return the path in ``uri_col`` relative to ``root``, or its name if ``root`` is a file."""
    fs = FileSystem(spark, root)
    root_depth = fs.depth(root) - fs.is_file(root)
    path = parse_url(uri_col, lit("PATH"))
    return percent_decode(regexp_replace(path, f"^(/[^/]+){{{root_depth}}}/", ""))


def _list_input_dirs(df: DataFrame) -> list[str]:
    return sorted({unquote(uri.rpartition("/")[0]) for uri in df.inputFiles()})
