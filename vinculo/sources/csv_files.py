"""CSV readers and writers that preserve values on a round trip.

Spark's defaults trim whitespace, escape quotes with a backslash and conflate null with the empty
string. These functions use RFC 4180 quoting and write null as ``NA``, so only the literal string
``NA`` fails to round-trip.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id
from pyspark.sql.types import StructType

from vinculo.functions.delimited import NULL_TOKEN
from vinculo.operators.numbering import with_block_offsets
from vinculo.runtime.filesystem import FileSystem
from vinculo.runtime.scratch import materialize, materialize_if_expensive

# Compressed and multi-line files are not splittable, so cap the rows that one task must read.
MAX_ROWS_PER_FILE = 1_000_000

_CSV_OPTIONS = {"header": True, "escape": '"', "nullValue": NULL_TOKEN}


def write_csv(
    df: DataFrame, path: str, *, separator: str = ",", compression: str = "none"
) -> None:
    """Write a directory of UTF-8 CSV files in parallel, each with a header row."""
    df.write.option("maxRecordsPerFile", MAX_ROWS_PER_FILE).csv(
        path,
        sep=separator,
        compression=compression,
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        **_CSV_OPTIONS,
    )


def to_single_sorted_partition(
    report: DataFrame, order_by: Sequence[Column | str] = ()
) -> DataFrame:
    """Repartition an aggregated report into one sorted partition, to be written as one file."""
    single_partition_df = report.repartition(1)
    return (
        single_partition_df.sortWithinPartitions(*order_by)
        if order_by
        else single_partition_df
    )


def read_csv(
    spark: SparkSession, paths: list[str], schema: StructType, *, separator: str = ","
) -> DataFrame:
    """Read files written by ``write_csv``, failing on a header mismatch or a malformed row."""
    return spark.read.csv(
        paths,
        schema,
        sep=separator,
        lineSep="\n",
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
        **_CSV_OPTIONS,
    )


def read_by_manifest(
    spark: SparkSession, manifest_path: str, schema: StructType
) -> DataFrame:
    """Read only the files listed in a manifest, numbering files and records in manifest order.

    ``part_no`` is the file's line number in the manifest, and ``position`` is the row number
    across all files. Both are 1-based.
    """
    base_dir = manifest_path.rpartition("/")[0]
    relative_paths = (
        FileSystem(spark, manifest_path).read_text(manifest_path).splitlines()
    )
    file_names = pa.array(
        [path.rpartition("/")[2] for path in relative_paths], pa.string()
    )
    part_numbers = spark.createDataFrame(
        pa.table({"_file": file_names, "block": np.arange(len(file_names)) + 1})
    )
    # Each file is read sequentially by one task, so the generated IDs are consecutive within it.
    records = materialize(
        read_csv(
            spark, [f"{base_dir}/{path}" for path in relative_paths], schema
        ).withColumns(
            {
                "_file": col("_metadata.file_name"),
                "_counter": monotonically_increasing_id(),
            }
        )
    )
    row_counts = records.groupBy("_file").agg(
        count("*").alias("size"), F.min("_counter").alias("_first")
    )
    # Materialize first to avoid recounting the records at each level of the offset computation.
    file_stats = materialize_if_expensive(row_counts.join(part_numbers, "_file"))
    offsets = materialize(with_block_offsets(file_stats))
    return records.join(offsets, "_file").select(
        (col("offset") + col("_counter") - col("_first") + 1).alias("position"),
        col("block").cast("int").alias("part_no"),
        *schema.names,
    )
