"""Parquet datasets that are hash-bucketed by key, so that readers can avoid a shuffle."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from vinculo.runtime.filesystem import FileSystem

# After grouping by the bucket keys, each task holds one whole bucket and needs no extra sort.
_ONE_BUCKET_PER_TASK_CONFIG = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.maxConcurrentOutputFileWriters": "2",
}


class BucketSpec(NamedTuple):
    """A dataset's bucket keys and bucket count. Other readers see ordinary Parquet files."""

    keys: Sequence[str]
    number: int

    @classmethod
    def like_a_shuffle(cls, spark: SparkSession, keys: Sequence[str]) -> BucketSpec:
        """Create a spec on ``keys`` with one bucket per shuffle partition."""
        return cls(keys, int(spark.conf.get("spark.sql.shuffle.partitions")))

    def write(self, grouped_df: DataFrame, path: str) -> None:
        """Write a DataFrame that is already grouped by the bucket keys to a new directory."""
        spark = grouped_df.sparkSession
        writer = grouped_df.write.format("parquet").bucketBy(self.number, *self.keys)
        with _temporary_table_name(spark) as table_name, _override_config(
            spark, _ONE_BUCKET_PER_TASK_CONFIG
        ):
            writer.saveAsTable(table_name, path=FileSystem(spark, path).qualified(path))

    def read(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        """Read the dataset with one partition per bucket."""
        with _temporary_table_name(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet "
                f"CLUSTERED BY ({', '.join(self.keys)}) INTO {self.number} BUCKETS LOCATION :path",
                args={"path": FileSystem(spark, path).qualified(path)},
            )
            return spark.table(table_name)

    def align(self, df: DataFrame) -> DataFrame:
        """Co-partition ``df`` with the buckets, so that a union preserves their partitioning."""
        return df.repartition(self.number, *self.keys)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique external table name, since Spark only tracks bucketing in its catalog.

    The table is dropped on exit. Its files remain, and DataFrames that read them stay valid.
    """
    table_name = f"vinculo_buckets_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


@contextmanager
def _override_config(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    with ExitStack() as stack:
        for key, value in values.items():
            stack.callback(spark.conf.set, key, spark.conf.get(key))
            spark.conf.set(key, value)
        yield
