"""Size estimates that let operators choose between small-input and large-input plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def get_broadcast_threshold(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if broadcasts are off."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def is_broadcastable(df: DataFrame, share: float = 1.0) -> bool:
    """Whether Spark puts ``rows`` within a ``share`` of ``spark.sql.autoBroadcastJoinThreshold``.

    No job is run. The estimate starts from file sizes and takes no credit for filters or
    grouping, and a table of unknown size counts as large.
    """
    threshold = get_broadcast_threshold(df.sparkSession)
    return (
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        <= threshold * share
    )
