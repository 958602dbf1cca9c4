"""Nowcast notice counts from the observed reporting delays.

A delay is only observed if it does not exceed the notice's age, so delays are right-truncated.
The reverse-time product-limit estimator (Lynden-Bell, 1971) gives the probability of being
reported by each age, and each notice is weighted by the inverse of that probability.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    datediff,
    desc,
    desc_nulls_first,
    explode,
    greatest,
    isnotnull,
    lit,
    product,
    when,
)

from vinculo import schemas
from vinculo.operators.aggregates import count_by

_REPORTED_AT_COLUMN = "ultima_atualizacao_relatorio"


def get_last_report_date(infractions: DataFrame) -> date | None:
    """Return the latest report date in the snapshot."""
    return infractions.agg(F.max(_REPORTED_AT_COLUMN).cast("date")).first()[0]


def nowcast_by_year(notices: DataFrame, cutoff_date: date | None) -> DataFrame:
    """Return the reported and expected number of distinct notices per year.

    Notices without a report time have weight 1. The others enter the risk set at their delay and
    exit after their age, so a running sum gives the number at risk at each delay. Both windows are
    unpartitioned, but their size is bounded by the date range rather than the number of notices.
    """
    deduplicated = notices.groupBy("ano", *schemas.NOTICE_KEY).agg(
        F.min(_REPORTED_AT_COLUMN).cast("date").alias("reported")
    )
    is_entry = col("enters")
    has_report = isnotnull("reported")
    n = col("n")
    event_date = when(is_entry, col("reported")).otherwise(lit(cutoff_date))
    event_counts = count_by(
        deduplicated.withColumn("enters", explode(lit([True, False]))).filter(
            has_report | ~is_entry
        ),
        when(has_report, greatest(datediff(event_date, "data_auto"), lit(0))).alias(
            "days"
        ),
        "enters",
        when(~is_entry, col("ano")).alias("ano"),
    )
    forward_window = Window.orderBy(asc_nulls_last("days"), desc("enters"))
    reverse_window = Window.orderBy(desc_nulls_first("days"), "enters")
    at_risk = col("at_risk")
    weight_factor = when(is_entry & (at_risk > n), at_risk / (at_risk - n)).otherwise(
        1.0
    )
    return (
        event_counts.withColumn(
            "at_risk", F.sum(when(is_entry, n).otherwise(-n)).over(forward_window)
        )
        .withColumn("weight", product(weight_factor).over(reverse_window))
        .filter(~is_entry)
        .groupBy("ano")
        .agg(F.sum(n).alias("n_reported"), F.sum(n * col("weight")).alias("n_expected"))
        .withColumn("completeness", col("n_reported") / col("n_expected"))
    )
