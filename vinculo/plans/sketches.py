"""Approximate distinct company counts. Unlike exact counts, HyperLogLog sketches are mergeable."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    when,
)

from vinculo.functions.numbers import total

# 2**14 registers give a standard error of about 0.8% in at most 16 KiB.
HLL_PRECISION_BITS = 14


def build_company_sketches(notices: DataFrame) -> DataFrame:
    """Count notices and build an HLL ``sketch`` of their IDs for each year and state."""
    return notices.groupBy("ano", col("uf").alias("state_abbr")).agg(
        count("*").alias("n_notices"),
        hll_sketch_agg("cnpj_pad", HLL_PRECISION_BITS).alias("sketch"),
    )


def estimate_distinct_companies(sketches: DataFrame) -> DataFrame:
    """Estimate distinct companies over a year-by-state cube, without rescanning the notices."""
    by_year = grouping("ano") == 0
    by_state = grouping("state_abbr") == 0
    level = (
        when(by_year & by_state, "year_state")
        .when(by_year, "year")
        .when(by_state, "state")
        .otherwise("total")
    )
    return (
        sketches.cube("ano", "state_abbr")
        .agg(
            level.alias("level"),
            total("n_notices").alias("n_notices"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_ids"),
        )
        .select("level", "ano", "state_abbr", "n_notices", "approx_ids")
    )
