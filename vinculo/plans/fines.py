"""Fine statistics in original currencies. Only ``constant_money`` aggregates across currencies."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, log, percentile_approx

from vinculo.functions.numbers import finite_or_null, is_finite
from vinculo.operators.aggregates import exact_median
from vinculo.operators.joins import join_on, salted_join
from vinculo.operators.regression import fit_mean, build_training_cells
from vinculo.plans import holdout
from vinculo.plans.hierarchy import with_hierarchy
from vinculo.plans.registry import link_notices
from vinculo.runtime.scratch import materialize_if_expensive

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
AMOUNT_FACTORS = ("tipo_infracao", "tipo_auto", "moeda", "uf", "ano")


def summarize_by_section_and_year(
    notices: DataFrame, companies: DataFrame, hierarchy: DataFrame
) -> DataFrame:
    """Compute count, sum, exact median and max of finite amounts by year, section and currency."""
    group_cols = ["ano", "cnae_section_code", "moeda"]
    linked = link_notices(notices, companies)
    amounts = materialize_if_expensive(
        with_hierarchy(linked, hierarchy)
        .withColumnRenamed("cod_secao", "cnae_section_code")
        .select("src_order", *group_cols, finite_or_null("valor_auto").alias("amount"))
    )
    totals = amounts.groupBy(*group_cols).agg(
        count("*").alias("n_notices"),
        count("amount").alias("n_amounts"),
        F.sum("amount").alias("total_amount"),
        F.max("amount").alias("max_amount"),
    )
    medians = exact_median(
        amounts, group_cols, "amount", "median_amount", spread_by="src_order"
    )
    return join_on(totals, medians, group_cols, match_nulls=True).select(
        *group_cols,
        "n_notices",
        "n_amounts",
        "total_amount",
        "median_amount",
        "max_amount",
    )


def compute_approx_quantiles(
    notices: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Compute approximate ``QUANTILES`` by currency and offence type, without interpolation."""
    quantiles = percentile_approx(
        "valor_auto", list(QUANTILES.values()), math.ceil(1 / rank_error)
    )
    return (
        notices.filter(is_finite("valor_auto"))
        .groupBy("moeda", "tipo_infracao")
        .agg(
            count("*").alias("n"),
            *(quantiles[i].alias(name) for i, name in enumerate(QUANTILES)),
        )
    )


def flag_outliers(notices: DataFrame, ratio: float = 100.0) -> DataFrame:
    """Flag positive amounts over ``ratio`` times higher or lower than expected for similar notices."""
    log_amounts = notices.filter(_is_positive_amount()).select(
        "src_order", *AMOUNT_FACTORS, log("valor_auto").alias("log_amount")
    )
    cells = build_training_cells(
        log_amounts, AMOUNT_FACTORS, col("log_amount"), holdout.is_training_row()
    )
    expected = fit_mean(cells, AMOUNT_FACTORS, "expected_log_amount")
    scored = salted_join(
        log_amounts, expected, AMOUNT_FACTORS, spread_by="src_order", match_nulls=True
    )
    is_outlier = F.abs(col("log_amount") - col("expected_log_amount")) > math.log(ratio)
    return scored.select(
        "src_order", holdout.split(), "log_amount", "expected_log_amount"
    ).withColumn("is_outlier", is_outlier)


def _is_positive_amount() -> Column:
    return (col("valor_auto") > 0) & is_finite("valor_auto")
