"""Sessionize notices into enforcement episodes by company and municipality."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    lag,
    lit,
    struct,
)

from vinculo.functions.text import empty_to_null
from vinculo.operators.joins import salted_join
from vinculo.plans.notices import filter_identified_companies
from vinculo.runtime.scratch import materialize_if_expensive

MAX_GAP_DAYS = 45

_SITE_KEY = ("cnpj_pad", "codigo_municipio")


def with_episode(notices: DataFrame, max_gap_days: int = MAX_GAP_DAYS) -> DataFrame:
    """Return notices of identified companies with an ``episode_no``, starting at 1 for each site.

    A gap of more than ``max_gap_days`` starts a new episode. A null municipality becomes an empty
    string. The window runs over each site's distinct dates, which bounds its partition size.
    """
    company_notices = materialize_if_expensive(
        filter_identified_companies(notices).select(
            col("link_key").alias("cnpj_pad"),
            coalesce("codigo_municipio", lit("")).alias("codigo_municipio"),
            *("src_order", "data_auto", "num_ai", "tipo_infracao"),
        )
    )
    date_window = Window.partitionBy(*_SITE_KEY).orderBy("data_auto")
    is_new_episode = (
        datediff("data_auto", lag("data_auto").over(date_window)) > max_gap_days
    )
    episode_dates = (
        company_notices.select(*_SITE_KEY, "data_auto")
        .distinct()
        .withColumn(
            "episode_no", (1 + count_if(is_new_episode).over(date_window)).cast("int")
        )
    )
    return salted_join(
        company_notices,
        episode_dates,
        [*_SITE_KEY, "data_auto"],
        "inner",
        spread_by="src_order",
    )


def summarize_episodes(
    notices: DataFrame, max_gap_days: int = MAX_GAP_DAYS
) -> DataFrame:
    """Return each episode's date range and counts of rows, distinct notices and offence types."""
    return (
        with_episode(notices, max_gap_days)
        .groupBy(*_SITE_KEY, "episode_no")
        .agg(
            F.min("data_auto").alias("first_date"),
            F.max("data_auto").alias("last_date"),
            count("*").alias("n_records"),
            count_distinct(struct("num_ai", "data_auto")).alias("n_notices"),
            count_distinct(empty_to_null("tipo_infracao")).alias("n_types"),
            F.min("src_order").alias("first_src_order"),
        )
        .withColumn("codigo_municipio", empty_to_null("codigo_municipio"))
    )
