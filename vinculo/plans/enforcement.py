"""Tables for analyzing enforcement outcomes: matched controls and time to the next notice."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    datediff,
    desc,
    explode,
    lead,
    least,
    lit,
    product,
    shiftright,
    struct,
    transform,
    unix_date,
    when,
)

from vinculo.functions.cnae import cnae_division
from vinculo.functions.text import empty_to_null
from vinculo.operators.joins import join_on, salted_join
from vinculo.plans.establishments import closing_date, opening_date
from vinculo.plans.hierarchy import with_hierarchy
from vinculo.plans.notices import LAST_YEAR, filter_identified_companies
from vinculo.plans.registry import JOIN_KEY
from vinculo.runtime.scratch import materialize

_MATCHING_COLUMNS = ("uf", "division")
# Opening dates are grouped into buckets of 2**7 days for the search.
_DATE_BUCKET_BITS = 7


def match_controls(notices: DataFrame, establishments: DataFrame) -> DataFrame:
    """Match each cited establishment to the never-cited one with the nearest opening date.

    A control must have the same state and CNAE division, and be open on the first notice date.
    Matching is with replacement, and ties are broken by the smallest ID.

    To avoid pairing each cited establishment with every candidate, candidates are bucketed by
    opening date (``season``). A per-group index identifies the three buckets that can contain the
    nearest match, and only those are searched. The date range bounds the size of both tables.
    """
    first_notices = notices.groupBy(*JOIN_KEY).agg(
        F.min("data_auto").alias("first_notice")
    )
    attributes = establishments.select(
        *JOIN_KEY,
        empty_to_null("uf").alias("uf"),
        cnae_division("cnae_fiscal_principal").alias("division"),
        opening_date().alias("opened"),
        coalesce(closing_date(), lit(date.max)).alias("closed"),
    )
    population = materialize(join_on(attributes, first_notices, JOIN_KEY))
    cited = population.filter(col("first_notice").isNotNull())
    buckets = materialize(
        _bucket_control_candidates(population.filter(col("first_notice").isNull()))
    )
    bucket_index = buckets.groupBy(*_MATCHING_COLUMNS).agg(
        collect_list(struct("season", "last_closed")).alias("calendar")
    )

    notice_date = col("first_notice")
    anchor_bucket = _date_bucket(least("opened", notice_date))

    def eligible_buckets(direction: int) -> Column:
        """Return buckets before (-1) or after (1) the anchor with a candidate not yet closed."""
        return F.filter(
            "calendar",
            lambda x: (x["last_closed"] >= notice_date)
            & (direction * (x["season"] - anchor_bucket) > 0),
        )["season"]

    def score_candidate(candidate: Column) -> Column:
        gap = F.abs(datediff(candidate["opened"], "opened")).alias("gap_days")
        was_open = notice_date.between(candidate["opened"], candidate["closed"])
        return when(was_open, struct(gap, candidate["link_key"].alias("control_cnpj")))

    search_bucket = explode(
        array(
            array_max(eligible_buckets(-1)),
            anchor_bucket,
            array_min(eligible_buckets(1)),
        )
    )
    probes = materialize(
        salted_join(
            cited.dropna(),
            bucket_index,
            _MATCHING_COLUMNS,
            "inner",
            spread_by="link_key",
        )
        .withColumn("season", search_bucket)
        .drop("calendar")
    )
    # Spark uses a sort-based aggregation here, so reduce each ``peers`` array before the groupBy.
    nearest = (
        salted_join(
            probes,
            buckets,
            [*_MATCHING_COLUMNS, "season"],
            "inner",
            spread_by="link_key",
        )
        .select(
            *JOIN_KEY, array_min(transform("peers", score_candidate)).alias("nearest")
        )
        .groupBy(*JOIN_KEY)
        .agg(F.min("nearest").alias("nearest"))
    )
    return join_on(cited, nearest, JOIN_KEY).select(
        col("link_key").alias("cnpj"),
        "first_notice",
        "nearest.control_cnpj",
        "nearest.gap_days",
    )


def recidivism_curves(
    notices: DataFrame,
    companies: DataFrame,
    hierarchy: DataFrame,
    establishments: DataFrame,
    observed_until: date = date(LAST_YEAR, 12, 31),
) -> DataFrame:
    """Compute Kaplan-Meier curves per section for days from a company's first notice to its next.

    Companies without a later notice are censored at their closing date, or else at the end of
    observation. Both windows run over distinct days, so the date range bounds their partition size.
    """
    date_window = Window.partitionBy(*JOIN_KEY).orderBy("data_auto")
    notice_dates = (
        filter_identified_companies(notices)
        .select(*JOIN_KEY, "data_auto")
        .distinct()
        .withColumn("next_day", lead("data_auto").over(date_window))
        .groupBy(*JOIN_KEY)
        .agg(F.min("data_auto").alias("started"), F.min("next_day").alias("repeated"))
    )
    closing_dates = establishments.select(*JOIN_KEY, closing_date().alias("closed"))
    cohort = with_hierarchy(
        join_on(join_on(notice_dates, closing_dates, JOIN_KEY), companies, JOIN_KEY),
        hierarchy,
        spread_by="link_key",
    )
    censor_date = when(
        col("closed").between(col("started"), observed_until), col("closed")
    )
    duration = datediff(
        coalesce("repeated", censor_date, lit(observed_until)), "started"
    )
    event_counts = cohort.groupBy(
        col("cod_secao").alias("cnae_section_code"), duration.alias("days")
    ).agg(count("repeated").alias("n_repeated"), count("*").alias("n_ended"))
    section_window = Window.partitionBy("cnae_section_code")
    at_risk = F.sum("n_ended").over(section_window.orderBy(desc("days")))
    conditional_survival = 1 - col("n_repeated") / col("n_at_risk")
    return event_counts.withColumn("n_at_risk", at_risk).select(
        "cnae_section_code",
        "days",
        "n_at_risk",
        "n_repeated",
        (col("n_ended") - col("n_repeated")).alias("n_censored"),
        product(conditional_survival)
        .over(section_window.orderBy("days"))
        .alias("survival"),
    )


def _bucket_control_candidates(uncited: DataFrame) -> DataFrame:
    """Collect control candidates into ``peers`` arrays by matching group and opening date bucket.

    Among candidates with the same opening date, one is kept only if its ID is smaller than those of
    all that closed later. The others can never be selected.
    """
    by_lifespan = (
        uncited.drop("first_notice")
        .dropna()
        .groupBy(*_MATCHING_COLUMNS, "opened", "closed")
    )
    closing_window = Window.partitionBy(*_MATCHING_COLUMNS, "opened").orderBy(
        desc("closed")
    )
    return (
        by_lifespan.agg(F.min("link_key").alias("link_key"))
        .withColumn("best", F.min("link_key").over(closing_window))
        .filter(col("link_key") == col("best"))
        .groupBy(*_MATCHING_COLUMNS, _date_bucket(col("opened")).alias("season"))
        .agg(
            collect_list(struct("opened", "closed", "link_key")).alias("peers"),
            F.max("closed").alias("last_closed"),
        )
    )


def _date_bucket(date_col: Column) -> Column:
    return shiftright(unix_date(date_col), _DATE_BUCKET_BITS)
