"""Measure and correct linkage bias across years, states and offence types."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from vinculo.functions.numbers import total
from vinculo.operators.joins import salted_join
from vinculo.operators.raking import rake
from vinculo.operators.regression import fit_probability, build_training_cells
from vinculo.plans import holdout
from vinculo.plans.registry import JOIN_KEY, is_coded, link_counts, link_notices
from vinculo.runtime.scratch import materialize_if_expensive

FACTORS = ("ano", "uf", "tipo_infracao")


def compute_raking_weights(notices: DataFrame, companies: DataFrame) -> DataFrame:
    """Compute weights that make coded notices match the marginal totals of all notices per factor.

    Cells with no coded notices cannot be weighted, so they are also excluded from the totals.
    """
    cells = (
        link_counts(notices, companies, *FACTORS)
        .groupBy(*FACTORS)
        .agg(total("n").alias("n"), total("n", is_coded()).alias("n_coded"))
        .filter(col("n_coded") > 0)
    )
    return rake(cells, FACTORS, target="n", observed="n_coded")


def estimate_link_propensity(notices: DataFrame, companies: DataFrame) -> DataFrame:
    """Estimate each notice's probability of linking to a primary CNAE code from ``FACTORS`` alone."""
    linked = link_notices(notices.select("src_order", *JOIN_KEY, *FACTORS), companies)
    labeled = materialize_if_expensive(
        linked.select("src_order", *FACTORS, is_coded().alias("has_primary_cnae"))
    )
    cells = build_training_cells(
        labeled, FACTORS, col("has_primary_cnae"), holdout.is_training_row()
    )
    scores = fit_probability(cells, FACTORS, "propensity")
    return salted_join(
        labeled, scores, FACTORS, spread_by="src_order", match_nulls=True
    ).select("src_order", holdout.split(), "has_primary_cnae", "propensity")
