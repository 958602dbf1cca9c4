"""Fuzzy name matching for notices the exact join misses. Matches are never part of the release."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from vinculo.functions.names import name_tokens
from vinculo.operators.joins import grid_join
from vinculo.operators.similarity import match_similar_word_sets
from vinculo.plans.registry import link_notices
from vinculo.runtime.scratch import materialize


def find_similar_establishments(
    notices: DataFrame,
    companies: DataFrame,
    establishments: DataFrame,
    threshold: float = 0.6,
) -> DataFrame:
    """Match each unregistered offender's name to all similar trade names in the same state.

    Uses Jaccard similarity on name tokens. The search is exact, so no qualifying pair is missed.
    """
    offenders = materialize(
        link_notices(notices.dropna(subset="uf"), companies)
        .filter(~col("match_base_full"))
        .select("nome_razao_social", "uf")
        .distinct()
        .withColumn("words", name_tokens("nome_razao_social"))
    )
    trade_names = establishments.dropna(subset=["uf", "nome_fantasia"]).select(
        col("src_order").alias("establishment_order"),
        "uf",
        name_tokens("nome_fantasia").alias("words"),
    )
    similar_pairs = materialize(
        match_similar_word_sets(offenders, trade_names, ["uf"], threshold)
    )

    def join_matches(df: DataFrame, tokens_col: str, matches: DataFrame) -> DataFrame:
        return grid_join(
            df.withColumnRenamed("words", tokens_col), matches, ["uf", tokens_col]
        )

    offender_matches = materialize(join_matches(offenders, "left_words", similar_pairs))
    return join_matches(trade_names, "right_words", offender_matches).select(
        "nome_razao_social", "uf", "establishment_order", "similarity"
    )
