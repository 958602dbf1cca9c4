"""Diagnostics for matched and unmatched notices. These do not affect the linkage itself."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_if,
    explode,
    inline,
    least,
    length,
    lit,
    overlay,
    row_number,
    sequence,
    sha2,
    struct,
    try_divide,
    when,
)

from vinculo.functions.cnpj import CNPJ_LENGTH, is_company_id
from vinculo.functions.numbers import total
from vinculo.functions.text import digits_only, empty_to_null
from vinculo.operators.aggregates import count_by, top_per_group, with_proportion
from vinculo.operators.joins import join_on
from vinculo.plans.hierarchy import with_hierarchy
from vinculo.plans.identifiers import apply_padding_policies, with_cnpj_error
from vinculo.plans.registry import JOIN_KEY, is_coded, link_counts, link_notices
from vinculo.runtime.scratch import materialize, materialize_if_expensive


def compute_match_rates(notices: DataFrame, companies: DataFrame) -> DataFrame:
    """Compute the matched and unmatched shares of notices (``rows``) and distinct ``ids``."""
    counts = (
        link_counts(notices, companies)
        .groupBy("match_base_full")
        .agg(total("n").alias("rows"), count("*").alias("ids"))
        .unpivot("match_base_full", ["rows", "ids"], "level", "n")
    )
    return with_proportion(counts, "level").select(
        "level", "match_base_full", "n", "prop"
    )


def unmatched_examples(
    notices: DataFrame, companies: DataFrame, k: int = 10
) -> DataFrame:
    """Return the first ``k`` distinct raw IDs that did not link to a primary CNAE code."""
    raw_ids = notices.groupBy(*JOIN_KEY, "cnpj_original").agg(
        F.min("src_order").alias("src_order")
    )
    uncoded = link_notices(materialize_if_expensive(raw_ids), companies).filter(
        ~is_coded()
    )
    examples = uncoded.orderBy("src_order").limit(k)
    return examples.select(
        row_number().over(Window.orderBy("src_order")).alias("position"),
        "cnpj_original",
        empty_to_null("link_key").alias("cnpj_pad"),
    )


def count_failure_reasons(
    notices: DataFrame, companies: DataFrame, hierarchy: DataFrame
) -> DataFrame:
    """Count notices and IDs by year and outcome: either classified or the reason for failure."""
    outcome = (
        when(~is_company_id("link_key"), "no_id")
        .when(col("cod_cnae").isNotNull(), "classified")
        .when(is_coded(), "code_unknown")
        .when(col("match_base_full"), "code_missing")
        .when(col("fault").isNotNull(), "id_invalid")
        .otherwise("not_in_registry")
    )
    linked = with_cnpj_error(link_counts(notices, companies, "ano"), "link_key")
    return (
        with_hierarchy(linked, hierarchy, spread_by="link_key")
        .groupBy("ano", outcome.alias("outcome"))
        .agg(total("n").alias("n"), count("*").alias("n_ids"))
    )


def compare_padding_policies(notices: DataFrame, companies: DataFrame) -> DataFrame:
    """Count the notices and IDs that each padding policy would match.

    Registry keys are fully padded, so a policy can only match when it produces the fully padded ID.
    A single join on that ID therefore covers all three policies.
    """
    policies = apply_padding_policies("digits")
    fully_padded_counts = (
        count_if(key == col("cnpj_pad")).alias(name) for name, key in policies.items()
    )
    counts_by_id = (
        notices.withColumn("digits", digits_only("cpf_cnpj"))
        .groupBy(*JOIN_KEY)
        .agg(count("*").alias("n"), *fully_padded_counts)
    )
    is_registered = col("registered").isNotNull()
    policy_stats = (
        struct(
            lit(name).alias("policy"),
            total("n").alias("total_rows"),
            total(name, is_registered).alias("matched_rows"),
            count_if(is_registered & (col(name) > 0)).alias("matched_ids"),
        )
        for name in policies
    )
    return (
        join_on(
            counts_by_id,
            companies.select(*JOIN_KEY, lit(True).alias("registered")),
            JOIN_KEY,
        )
        .agg(array(*policy_stats).alias("results"))
        .select(inline("results"))
        .withColumn("prop_matched", try_divide("matched_rows", "total_rows"))
    )


def find_typo_candidates(notices: DataFrame, companies: DataFrame) -> DataFrame:
    """Find all registry IDs that differ from an unmatched notice ID by exactly one digit.

    Such IDs are equal once that digit is masked. At most ten IDs share a masked pattern, so the
    join on patterns is not skewed.
    """
    registered = companies.select(*JOIN_KEY)
    unmatched = join_on(
        count_by(notices, *JOIN_KEY, name="n_notices"),
        registered,
        JOIN_KEY,
        "left_anti",
    )
    # Materialize so Spark has accurate size statistics and can avoid shuffling the registry side.
    unmatched_patterns = materialize(
        _explode_masked_ids(unmatched).withColumnRenamed("link_key", "cnpj_pad")
    )
    return unmatched_patterns.join(
        _explode_masked_ids(registered), ["position", "pattern"]
    ).select("cnpj_pad", col("link_key").alias("candidate"), "position", "n_notices")


def find_frequent_keys(notices: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Return exact counts for IDs with at least ``min_share`` of notices, including placeholders."""
    counts = count_by(notices, "cnpj_pad", name="approx_n")
    return counts.filter(col("approx_n") >= min_share * count_by(notices).scalar())


def audit_sample(
    notices: DataFrame, companies: DataFrame, size: int = 25, seed: str = "audit"
) -> DataFrame:
    """Draw a weighted stratified sample of up to ``size`` notices per state and coded status.

    Rows are ranked by a SHA-256 of the seed and ``src_order``, so any tool can reproduce the sample.
    """
    strata = ["state_abbr", "has_primary_cnae"]
    linked = link_notices(notices.select("src_order", *JOIN_KEY, "uf"), companies)
    population = materialize_if_expensive(
        linked.select(
            "src_order",
            col("uf").alias("state_abbr"),
            is_coded().alias("has_primary_cnae"),
        )
    )
    sort_hash = sha2(concat(lit(f"{seed}:"), col("src_order").cast("string")), 256)
    sample = top_per_group(population, strata, [sort_hash], size).drop("position")
    stratum_sizes = count_by(population, *strata, name="stratum_size")
    weight = col("stratum_size") / least("stratum_size", lit(size))
    return join_on(sample, stratum_sizes, strata, match_nulls=True).withColumn(
        "weight", weight
    )


def _explode_masked_ids(ids: DataFrame) -> DataFrame:
    """Explode 14-digit IDs by ``position``, adding a numeric ``pattern`` with that digit zeroed."""
    return (
        ids.filter(length("link_key") == CNPJ_LENGTH)
        .withColumn("position", explode(sequence(lit(1), lit(CNPJ_LENGTH))))
        .withColumn(
            "pattern", overlay("link_key", lit("0"), "position").try_cast("bigint")
        )
    )
