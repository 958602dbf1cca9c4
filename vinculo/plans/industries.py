"""Industry-level aggregations and models of notices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count_if,
    equal_null,
    lit,
    sort_array,
    substring,
    when,
)

from vinculo.functions.cnae import normalize_cnae
from vinculo.functions.cnpj import ROOT_LENGTH
from vinculo.functions.names import core_name_tokens
from vinculo.functions.numbers import total
from vinculo.functions.text import is_present
from vinculo.operators.aggregates import union_by_name
from vinculo.operators.clustering import cluster_points
from vinculo.operators.dedup import keep_first
from vinculo.operators.joins import join_on, salted_join
from vinculo.operators.naive_bayes import classify_words
from vinculo.plans import geography
from vinculo.plans.hierarchy import explode_codes, with_hierarchy
from vinculo.plans.notices import filter_identified_companies
from vinculo.plans.registry import JOIN_KEY, link_counts
from vinculo.runtime.scratch import materialize

LEVEL_COLUMNS = {
    "subclass": "cnae_fiscal_principal",
    "class": "cod_classe",
    "group": "cod_grupo",
    "division": "cod_divisao",
    "section": "cod_secao",
}


def roll_up_hierarchy(
    notices: DataFrame, companies: DataFrame, hierarchy: DataFrame
) -> DataFrame:
    """Count notices and distinct IDs per code at every hierarchy level, plus a grand total.

    Each ID has one subclass, so distinct counts are additive and roll up without rescanning IDs.
    """
    subclass_counts = (
        link_counts(notices, companies)
        .groupBy("cnae_fiscal_principal")
        .agg(
            total("n").alias("n_notices"),
            count_if(is_present("link_key")).alias("n_ids"),
        )
    )
    sum_exprs = [total(name).alias(name) for name in ("n_notices", "n_ids")]
    code_cols = [col(column).alias(level) for level, column in LEVEL_COLUMNS.items()]
    level_counts = (
        with_hierarchy(subclass_counts, hierarchy, spread_by="cnae_fiscal_principal")
        .unpivot(["n_notices", "n_ids"], code_cols, "level", "code")
        .groupBy("level", "code")
        .agg(*sum_exprs)
    )
    return union_by_name(
        level_counts, subclass_counts.agg(lit("total").alias("level"), *sum_exprs)
    )


def count_notices_by_activity(notices: DataFrame, companies: DataFrame) -> DataFrame:
    """Count notices per code, split into primary and secondary-only company activities."""
    is_primary = col("is_primary")
    equals_primary = equal_null("code", normalize_cnae("cnae_fiscal_principal"))
    return (
        explode_codes(link_counts(notices, companies))
        .filter(is_primary | ~equals_primary)
        .groupBy("code")
        .agg(
            total("n", is_primary).alias("n_primary"),
            total("n", ~is_primary).alias("n_secondary"),
            count_if(is_present("link_key")).alias("n_ids"),
        )
    )


def predict_sections(
    notices: DataFrame, companies: DataFrame, hierarchy: DataFrame
) -> DataFrame:
    """Predict each company's section from its name, training on companies with a known section.

    A fifth of the labeled companies is held out by the last digit of the CNPJ root. This keeps a
    company's branches in the same split, so their shared name cannot leak into the test set.
    """
    company_names = filter_identified_companies(notices).select(
        "src_order", *JOIN_KEY, "nome_razao_social"
    )
    linked = join_on(
        keep_first(company_names, JOIN_KEY, "src_order"), companies, JOIN_KEY
    )
    split = (
        when(col("cod_secao").isNull(), "unlabelled")
        .when(substring("link_key", ROOT_LENGTH, 1).isin("0", "5"), "test")
        .otherwise("train")
    )
    examples = materialize(
        with_hierarchy(linked, hierarchy).select(
            col("link_key").alias("cnpj_pad"),
            split.alias("split"),
            col("cod_secao").alias("known_section"),
            core_name_tokens("nome_razao_social").alias("words"),
        )
    )
    train_df = examples.filter(col("split") == "train").withColumnRenamed(
        "known_section", "label"
    )
    predictions = classify_words(
        examples, train_df, ["cnpj_pad", "split", "known_section"]
    )
    return predictions.withColumnRenamed("label", "predicted_section")


def cluster_municipalities(
    notices: DataFrame,
    companies: DataFrame,
    hierarchy: DataFrame,
    municipalities: DataFrame,
    k: int = 6,
) -> DataFrame:
    """Group municipalities into ``k`` clusters by their share of notices in each section."""
    counts = link_counts(notices, companies, *geography.MUNICIPALITY_KEY)
    classified = with_hierarchy(counts, hierarchy, spread_by="link_key").dropna(
        subset="cod_secao"
    )
    municipality_counts = salted_join(
        classified,
        geography.prepare_municipalities(municipalities),
        geography.MUNICIPALITY_KEY,
        "inner",
        spread_by="link_key",
    )
    # Safe to collect: the hierarchy is a fixed classification of about twenty sections.
    sections = hierarchy.agg(sort_array(collect_set("cod_secao"))).first()[0]
    shares = [
        total("n", col("cod_secao") == section) / total("n") for section in sections
    ]
    profiles = materialize(
        municipality_counts.groupBy("code_muni").agg(
            total("n").alias("n_records"),
            array(*shares).cast("array<double>").alias("profile"),
        )
    )
    return profiles.join(cluster_points(profiles, "profile", k), "profile").select(
        "code_muni", "n_records", "cluster", "distance"
    )
