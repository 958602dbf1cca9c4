"""Data quality checks for inconsistencies within and between sources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    min_by,
    struct,
    when,
    zeroifnull,
)

from vinculo.functions.cnae import cnae_division, normalize_cnae
from vinculo.functions.numbers import total
from vinculo.functions.text import empty_to_null
from vinculo.operators.aggregates import count_by, with_proportion
from vinculo.operators.joins import join_on
from vinculo.plans.hierarchy import explode_codes
from vinculo.plans.registry import JOIN_KEY, registry_key


def find_registry_conflicts(registry: DataFrame, notices: DataFrame) -> DataFrame:
    """Return IDs with conflicting primary CNAE codes, with the retained code and notice count."""
    conflicts = (
        registry.groupBy(
            registry_key(), normalize_cnae("cnae_fiscal_principal").alias("code")
        )
        .agg(count("*").alias("n"), F.min("src_order").alias("src_order"))
        .groupBy(*JOIN_KEY)
        .agg(
            total("n").alias("n_rows"),
            count("*").alias("n_codes"),
            min_by("code", "src_order").alias("kept_code"),
        )
        .filter(col("n_codes") > 1)
    )
    return join_on(conflicts, count_by(notices, *JOIN_KEY), JOIN_KEY).select(
        empty_to_null("link_key").alias("cnpj_pad"),
        "n_rows",
        "n_codes",
        "kept_code",
        zeroifnull("n").alias("n_notices"),
    )


def find_duplicate_notice_numbers(notices: DataFrame) -> DataFrame:
    """Return duplicate notice numbers with their counts of distinct versions and companies."""
    versions = notices.groupBy(
        "num_ai", *JOIN_KEY, "data_auto", "cpf_cnpj", "situacao_debito", "valor_auto"
    ).agg(count("*").alias("n"), F.min("src_order").alias("src_order"))
    return (
        versions.groupBy("num_ai")
        .agg(
            total("n").alias("n_rows"),
            count("*").alias("n_versions"),
            count_distinct(*JOIN_KEY).alias("n_ids"),
            F.min("src_order").alias("first_src_order"),
        )
        .filter(col("n_rows") > 1)
    )


def find_unknown_codes(registry: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Return registry codes missing from the hierarchy, with primary and secondary usage counts."""
    usage_counts = (
        explode_codes(registry)
        .groupBy("code")
        .agg(
            count_if("is_primary").alias("n_primary"),
            count_if(~col("is_primary")).alias("n_secondary"),
        )
    )
    return join_on(
        usage_counts,
        hierarchy.select(col("cod_cnae").alias("code")),
        ["code"],
        "left_anti",
    )


def summarize_code_agreement(
    companies: DataFrame, establishments: DataFrame
) -> DataFrame:
    """Count IDs found in only one registry, and shared IDs by level of CNAE code agreement."""
    code_struct = struct(normalize_cnae("cnae_fiscal_principal").alias("code"))
    joined = join_on(
        companies.select(*JOIN_KEY, code_struct.alias("company")),
        establishments.select(*JOIN_KEY, code_struct.alias("establishment")),
        JOIN_KEY,
        "full",
    )
    company_code = col("company.code")
    establishment_code = col("establishment.code")
    outcome = (
        when(col("establishment").isNull(), "registry_only")
        .when(col("company").isNull(), "establishments_only")
        .when(company_code.isNull() | establishment_code.isNull(), "code_missing")
        .when(company_code == establishment_code, "same_code")
        .when(
            cnae_division(company_code) == cnae_division(establishment_code),
            "same_division",
        )
        .otherwise("different")
    )
    return with_proportion(count_by(joined, outcome.alias("outcome")))
