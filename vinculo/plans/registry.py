"""Prepare the company registry and join notices to it by exact key.

*Companies* is the registry deduplicated by ``link_key``, as returned by ``prepare_companies``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, min_by, when

from vinculo import schemas
from vinculo.functions.cnae import normalize_cnae
from vinculo.functions.cnpj import link_key, normalize_cnpj
from vinculo.functions.text import empty_to_null, is_present
from vinculo.operators.aggregates import count_by
from vinculo.operators.dedup import keep_first
from vinculo.operators.joins import join_on, prune_lookup_table, salted_join
from vinculo.operators.temporal import as_of, build_validity_periods
from vinculo.runtime.scratch import materialize_if_expensive

JOIN_KEY = ("link_key",)


def registry_key() -> Column:
    """Return the ``link_key`` of a raw registry row, treating an empty ID as missing."""
    return link_key(normalize_cnpj(empty_to_null("cnpj_receita"))).alias("link_key")


def drop_missing_ids(registry: DataFrame) -> DataFrame:
    """Drop registry rows without an ID, so that notices without one stay unmatched."""
    return registry.filter(is_present("cnpj_receita"))


def standardize_registry(registry: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the source order, join key, industry codes (null if empty) and ``extra_cols``."""
    code_cols = (empty_to_null(name).alias(name) for name in schemas.INDUSTRY_CODES)
    return registry.select("src_order", registry_key(), *code_cols, *extra_cols)


def prepare_companies(registry: DataFrame) -> DataFrame:
    """Deduplicate the registry by normalized ID, keeping the codes from each ID's first row."""
    return keep_first(standardize_registry(registry), JOIN_KEY, "src_order").drop(
        "src_order"
    )


def prepare_coded_ids(registry: DataFrame) -> DataFrame:
    """Return the companies that have a primary code, with a placeholder instead of the code.

    Coverage reports only need to know that a code exists. Picking a string per ID makes Spark sort
    the registry twice, whereas picking a boolean uses hash aggregation.
    """
    grouped = standardize_registry(registry).groupBy(*JOIN_KEY)
    coded_ids = grouped.agg(min_by(is_coded(), "src_order").alias("coded")).filter(
        "coded"
    )
    return coded_ids.select(*JOIN_KEY, lit("present").alias("cnae_fiscal_principal"))


def to_lookup_table(companies: DataFrame) -> DataFrame:
    """Convert companies to the published lookup table, keyed by a nullable ``cnpj_receita``."""
    renamed = companies.withColumnRenamed("link_key", "cnpj_receita")
    return renamed.withColumn("cnpj_receita", empty_to_null("cnpj_receita"))


def from_lookup_table(lookup_table: DataFrame) -> DataFrame:
    """Convert the published lookup table back to companies."""
    return lookup_table.select(
        link_key("cnpj_receita").alias("link_key"), *schemas.INDUSTRY_CODES
    )


def link_notices(
    notices: DataFrame, companies: DataFrame, census: DataFrame | None = None
) -> DataFrame:
    """Add each notice's industry codes and ``match_base_full``, true if its ID is registered."""
    return _resolve_match_flag(
        salted_join(
            notices,
            _with_match_marker(companies),
            JOIN_KEY,
            spread_by="src_order",
            census=census,
        )
    )


def link_counts(
    notices: DataFrame, companies: DataFrame, *group_cols: Column | str
) -> DataFrame:
    """Count notices (``n``) per ID and ``group_cols``, then join the counts to companies.

    Reports use this to avoid skew: each company shrinks to one row per group before any shuffle.
    ``group_cols`` must be low-cardinality; an ID can have as many names or raw formats as notices.
    """
    pruned_companies = prune_lookup_table(companies, notices, JOIN_KEY)
    return _resolve_match_flag(
        join_on(
            count_by(notices, *JOIN_KEY, *group_cols),
            _with_match_marker(pruned_companies),
            JOIN_KEY,
        )
    )


def is_coded() -> Column:
    """Return whether a linked row has a primary industry code."""
    return col("cnae_fiscal_principal").isNotNull()


def filter_registry_by_notices(registry: DataFrame, notices: DataFrame) -> DataFrame:
    """Return only the raw registry rows whose ID appears in ``notices``."""
    notice_keys = materialize_if_expensive(notices.select(*JOIN_KEY).distinct())
    keyed_registry = registry.select(
        "src_order", *schemas.REGISTRY_FIELDS, registry_key()
    )
    return salted_join(
        keyed_registry, notice_keys, JOIN_KEY, "left_semi", spread_by="src_order"
    ).drop(*JOIN_KEY)


def build_code_history(registry: DataFrame) -> DataFrame:
    """Build the validity periods of each ID's primary codes."""
    periods = build_validity_periods(
        _get_codes_by_edition(registry),
        "link_key",
        "data_referencia",
        "primary_cnae_code",
        "n_editions",
    )
    return periods.withColumnRenamed("link_key", "cnpj_pad")


def link_as_of(notices: DataFrame, registry: DataFrame) -> DataFrame:
    """Look up the company's primary code as of each notice date, falling back to its earliest."""
    keys = ["link_key", "data_auto"]
    company_dates = notices.select(*keys).distinct()
    codes_as_of = as_of(
        company_dates,
        _get_codes_by_edition(registry),
        "link_key",
        "data_auto",
        "data_referencia",
    )
    basis = (
        when(col("data_referencia").isNull(), "none")
        .when(col("data_referencia") <= col("data_auto"), "as_of")
        .otherwise("earliest")
    )
    linked = salted_join(
        notices.select("src_order", *keys), codes_as_of, keys, spread_by="src_order"
    )
    return linked.select(
        "src_order", basis.alias("basis"), "data_referencia", "primary_cnae_code"
    )


def _get_codes_by_edition(registry: DataFrame) -> DataFrame:
    """Return one primary code per ID and registry edition date."""
    dated_rows = drop_missing_ids(registry).filter(col("data_referencia").isNotNull())
    primary_codes = dated_rows.select(
        "src_order",
        registry_key(),
        "data_referencia",
        normalize_cnae("cnae_fiscal_principal").alias("primary_cnae_code"),
    )
    return keep_first(primary_codes, ["link_key", "data_referencia"], "src_order").drop(
        "src_order"
    )


def _with_match_marker(companies: DataFrame) -> DataFrame:
    return companies.withColumn("match_base_full", lit(True))


def _resolve_match_flag(linked: DataFrame) -> DataFrame:
    return linked.withColumn("match_base_full", col("match_base_full").isNotNull())
