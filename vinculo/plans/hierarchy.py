"""The CNAE industry hierarchy: subclass, class, group, division and section."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, concat, posexplode

from vinculo import schemas
from vinculo.functions.cnae import normalize_cnae, parse_secondary_codes
from vinculo.functions.text import empty_to_null
from vinculo.operators.dedup import keep_first
from vinculo.operators.joins import salted_join

_PRIMARY_CODE_COLUMN = "cnae_fiscal_principal"


def prepare_hierarchy(raw_hierarchy: DataFrame) -> DataFrame:
    """Keep the first row per zero-padded subclass code. Higher-level codes are not padded."""
    cleaned = raw_hierarchy.select(
        "src_order",
        normalize_cnae("cod_cnae").alias("cod_cnae"),
        *(empty_to_null(name).alias(name) for name in schemas.HIERARCHY_DESCRIPTORS),
    )
    return keep_first(cleaned, ["cod_cnae"], "src_order").drop("src_order")


def with_hierarchy(
    df: DataFrame, hierarchy: DataFrame, spread_by: str = "src_order"
) -> DataFrame:
    """Zero-pad the primary code and join the hierarchy columns (null for unmatched codes)."""
    padded = df.withColumn(_PRIMARY_CODE_COLUMN, normalize_cnae(_PRIMARY_CODE_COLUMN))
    lookup = hierarchy.withColumn(_PRIMARY_CODE_COLUMN, col("cod_cnae"))
    return salted_join(
        padded, lookup, [_PRIMARY_CODE_COLUMN], spread_by=spread_by, match_nulls=True
    )


def explode_codes(df: DataFrame) -> DataFrame:
    """Explode the primary and distinct secondary codes into ``code``, flagged by ``is_primary``."""
    codes = concat(
        array(normalize_cnae(_PRIMARY_CODE_COLUMN)),
        parse_secondary_codes("cnae_fiscal_secundaria"),
    )
    return (
        df.select("*", posexplode(codes).alias("_place", "code"))
        .filter(col("code").isNotNull())
        .withColumn("is_primary", col("_place") == 0)
        .drop("_place")
    )
