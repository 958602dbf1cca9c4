"""Municipality and state geography. Notices join to municipalities on the exact code string."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    explode,
    lit,
    regexp_extract,
    substring,
    trim,
    upper,
    when,
)

from vinculo.functions.geometry import wkb_vertices
from vinculo.functions.names import normalized_words
from vinculo.functions.numbers import total
from vinculo.functions.text import empty_to_null, is_present, first_non_null_name
from vinculo.operators.aggregates import count_by, with_proportion
from vinculo.operators.components import connected_components, with_component_totals
from vinculo.operators.joins import join_on, salted_join
from vinculo.runtime.scratch import materialize, materialize_if_expensive

MUNICIPALITY_KEY = ("codigo_municipio",)
GEOMETRY_COLUMN = "geom"


def prepare_municipalities(municipalities: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the string join key used by notices, ``code_muni`` and ``extra_cols``."""
    join_key = col("code_muni").cast("string").alias("codigo_municipio")
    return municipalities.select(join_key, "code_muni", *extra_cols)


def build_boundaries(municipalities: DataFrame, states: DataFrame) -> DataFrame:
    """Union municipalities and states as ``level``, ``code``, ``name``, ``abbrev_state`` and geometry."""
    common_cols = ("abbrev_state", GEOMETRY_COLUMN)
    municipality_boundaries = prepare_municipalities(
        municipalities, "name_muni", *common_cols
    )
    return (
        municipality_boundaries.select(
            lit("municipality"), *MUNICIPALITY_KEY, "name_muni", *common_cols
        )
        .union(states.select(lit("state"), "abbrev_state", "name_state", *common_cols))
        .toDF("level", "code", "name", *common_cols)
    )


def with_municipality(notices: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Add ``code_muni`` and, if available, the geometry. Both are null for unmatched codes."""
    geometry_cols = (
        [GEOMETRY_COLUMN] if GEOMETRY_COLUMN in municipalities.columns else []
    )
    return salted_join(
        notices,
        prepare_municipalities(municipalities, *geometry_cols),
        MUNICIPALITY_KEY,
        spread_by="src_order",
    )


def without_geometry(df: DataFrame) -> DataFrame:
    """Drop the geometry column if present."""
    return df.drop(GEOMETRY_COLUMN)


def build_municipality_layer(
    notices: DataFrame, municipalities: DataFrame
) -> DataFrame:
    """Return each municipality's geometry and notice statistics (null if it has no notices)."""
    notice_stats = notices.groupBy(*MUNICIPALITY_KEY).agg(
        count("*").alias("n_records"),
        count_distinct("cnpj_pad").alias("n_ids"),
        F.min("ano").alias("first_year"),
        F.max("ano").alias("last_year"),
    )
    return join_on(
        prepare_municipalities(municipalities, "abbrev_state", GEOMETRY_COLUMN),
        notice_stats,
        MUNICIPALITY_KEY,
    ).select(
        "code_muni",
        "abbrev_state",
        "n_records",
        "n_ids",
        "first_year",
        "last_year",
        GEOMETRY_COLUMN,
    )


def audit_municipality_codes(
    notices: DataFrame, municipalities: DataFrame
) -> DataFrame:
    """Count notices per state whose code is valid, missing, unknown or from another state."""
    counts = count_by(notices, col("uf").alias("state_abbr"), *MUNICIPALITY_KEY)
    findings = (
        join_on(
            counts,
            prepare_municipalities(municipalities, "abbrev_state"),
            MUNICIPALITY_KEY,
        )
        .groupBy("state_abbr", _code_status().alias("finding"))
        .agg(F.sum("n").alias("n"), count(*MUNICIPALITY_KEY).alias("n_codes"))
    )
    return with_proportion(findings, "state_abbr")


def suggest_municipality_codes(
    notices: DataFrame, municipalities: DataFrame
) -> DataFrame:
    """Suggest the most likely municipality for each notice with an unmatched code.

    Matches are tried in priority order: the code without spaces, leading zeros and ``.0``; the
    legacy six-digit code; and the name within the state. Ambiguous matches are ignored.
    """
    cleaned_code = regexp_extract(trim("codigo_municipio"), r"\A0*([0-9]+)(\.0+)?\z", 1)
    match_keys = {
        "reformatted": (cleaned_code, col("codigo_municipio")),
        "six_digits": (cleaned_code, substring("codigo_municipio", 1, 6)),
        "name_in_state": (
            _place_key("nome_municipio", "uf"),
            _place_key("name_muni", "abbrev_state"),
        ),
    }
    lookup = prepare_municipalities(municipalities, "name_muni", "abbrev_state")
    unmatched = salted_join(
        notices, lookup, MUNICIPALITY_KEY, "left_anti", spread_by="src_order"
    )
    unmatched = materialize_if_expensive(
        unmatched.select("src_order", *MUNICIPALITY_KEY, "nome_municipio", "uf")
    )

    suggestions = unmatched
    for method, (notice_key, lookup_key) in match_keys.items():
        unique_match = when(count("*") == 1, F.min("code_muni"))
        suggestions = salted_join(
            suggestions.withColumn("spelling", notice_key),
            lookup.groupBy(lookup_key.alias("spelling")).agg(
                unique_match.alias(method)
            ),
            ["spelling"],
            spread_by="src_order",
            census=unmatched.withColumn("spelling", notice_key),
        )
    return suggestions.select(
        "src_order",
        *MUNICIPALITY_KEY,
        first_non_null_name(*match_keys).alias("method"),
        coalesce(*match_keys).alias("code_muni"),
    )


def find_hotspot_regions(
    notices: DataFrame, municipalities: DataFrame, factor: int = 2
) -> DataFrame:
    """Group hotspots (at least ``factor`` times the mean notice count) that share a vertex into regions."""
    counts = count_by(notices, *MUNICIPALITY_KEY, name="n_records")
    municipality_counts = materialize(
        join_on(
            prepare_municipalities(municipalities, GEOMETRY_COLUMN),
            counts,
            MUNICIPALITY_KEY,
        )
    )
    n_municipalities, n_notices = municipality_counts.agg(
        count("*"), total("n_records")
    ).first()
    hotspots = municipality_counts.filter(
        col("n_records") * n_municipalities >= factor * n_notices
    )

    vertices = hotspots.select(
        "code_muni", explode(wkb_vertices(GEOMETRY_COLUMN)).alias("corner")
    )
    regions = connected_components(vertices, "code_muni", ["corner"])
    region_totals = with_component_totals(
        hotspots.drop(GEOMETRY_COLUMN), regions, "code_muni", "n_records"
    )
    return region_totals.select(
        "code_muni",
        "n_records",
        col("component").alias("region_id"),
        col("component_size").alias("region_size"),
        col("component_total").alias("region_records"),
    )


def _place_key(name_col: str, state_col: str) -> Column:
    normalized_name = empty_to_null(array_join(normalized_words(name_col), " "))
    return concat(normalized_name, lit("/"), empty_to_null(upper(trim(state_col))))


def _code_status() -> Column:
    return (
        when(~is_present(*MUNICIPALITY_KEY), "missing")
        .when(col("code_muni").isNull(), "unknown")
        .when(col("abbrev_state") == col("state_abbr"), "ok")
        .otherwise("other_state")
    )
