"""Legal provisions cited in notices, aggregated by industry."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, posexplode

from vinculo.functions.citations import citation_parts, extract_citations
from vinculo.operators.columns import with_column_once
from vinculo.operators.joins import salted_join
from vinculo.plans.hierarchy import with_hierarchy
from vinculo.plans.registry import JOIN_KEY, link_notices
from vinculo.runtime.scratch import materialize

_SECTION_COLUMN = "cnae_section_code"


def count_provisions_by_section(
    notices: DataFrame, companies: DataFrame, hierarchy: DataFrame
) -> DataFrame:
    """Count the records citing each provision per section, with their ``share`` and ``lift``.

    The legal text is parsed once. Counting first citations also gives the record count, so all
    denominators are derived from the same aggregate.
    """
    with_citations = with_column_once(
        notices, "citations", extract_citations("enquadramento_legal")
    )
    linked = link_notices(with_citations, companies, census=notices.select(*JOIN_KEY))
    counts = materialize(
        with_hierarchy(linked, hierarchy)
        .select("cod_secao", posexplode("citations").alias("place", "citation"))
        .groupBy(col("cod_secao").alias(_SECTION_COLUMN), "citation")
        .agg(
            count("*").alias("n_records"), count_if(col("place") == 0).alias("n_first")
        )
    )
    # Both windows have at most one row per section in each partition, so they stay small.
    section_totals = materialize(
        counts.groupBy(_SECTION_COLUMN)
        .agg(F.sum("n_first").alias("in_section"))
        .withColumn("in_release", F.sum("in_section").over(Window.partitionBy()))
    )
    share = col("n_records") / col("in_section")
    baseline_share = F.sum("n_records").over(Window.partitionBy("citation")) / col(
        "in_release"
    )
    return salted_join(
        counts,
        section_totals,
        [_SECTION_COLUMN],
        spread_by="citation",
        match_nulls=True,
    ).select(
        *citation_parts("citation"),
        _SECTION_COLUMN,
        "n_records",
        share.alias("share"),
        (share / baseline_share).alias("lift"),
    )
