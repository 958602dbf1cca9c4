"""Jobs that build the tables for the release's charts and maps, usable with any plotting tool."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vinculo.jobs.workspace import Workspace
from vinculo.plans import geography, reports
from vinculo.plans.reports import count_linked_notices, count_notices


def records_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count notices per year, ordered by year."""
    return reports.records_per_year(
        count_notices(Workspace(spark, data_dir).notices, "ano")
    )


def coverage_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each year's share of notices with a primary code, including years where it is 0."""
    workspace = Workspace(spark, data_dir)
    return reports.coverage_by_year(
        count_linked_notices(workspace.notices, workspace.coded_ids, "ano")
    )


def annual_match_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yearly count and share of notices with a primary code, omitting zero counts."""
    workspace = Workspace(spark, data_dir)
    return reports.annual_match_share(
        count_linked_notices(workspace.notices, workspace.coded_ids, "ano")
    )


def top_cnae_sections(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """List the top ``k`` industry sections by notice count, in descending order.

    Sections are grouped by name as stored, and ties are broken by that name.
    """
    workspace = Workspace(spark, data_dir)
    counts_df = count_linked_notices(
        workspace.notices, workspace.companies, hierarchy=workspace.hierarchy
    )
    return reports.get_top_sections(counts_df, k)


def state_counts_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every state with its geometry and notice count.

    States without notices get a null count, so that maps leave them blank. Notices with an unknown
    state are excluded.
    """
    workspace = Workspace(spark, data_dir)
    return reports.state_counts(
        count_notices(workspace.notices, "state_abbr"), workspace.table("states")
    )


def municipality_layer(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a map layer of every municipality with its geometry, notices, ids and years.

    The release contains only municipality codes; this joins the geometries back in. Municipalities
    without notices have null metrics.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    layer_df = geography.build_municipality_layer(
        workspace.notices, workspace.table("municipalities")
    )
    return workspace.publish_table("municipality_layer", layer_df)


def hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge adjacent municipalities with twice the mean notice count into hotspot regions.

    Returns one row per such municipality, with its region's smallest code, size and notices.
    Geometries are adjacent if they share a vertex, including across state borders.
    """
    workspace = Workspace(spark, data_dir)
    return geography.find_hotspot_regions(
        workspace.notices, workspace.table("municipalities")
    )
