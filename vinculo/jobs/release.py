"""Jobs that build and export the release."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vinculo import schemas
from vinculo.jobs import publishing
from vinculo.jobs.workspace import Workspace
from vinculo.plans import release
from vinculo.plans.hierarchy import prepare_hierarchy
from vinculo.plans.notices import FIRST_YEAR, LAST_YEAR
from vinculo.plans.registry import prepare_companies
from vinculo.runtime.scratch import materialize
from vinculo.sources.csv_files import read_by_manifest
from vinculo.sources.outputs import MANIFEST_FILE


def build_release(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Join corporate notices to the registry, municipalities and hierarchy, and write the release.

    The release has one row per notice, 26 columns with English names, and a ``record_id`` assigned
    in source order. Unmatched lookups produce nulls and never drop a row.
    """
    work = Workspace(spark, data_dir, out_dir, years=(first_year, last_year))
    return publishing.release(
        work, work.companies, work.hierarchy, work.table("municipalities")
    )


def release_from_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    encoding: str = "UTF-8",
) -> DataFrame:
    """Build, write and export the release from the raw registry and hierarchy files.

    Rows and ids match those of ``build_release``; only the industry columns can differ. Malformed
    lines are quarantined, so a later valid line with the same key is used instead.
    """
    work = Workspace(spark, data_dir, out_dir, encoding)
    companies_df = prepare_companies(publishing.registry_records(work))
    hierarchy_df = prepare_hierarchy(publishing.hierarchy_records(work))
    release_df = publishing.release(work, companies_df, hierarchy_df)
    publishing.publish_ordered_release_csv(work, release_df)
    return release_df


def export_release_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the release as gzip CSV and return the data read back from the files.

    All values round-trip except the string ``NA``, which is read back as null. File order is not
    guaranteed, which avoids materializing the rows first; use ``export_release_in_order`` if order
    matters.
    """
    work = Workspace(spark, data_dir, out_dir)
    release_df = release.build_release(work.notices, work.companies, work.hierarchy)
    return publishing.release_csv(work, release_df)


def export_release_in_order(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the release as gzip CSV in record order, with a manifest of the current files.

    Returns the records as an external consumer would read them via ``release_csv/MANIFEST.txt``,
    each with its ``position`` in read order and the ``part_no`` of its file.
    """
    work = Workspace(spark, data_dir, out_dir)
    release_df = release.build_release(work.notices, work.companies, work.hierarchy)
    publishing.publish_ordered_release_csv(work, materialize(release_df))
    manifest_path = f"{work.output(publishing.RELEASE_CSV).folder}/{MANIFEST_FILE}"
    return read_by_manifest(spark, manifest_path, schemas.RELEASE)


def assign_record_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive, deterministic record ids to all snapshot rows in source order.

    The ids depend only on ``src_order``, not on how the table is stored or partitioned.
    """
    infractions_df = Workspace(spark, data_dir).table("infractions")
    return release.with_record_id(infractions_df.select("src_order"))
