"""Jobs that merge new deliveries into stored tables and detect what they change.

The merge jobs initialize their table from the snapshot on the first run in an ``out_dir`` and
update it incrementally on later runs. Small deliveries are appended without rewriting the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from vinculo import schemas
from vinculo.jobs import publishing
from vinculo.jobs.workspace import Workspace
from vinculo.plans import establishments, registry, release, updates
from vinculo.plans.hierarchy import prepare_hierarchy
from vinculo.runtime.scratch import materialize
from vinculo.sources.delimited_files import (
    filter_accepted,
    screen_hierarchy,
    screen_registry,
)
from vinculo.sources.upsert_table import UpsertTable


def merge_registry_extract(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    encoding: str = "UTF-8",
) -> DataFrame:
    """Upsert the raw registry extract into the stored lookup table, without deleting rows.

    Returns one row per id, whose ``action`` is ``inserted``, ``updated``, ``unchanged``, or
    ``kept`` if the id is absent from the extract.
    """
    workspace = Workspace(spark, data_dir, out_dir, encoding)
    table = UpsertTable(workspace.output("company_lookup"), updates.latest_companies)
    if not table.output.exists():
        table.output.write(registry.to_lookup_table(workspace.companies))
    delivery_number = table.output.live_numbers()[-1]
    extract_df = registry.prepare_companies(publishing.registry_records(workspace))
    changes_df = updates.compute_company_changes(
        registry.from_lookup_table(table.read()), extract_df, delivery_number
    )
    merged_df = table.merge(registry.to_lookup_table(changes_df)).read()
    action = when(col("delivery") == delivery_number, col("action")).otherwise("kept")
    return merged_df.withColumn("action", action).drop("delivery")


def merge_notice_updates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert later deliveries into the stored notices, keeping only the latest version of each.

    Versions are ordered by report time, so a stale delivery never overwrites a newer row.
    ``origin`` and ``origin_id`` identify the source of each retained row.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    table = UpsertTable(
        workspace.output("current_notices"),
        updates.latest_versions,
        bucket_by=schemas.NOTICE_KEY,
    )
    if not table.output.exists():
        table.merge(updates.get_snapshot_versions(workspace.table("infractions")))
    return table.merge(
        updates.get_update_versions(workspace.table("infraction_updates"))
    ).read()


def append_release_increment(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append newly delivered notices to the stored release without changing existing rows or ids.

    New notices continue the id sequence in ``update_id`` order, and revisions of stored notices
    are ignored. Returns the full release.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    table = workspace.output(publishing.RELEASE)
    if not table.exists():
        publishing.release(workspace, workspace.companies, workspace.hierarchy)
    published_df = table.read()
    new_notices_df = materialize(
        updates.find_new_notices(
            workspace.table("infraction_updates"),
            workspace.table("infractions"),
            published_df,
        )
    )
    if new_notices_df.isEmpty():
        return published_df
    increment_df = release.build_release(
        new_notices_df,
        workspace.companies,
        workspace.hierarchy,
        first_number=published_df.count() + 1,
    )
    return table.write(increment_df, append=True).read()


def relink_release(
    spark: SparkSession, data_dir: str, encoding: str = "UTF-8"
) -> DataFrame:
    """List the records that the raw registry extract and hierarchy would reclassify.

    This previews the impact of new lookup tables before they are adopted. The ``change`` is
    ``gained``, ``lost``, ``recoded`` or ``section_changed``.
    """
    workspace = Workspace(spark, data_dir, encoding=encoding)
    new_companies_df = registry.prepare_companies(
        filter_accepted(screen_registry(workspace.table("registry_lines")))
    )
    new_hierarchy_df = prepare_hierarchy(
        filter_accepted(screen_hierarchy(workspace.table("cnae_lines")))
    )
    return release.find_reclassified_records(
        workspace.notices,
        workspace.companies,
        workspace.hierarchy,
        new_companies_df,
        materialize(new_hierarchy_df),
    )


def establishment_changes(
    spark: SparkSession, data_dir: str, encoding: str = "UTF-8"
) -> DataFrame:
    """Diff the dump against the stored delivery, listing added, removed and changed ids.

    Compares status, primary code and state, with old and new values side by side. Differences in
    leading zeros are ignored.
    """
    workspace = Workspace(spark, data_dir, encoding=encoding)
    records_df = filter_accepted(workspace.dump.screened())
    return establishments.diff_establishments(
        workspace.establishments, establishments.deduplicate_dump_records(records_df)
    )


def registry_code_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each company's primary code from the registry's versions.

    Each validity period ends where the next begins, and the last is open-ended. Undated rows are
    skipped.
    """
    return registry.build_code_history(Workspace(spark, data_dir).table("registry"))
