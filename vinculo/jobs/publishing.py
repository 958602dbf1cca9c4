"""Names, file formats and sort orders of the outputs shared by multiple jobs."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from contextlib import AbstractContextManager
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, desc, length, lit

from vinculo.functions.text import parse_record_id
from vinculo.jobs.workspace import Workspace
from vinculo.plans import establishments, profile, reports
from vinculo.plans.release import build_release
from vinculo.runtime.sizing import is_broadcastable
from vinculo.runtime.threads import alongside
from vinculo.sources import delimited_files
from vinculo.sources.file_order import (
    read_one_split_per_task,
    get_partition_start_numbers,
)
from vinculo.sources.repaired_files import (
    parse_repaired_files,
    repair_and_write_dump,
    write_repaired_files,
)

log = logging.getLogger(__name__)

REPAIRED_RECORDS = "repaired_records"
REPAIRED_FILES = "repaired_files"
REPAIRED_FILE_RECORDS = "repaired_file_records"
REPAIR_REPORT = "repair_report"
ESTABLISHMENT_RECORDS = "establishment_records"
ESTABLISHMENT_LOOKUP = "establishment_lookup"
ESTABLISHMENT_LINK = "establishment_link"
ESTABLISHMENT_LINK_TOTALS = "establishment_link_totals"
REGISTRY_RECORDS = "registry_records"
HIERARCHY_RECORDS = "hierarchy_records"
RELEASE = "release"
RELEASE_CSV = "release_csv"

# Published names of the quality reports and the data dictionary.
ID_VALIDITY = "diag_valid_cnpj"
COVERAGE = "qualidade_geral"
COVERAGE_BY_YEAR_STATE = "qualidade_ano_uf"
DATA_DICTIONARY = "data_dictionary"


def publish_repaired_dump(work: Workspace) -> DataFrame:
    """Write the repaired records as a table and semicolon-delimited files, plus a per-file report."""
    repaired_df = work.publish_table(REPAIRED_RECORDS, work.dump.repaired())
    with _dump_report_context(work), work.output(REPAIRED_FILES).new_version() as path:
        write_repaired_files(repaired_df, path)
    return repaired_df


def repaired_file_records(work: Workspace, repaired_dir: str | None) -> DataFrame:
    """Parse semicolon-delimited files, write valid and rejected records, and return the valid ones.

    If ``repaired_dir`` is None, the files are first generated by repairing the dump.
    """
    if repaired_dir is None:
        with _dump_report_context(work), work.output(
            REPAIRED_FILES
        ).new_version() as repaired_dir:
            repair_and_write_dump(work.dump, repaired_dir)
    output = parse_repaired_files(
        work.spark, repaired_dir, work.output(REPAIRED_FILE_RECORDS)
    )
    return delimited_files.read_accepted(output)


def establishment_records(
    work: Workspace, repaired_df: DataFrame | None = None
) -> DataFrame:
    """Write the parsed dump with its rejects and trailing fragments, and return the valid records."""
    if repaired_df is None:
        work.dump.warn_of_tails()
    return _publish_valid_records(
        work, ESTABLISHMENT_RECORDS, work.dump.screened(repaired_df)
    )


def establishment_lookup(work: Workspace, records_df: DataFrame) -> DataFrame:
    """Deduplicate the parsed dump and write a lookup table with one row per establishment."""
    lookup_df = establishments.to_lookup_table(
        establishments.deduplicate_dump_records(records_df)
    )
    return work.publish_table(ESTABLISHMENT_LOOKUP, lookup_df)


def establishment_link(work: Workspace, records_df: DataFrame) -> DataFrame:
    """Join corporate rows to the parsed dump, and write the result with pre- and post-join counts."""
    infractions_df = work.table("infractions")
    lookup_df = establishment_lookup(work, records_df)
    link = establishments.EstablishmentLink(infractions_df, lookup_df)
    linked_df = work.publish_table(ESTABLISHMENT_LINK, link.rows)
    totals = link.totals()
    log.info("linked: %s", totals)
    count_cols = (
        lit(count).cast("bigint").alias(name) for name, count in totals.items()
    )
    work.output(ESTABLISHMENT_LINK_TOTALS).write_csv(
        work.spark.range(0, 1, 1, 1).select(*count_cols)
    )
    return linked_df


def registry_records(work: Workspace) -> DataFrame:
    """Write the parsed registry extract with its rejects, and return the valid records."""
    validated_df = delimited_files.screen_registry(work.table("registry_lines"))
    return _publish_valid_records(work, REGISTRY_RECORDS, validated_df)


def hierarchy_records(work: Workspace) -> DataFrame:
    """Write the parsed hierarchy file with its rejects, and return the valid records."""
    validated_df = delimited_files.screen_hierarchy(work.table("cnae_lines"))
    return _publish_valid_records(work, HIERARCHY_RECORDS, validated_df)


def release(
    work: Workspace,
    companies: DataFrame,
    hierarchy: DataFrame,
    municipalities: DataFrame | None = None,
) -> DataFrame:
    """Build and write the release table, which reports and incremental loads read."""
    release_df = build_release(work.notices, companies, hierarchy, municipalities)
    return work.publish_table(RELEASE, release_df)


def release_csv(
    work: Workspace, release_df: DataFrame, ranks: Mapping[int, int] | None = None
) -> DataFrame:
    """Write the release as gzip CSV and return the data read back from the files."""
    return (
        work.output(RELEASE_CSV)
        .write_csv(release_df, compression="gzip", ranks=ranks)
        .read()
    )


def publish_ordered_release_csv(work: Workspace, release_df: DataFrame) -> DataFrame:
    """Export a complete stored release via ``release_csv``, with a manifest in record number order.

    A release is built in contiguous ranges of record numbers, so each file is converted separately
    and only the manifest is sorted. Falls back to a global sort if the rows are not laid out that
    way, or if the release is small enough to fit in a few files.
    """
    if not is_broadcastable(release_df):
        splits_df = read_one_split_per_task(release_df)
        if start_numbers := get_partition_start_numbers(
            splits_df, parse_record_id("record_id")
        ):
            return release_csv(work, splits_df, start_numbers)
    return release_csv(work, release_df.orderBy(length("record_id"), "record_id"))


def id_validity(work: Workspace, tally: DataFrame) -> DataFrame:
    """Write the id validity report, sorted by descending count."""
    sort_cols = [desc("n"), asc_nulls_last("n_raw"), "valid_pad"]
    return work.publish_report(ID_VALIDITY, reports.id_validity(tally), sort_cols)


def coverage(work: Workspace, tally: DataFrame) -> DataFrame:
    """Write the single-row overall coverage report."""
    return work.publish_report(COVERAGE, reports.coverage_overall(tally))


def coverage_by_year_state(work: Workspace, tally: DataFrame) -> DataFrame:
    """Write the coverage report sorted by year and state, with nulls last."""
    sort_cols = [asc_nulls_last("year"), asc_nulls_last("state_abbr")]
    return work.publish_report(
        COVERAGE_BY_YEAR_STATE, reports.coverage_by_year_state(tally), sort_cols
    )


def data_dictionary(work: Workspace, *dfs: DataFrame) -> DataFrame:
    """Write the data dictionary of the release, in column order."""
    return work.publish_report(DATA_DICTIONARY, profile.data_dictionary(*dfs))


def _dump_report_context(work: Workspace) -> AbstractContextManager[None]:
    """Warn about trailing fragments and write the repair report concurrently with a ``with`` block."""
    write_report = partial(work.output(REPAIR_REPORT).write_csv, work.dump.report())
    return alongside(work.spark, work.dump.warn_of_tails, write_report)


def _publish_valid_records(
    work: Workspace, name: str, validated_df: DataFrame
) -> DataFrame:
    output = delimited_files.write_parsed_records(validated_df, work.output(name))
    return delimited_files.read_accepted(output)
