"""Technical validation of the release: published quality reports and summary checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from vinculo.jobs import publishing
from vinculo.jobs.workspace import Workspace
from vinculo.operators.aggregates import union_by_name
from vinculo.plans import profile, reports
from vinculo.plans.reports import (
    count_notices_by_id,
    count_linked_notices,
    count_notices,
    count_release_rows,
)

_STACKED_COLUMN_NAMES = {
    "total_rows": "n",
    "rows_with_primary_cnae": "n_with_primary_cnae",
    "rows_without_primary_cnae": "n_without_primary_cnae",
}


def publish_validation_reports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the release and its three quality reports, and return the union of the written reports.

    All files are derived from the same stored release. In the result, ``report`` identifies each
    row's source file, and columns missing from a report are null.
    """
    work = Workspace(spark, data_dir, out_dir)
    release_df = publishing.release(work, work.companies, work.hierarchy)
    publishing.release_csv(work, release_df)
    publishers = {
        publishing.ID_VALIDITY: publishing.id_validity,
        publishing.COVERAGE: publishing.coverage,
        publishing.COVERAGE_BY_YEAR_STATE: publishing.coverage_by_year_state,
    }
    report_dfs = []
    for name, publish in publishers.items():
        publish(work, count_release_rows(release_df))
        report_df = work.output(name).read().withColumnsRenamed(_STACKED_COLUMN_NAMES)
        report_dfs.append(report_df.withColumn("report", lit(name)))
    key_cols = ("report", "year", "state_abbr", "n_raw", "n_pad", "valid_pad")
    return union_by_name(*report_dfs).select(
        *key_cols, *_STACKED_COLUMN_NAMES.values(), "prop_with_primary_cnae"
    )


def cnpj_validity_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish notice counts by id length and check digit validity.

    ``n_raw`` is the number of digits in the id, and ``n_pad`` is the number after restoring a single
    missing leading zero. Missing ids form one group with null keys.
    """
    work = Workspace(spark, data_dir, out_dir)
    return publishing.id_validity(work, count_notices(work.notices, "taxpayer_id"))


def coverage_overall(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the number of notices that have a primary CNAE code.

    This single-row report is the main linkage quality metric. Any non-empty code counts, even if it
    is not in the hierarchy.
    """
    work = Workspace(spark, data_dir, out_dir)
    return publishing.coverage(work, count_linked_notices(work.notices, work.coded_ids))


def coverage_by_year_state(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the proportion of notices with a primary CNAE code, by year and state.

    Shows the years and states in which an analysis by industry would miss notices. State values are
    not normalized, so a missing or misspelled state forms its own group.
    """
    work = Workspace(spark, data_dir, out_dir)
    counts_df = count_linked_notices(work.notices, work.coded_ids, "ano", "state_abbr")
    return publishing.coverage_by_year_state(work, counts_df)


def data_dictionary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish each release column's type, description and an example value.

    The example is the column's minimum value, so it is deterministic across runs.
    """
    work = Workspace(spark, data_dir, out_dir)
    count_dfs = profile.build_release_counts(
        work.notices, work.companies, work.hierarchy
    )
    return publishing.data_dictionary(work, *count_dfs)


def completeness_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in each release column by year.

    Returns one row per year and column. Nulls and empty strings count as missing; spaces, ``NA``
    and zero do not.
    """
    work = Workspace(spark, data_dir)
    count_dfs = profile.build_release_counts(
        work.notices, work.companies, work.hierarchy
    )
    return profile.compute_completeness_by_year(*count_dfs)


def validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize id integrity, match rates, municipality codes and notice numbers in one row.

    The next five jobs return these metrics separately. Distinct counts treat null as one value.
    """
    work = Workspace(spark, data_dir)
    return reports.validation_summary(work.notices, work.coded_ids)


def cnpj_integrity_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the notices whose padded id has 14 digits, and the distinct ids."""
    return _compute_id_checks(spark, data_dir).select(
        "total_rows", "rows_with_14_digits", "prop_with_14_digits", "unique_cnpjs"
    )


def match_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the proportion of notices matched to a primary CNAE code."""
    return _compute_id_checks(spark, data_dir).select(
        "total_rows", "matched_rows", "prop_matched_rows"
    )


def unique_match_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the proportion of distinct raw ids matched to a primary CNAE code."""
    return _compute_id_checks(spark, data_dir).select(
        "total_unique", "matched_unique", "prop_unique"
    )


def geo_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the notices without a municipality code."""
    notices_df = Workspace(spark, data_dir).notices
    return reports.check_geographic_completeness(
        count_notices(notices_df, "municipality_code")
    )


def key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct notice numbers and the rows with a duplicate number."""
    notices_df = Workspace(spark, data_dir).notices
    return reports.check_notice_number_uniqueness(
        count_notices(notices_df, "infraction_notice_number")
    )


def _compute_id_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    work = Workspace(spark, data_dir)
    return reports.check_ids(count_notices_by_id(work.notices, work.coded_ids))
