"""Jobs that measure linkage quality and find inconsistencies between sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vinculo.jobs.workspace import Workspace
from vinculo.plans import (
    audits,
    diagnostics,
    establishments,
    geography,
    identifiers,
    notices,
    reports,
)
from vinculo.plans.registry import prepare_companies, drop_missing_ids


def row_count_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all rows, and those that pass the company filter, the year filter and both.

    Returns a single row whose last count is the row count of the release.
    """
    return notices.row_count_funnel(Workspace(spark, data_dir).table("infractions"))


def match_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the registry match rate for notices and for distinct ids.

    A gap between the two rates means that unmatched companies have unusually many or few notices.
    A registry row counts as a match even if it has no code.
    """
    workspace = Workspace(spark, data_dir)
    return diagnostics.compute_match_rates(workspace.notices, workspace.companies)


def coverage_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure industry code coverage per standardized id instead of per notice.

    Returns a single row. Companies are weighted equally, regardless of how many notices or raw id
    variants they have.
    """
    workspace = Workspace(spark, data_dir)
    return reports.compute_id_coverage(
        reports.count_linked_notices(workspace.notices, workspace.coded_ids)
    )


def unmatched_examples(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """List the first ``k`` ids that were not linked to a primary code.

    Each raw id appears once, with its standardized form, in snapshot order.
    """
    workspace = Workspace(spark, data_dir)
    return diagnostics.unmatched_examples(workspace.notices, workspace.companies, k)


def link_failure_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count notices by year and by the stage at which classification fails.

    The ``outcome`` is ``no_id``, ``id_invalid``, ``not_in_registry``, ``code_missing``,
    ``code_unknown`` or ``classified``, which identifies the source that needs fixing.
    """
    workspace = Workspace(spark, data_dir)
    return diagnostics.count_failure_reasons(
        workspace.notices, workspace.companies, workspace.hierarchy
    )


def id_policy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how many notices each of the three padding policies would link.

    Returns one row per policy. Missing ids never match in this comparison.
    """
    workspace = Workspace(spark, data_dir)
    return diagnostics.compare_padding_policies(workspace.notices, workspace.companies)


def id_typo_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List registry ids that differ by one digit from an unmatched notice id.

    Returns one row per pair, with the ``position`` of the digit and the number of notices that a
    correction would link.
    """
    workspace = Workspace(spark, data_dir)
    return diagnostics.find_typo_candidates(workspace.notices, workspace.companies)


def frequent_link_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot join keys: ids and placeholders that account for a large share of all notices.

    An error in one of these ids affects every total, and they are the likeliest cause of join skew.
    """
    return diagnostics.find_frequent_keys(Workspace(spark, data_dir).notices)


def audit_sample(spark: SparkSession, data_dir: str, size: int = 25) -> DataFrame:
    """Draw a reproducible, weighted sample of coded and uncoded notices, stratified by state.

    Intended for manual review of links. The weights sum to the number of notices.
    """
    workspace = Workspace(spark, data_dir)
    return diagnostics.audit_sample(workspace.notices, workspace.companies, size)


def establishment_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows that match an establishment, and check that the join preserves the row count.

    Returns a single row. ``rows_if_repeats_kept`` shows the fan-out that deduplicating by id
    prevents.
    """
    workspace = Workspace(spark, data_dir)
    return establishments.audit_establishment_link(
        workspace.table("infractions"), workspace.establishments
    )


def notice_timeline_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag notices dated before their establishment opened or after it closed.

    These notices may be linked to the wrong company. Unparseable dates are not flagged.
    """
    workspace = Workspace(spark, data_dir)
    return establishments.find_timeline_conflicts(
        workspace.notices, workspace.establishments
    )


def registry_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids whose registry rows have conflicting primary codes, and the notices affected.

    Linkage keeps the first row per id. For these ids, a different deduplication rule would assign
    a different industry.
    """
    workspace = Workspace(spark, data_dir)
    return audits.find_registry_conflicts(
        workspace.table("registry"), workspace.notices
    )


def duplicate_notice_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate notice numbers, distinguishing exact copies, revisions and shared numbers.

    ``n_versions`` of 1 means exact copies, and ``n_ids`` above 1 means the number was assigned to
    several companies.
    """
    return audits.find_duplicate_notice_numbers(Workspace(spark, data_dir).notices)


def municipality_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per state, the municipality codes that are missing, unknown or from another state.

    Missing and unknown codes are omitted from municipality maps. Shares sum to 1 within each state.
    """
    workspace = Workspace(spark, data_dir)
    return geography.audit_municipality_codes(
        workspace.notices, workspace.table("municipalities")
    )


def municipality_code_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a municipality for each notice whose code is missing or unknown.

    Returns one row per such notice, with the ``method`` that found a unique match, or ``none``.
    """
    workspace = Workspace(spark, data_dir)
    return geography.suggest_municipality_codes(
        workspace.notices, workspace.table("municipalities")
    )


def entity_type_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find individuals misclassified as companies, and vice versa.

    Returns one row per snapshot row whose id contradicts its declared type. Individuals
    misclassified as companies would be exposed in the release.
    """
    return identifiers.find_taxpayer_type_conflicts(
        Workspace(spark, data_dir).table("infractions")
    )


def unknown_cnae_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the registry's primary and secondary codes that are missing from the hierarchy.

    Returns one row per padded code, with the number of registry rows that use it in either role.
    """
    workspace = Workspace(spark, data_dir)
    return audits.find_unknown_codes(workspace.table("registry"), workspace.hierarchy)


def source_code_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile ids and primary codes between the registry and the establishment table.

    Counts the ids present in only one source, and those whose codes are missing, equal, in the
    same division or different.
    """
    workspace = Workspace(spark, data_dir)
    companies_df = prepare_companies(drop_missing_ids(workspace.table("registry")))
    return audits.summarize_code_agreement(companies_df, workspace.establishments)
