"""Jobs that build research tables on industries, companies and fines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vinculo.jobs.workspace import Workspace
from vinculo.plans import (
    constant_money,
    enforcement,
    episodes,
    establishments,
    fines,
    industries,
    legal_basis,
    offenders,
    sketches,
    updates,
)
from vinculo.runtime.scratch import materialize_if_expensive


def cnae_hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count notices and companies at every level of the industry hierarchy, with a grand total.

    Unclassified notices are grouped under a null code, so every level sums to the total.
    """
    workspace = Workspace(spark, data_dir)
    return industries.roll_up_hierarchy(
        workspace.notices, workspace.companies, workspace.hierarchy
    )


def secondary_activity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count notices per industry code, as the company's primary and as a secondary activity.

    Each notice counts once per code. This surfaces industries that the primary code alone misses.
    """
    workspace = Workspace(spark, data_dir)
    return industries.count_notices_by_activity(workspace.notices, workspace.companies)


def notice_rate_by_state_division(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of all establishments that were ever cited, by state and division.

    Unlike a notice count, this rate is normalized for industry size.
    """
    workspace = Workspace(spark, data_dir)
    return establishments.compute_citation_rates(
        workspace.notices, workspace.establishments
    )


def top_offenders_by_state(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Rank the companies with the most notices in each state.

    Missing and placeholder ids are excluded from the ranking and the denominator of ``share``.
    """
    return offenders.get_top_offenders_by_state(Workspace(spark, data_dir).notices, k)


def corporate_group_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each parent company across all its branches.

    Returns one row per id root with its notices, branches, states, first and last dates, fines in
    reais and most frequent offence.
    """
    return offenders.build_group_profiles(Workspace(spark, data_dir).notices)


def company_year_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the company-year panel with a running total, filling in years without notices.

    Each company's rows span the years from its first notice to its last.
    """
    return offenders.build_year_panel(Workspace(spark, data_dir).notices)


def repeat_offence_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each notice with its company's prior offence history.

    Adds the previous notice date and the number of prior notices, both all-time and in the
    preceding five years. Notices from the same day don't count as prior to each other.
    """
    return offenders.compute_prior_history(Workspace(spark, data_dir).notices)


def enforcement_episodes(
    spark: SparkSession, data_dir: str, max_gap_days: int = episodes.MAX_GAP_DAYS
) -> DataFrame:
    """Sessionize notices into episodes by company and location.

    One inspection often yields many notices, so studies should count episodes instead. An episode
    continues while consecutive notices are at most ``max_gap_days`` apart. Missing locations are
    treated as a single location.
    """
    return episodes.summarize_episodes(Workspace(spark, data_dir).notices, max_gap_days)


def cited_legal_provisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the free-text legal basis into citations and count them by industry section.

    Returns one row per provision and section. ``share`` is the provision's fraction of the
    section's records with any citation, and ``lift`` compares that with the whole release.
    Unparseable clauses count as one provision with a null norm, article and paragraph.
    """
    workspace = Workspace(spark, data_dir)
    return legal_basis.count_provisions_by_section(
        workspace.notices, workspace.companies, workspace.hierarchy
    )


def recidivism_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate survival curves for the time to a company's next notice, per industry section.

    Returns one row per section and duration in days, with the companies at risk, cited again and
    censored (by closure or the end of observation). ``survival`` is the share not yet cited again.
    """
    workspace = Workspace(spark, data_dir)
    return enforcement.recidivism_curves(
        workspace.notices,
        workspace.companies,
        workspace.hierarchy,
        workspace.establishments,
    )


def matched_control_establishments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each cited establishment to a never-cited control on state, industry and age.

    Returns one row per cited establishment. The control existed on the date of the first notice
    and opened ``gap_days`` before or after the cited establishment. The control and ``gap_days``
    are null if there is no match.
    """
    workspace = Workspace(spark, data_dir)
    return enforcement.match_controls(workspace.notices, workspace.establishments)


def company_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group parent companies by shared email addresses and phone numbers, and sum their notices.

    Shared contacts suggest common ownership. Networks are connected components, with no limit on
    path length. Returns one row per id root with its network's smallest root, size and notices.
    """
    workspace = Workspace(spark, data_dir)
    return offenders.find_contact_networks(
        workspace.table("establishments"), workspace.notices
    )


def approx_distinct_companies(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write id sketches per year and state, and estimate distinct company counts from them.

    Returns one row per group at four levels: year and state, year, state, and total. Notice counts
    are exact; distinct id counts are accurate to about 1%.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    sketches_df = workspace.publish_table(
        "company_sketches", sketches.build_company_sketches(workspace.notices)
    )
    return sketches.estimate_distinct_companies(sketches_df)


def fines_by_section_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize fines by year, industry section and currency.

    Currencies are never mixed. The median is exact, and non-finite amounts are skipped.
    """
    workspace = Workspace(spark, data_dir)
    return fines.summarize_by_section_and_year(
        workspace.notices, workspace.companies, workspace.hierarchy
    )


def approx_fine_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of fines per currency and offence type.

    Each estimate is an observed amount within 0.1% of the target rank.
    """
    return fines.compute_approx_quantiles(Workspace(spark, data_dir).notices)


def fine_conversion_factors(
    spark: SparkSession, data_dir: str, base_month: int | None = None
) -> DataFrame:
    """List the monthly conversion factor from each currency to constant reais.

    These are the factors used by ``harmonize_fine_amounts``, each with its number of fines.
    """
    workspace = Workspace(spark, data_dir)
    converted_df = _convert_to_constant_reais(
        workspace, workspace.table("infractions"), base_month
    )
    return constant_money.summarize_conversion_factors(converted_df)


def harmonize_fine_amounts(
    spark: SparkSession, data_dir: str, base_month: int | None = None
) -> DataFrame:
    """Convert every fine in the snapshot to constant reais, regardless of offender type or date.

    Uses ``currency_rates`` and ``price_index`` from ``data_dir`` if present. ``base_month``
    (yyyymm) defaults to the latest month in the index. An amount is null if the row lacks a finite
    value, a date, a rate or a price level; ``explained_fine_amounts`` reports the reason.
    """
    explained_df = explained_fine_amounts(spark, data_dir, base_month)
    return explained_df.select(
        "src_order", "nominal_reais", "base_month", "constant_reais"
    )


def explained_fine_amounts(
    spark: SparkSession, data_dir: str, base_month: int | None = None
) -> DataFrame:
    """Show how ``harmonize_fine_amounts`` converts each row, or why it can't.

    Returns the source amount with its resolved ``currency``, conversion ``factor`` and ``method``.
    """
    workspace = Workspace(spark, data_dir)
    source_columns = ("src_order", "data_auto", "moeda", "valor_auto")
    return _convert_to_constant_reais(
        workspace, workspace.table("infractions"), base_month
    ).select(
        *source_columns,
        "currency",
        "nominal_reais",
        "base_month",
        "factor",
        "constant_reais",
        "method",
    )


def fine_collection_by_section(
    spark: SparkSession, data_dir: str, base_month: int | None = None
) -> DataFrame:
    """Show how much of the imposed fines has been paid, by industry section and year.

    Notices are deduplicated to their latest delivered version and converted to constant reais as in
    ``harmonize_fine_amounts``. ``n_unconverted`` counts the fines excluded from the sums because
    they can't be converted.
    """
    workspace = Workspace(spark, data_dir)
    version_dfs = map(workspace.table, ("infractions", "infraction_updates"))
    latest_df = updates.get_latest_notices(
        *version_dfs, "moeda", "valor_auto", "situacao_debito"
    )
    converted_df = _convert_to_constant_reais(
        workspace, materialize_if_expensive(latest_df), base_month
    )
    return constant_money.summarize_collection_by_section(
        converted_df, workspace.companies, workspace.hierarchy
    )


def _convert_to_constant_reais(
    workspace: Workspace, df: DataFrame, base_month: int | None
) -> DataFrame:
    table_names = ("currency_rates", "price_index")
    rates_df, price_index_df = (
        workspace.table(name) if workspace.has(name) else None for name in table_names
    )
    return constant_money.convert_to_constant_reais(
        df, rates_df, price_index_df, base_month
    )
