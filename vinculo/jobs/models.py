"""Jobs that fit a model. Their outputs are suggestions and weights, separate from the release."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vinculo.jobs.workspace import Workspace
from vinculo.plans import bias, deterrence, fines, industries, reporting_delay


def linkage_raking_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rake coded notices to the marginal totals of all notices by year, state and offence type.

    Returns one row per combination of the three that has a coded notice. Applying the weights in
    an industry-level study offsets uneven linkage rates.
    """
    workspace = Workspace(spark, data_dir)
    return bias.compute_raking_weights(workspace.notices, workspace.companies)


def link_propensity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model each notice's probability of getting an industry code from its year, state and type.

    Returns one row per notice; ``split`` marks the 20% held out from training. The inverse
    probability can be used as a weight to correct for linkage bias.
    """
    workspace = Workspace(spark, data_dir)
    return bias.estimate_link_propensity(workspace.notices, workspace.companies)


def impute_cnae_section(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each company's industry section from its name, alongside the known section if any.

    Returns one row per company. ``split`` distinguishes the training set, the holdout set and the
    unlabelled companies to be imputed.
    """
    workspace = Workspace(spark, data_dir)
    return industries.predict_sections(
        workspace.notices, workspace.companies, workspace.hierarchy
    )


def fine_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag amounts 100 times larger or smaller than is typical for similar notices.

    Returns one row per notice with a positive amount, compared on a log scale against a model of
    offence, notice type, currency, state and year.
    """
    return fines.flag_outliers(Workspace(spark, data_dir).notices)


def municipality_sector_clusters(
    spark: SparkSession, data_dir: str, k: int = 6
) -> DataFrame:
    """Cluster municipalities by the industry mix of their notices.

    Returns one row per municipality with classified notices. ``distance`` measures how far its
    industry shares are from the cluster centroid.
    """
    workspace = Workspace(spark, data_dir)
    return industries.cluster_municipalities(
        workspace.notices,
        workspace.companies,
        workspace.hierarchy,
        workspace.table("municipalities"),
        k,
    )


def late_report_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each year's final notice count once late reports have arrived.

    Returns one row per year, counting each notice once. A ``completeness`` well below 1 means that
    a drop in the annual series may only reflect reporting delay.
    """
    workspace = Workspace(spark, data_dir)
    last_report_date = reporting_delay.get_last_report_date(
        workspace.table("infractions")
    )
    return reporting_delay.nowcast_by_year(workspace.notices, last_report_date)


def repeat_offender_fine_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate, per industry section, whether repeat offenders receive higher fines.

    ``effect`` is the change in log fine associated with a notice in the preceding five years, with
    fixed effects for company, year and currency, offence and notice type. Its standard error is
    clustered by company. Both are null where prior offending is collinear with the fixed effects.
    """
    workspace = Workspace(spark, data_dir)
    return deterrence.estimate_repeat_offence_premium(
        workspace.notices, workspace.companies, workspace.hierarchy
    )
