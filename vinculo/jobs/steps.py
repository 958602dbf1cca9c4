"""Individual workflow steps run on full tables, for tracing a value or row through the pipeline."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, desc, length

from vinculo import schemas
from vinculo.functions import cnae, cnpj, text
from vinculo.jobs import diagnostics, linkage, preparation, publishing, release
from vinculo.jobs.workspace import Workspace
from vinculo.operators import aggregates
from vinculo.operators.columns import rename_columns
from vinculo.plans import (
    establishments,
    geography,
    hierarchy,
    notices,
    registry,
    reports,
)
from vinculo.plans.release import with_record_id


def filter_legal_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to rows whose declared entity type is a company."""
    return _load_infractions(spark, data_dir).filter(notices.is_corporate())


def filter_year_window(
    spark: SparkSession,
    data_dir: str,
    first_year: int = notices.FIRST_YEAR,
    last_year: int = notices.LAST_YEAR,
) -> DataFrame:
    """Filter to rows dated within a year range."""
    return _load_infractions(spark, data_dir).filter(
        notices.is_in_year_range(first_year, last_year)
    )


def filter_not_null(
    spark: SparkSession, data_dir: str, column: str = "data_auto"
) -> DataFrame:
    """Filter to rows where the given column is not null."""
    return _load_infractions(spark, data_dir).filter(col(column).isNotNull())


def head_rows(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the first ``k`` rows of the snapshot in source order."""
    return _load_infractions(spark, data_dir).orderBy("src_order").limit(k)


def append_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the snapshot and all later updates by column name, keeping every version received."""
    work = Workspace(spark, data_dir)
    return aggregates.union_by_name(
        work.table("infractions"), work.table("infraction_updates")
    )


def flag_present(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = ("cpf_cnpj", "codigo_municipio", "num_ai"),
) -> DataFrame:
    """Flag, for every row, which of the key columns are neither null nor empty."""
    flag_cols = (text.is_present(name).alias(f"has_{name}") for name in columns)
    return _load_infractions(spark, data_dir).select("src_order", *flag_cols)


def extract_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's date and calendar year."""
    with_year_df = notices.with_disposition(_load_infractions(spark, data_dir))
    return with_year_df.select("src_order", "data_auto", "ano")


def digits_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip everything but ASCII digits from each taxpayer id."""
    return preparation.normalize_cnpj(spark, data_dir).select("src_order", "digits")


def restore_leading_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each id's digits, prepending a zero when there are exactly 13."""
    return preparation.normalize_cnpj(spark, data_dir).select(
        "src_order", "cnpj_restored"
    )


def digit_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each id's digits and flag whether the padded id has the length of a CNPJ."""
    has_cnpj_length = length("cnpj_pad").eqNullSafe(cnpj.CNPJ_LENGTH).alias("is_14")
    return preparation.normalize_cnpj(spark, data_dir).select(
        "src_order", "n_digits", has_cnpj_length
    )


def derive_link_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's raw and normalized id."""
    keyed_df = notices.with_company_key(_load_infractions(spark, data_dir))
    return keyed_df.select("src_order", "cnpj_original", "cnpj_pad")


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw id with its normalized form."""
    return derive_link_key(spark, data_dir).drop("src_order").distinct()


def zero_pad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-pad each component of every establishment CNPJ with zeros."""
    part_widths = zip(schemas.ESTABLISHMENT_ID_PARTS, cnpj.PART_LENGTHS, strict=True)
    padded_cols = (
        text.zero_pad(name, width).alias(name) for name, width in part_widths
    )
    return (
        Workspace(spark, data_dir)
        .table("establishments")
        .select("src_order", *padded_cols)
    )


def normalize_cnae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-pad each registry row's primary CNAE code to seven digits."""
    cnae_col = cnae.normalize_cnae("cnae_fiscal_principal").alias("primary_cnae_code")
    return Workspace(spark, data_dir).table("registry").select("src_order", cnae_col)


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the three registry columns used for linkage, unmodified."""
    return Workspace(spark, data_dir).table("registry").select(*schemas.REGISTRY_FIELDS)


def project_with_suffix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the stored establishments table to the same lookup schema as the dump."""
    return establishments.to_lookup_table(Workspace(spark, data_dir).establishments)


def unwrap_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dump record with its wrapper removed, without parsing its fields."""
    return Workspace(spark, data_dir).dump.records()


def flag_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each notice's CNPJ exists in the registry."""
    return linkage.link_registry(spark, data_dir).drop(*schemas.INDUSTRY_CODES)


def count_matched_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the corporate rows whose unpadded id matches a stored establishment."""
    return diagnostics.establishment_link_audit(spark, data_dir).select("matched_rows")


def join_row_conservation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the corporate rows before and after the establishment join."""
    return diagnostics.establishment_link_audit(spark, data_dir).select(
        "rows_before", "rows_after"
    )


def drop_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the georeferenced notices without their geometry."""
    return geography.without_geometry(linkage.attach_municipality(spark, data_dir))


def cast_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each notice's official municipality code to string, like all codes in the release."""
    return drop_geometry(spark, data_dir).withColumn(
        "code_muni", text.number_to_code("code_muni")
    )


def rename_to_english(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fully joined notices with English column names, including intermediate columns."""
    work = Workspace(spark, data_dir)
    linked_df = registry.link_notices(work.notices, work.companies)
    georeferenced_df = geography.with_municipality(
        linked_df, work.table("municipalities")
    )
    column_mapping = schemas.RELEASE_NAMES | schemas.WORKING_NAMES
    del column_mapping["record_id"]
    renamed_df = rename_columns(
        hierarchy.with_hierarchy(georeferenced_df, work.hierarchy), column_mapping
    )
    return renamed_df.select("src_order", *column_mapping.values())


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the release before record ids are assigned, with each row's ``src_order``."""
    return rename_to_english(spark, data_dir).drop(*schemas.WORKING_NAMES.values())


def format_record_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each record id in the release back to its snapshot row."""
    src_order_df = Workspace(spark, data_dir).notices.select("src_order")
    return with_record_id(src_order_df).select("record_id", "src_order")


def count_by(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = ("uf",)
) -> DataFrame:
    """Count the notices grouped by the given columns."""
    return aggregates.count_by(Workspace(spark, data_dir).notices, *columns)


def sort_report(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = ("uf",)
) -> DataFrame:
    """Sort the ``count_by`` result by descending count, then by grouping key with nulls last."""
    return count_by(spark, data_dir, columns).orderBy(
        desc("n"), *map(asc_nulls_last, columns)
    )


def sink_report_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the coverage report by year and state, and return the data read back from its file."""
    work = Workspace(spark, data_dir, out_dir)
    counts_df = reports.count_linked_notices(
        work.notices, work.coded_ids, "ano", "state_abbr"
    )
    publishing.coverage_by_year_state(work, counts_df)
    return work.output(publishing.COVERAGE_BY_YEAR_STATE).read()


def sink_gzip_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the release, then read the files back and count the records per year."""
    exported_df = release.export_release_csv(spark, data_dir, out_dir)
    return reports.records_per_year(reports.count_release_rows(exported_df))


def _load_infractions(spark: SparkSession, data_dir: str) -> DataFrame:
    return Workspace(spark, data_dir).table("infractions")
