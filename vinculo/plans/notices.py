"""Filter corporate notices and standardize their company IDs.

Throughout the plans, *infractions* are the raw source rows and *notices* are the output of
``prepare_notices``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, when, year

from vinculo import schemas
from vinculo.functions.cnpj import link_key, is_company_id, normalize_cnpj
from vinculo.functions.dates import is_within_years
from vinculo.operators.dedup import keep_first

FIRST_YEAR, LAST_YEAR = 1981, 2025


def is_corporate() -> Column:
    """Return whether the declared taxpayer type is a company, regardless of the ID's format."""
    return col("enquadramento_juridico") == "CNPJ"


def is_in_year_range(
    first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR
) -> Column:
    """Return whether a row's date is within the release's year range."""
    return is_within_years("data_auto", first_year, last_year)


def with_company_key(infractions: DataFrame) -> DataFrame:
    """Add the raw ID (``cnpj_original``), normalized ID (``cnpj_pad``) and ``link_key``."""
    id_cols = {"cnpj_original": col("cpf_cnpj"), "cnpj_pad": normalize_cnpj("cpf_cnpj")}
    return infractions.withColumns(id_cols).withColumn("link_key", link_key("cnpj_pad"))


def prepare_notices(
    infractions: DataFrame, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR
) -> DataFrame:
    """Filter to corporate rows in the year range and add ``ano`` and keys. Duplicates are kept."""
    corporate = infractions.filter(
        is_corporate() & is_in_year_range(first_year, last_year)
    )
    return with_company_key(corporate.withColumn("ano", year("data_auto")))


def filter_identified_companies(notices: DataFrame) -> DataFrame:
    """Drop missing and placeholder IDs, which would be grouped as one high-volume company."""
    return notices.filter(is_company_id("cpf_cnpj"))


def with_disposition(
    infractions: DataFrame, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR
) -> DataFrame:
    """Add the year and ``disposition``: ``kept``, or the first reason the row is excluded."""
    disposition = (
        when(~is_corporate().eqNullSafe(True), "not_company")
        .when(col("data_auto").isNull(), "no_date")
        .when(~is_in_year_range(first_year, last_year), "outside_window")
        .otherwise("kept")
    )
    return infractions.withColumns(
        {"ano": year("data_auto"), "disposition": disposition}
    )


def row_count_funnel(infractions: DataFrame) -> DataFrame:
    """Count all rows and those passing the company filter, year filter and both, in one scan."""
    return infractions.agg(
        count("*").alias("all_rows"),
        count_if(is_corporate()).alias("corporate_rows"),
        count_if(is_in_year_range()).alias("window_rows"),
        count_if(is_corporate() & is_in_year_range()).alias("release_rows"),
    )


def get_first_versions(df: DataFrame, order_col: str = "src_order") -> DataFrame:
    """Deduplicate by notice key, keeping all columns of the first row by ``order_col``."""
    return keep_first(df, schemas.NOTICE_KEY, order_col, packed=True)
