"""Company ID padding policies and validation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, length, lit, when

from vinculo.functions.check_digits import CPF_WEIGHTS, id_validation_error, pack_digits
from vinculo.functions.cnpj import (
    CNPJ_LENGTH,
    cnpj_validation_error,
    restore_leading_zero,
)
from vinculo.functions.text import digits_only, zero_pad
from vinculo.operators.aggregates import union_by_name
from vinculo.operators.columns import with_column_once
from vinculo.plans.notices import is_in_year_range, is_corporate


def apply_padding_policies(digits_col: str) -> dict[str, Column]:
    """Return an ID's digits under each padding policy, from strictest to most lenient.

    The establishment join never pads, validation restores one missing leading zero, and the
    registry join always pads.
    """
    return {
        "never_pad": col(digits_col),
        "pad_13": restore_leading_zero(digits_col),
        "always_pad": zero_pad(digits_col, CNPJ_LENGTH),
    }


def build_id_variants(infractions: DataFrame) -> DataFrame:
    """Return each row's ID under all three padding policies."""
    policies = apply_padding_policies("digits")
    return infractions.withColumn("digits", digits_only("cpf_cnpj")).select(
        "src_order",
        "digits",
        length("digits").alias("n_digits"),
        policies["always_pad"].alias("cnpj_pad"),
        policies["pad_13"].alias("cnpj_restored"),
    )


def with_cnpj_error(df: DataFrame, digits_col: str) -> DataFrame:
    """Add ``fault``, the CNPJ validation error for ``digits_col`` (null if valid)."""
    packed = df.withColumn("_packed", pack_digits(digits_col))
    return with_column_once(
        packed, "fault", cnpj_validation_error(digits_col, "_packed")
    ).drop("_packed")


def with_id_validation(df: DataFrame, raw_id_col: str) -> DataFrame:
    """Add ``candidate`` (the ID's digits with one leading zero restored) and its ``fault``."""
    with_digits = df.withColumn("candidate", digits_only(raw_id_col))
    restored = with_digits.withColumn("candidate", restore_leading_zero("candidate"))
    return with_cnpj_error(restored, "candidate")


def validate_ids(infractions: DataFrame, registry: DataFrame) -> DataFrame:
    """Validate the ID of every corporate notice and every registry row."""

    def select_ids(df: DataFrame, source: str, id_col: str) -> DataFrame:
        return df.select(
            lit(source).alias("source"), "src_order", col(id_col).alias("id")
        )

    all_ids = union_by_name(
        select_ids(infractions.filter(is_corporate()), "infractions", "cpf_cnpj"),
        select_ids(registry, "registry", "cnpj_receita"),
    )
    return with_id_validation(all_ids, "id").select(
        "source",
        "src_order",
        "candidate",
        col("fault").isNull().alias("is_valid"),
        "fault",
    )


def find_taxpayer_type_conflicts(infractions: DataFrame) -> DataFrame:
    """Find rows whose ID, by check digits or format, matches only the opposite taxpayer type.

    The release relies on the declared type, so it drops companies declared as anything else and
    would publish the ID (CPF) of an individual declared as a company.
    """
    ids = infractions.withColumn("digits", digits_only("cpf_cnpj")).withColumns(
        {"padded": zero_pad("digits", CNPJ_LENGTH), "packed": pack_digits("digits")}
    )
    matches_cnpj = cnpj_validation_error("padded", "packed").isNull()
    has_cpf_format = col("cpf_cnpj").like("___.___.___-__")
    matches_cpf = (
        id_validation_error("digits", "packed", CPF_WEIGHTS).isNull() | has_cpf_format
    )
    ids = with_column_once(ids, "fits_company", matches_cnpj)
    ids = with_column_once(ids, "fits_person", matches_cpf)

    is_declared_company = is_corporate().eqNullSafe(True)
    finding = when(is_declared_company, "person_as_company").otherwise(
        "company_not_declared"
    )
    return ids.filter(
        (col("fits_company") != is_declared_company)
        & (col("fits_person") == is_declared_company)
    ).select(
        "src_order",
        "enquadramento_juridico",
        finding.alias("finding"),
        is_in_year_range().eqNullSafe(True).alias("in_release_years"),
    )
