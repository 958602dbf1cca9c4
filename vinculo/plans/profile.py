"""Column profiling for the release: data dictionary and completeness metrics."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, format_string, inline, lit, struct, when
from pyspark.sql.types import DoubleType, StringType, StructField

from vinculo import schemas
from vinculo.functions.numbers import finite_or_null, total
from vinculo.functions.text import empty_to_null, format_record_id
from vinculo.operators.aggregates import merge_summaries, union_by_name
from vinculo.plans.reports import count_linked_notices, count_release_rows

CORE_DESCRIPTIONS = {
    "infraction_date": "Day on which the notice was issued",
    "municipality_code": "Seven-digit national code of the municipality, as typed on the notice",
    "infraction_notice_number": "Number that the issuing agency gave the notice",
    "state_abbr": "Two-letter code of the state, as typed on the notice",
    "company_name": "Name under which the company was cited",
    "taxpayer_id": "The company's CNPJ, as typed on the notice",
    "fine_amount": "Size of the fine",
    "primary_cnae_code": "The company's main industry in the register, padded to seven digits",
    "secondary_cnae_codes": "The company's further industries in the register, joined by commas",
}
RECORD_ID_DESCRIPTION = {
    "record_id": "Key of the row, numbered without gaps in source order"
}
DESCRIPTIONS = CORE_DESCRIPTIONS | RECORD_ID_DESCRIPTION

UNITS = {
    "infraction_date": "yyyy-mm-dd",
    "fine_amount": "currency in moeda",
    "ano": "year",
}
NOTES = {
    "infraction_notice_number": "Not unique; use record_id as the key",
    "taxpayer_id": "Reduce to digits and pad to 14 before comparing",
    "fine_amount": "Neither converted between currencies nor adjusted for inflation",
    "primary_cnae_code": "From the company's first register row, whatever the date of the notice",
}


def build_release_counts(
    notices: DataFrame, companies: DataFrame, hierarchy: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Build two count tables for profiling the release without joining or numbering its wide rows.

    The first has the notice columns, with the first record ID as a placeholder on every row. The
    second has the industry columns, joined once per company and year.
    """
    renamed = notices.withColumnsRenamed(schemas.RELEASE_NAMES)
    return (
        count_release_rows(renamed.withColumn("record_id", format_record_id(lit(1)))),
        count_linked_notices(notices, companies, "ano", hierarchy=hierarchy),
    )


def data_dictionary(*parts: DataFrame) -> DataFrame:
    """Describe each release column across ``parts``, using its minimum value as the example."""

    def lookup_metadata(metadata: Mapping[str, str], field: StructField) -> Column:
        return lit(metadata.get(field.name)).cast("string")

    entries = (
        struct(
            lit(field.name).alias("variable"),
            lit(field.dataType.simpleString()).alias("type"),
            lookup_metadata(DESCRIPTIONS, field).alias("description"),
            col(field.name).alias("example"),
            lookup_metadata(UNITS, field).alias("unit"),
            lookup_metadata(NOTES, field).alias("notes"),
        )
        for field in schemas.RELEASE
    )
    examples = (
        part.agg(*(_example_value(field).alias(field.name) for field in fields))
        for part, fields in _assign_fields_to_parts(parts)
    )
    return merge_summaries(*examples).select(inline(array(*entries)))


def compute_completeness_by_year(*count_dfs: DataFrame) -> DataFrame:
    """Count null or empty values per year and release column."""
    missing_counts = (
        count_df.groupBy(col("ano").alias("year"))
        .agg(
            total("n").alias("n"),
            *(total("n", _normalized_value(f).isNull()).alias(f.name) for f in fields),
        )
        .unpivot(["year", "n"], None, "variable", "n_missing")
        for count_df, fields in _assign_fields_to_parts(count_dfs)
    )
    missing_share = col("n_missing") / col("n")
    return union_by_name(*missing_counts).select(
        col("year").alias("ano"),
        "variable",
        "n",
        "n_missing",
        missing_share.alias("prop_missing"),
    )


def _assign_fields_to_parts(
    parts: Sequence[DataFrame],
) -> Iterator[tuple[DataFrame, list[StructField]]]:
    """Assign each release column to the first DataFrame that contains it."""
    remaining = schemas.RELEASE.fields
    for part in parts:
        yield part, [field for field in remaining if field.name in part.columns]
        remaining = [field for field in remaining if field.name not in part.columns]


def _normalized_value(field: StructField) -> Column:
    is_string = isinstance(field.dataType, StringType)
    return empty_to_null(field.name) if is_string else col(field.name)


def _example_value(field: StructField) -> Column:
    if isinstance(field.dataType, DoubleType):
        min_value = F.min(finite_or_null(field.name))
        return when(min_value.isNotNull(), format_string("%.2f", F.round(min_value, 2)))
    return F.min(_normalized_value(field)).cast("string")
