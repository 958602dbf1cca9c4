"""Build the release dataset: one row per corporate notice, enriched, renamed and numbered."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, equal_null, when

from vinculo import schemas
from vinculo.functions.text import format_record_id
from vinculo.operators.columns import rename_columns
from vinculo.operators.joins import salted_join
from vinculo.operators.numbering import number_and_attach, number_rows
from vinculo.plans.geography import with_municipality, without_geometry
from vinculo.plans.hierarchy import with_hierarchy
from vinculo.plans.registry import JOIN_KEY, link_counts, link_notices
from vinculo.runtime.scratch import materialize_if_expensive


def build_release(
    notices: DataFrame,
    companies: DataFrame,
    hierarchy: DataFrame,
    municipalities: DataFrame | None = None,
    first_number: int = 1,
) -> DataFrame:
    """Join notices to the lookups and conform to ``schemas.RELEASE``, preserving the row count.

    Only the keys take part in the registry join. The wide notice rows are shuffled once, into
    blocks of source order, where codes and record numbers are attached. The hierarchy's long
    descriptions are joined afterwards.
    """
    if municipalities is not None:
        linked = with_municipality(notices, without_geometry(municipalities))
    else:
        linked = notices
    # One key-only scan feeds both the registry join and the block sizes for row numbering.
    notice_keys = materialize_if_expensive(notices.select("src_order", *JOIN_KEY))
    codes = link_notices(notice_keys, companies).drop(*JOIN_KEY)
    numbered = number_and_attach(
        linked, codes, notice_keys, "src_order", "record_no", start=first_number
    )
    records = numbered.withColumn("record_id", format_record_id("record_no"))
    return to_release_layout(with_hierarchy(records, hierarchy))


def with_record_id(
    df: DataFrame, first_number: int = 1, keys_df: DataFrame | None = None
) -> DataFrame:
    """Add a consecutive ``record_no`` in source order and its formatted ``record_id``."""
    numbered = number_rows(
        df, "src_order", "record_no", start=first_number, census=keys_df
    )
    return numbered.withColumn("record_id", format_record_id("record_no"))


def to_release_layout(df: DataFrame) -> DataFrame:
    """Rename and reorder columns to match the release schema, dropping intermediate columns."""
    return rename_columns(df, schemas.RELEASE_NAMES).select(*schemas.RELEASE.names)


def find_reclassified_records(
    notices: DataFrame,
    old_companies: DataFrame,
    old_hierarchy: DataFrame,
    new_companies: DataFrame,
    new_hierarchy: DataFrame,
) -> DataFrame:
    """Find records whose primary code or section differs between two lookup table editions.

    The classification depends only on the ID, so editions are compared per ID, not per record.
    """

    def classify_ids(
        prefix: str, companies: DataFrame, hierarchy: DataFrame
    ) -> DataFrame:
        return with_hierarchy(
            link_counts(notices, companies), hierarchy, "link_key"
        ).select(
            *JOIN_KEY,
            col("cnae_fiscal_principal").alias(f"{prefix}_code"),
            col("cod_secao").alias(f"{prefix}_section"),
        )

    is_same_code = equal_null("old_code", "new_code")
    change_type = (
        when(is_same_code, "section_changed")
        .when(col("old_code").isNull(), "gained")
        .when(col("new_code").isNull(), "lost")
        .otherwise("recoded")
    )
    changed_ids = (
        classify_ids("old", old_companies, old_hierarchy)
        .join(classify_ids("new", new_companies, new_hierarchy), "link_key")
        .filter(~(is_same_code & equal_null("old_section", "new_section")))
    )
    notice_keys = notices.select("src_order", *JOIN_KEY)
    records = salted_join(
        with_record_id(notice_keys),
        changed_ids,
        JOIN_KEY,
        "inner",
        spread_by="src_order",
        census=notice_keys,
    )
    return records.select(
        "record_id",
        change_type.alias("change"),
        "old_code",
        "new_code",
        "old_section",
        "new_section",
    )
