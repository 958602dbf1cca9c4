"""The quality reports and figure tables that are published with the release.

Reports take a ``tally``: a DataFrame with a subset of the release columns and a row count ``n``.
``count_release_rows`` builds one from a stored release with ``n`` set to 1, and reports that run
together share the output of ``roll_up_counts``. A report that runs alone aggregates the notices
directly (``count_notices``, ``count_linked_notices``) and never builds the release.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    length,
    lit,
    struct,
    try_divide,
    when,
)

from vinculo import schemas
from vinculo.functions.cnpj import CNPJ_LENGTH, link_key, normalize_cnpj
from vinculo.functions.numbers import total
from vinculo.functions.text import digits_only, is_present
from vinculo.operators.aggregates import count_by, with_proportion
from vinculo.operators.joins import join_on, prune_lookup_table
from vinculo.plans.geography import GEOMETRY_COLUMN
from vinculo.plans.hierarchy import with_hierarchy
from vinculo.plans.identifiers import with_id_validation
from vinculo.plans.registry import JOIN_KEY, link_counts

_SOURCE_NAMES = {
    published: source for source, published in schemas.RELEASE_NAMES.items()
}
_ID_CLASS_COLUMNS = ("n_raw", "n_pad", "valid_pad")


def count_release_rows(release: DataFrame) -> DataFrame:
    """Add ``n = 1`` and the join key to a stored release so that any report can use it."""
    return release.withColumns(
        {
            "n": lit(1).cast("bigint"),
            "link_key": link_key(normalize_cnpj("taxpayer_id")),
        }
    )


def roll_up_counts(tally: DataFrame) -> DataFrame:
    """Aggregate counts by year, state, ID class and presence of a primary industry code.

    The result only supports reports on those dimensions, and its size depends on their cardinality
    rather than on the number of notices. ``primary_cnae_code`` holds a placeholder value.
    """
    code_placeholder = when(_has_primary_code(), "present").alias("primary_cnae_code")
    grouped = _with_id_class(tally).groupBy(
        "ano", "state_abbr", *_ID_CLASS_COLUMNS, code_placeholder
    )
    return grouped.agg(total("n").alias("n"))


def count_notices(notices: DataFrame, *columns: str) -> DataFrame:
    """Count notices by release columns that require no lookup."""
    return count_by(notices, *_published(columns))


def count_linked_notices(
    notices: DataFrame,
    companies: DataFrame,
    *columns: str,
    hierarchy: DataFrame | None = None,
) -> DataFrame:
    """Count notices by ``link_key`` and ``columns``, and join the industry columns."""
    linked = link_counts(notices, companies, *_published(columns))
    if hierarchy is not None:
        linked = with_hierarchy(linked, hierarchy, spread_by="link_key")
    return linked.withColumnsRenamed(schemas.RELEASE_NAMES)


def count_notices_by_id(notices: DataFrame, companies: DataFrame) -> DataFrame:
    """Count notices and distinct raw IDs (``spellings``) per join key, and join the companies."""
    # Wrap the column in a struct so that null counts as a distinct value.
    raw_id_count = count_distinct(struct("cpf_cnpj"))
    id_counts = notices.groupBy(*JOIN_KEY).agg(
        count("*").alias("n"), raw_id_count.alias("spellings")
    )
    linked = join_on(
        id_counts, prune_lookup_table(companies, notices, JOIN_KEY), JOIN_KEY
    )
    return linked.withColumnsRenamed(schemas.RELEASE_NAMES)


def id_validity(tally: DataFrame) -> DataFrame:
    """Count notices by ID digit count, length after restoring one leading zero, and validity."""
    return _with_id_class(tally).groupBy(*_ID_CLASS_COLUMNS).agg(total("n").alias("n"))


def coverage_overall(tally: DataFrame) -> DataFrame:
    """Return one row counting the notices with and without a primary industry code."""
    return tally.agg(
        total("n").alias("total_rows"),
        total("n", _has_primary_code()).alias("rows_with_primary_cnae"),
        total("n", ~_has_primary_code()).alias("rows_without_primary_cnae"),
        _share(_has_primary_code()).alias("prop_with_primary_cnae"),
    )


def coverage_by_year_state(tally: DataFrame) -> DataFrame:
    """Compute primary industry code coverage for each year and state pair in the data."""
    counts = tally.select(
        col("ano").alias("year"),
        "state_abbr",
        "n",
        when(_has_primary_code(), col("n")).alias("n_with_primary_cnae"),
    )
    return add_up_coverage(counts)


def add_up_coverage(parts: DataFrame) -> DataFrame:
    """Re-aggregate a union of year-by-state reports that cover disjoint sets of notices."""
    return (
        parts.groupBy("year", "state_abbr")
        .agg(
            total("n").alias("n"),
            total("n_with_primary_cnae").alias("n_with_primary_cnae"),
        )
        .withColumn("prop_with_primary_cnae", col("n_with_primary_cnae") / col("n"))
    )


def coverage_by_year(tally: DataFrame) -> DataFrame:
    """Compute primary industry code coverage per year with notices; 0 if none has a code."""
    return tally.groupBy(col("ano").alias("year")).agg(
        _share(_has_primary_code()).alias("prop")
    )


def annual_match_share(tally: DataFrame) -> DataFrame:
    """Compute the yearly count and share of notices with a code, omitting years with none."""
    counts = tally.groupBy("ano", _has_primary_code().alias("tem_cnae")).agg(
        total("n").alias("n")
    )
    return with_proportion(counts, "ano").filter("tem_cnae")


def compute_id_coverage(tally: DataFrame) -> DataFrame:
    """Compute overall coverage over distinct normalized IDs instead of notices."""
    distinct_ids = tally.groupBy("link_key").agg(
        bool_or(_has_primary_code()).alias("coded")
    )
    return distinct_ids.agg(
        count("*").alias("total_cnpjs_unicos"),
        count_if("coded").alias("cnpjs_com_cnae_principal"),
        count_if(~col("coded")).alias("cnpjs_sem_cnae_principal"),
        try_divide(count_if("coded"), count("*")).alias(
            "prop_cnpjs_com_cnae_principal"
        ),
    )


def records_per_year(tally: DataFrame) -> DataFrame:
    """Count notices for each year in the data, sorted by year."""
    return tally.groupBy("ano").agg(total("n").alias("n_records")).orderBy("ano")


def get_top_sections(tally: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` section names by notice count, excluding null section codes."""
    return (
        tally.filter(col("cnae_section_code").isNotNull())
        .groupBy("cnae_section_description")
        .agg(total("n").alias("n"))
        .orderBy(desc("n"), asc_nulls_last("cnae_section_description"))
        .limit(k)
    )


def state_counts(tally: DataFrame, states: DataFrame) -> DataFrame:
    """Return every state's geometry and notice count, null if none so that maps leave it blank."""
    counts = tally.groupBy(col("state_abbr").alias("abbrev_state")).agg(
        total("n").alias("n_records")
    )
    return join_on(states, counts, ["abbrev_state"]).select(
        "abbrev_state", "n_records", GEOMETRY_COLUMN
    )


def check_ids(id_counts: DataFrame) -> DataFrame:
    """Summarize per-ID counts in one row: ID lengths, and match rates by row and by raw ID."""
    return id_counts.agg(*_id_check_aggregates())


def check_geographic_completeness(tally: DataFrame) -> DataFrame:
    """Return one row counting the notices whose municipality code is null or empty."""
    is_missing = ~is_present("municipality_code")
    return tally.agg(
        total("n").alias("total"),
        total("n", is_missing).alias("missing_municipality_code"),
        _share(is_missing).alias("prop_missing_municipality_code"),
    )


def check_notice_number_uniqueness(tally: DataFrame) -> DataFrame:
    """Return one row counting distinct notice numbers (null counts once) and duplicate rows."""
    counts_by_number = tally.groupBy("infraction_notice_number").agg(
        total("n").alias("n")
    )
    return counts_by_number.agg(
        total("n").alias("total"),
        count("*").alias("unique_keys"),
        total(col("n") - 1).alias("duplicates"),
    )


def validation_summary(notices: DataFrame, companies: DataFrame) -> DataFrame:
    """Compute the ID, geography and uniqueness checks as one row, in one pass over the notices."""
    tally = _count_ids_and_notice_numbers(
        notices.withColumnsRenamed(schemas.RELEASE_NAMES)
    )
    industry_codes = prune_lookup_table(
        companies, notices, JOIN_KEY
    ).withColumnsRenamed(schemas.RELEASE_NAMES)
    return _aggregate_validation_metrics(join_on(tally, industry_codes, JOIN_KEY))


def build_release_validation_summary(release: DataFrame) -> DataFrame:
    """Compute the same metrics as ``validation_summary`` from a stored release."""
    return _aggregate_validation_metrics(
        _count_ids_and_notice_numbers(count_release_rows(release), "primary_cnae_code")
    )


def _with_id_class(tally: DataFrame) -> DataFrame:
    """Add the grouping columns of ``id_validity``, unless ``roll_up_counts`` already has."""
    if set(_ID_CLASS_COLUMNS) <= set(tally.columns):
        return tally
    return with_id_validation(tally, "taxpayer_id").select(
        *tally.columns,
        length(digits_only("taxpayer_id")).alias("n_raw"),
        length("candidate").alias("n_pad"),
        when(col("candidate").isNotNull(), col("fault").isNull()).alias("valid_pad"),
    )


def _count_ids_and_notice_numbers(df: DataFrame, *id_attributes: str) -> DataFrame:
    """Count per ID like ``count_notices_by_id``, plus a null-key row for distinct ``numbers``."""
    id_columns = (*JOIN_KEY, *id_attributes, "taxpayer_id")
    number_columns = ("infraction_notice_number",)
    is_id_row = col("link_key").isNotNull()
    missing_municipality = ~is_present("municipality_code")
    return (
        df.groupingSets([id_columns, number_columns], *id_columns, *number_columns)
        .agg(count("*").alias("n"), count_if(missing_municipality).alias("unplaced"))
        .groupBy(*JOIN_KEY, *id_attributes)
        .agg(
            total("n", is_id_row).alias("n"),
            total("unplaced", is_id_row).alias("unplaced"),
            count_if(is_id_row).alias("spellings"),
            count_if(~is_id_row).alias("numbers"),
        )
    )


def _aggregate_validation_metrics(tally: DataFrame) -> DataFrame:
    return tally.agg(
        *_id_check_aggregates(),
        total("unplaced").alias("missing_municipality_code"),
        try_divide(total("unplaced"), total("n")).alias(
            "prop_missing_municipality_code"
        ),
        total("numbers").alias("unique_keys"),
        (total("n") - total("numbers")).alias("duplicates"),
    )


def _id_check_aggregates() -> list[Column]:
    is_full_length = length("link_key") == CNPJ_LENGTH
    has_code = _has_primary_code()
    return [
        total("n").alias("total_rows"),
        total("n", is_full_length).alias("rows_with_14_digits"),
        _share(is_full_length).alias("prop_with_14_digits"),
        count("link_key").alias("unique_cnpjs"),
        total("n", has_code).alias("matched_rows"),
        _share(has_code).alias("prop_matched_rows"),
        total("spellings").alias("total_unique"),
        total("spellings", has_code).alias("matched_unique"),
        _share(has_code, "spellings").alias("prop_unique"),
    ]


def _published(columns: tuple[str, ...]) -> list[Column]:
    return [col(_SOURCE_NAMES[name]).alias(name) for name in columns]


def _has_primary_code() -> Column:
    return is_present("primary_cnae_code")


def _share(condition: Column, count_column: str = "n") -> Column:
    return try_divide(total(count_column, condition), total(count_column))
