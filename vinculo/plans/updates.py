"""Incremental updates to stored tables. Applying a batch is idempotent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, when, zeroifnull

from vinculo import schemas
from vinculo.operators.aggregates import union_by_name
from vinculo.operators.dedup import keep_last
from vinculo.operators.joins import join_on, prune_lookup_table
from vinculo.plans.notices import get_first_versions, prepare_notices
from vinculo.plans.registry import JOIN_KEY

_NOTICE_KEY = schemas.NOTICE_KEY


def compute_company_changes(
    stored: DataFrame, extract: DataFrame, batch_id: int
) -> DataFrame:
    """Tag the extract's companies with an upsert ``action``. Even null codes replace stored ones."""
    codes = struct(*schemas.INDUSTRY_CODES)
    existing = prune_lookup_table(stored, extract, JOIN_KEY).select(
        *JOIN_KEY, codes.alias("old")
    )
    action = (
        when(col("old").isNull(), "inserted")
        .when(col("old") == codes, "unchanged")
        .otherwise("updated")
    )
    change_columns = {"action": action, "delivery": lit(batch_id)}
    return join_on(extract, existing, JOIN_KEY).withColumns(change_columns).drop("old")


def latest_companies(rows: DataFrame) -> DataFrame:
    """Deduplicate lookup rows by ID, keeping the latest ``delivery`` (null in the initial load)."""
    return keep_last(rows, ["cnpj_receita"], zeroifnull("delivery"))


def get_snapshot_versions(infractions: DataFrame) -> DataFrame:
    """Return the snapshot rows tagged with their ``origin``."""
    return _to_version_rows(infractions, "snapshot", "src_order")


def get_update_versions(updates: DataFrame) -> DataFrame:
    """Return the update rows tagged with their ``origin``."""
    return _to_version_rows(updates, "update", "update_id")


def latest_versions(versions: DataFrame) -> DataFrame:
    """Keep the latest version of each notice, so stale and duplicate updates have no effect."""
    sort_key = version_order(col("origin") == "update", "origin_id")
    return keep_last(versions, _NOTICE_KEY, sort_key, packed=True)


def get_latest_notices(
    infractions: DataFrame, updates: DataFrame, *columns: str
) -> DataFrame:
    """Select ``columns`` from each notice's latest version, if it qualifies for the release."""
    required_columns = (
        "origin",
        "origin_id",
        "ultima_atualizacao_relatorio",
        "enquadramento_juridico",
    )
    versions = union_by_name(
        get_snapshot_versions(infractions), get_update_versions(updates)
    )
    latest = latest_versions(versions.select(*_NOTICE_KEY, *required_columns, *columns))
    return prepare_notices(latest.withColumnRenamed("origin_id", "src_order"))


def find_new_notices(
    updates: DataFrame, infractions: DataFrame, release: DataFrame
) -> DataFrame:
    """Return the first version of each incoming notice that is in neither snapshot nor release.

    The result goes through ``prepare_notices``, with ``update_id`` as the source order.
    """
    published_keys = release.select(
        *(col(schemas.RELEASE_NAMES[c]).alias(c) for c in _NOTICE_KEY)
    )
    stored_keys = union_by_name(
        infractions.select(*_NOTICE_KEY), published_keys
    ).distinct()
    incoming = get_first_versions(updates, "update_id")
    # Semi-join first, so that a small batch filters the stored notices at the scan with no shuffle.
    matched_keys = join_on(
        stored_keys,
        incoming.select(*_NOTICE_KEY),
        _NOTICE_KEY,
        "left_semi",
        match_nulls=True,
    )
    new_notices = join_on(
        incoming, matched_keys, _NOTICE_KEY, "left_anti", match_nulls=True
    )
    return prepare_notices(new_notices.withColumnRenamed("update_id", "src_order"))


def version_order(*tie_breakers: Column | str) -> Column:
    """Build a sort key that orders a notice's versions by report time, treating null as oldest."""
    return struct("ultima_atualizacao_relatorio", *tie_breakers)


def _to_version_rows(rows: DataFrame, origin: str, id_column: str) -> DataFrame:
    return rows.select(
        lit(origin).alias("origin"),
        col(id_column).alias("origin_id"),
        *schemas.NOTICE_COLUMNS,
    )
