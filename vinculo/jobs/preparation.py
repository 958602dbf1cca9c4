"""Jobs that normalize ids and build deduplicated lookup tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vinculo import schemas
from vinculo.functions import cnpj
from vinculo.jobs import publishing
from vinculo.jobs.workspace import Workspace
from vinculo.plans import identifiers, notices, registry


def prepare_infractions(
    spark: SparkSession,
    data_dir: str,
    first_year: int = notices.FIRST_YEAR,
    last_year: int = notices.LAST_YEAR,
) -> DataFrame:
    """Filter to corporate notices within a year range and normalize their CNPJs.

    These rows are the base population of the release and most other jobs. Duplicates are kept.
    Adds the columns ``ano`` (year), ``cnpj_original`` and ``cnpj_pad``.
    """
    return Workspace(spark, data_dir, years=(first_year, last_year)).notices.drop(
        "link_key"
    )


def prepare_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the registry by normalized CNPJ, keeping the first row's industry codes.

    The key is unique, so joining to this table cannot fan out notices. Rows without a CNPJ are
    treated as a single key. Codes are unchanged, except that empty strings become null.
    """
    return registry.to_lookup_table(Workspace(spark, data_dir).companies)


def prepare_cnae_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the CNAE hierarchy to one row per seven-digit subclass.

    Codes that differ only in leading zeros are the same subclass, and the first row is kept.
    """
    return Workspace(spark, data_dir).hierarchy


def prepare_establishments(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    encoding: str = "UTF-8",
) -> DataFrame:
    """Parse the malformed dump and write a lookup table with one row per establishment.

    Keeps the entire first record for each CNPJ, ordered by file name and position in the file.
    Records missing any CNPJ component are dropped.
    """
    work = Workspace(spark, data_dir, out_dir, encoding)
    return publishing.establishment_lookup(work, publishing.establishment_records(work))


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the notices in the snapshot, keeping the first row of each.

    The deduplication key is the raw notice number, taxpayer id and date. Nulls compare as equal.
    """
    return notices.get_first_versions(Workspace(spark, data_dir).table("infractions"))


def normalize_cnpj(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each taxpayer id as digits only, fully zero-padded, and with one leading zero restored.

    Returns one row per snapshot row. The three variants are used by the establishment join, the
    registry join and the validity report, respectively.
    """
    return identifiers.build_id_variants(
        Workspace(spark, data_dir).table("infractions")
    )


def validate_cnpj(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every CNPJ in the notices and the registry, and report the failure reason.

    Returns one row per corporate row and per registry row. ``fault`` is ``missing``, ``length``,
    ``repeated_digit``, ``first_check`` or ``second_check``, or null for a valid CNPJ.
    """
    work = Workspace(spark, data_dir)
    return identifiers.validate_ids(work.table("infractions"), work.table("registry"))


def compose_cnpj(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each establishment row's CNPJ from its root, branch and check digits.

    Each component is zero-padded separately. The CNPJ is null if any component is missing.
    """
    cnpj_col = cnpj.compose_cnpj(*schemas.ESTABLISHMENT_ID_PARTS).alias("cnpj")
    return (
        Workspace(spark, data_dir).table("establishments").select("src_order", cnpj_col)
    )
