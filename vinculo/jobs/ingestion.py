"""Jobs that ingest raw deliveries into tables, tracking every rejected line and excluded row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from vinculo import schemas
from vinculo.jobs import publishing
from vinculo.jobs.workspace import Workspace
from vinculo.operators.aggregates import union_by_name
from vinculo.plans.geography import build_boundaries
from vinculo.plans.notices import with_disposition
from vinculo.sources.csv_tables import CsvTable
from vinculo.sources.delimited_files import (
    filter_rejected,
    screen_hierarchy,
    screen_registry,
)
from vinculo.sources.wrapped_dump import REPAIRED_DIALECT
from vinculo.sources.yearly_table import YearPartitionedTable


def repair_wrapped_csv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    encoding: str = "UTF-8",
) -> DataFrame:
    """Recover the dump's semicolon-delimited records and write them as a table and repaired files.

    No CSV reader can parse the dump as delivered. The result has each file's new header as record
    0, followed by its records in order. Lines after a file's last complete record are dropped with
    a warning.
    """
    return publishing.publish_repaired_dump(
        Workspace(spark, data_dir, out_dir, encoding)
    )


def repair_report(
    spark: SparkSession, data_dir: str, encoding: str = "UTF-8"
) -> DataFrame:
    """Count each dump file's columns and complete records, and warn if it ends mid-record.

    Returns one row per file. ``tail_lines`` above 0 usually indicates a truncated transfer.
    """
    dump = Workspace(spark, data_dir, encoding=encoding).dump
    dump.warn_of_tails()
    return dump.report()


def scan_establishments(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    encoding: str = "UTF-8",
) -> DataFrame:
    """Repair and parse the dump into the twelve fields needed for linkage, all as strings.

    Returns one row per valid record. Fields are resolved from each file's header, and empty or
    ``NA`` values become null. Records with a stray quote or the wrong field count are quarantined.
    """
    workspace = Workspace(spark, data_dir, out_dir, encoding)
    return publishing.establishment_records(workspace).drop("src_order")


def scan_repaired_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    repaired_dir: str | None = None,
) -> DataFrame:
    """Parse previously repaired semicolon-delimited files, including multiline records.

    Returns one row per valid record with its starting ``line_no``; other lines are quarantined.
    If ``repaired_dir`` is given, no dump is needed. Otherwise the dump is repaired first.
    """
    return publishing.repaired_file_records(
        Workspace(spark, data_dir, out_dir), repaired_dir
    )


def sink_repaired_csv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    encoding: str = "UTF-8",
) -> DataFrame:
    """Write the dump's valid records as semicolon CSV with a single header, and read them back."""
    workspace = Workspace(spark, data_dir, out_dir, encoding)
    records_df = publishing.establishment_records(workspace).drop("src_order")
    return (
        workspace.output("establishment_csv")
        .write_csv(records_df, REPAIRED_DIALECT.separator)
        .read()
    )


def scan_registry(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    encoding: str = "UTF-8",
) -> DataFrame:
    """Parse the raw registry extract, preserving leading zeros and full secondary code lists.

    Returns one row per valid line. Values are trimmed, and empty or ``NA`` values become null.
    Column order may differ between files. Malformed lines are quarantined.
    """
    workspace = Workspace(spark, data_dir, out_dir, encoding)
    return publishing.registry_records(workspace).drop("file_name")


def scan_cnae_dictionary(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    encoding: str = "UTF-8",
) -> DataFrame:
    """Parse the raw ``#``-delimited industry hierarchy.

    Returns one row per line whose field count matches the header; other lines are quarantined.
    Names keep their embedded quotes, and codes remain unpadded strings.
    """
    workspace = Workspace(spark, data_dir, out_dir, encoding)
    return publishing.hierarchy_records(workspace).drop("file_name")


def rejected_records(
    spark: SparkSession, data_dir: str, encoding: str = "UTF-8"
) -> DataFrame:
    """List parse failures in the raw deliveries and any CSV tables, with location and reason.

    Returns one row per rejected record or line, with its raw text so that it can be sent back for
    correction. The ``problem`` is ``stray_quote``, ``field_count`` or ``unterminated``. An
    unparseable date or number in a CSV table is reported as ``unreadable_<column>``; that record is
    kept, with a null in the column.
    """
    workspace = Workspace(spark, data_dir, encoding=encoding)
    parsers = {
        "establishment_dump": lambda _: workspace.dump.screened(),
        "registry_lines": screen_registry,
        "cnae_lines": screen_hierarchy,
    }
    rejects = {
        name: filter_rejected(parsers[name](workspace.table(name)))
        for name in filter(workspace.has, parsers)
    }
    for name in filter(workspace.has, schemas.TABLES):
        if workspace.path(name).endswith(".csv"):
            rejects[name] = CsvTable(
                spark, workspace.path(name), name, encoding
            ).rejects()
    if not rejects:
        raise FileNotFoundError(f"there are no raw files or CSV tables in {data_dir}")
    return union_by_name(
        *(df.select(lit(name).alias("source"), "*") for name, df in rejects.items())
    )


def scan_infractions(
    spark: SparkSession, data_dir: str, encoding: str = "UTF-8"
) -> DataFrame:
    """Read the notice snapshot from Parquet or CSV, applying its declared schema.

    CSV input may use semicolons, slash-separated dates and decimal commas, as Brazilian exports do.
    """
    return Workspace(spark, data_dir, encoding=encoding).table("infractions")


def scan_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read municipality and state boundaries as one table, with codes formatted as in the notices.

    ``level`` distinguishes the two. Names and geometries are passed through unchanged.
    """
    workspace = Workspace(spark, data_dir)
    return build_boundaries(
        workspace.table("municipalities"), workspace.table("states")
    )


def ingest_infractions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    year: int | None = None,
) -> DataFrame:
    """Load the snapshot into a table partitioned by year, storing excluded rows separately.

    If ``year`` is given, only that year is reloaded. Returns the disposition of every loaded row:
    ``kept``, ``not_company``, ``no_date`` or ``outside_window``.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    infractions_df = with_disposition(workspace.table("infractions"))
    landing_table = YearPartitionedTable(workspace.output("landed_infractions"))
    if year is None:
        landing_table.load(infractions_df)
    else:
        landing_table.reload_year(infractions_df, year)
    return union_by_name(landing_table.kept(), landing_table.excluded()).select(
        "src_order", "ano", "disposition"
    )
