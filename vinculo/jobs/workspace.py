"""Access to a job's input tables and outputs."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession

from vinculo.plans.establishments import deduplicate_establishments
from vinculo.plans.hierarchy import prepare_hierarchy
from vinculo.plans.notices import FIRST_YEAR, LAST_YEAR, prepare_notices
from vinculo.plans.registry import prepare_coded_ids, prepare_companies
from vinculo.runtime.scratch import materialize, scratch_folder
from vinculo.sources.csv_files import to_single_sorted_partition
from vinculo.sources.outputs import Output
from vinculo.sources.tables import is_raw_text, locate_table, read_table
from vinculo.sources.wrapped_dump import WrappedDump


class Workspace:
    """Provides the raw and prepared tables from ``data_dir`` and the outputs in ``out_dir``."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        out_dir: str | None = None,
        encoding: str = "UTF-8",
        years: tuple[int, int] = (FIRST_YEAR, LAST_YEAR),
    ) -> None:
        self.spark = spark
        self.encoding = encoding
        self.years = years
        self._data_dir = str(data_dir)
        self._out_dir = out_dir
        self._tables: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        """Return the path of an input table."""
        return locate_table(self.spark, self._data_dir, name)

    def table(self, name: str) -> DataFrame:
        """Read an input table with its declared schema, reusing the DataFrame on later calls."""
        if name not in self._tables:
            self._tables[name] = read_table(
                self.spark, self._data_dir, name, self.encoding
            )
        return self._tables[name]

    def has(self, name: str) -> bool:
        """Return whether the input table exists in ``data_dir``."""
        try:
            return bool(self.path(name))
        except FileNotFoundError:
            return False

    def check(self, name: str) -> None:
        """Raise if a table or any of its columns is missing. Raw text files skip the schema check."""
        if not is_raw_text(self.path(name)):
            self.table(name)

    @cached_property
    def notices(self) -> DataFrame:
        """Corporate notices within the configured year range, with their join keys."""
        return prepare_notices(self.table("infractions"), *self.years)

    @cached_property
    def companies(self) -> DataFrame:
        """The registry table, deduplicated by CNPJ."""
        return prepare_companies(self.table("registry"))

    @cached_property
    def coded_ids(self) -> DataFrame:
        """A cheaper alternative to ``companies`` for when only the presence of a code matters."""
        return prepare_coded_ids(self.table("registry"))

    @cached_property
    def hierarchy(self) -> DataFrame:
        """The CNAE hierarchy table, deduplicated by subclass."""
        return prepare_hierarchy(self.table("cnae_dictionary"))

    @cached_property
    def establishments(self) -> DataFrame:
        """The establishments table, deduplicated by CNPJ."""
        return deduplicate_establishments(self.table("establishments"))

    @cached_property
    def dump(self) -> WrappedDump:
        """The malformed establishment dump."""
        return WrappedDump(self.table("establishment_dump"))

    def output(self, name: str) -> Output:
        """Return the named output, using a scratch directory if ``out_dir`` is not set."""
        if self._out_dir is None:
            self._out_dir = scratch_folder(self.spark, "outputs")
        return Output(self.spark, f"{self._out_dir}/{name}")

    def publish_table(self, name: str, df: DataFrame) -> DataFrame:
        """Write a Parquet table and return the data read back from it."""
        return self.output(name).write(df).read()

    def publish_report(
        self, name: str, report_df: DataFrame, sort_cols: Sequence[Column | str] = ()
    ) -> DataFrame:
        """Write an aggregated report as a single CSV file, and return it without recomputing it."""
        materialized_df = materialize(
            to_single_sorted_partition(report_df, sort_cols)
        ).coalesce(1)
        self.output(name).write_csv(materialized_df)
        return materialized_df
