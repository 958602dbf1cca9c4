"""A table partitioned by year, in which one year can be reloaded without rewriting the others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from vinculo.operators.aggregates import union_by_name
from vinculo.sources.outputs import Output

KEPT_DISPOSITION = "kept"


class YearPartitionedTable:
    """Store rows by ``disposition``: kept rows partitioned by year (``ano``), the rest separately.

    A full load is one version of ``output``. A reloaded year is a separate output nested in that
    version and overrides the year's earlier rows, so the next full load supersedes it too.
    """

    def __init__(self, output: Output) -> None:
        self._output = output

    def load(self, df: DataFrame) -> None:
        """Overwrite the whole table."""
        _write(self._output, df)

    def reload_year(self, df: DataFrame, year: int) -> None:
        """Overwrite one year of a loaded table with its rows in ``df``, even if there are none."""
        _write(self._reload_output(year), df.filter(col("ano") == year))

    def kept(self) -> DataFrame:
        return self._read("kept")

    def excluded(self) -> DataFrame:
        return self._read("excluded")

    def _reload_output(self, year: int) -> Output:
        return Output(self._output.spark, f"{self._output.path()}/reloaded/{year}")

    def _read(self, subset: str) -> DataFrame:
        candidate_years = map(
            int, self._output.files.names_in(f"{self._output.path()}/reloaded")
        )
        reloaded_years = [
            year for year in candidate_years if self._reload_output(year).exists()
        ]
        not_reloaded = col("ano").isNull() | ~col("ano").isin(reloaded_years)
        return union_by_name(
            _read(self._output, subset).filter(not_reloaded),
            *(_read(self._reload_output(year), subset) for year in reloaded_years),
        )


def _write(output: Output, df: DataFrame) -> None:
    is_kept = col("disposition") == KEPT_DISPOSITION
    with output.new_version({"schema": df.schema.jsonValue()}) as path:
        # Rebalancing coalesces a small year into one file and splits a large one across tasks.
        rebalanced = df.filter(is_kept).hint("rebalance", "ano")
        rebalanced.write.parquet(f"{path}/kept", partitionBy="ano")
        df.filter(~is_kept).write.parquet(f"{path}/excluded")


def _read(output: Output, subset: str) -> DataFrame:
    schema = StructType.fromJson(output.note()["schema"])
    df = output.spark.read.schema(schema).parquet(f"{output.path()}/{subset}")
    return df.select(*schema.names)
