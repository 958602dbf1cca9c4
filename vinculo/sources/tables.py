"""Read the input tables of a data folder using their declared schemas.

A table called ``name`` is resolved to the first of these paths that exists:

``name.parquet``  a Parquet file or folder
``name``          raw text files, for line-based tables
``name.csv``      for the other tables, a CSV file or folder, whose row order becomes ``src_order``
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import DataType, NumericType, StringType, StructField

from vinculo import schemas
from vinculo.functions.text import number_to_code
from vinculo.operators.columns import require_columns
from vinculo.runtime.filesystem import FileSystem
from vinculo.sources.csv_tables import CsvTable, snake_case
from vinculo.sources.file_order import read_lines


def locate_table(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the path at which a table is stored."""
    fs = FileSystem(spark, data_dir)
    is_line_table = schemas.TABLES[name] is schemas.LINES
    suffixes = (".parquet", "") if is_line_table else (".parquet", ".csv")
    for suffix in suffixes:
        path = f"{data_dir.rstrip('/')}/{name}{suffix}"
        if fs.exists(path):
            return path
    raise FileNotFoundError(f"there is no table {name} in {data_dir}")


def is_raw_text(path: str) -> bool:
    """Return whether a path from ``locate_table`` points to raw text files."""
    return not path.endswith((".parquet", ".csv"))


def read_table(
    spark: SparkSession, data_dir: str, name: str, encoding: str = "UTF-8"
) -> DataFrame:
    """Read one of ``schemas.TABLES``; ``encoding`` applies to raw text and CSV input."""
    path = locate_table(spark, data_dir, name)
    if path.endswith(".parquet"):
        df = spark.read.parquet(path)
    elif is_raw_text(path):
        df = read_lines(spark, path, encoding)
    else:
        df = CsvTable(spark, path, name, encoding).records()
    return conform_to_schema(df, name)


def conform_to_schema(df: DataFrame, name: str) -> DataFrame:
    """Select and cast columns to match the declared schema of the table ``name``.

    The publisher's camelCase column names are accepted. Codes stored as numbers become plain
    strings, and values that cannot be cast become null. A missing required column raises an
    error, whereas Spark's own reader would fill it with nulls.
    """
    df = df.toDF(*map(snake_case, df.columns))
    schema = schemas.TABLES[name]
    require_columns(
        df, (c for c in schema.names if c not in schemas.OPTIONAL_COLUMNS), name
    )
    source_types = {field.name: field.dataType for field in df.schema}
    return df.select(
        *(
            _cast_to_declared_type(f, source_types[f.name])
            for f in schema
            if f.name in source_types
        )
    )


def _cast_to_declared_type(field: StructField, source_type: DataType) -> Column | str:
    name = field.name
    if source_type == field.dataType:
        return name
    if isinstance(source_type, NumericType) and isinstance(field.dataType, StringType):
        return number_to_code(name).alias(name)
    return col(name).try_cast(field.dataType).alias(name)
