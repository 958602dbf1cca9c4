"""Builders for small input tables. All ids, names and addresses in the tests are synthetic."""

from __future__ import annotations

import struct
from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vinculo import schemas

Row = Mapping[str, object]


def make_arrow_table(table_name: str, rows: Iterable[Row]) -> pa.Table:
    """Build an Arrow table with the named table's declared schema.

    Missing values are null, and ``src_order`` defaults to the 1-based row number.
    """
    numbered_rows = [
        {"src_order": row_number, **row} for row_number, row in enumerate(rows, 1)
    ]
    return pa.Table.from_pylist(
        numbered_rows, to_arrow_schema(schemas.TABLES[table_name])
    )


def table(spark: SparkSession, table_name: str, rows: Iterable[Row]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), schemas.TABLES[table_name]
    )


def make_df(spark: SparkSession, rows: Iterable[Sequence], columns: str) -> DataFrame:
    """Create a DataFrame via Arrow, so Spark has size statistics and needs no Python workers."""
    schema = StructType.fromDDL(columns)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def write_tables(data_dir: Path, **tables: Iterable[Row]) -> str:
    """Write the given tables to ``data_dir``, with all other tables empty, and return its path."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table_name in schemas.TABLES:
        write_table(data_dir, table_name, tables.get(table_name, []))
    return str(data_dir)


def write_table(data_dir: Path, name: str, rows: Iterable[Row]) -> None:
    pq.write_table(
        make_arrow_table(name, rows), data_dir / f"{name}.parquet", row_group_size=100
    )


def notice(cpf_cnpj: str | None, **columns: object) -> Row:
    """Build a notice row whose defaults pass the release filters; ``columns`` overrides them."""
    defaults = {"enquadramento_juridico": "CNPJ", "data_auto": date(2000, 1, 1)}
    return {"cpf_cnpj": cpf_cnpj, **defaults, **columns}


def make_company(
    cnpj_receita: str | None, cnae_code: str | None, **columns: object
) -> Row:
    return {"cnpj_receita": cnpj_receita, "cnae_fiscal_principal": cnae_code, **columns}


def make_valid_cnpj(root: int, branch: int = 1) -> str:
    digits = f"{root:08d}{branch:04d}"
    for _ in range(2):
        remainder = (
            sum(int(d) * (2 + i % 8) for i, d in enumerate(reversed(digits))) % 11
        )
        digits += "0" if remainder < 2 else str(11 - remainder)
    return digits


def make_line_rows(**files: str) -> list[Row]:
    """Split the contents of each file into one row per line."""
    return [
        {"file_name": file_name, "line_text": line}
        for file_name, text in files.items()
        for line in text.removesuffix("\n").split("\n")
    ]


def quote(text: str) -> str:
    return '"' + text.replace('"', '""') + '"'


def wrap(fields: Sequence[str], n_columns: int | None = None) -> str:
    """Mimic the malformed CSV export: quote the whole record as one field and pad it with NA."""
    return quote(";".join(map(quote, fields))) + ",NA" * (
        (n_columns or len(fields)) - 1
    )


def make_wkb_square(x: float, y: float, byte_order: str = "<") -> bytes:
    """Return a unit square as a WKB polygon."""
    ring = [x, y, x + 1, y, x + 1, y + 1, x, y + 1, x, y]
    return struct.pack(f"{byte_order}BIII10d", byte_order == "<", 3, 1, 5, *ring)


def make_wkb_multipolygon(*polygons: bytes) -> bytes:
    return struct.pack("<BII", 1, 6, len(polygons)) + b"".join(polygons)
