"""Read delimited files with multiline quoted fields, using many tasks per file.

The result matches a sequential read: a record is the shortest sequence of lines that is well
formed and has as many fields as the header. If no record starts at a line, that line is rejected.

1. The first scan summarizes the quoting of each *block*, which is normally a whole input split.
2. A file's block summaries determine whether each block begins or ends inside a record.
3. The second scan parses the records contained in each block and writes them without a shuffle.
4. Only the lines of records that cross block boundaries are shuffled, then parsed and appended.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    bool_or,
    broadcast,
    col,
    count,
    expr,
    lit,
    shiftright,
    transform,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from vinculo.functions.delimited import Dialect, strip_carriage_return
from vinculo.operators.numbering import with_prefix_sums
from vinculo.runtime.filesystem import FileSystem
from vinculo.runtime.scratch import materialize, scratch_folder
from vinculo.sources import quoted_lines
from vinculo.sources.file_order import relative_path, scan_lines, pin_scan_partitions
from vinculo.sources.outputs import CommitMetadata, Output

# A split of more than 2**20 lines, such as a whole compressed file, is divided into several blocks.
BLOCK_BITS = 20
# Each block's row is about 200 bytes. At the default split size, this limit covers 250 TB of input.
MAX_BROADCAST_BLOCKS = 2_000_000

_BLOCK_KEY = ["split_id", "stretch"]
_BLOCK_SUMMARY_SCHEMA = pa.schema(
    dict.fromkeys(["path", "header"], pa.string())
    | dict.fromkeys(
        ["split", *_BLOCK_KEY, "block", *quoted_lines.summarize_block([], ",")],
        pa.int64(),
    )
)

_RUN_KEY = ["file_name", "run"]
# Serialized as JSON because Spark takes quadratic time to convert mostly null arrays to Arrow.
_RUN_START_EXPR = "to_json(struct(file_name, places, width))"
_INTERNAL_FIELDS = dict.fromkeys(["run", "rank", "closed_in"], pa.int64()) | {
    "status": pa.string()
}

# Computes the range of line counters each block parses locally, and whether a cross-block record
# ends in it. The span ending at a block's first line with an odd quote count is a record if it is
# valid (`sound`) and follows an even number of consecutive valid spans. Each window covers one
# file's blocks, about 8,000 per terabyte.
_BLOCK_STATES_SQL = """
WITH summed AS (
    SELECT *,
        first(own_names) OVER onward AS names,
        size(first(own_names) OVER onward) - 1 AS width,
        (sum(n_odd) OVER onward) - n_odd AS odd_before,
        (sum(n_lines) OVER onward) - n_lines AS lines_before,
        sum(head) OVER onward AS reached,
        block + int(header IS NOT NULL) AS body_from
    FROM {outlines}
    WINDOW onward AS (PARTITION BY file_name ORDER BY own_name, split, block)
), judged AS (
    SELECT *,
        n_odd > 0 AND width <=> reached - last(if(n_odd > 0, reached - tail, NULL), true) OVER (
            PARTITION BY file_name ORDER BY own_name, split, block
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS sound,
        if(chain_width = width, n_odd - 1 - chain, n_odd - 1) AS before_chain
    FROM summed
), decided AS (
    SELECT *,
        sound AND (
            odd_before - max(
                if(n_odd > 0 AND (before_chain > 0 OR NOT sound), odd_before + before_chain, NULL)
            ) OVER (
                PARTITION BY file_name ORDER BY own_name, split, block
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
            )
        ) % 2 = 1 AS closes
    FROM judged
), linked AS (
    SELECT *,
        last(if(n_odd > 0, struct(closes, block), NULL), true) OVER (
            PARTITION BY file_name ORDER BY own_name DESC, split DESC, block DESC
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS next
    FROM decided
)
SELECT split_id, stretch, block, file_name, names, width, closes, body_from,
    body_from + if(closes, first_odd + 1, 0) AS own_from,
    body_from + if(next.closes, coalesce(last_odd, 0), n_lines) AS own_until,
    next.block AS next_block,
    lines_before + 2 - body_from AS shift
FROM linked
"""

ColumnTransform = Callable[[Column], Column]


class QuotedCsvReader:
    """Reader for a file or folder of CSV files with headers. The constructor runs the first scan.

    ``fields`` lists the columns to select; for a duplicated header name, the first one is used.
    ``header`` transforms the header line before it is parsed. Files that ``whole_name`` maps to the
    same name are read as one logical file, in file name order and using the first file's header.
    With ``lenient``, CRLF line endings are accepted and empty lines are skipped.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        separator: str,
        fields: Sequence[str],
        *,
        encoding: str = "UTF-8",
        lenient: bool = False,
        header: ColumnTransform = lambda text: text,
        whole_name: ColumnTransform = lambda name: name,
    ) -> None:
        if len(separator.encode()) != 1 or separator in '"\n':
            raise ValueError(
                f"a separator is one byte that means nothing else: {separator!r}"
            )
        self._spark = spark
        self._separator = separator
        self._lenient = lenient
        self._fields = list(fields)
        scan = scan_lines(spark.read, path, encoding)
        if lenient:
            scan = scan.withColumn("line_text", strip_carriage_return("line_text"))
        # Pass the lines as binary to avoid a round trip through Java strings.
        self._lines = pin_scan_partitions(
            scan.selectExpr(
                "_file AS path",
                "_split AS split",
                "xxhash64(_file, _split) AS split_id",
                "monotonically_increasing_id() AS counter",
                "binary(line_text) AS text",
            ).withColumn("stretch", shiftright("counter", BLOCK_BITS))
        ).withColumn("text", col("text").cast("string"))
        file_name = relative_path(spark, "path", path)
        header_names = Dialect(separator).header_names(
            header(strip_carriage_return("header"))
        )
        summaries = _summarize_blocks(self._lines, separator).withColumns(
            {
                "own_name": file_name,
                "file_name": whole_name(file_name),
                "own_names": header_names,
            }
        )
        field_indices = transform(
            lit(self._fields), lambda name: array_position("names", name) - 1
        )
        block_states = spark.sql(_BLOCK_STATES_SQL, outlines=summaries).withColumn(
            "places", field_indices
        )
        self._blocks = materialize(block_states.drop("names"))
        # Safe to collect: there is at most one column layout per listed file, and usually just one.
        layouts = (
            self._blocks.groupBy("places").agg(count("*"), bool_or("closes")).collect()
        )
        self._are_few = (
            sum(n_blocks for _, n_blocks, _ in layouts) <= MAX_BROADCAST_BLOCKS
        )
        self._are_crossed = any(has_crossing for *_, has_crossing in layouts)
        self._lacking = {
            name
            for layout in layouts
            for name, index in zip(fields, layout.places)
            if index < 0
        }

    def parse(
        self,
        output: Output | None = None,
        summarize: Callable[[DataFrame], CommitMetadata] | None = None,
    ) -> Output:
        """Write records and rejects like ``write_parsed_records``, to scratch space by default.

        Each row has its ``file_name`` and starting ``line_no``, where the header is line 1.
        ``summarize`` is called on the accepted records and its result added to the commit metadata.
        """
        output = output or Output(self._spark, scratch_folder(self._spark, "records"))
        local_records = self.own_records()
        if self._lenient:
            local_records = local_records.where(
                "status <> 'rejected' OR raw_text <> ''"
            )
        public_schema = StructType(
            [
                field
                for field in local_records.schema
                if field.name not in _INTERNAL_FIELDS
            ]
        )
        metadata = {
            "fields": self._fields,
            "lacking": sorted(self._lacking),
            "few": self._are_few,
        }
        with output.new_table(public_schema, metadata, split_by="status") as path:
            local_records.write.parquet(path, partitionBy="status")
            if self._are_crossed:
                lines = _read_status_partition(
                    self._spark, path, "crossing", self._fields
                )
                self._crossing_records(lines).write.parquet(
                    path, "append", partitionBy="status"
                )
            if summarize:
                metadata |= summarize(
                    _read_status_partition(self._spark, path, "accepted", self._fields)
                )
        return output

    def own_records(self) -> DataFrame:
        """Run the second scan, which parses each block's lines locally."""
        lines = self._lines.join(
            _broadcast_if_small(self._blocks, self._are_few), _BLOCK_KEY
        )
        if not self._are_few:
            lines = lines.repartition(*_BLOCK_KEY).sortWithinPartitions("counter")
        data_lines = lines.where("counter >= body_from").selectExpr(
            "text",
            "counter + shift AS line_no",
            "if(counter < own_from, block, if(counter < own_until, NULL, next_block)) AS closed_in",
            f"if(counter = own_from, {_RUN_START_EXPR}, NULL) AS start",
        )
        return _parse_runs(data_lines, self._fields, self._separator)

    def _crossing_records(self, lines: DataFrame) -> DataFrame:
        sorted_lines = expr(
            "sort_array(collect_list(struct(line_no, raw_text))) AS lines"
        )
        records = lines.groupBy(col("closed_in").alias("block")).agg(sorted_lines)
        assembled = records.join(self._blocks.where("closes"), "block").selectExpr(
            r"array_join(lines.raw_text, '\n') AS text",
            "lines[0].line_no AS line_no",
            "CAST(NULL AS bigint) AS closed_in",
            f"{_RUN_START_EXPR} AS start",
        )
        return _parse_runs(assembled, self._fields, self._separator)


def get_missing_fields(parsed: Output) -> set[str]:
    """Return the fields that ``QuotedCsvReader.parse`` found missing from at least one header."""
    return set(parsed.note()["lacking"])


def read_ordered_records(parsed: Output) -> DataFrame:
    """Read ``QuotedCsvReader.parse`` records with a 1-based ``src_order`` by file name and line."""
    metadata, path = parsed.note(), parsed.path()
    records, sizes = (
        _read_status_partition(parsed.spark, path, status, metadata["fields"])
        for status in ("accepted", "size")
    )
    offsets = with_prefix_sums(
        sizes.select(*_RUN_KEY, "rank"), _RUN_KEY, {"offset": "rank"}
    ).drop("rank")
    fields = (f"`{name}`" for name in metadata["fields"] if name != "src_order")
    return records.join(
        _broadcast_if_small(offsets, metadata["few"]), _RUN_KEY
    ).selectExpr("offset + rank AS src_order", "file_name", "line_no", *fields)


def _read_status_partition(
    spark: SparkSession, path: str, status: str, fields: Sequence[str]
) -> DataFrame:
    partition_paths = filter(
        FileSystem(spark, path).exists, [f"{path}/status={status}"]
    )
    return spark.read.schema(from_arrow_schema(_build_parsed_schema(fields))).parquet(
        *partition_paths
    )


def _broadcast_if_small(df: DataFrame, is_small: bool) -> DataFrame:
    return broadcast(df) if is_small else df


def _summarize_blocks(lines: DataFrame, separator: str) -> DataFrame:
    """Return one summary row per ``block``, identified by the counter of its first line."""

    def slice_by_block(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in batches:
            split_ids, stretch_ids = (batch[name].to_numpy() for name in _BLOCK_KEY)
            boundaries = np.flatnonzero(
                (split_ids[1:] != split_ids[:-1])
                | (stretch_ids[1:] != stretch_ids[:-1])
            )
            for start, end in pairwise([0, *boundaries + 1, len(batch)]):
                yield (split_ids[start], stretch_ids[start]), batch[start:end]

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = []
        for _, group in groupby(slice_by_block(batches), itemgetter(0)):
            _, first_batch = next(group)
            (row,) = first_batch[:1].to_pylist()
            is_split_start = not rows or rows[-1]["split_id"] != row["split_id"]
            is_file_start = is_split_start and row["split"] == 0
            data_lines = chain(
                [first_batch["text"][int(is_file_start) :]],
                (batch["text"] for _, batch in group),
            )
            row |= {
                "block": row["counter"],
                "header": row["text"] if is_file_start else None,
            }
            rows.append(row | quoted_lines.summarize_block(data_lines, separator))
        yield pa.RecordBatch.from_pylist(rows, _BLOCK_SUMMARY_SCHEMA)

    return lines.mapInArrow(
        summarize_partition, from_arrow_schema(_BLOCK_SUMMARY_SCHEMA)
    )


def _build_parsed_schema(fields: Sequence[str]) -> pa.Schema:
    string_fields = dict.fromkeys([*fields, "problem", "raw_text"], pa.string())
    return pa.schema(
        {"file_name": pa.string(), "line_no": pa.int64()}
        | string_fields
        | _INTERNAL_FIELDS
    )


def _parse_runs(lines: DataFrame, fields: Sequence[str], separator: str) -> DataFrame:
    """Parse each *run* of lines from one ``start`` to the next, keyed by its first line number.

    ``status`` gives the row type: an ``accepted`` record with its ``rank`` in the run, a
    ``rejected`` line, a run's ``size``, or a ``crossing`` line whose record ends in the block
    ``closed_in``.
    """
    schema = _build_parsed_schema(fields)
    string_fields = [*fields, "problem", "raw_text"]

    def build_batch(
        n_rows: int, columns: dict[str, pa.Array], **constants: object
    ) -> pa.RecordBatch:
        columns = columns | {
            name: pa.repeat(value, n_rows) for name, value in constants.items()
        }
        arrays = (
            columns.get(field.name, pa.nulls(n_rows)).cast(field.type)
            for field in schema
        )
        return pa.record_batch(list(arrays), schema=schema)

    def slice_by_run(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[dict | None, pa.RecordBatch]]:
        run_info = None
        for batch in batches:
            is_start, is_crossing = (
                np.array(batch[name].is_valid()) for name in ("start", "closed_in")
            )
            boundaries = np.flatnonzero(
                is_start[1:] | (is_crossing[1:] != is_crossing[:-1])
            )
            for start, end in pairwise([0, *boundaries + 1, len(batch)]):
                if is_start[start]:
                    run_info = json.loads(batch["start"][start].as_py())
                    run_info["run"] = batch["line_no"][start].as_py()
                yield None if is_crossing[start] else run_info, batch[start:end]

    def parse_run(
        data_lines: Iterator[pa.Array],
        run: int,
        file_name: str,
        places: list[int],
        width: int,
    ) -> Iterator[pa.RecordBatch]:
        size = 0
        run_key = {"file_name": file_name, "run": run}
        for offsets, *values in quoted_lines.parse_batches(
            data_lines, separator, places, width
        ):
            columns = dict(zip(string_fields, values), line_no=pc.add(offsets, run))
            if n_valid := columns["problem"].null_count:
                columns["rank"], size = (
                    pa.array(size + 1 + np.arange(n_valid)),
                    size + n_valid,
                )
            yield build_batch(
                len(offsets),
                columns,
                status="accepted" if n_valid else "rejected",
                **run_key,
            )
        yield build_batch(1, {}, status="size", rank=size, **run_key)

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run_info, group in groupby(slice_by_run(batches), itemgetter(0)):
            if run_info:
                yield from parse_run((batch["text"] for _, batch in group), **run_info)
                continue
            for _, batch in group:
                passthrough = {name: batch[name] for name in ("line_no", "closed_in")}
                yield build_batch(
                    len(batch),
                    passthrough | {"raw_text": batch["text"]},
                    status="crossing",
                )

    return lines.mapInArrow(parse_partition, from_arrow_schema(schema))
