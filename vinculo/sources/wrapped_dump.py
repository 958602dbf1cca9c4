"""Repair the establishment dump, which a broken export wrapped in a second layer of CSV.

Each ``;``-separated record became the first field of a comma CSV row, followed by ``,NA`` for every
other column. Records may contain line feeds, so only that suffix marks the end of a record.

One file can hold most of the dump, so lines are processed in blocks of consecutive ``src_order``
rather than per file. A block summary stores the number of record ends and the few lines after the
last one. Those lines either move to the block where their record ends, or form the file's
unterminated tail. The remaining text is shuffled once, by block; reports and tails never read it.
"""

from __future__ import annotations

import logging
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc,
    col,
    collect_list,
    count_if,
    desc,
    expr,
    inline,
    isnull,
    lit,
    octet_length,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    translate,
    when,
    zeroifnull,
)

from vinculo import schemas
from vinculo.functions.delimited import (
    Dialect,
    strip_carriage_return,
    unwrap_record,
    strip_ends,
    wrapper_suffix,
)
from vinculo.functions.numbers import total
from vinculo.operators.aggregates import union_by_name
from vinculo.operators.joins import join_on, salted_join
from vinculo.operators.numbering import block_id, with_block_offsets
from vinculo.runtime.scratch import materialize
from vinculo.runtime.sizing import is_broadcastable
from vinculo.sources.delimited_files import extract_headers, parse_records

log = logging.getLogger(__name__)

REPAIRED_DIALECT = Dialect(";")
HEADER_RECORD_NO = 0

# A chunk of a repaired file holds the records that end in 2**4 adjacent blocks.
CHUNK_BITS = 4

_BLOCK_KEY = ["file_name", "block"]


class WrappedDump:
    """A CSV-wrapped dump, given as rows of ``src_order``, ``file_name`` and ``line_text``.

    The file and block summaries are computed on first use and shared by all methods.
    """

    def __init__(self, lines: DataFrame) -> None:
        self._lines = lines.withColumns(
            {"block": block_id("src_order"), "text": strip_carriage_return("line_text")}
        )

    def records(self) -> DataFrame:
        """Return each unwrapped ``record`` with its ``file_name`` and 1-based ``record_no``."""
        lines = self._routed_lines(0).join(self._blocks.drop("open_lines"), _BLOCK_KEY)
        return _assemble_records(lines).drop("offset")

    def pieces(self) -> DataFrame:
        """Return the ``repaired`` rows in chunks, each with a header and in a single partition.

        A chunk is identified by its ``offset``, the number of preceding records in the file. The
        shuffle that assembles the records also produces this partitioning.
        """
        headers = self._pieces.join(
            self._files.select("file_name", "header"), "file_name"
        ).select(*_BLOCK_KEY, col("header").alias("text"))
        lines = union_by_name(self._routed_lines(CHUNK_BITS), headers).join(
            self._pieces, _BLOCK_KEY
        )
        header_only_files = self._files.join(
            self._pieces, "file_name", "left_anti"
        ).selectExpr(
            "file_name",
            "0 AS offset",
            f"{HEADER_RECORD_NO} AS record_no",
            "header AS record",
        )
        return union_by_name(_assemble_records(lines), header_only_files)

    def fills_pieces(self, min_mean_records: int) -> bool:
        """Return whether chunks average at least ``min_mean_records``, discounting two per file.

        Wide gaps in ``src_order`` produce undersized chunks.
        """
        surplus = (
            col("size") / min_mean_records
            - 1
            + when(col("offset") == 0, 2).otherwise(0)
        )
        return self._pieces.agg(total(surplus)).first()[0] >= 0

    def repaired(self) -> DataFrame:
        """Return the content of the repaired files: the records, plus each header as record 0."""
        headers = self._files.select(
            "file_name",
            lit(HEADER_RECORD_NO).alias("record_no"),
            col("header").alias("record"),
        )
        return union_by_name(headers, self.records())

    def tails(self) -> DataFrame:
        """Return the lines after each file's last complete record."""
        unterminated_blocks = self._blocks.filter(isnull("closed_in"))
        lines = unterminated_blocks.select("file_name", inline("open_lines"))
        return lines.withColumnRenamed("text", "raw_text")

    def screened(self, repaired: DataFrame | None = None) -> DataFrame:
        """Parse the records into the linkage fields, and include tail lines as rejects.

        Records are identified by ``record_no`` and tail lines by ``src_order``. Pass already
        materialized ``repaired`` rows to avoid repeating the repair.
        """
        records = self.records() if repaired is None else repaired
        headers = self._files.withColumn("header_order", lit(HEADER_RECORD_NO))
        parsed = parse_records(
            records,
            "record_no",
            headers,
            REPAIRED_DIALECT,
            schemas.ESTABLISHMENT_FIELDS,
        )
        return union_by_name(
            parsed, self.tails().withColumn("problem", lit("unterminated"))
        )

    def report(self) -> DataFrame:
        """Return the number of columns, complete records and tail lines per file."""
        counts = self._blocks.groupBy("file_name").agg(
            F.sum("size").alias("n_registros"),
            total("n_open", isnull("closed_in")).alias("tail"),
        )
        return join_on(self._files, counts, ["file_name"]).select(
            "file_name",
            "n_colunas",
            zeroifnull("n_registros").alias("n_registros"),
            zeroifnull("tail").alias("tail_lines"),
            (zeroifnull("tail") > 0).alias("incomplete_tail"),
        )

    def warn_of_tails(self) -> None:
        """Log a warning for every file that ends with an unterminated record."""
        unterminated_blocks = self._blocks.filter(
            isnull("closed_in") & (col("n_open") > 0)
        )
        truncated_files = unterminated_blocks.select("file_name").distinct()
        for (file_name,) in truncated_files.toLocalIterator():
            log.warning(
                "%s ends inside a record; its last lines are set aside", file_name
            )

    @cached_property
    def _files(self) -> DataFrame:
        """One row per file, with its repaired header and the suffix that terminates its records."""
        return materialize(
            extract_headers(self._lines)
            .withColumn("n_colunas", size(split("header", ",")))
            .withColumn("suffix", wrapper_suffix("n_colunas"))
            .withColumn("header", translate("header", ",", REPAIRED_DIALECT.separator))
        )

    def _body(self) -> DataFrame:
        """Return the lines after each header, with their file's record suffix."""
        files = self._files.select("file_name", "header_order", "suffix")
        lines = salted_join(
            self._lines, files, ["file_name"], "inner", spread_by="src_order"
        )
        return lines.filter(col("src_order") > col("header_order"))

    def _routed_lines(self, shift_bits: int) -> DataFrame:
        """Assign lines to blocks that are 2**``shift_bits`` times as wide.

        Lines of a cross-block record are also copied to the block where that record ends.
        """
        source_block, closing_block = (
            shiftright(name, shift_bits) for name in ("block", "closed_in")
        )
        local_lines = self._lines.select(
            "file_name", source_block.alias("block"), "src_order", "text"
        )
        carryover_lines = self._blocks.filter(closing_block > source_block).select(
            "file_name", closing_block.alias("block"), inline("open_lines")
        )
        return union_by_name(local_lines, carryover_lines)

    @cached_property
    def _pieces(self) -> DataFrame:
        """The ``_blocks`` summary, aggregated to one row per chunk."""
        min_aggs = (
            F.min(name).alias(name) for name in ("header_order", "suffix", "offset")
        )
        return (
            self._blocks.filter("size > 0")
            .groupBy("file_name", shiftright("block", CHUNK_BITS).alias("block"))
            .agg(
                *min_aggs,
                F.max("last_end").alias("last_end"),
                F.sum("size").alias("size"),
            )
        )

    @cached_property
    def _blocks(self) -> DataFrame:
        """Per file and block, the count of records ending in it (``size``) and earlier (``offset``).

        ``open_lines`` holds the lines after ``last_end``, and ``closed_in`` is the next block that
        contains a record end.
        """
        is_end = _is_record_end()
        last_end = col("last_end")
        after_last_end = F.filter(
            "inner", lambda line: last_end.isNull() | (line.src_order > last_end)
        )
        summary = (
            self._body()
            .groupBy(*_BLOCK_KEY, "header_order", "suffix")
            .agg(
                count_if(is_end).alias("size"),
                F.max(when(is_end, col("src_order"))).alias("last_end"),
                collect_list(when(~is_end, struct("src_order", "text"))).alias("inner"),
            )
            .withColumn("open_lines", after_last_end)
            .withColumn("n_open", size("open_lines"))
            .drop("inner")
        )
        if is_broadcastable(self._lines):
            return materialize(_link_blocks_per_file(summary))
        return materialize(_link_blocks_by_offset(materialize(summary)))


def _assemble_records(lines: DataFrame) -> DataFrame:
    """Build records from lines joined to their block summary. Headers have a null ``src_order``."""
    is_header = isnull("src_order")
    block_window = Window.partitionBy(*_BLOCK_KEY).orderBy("src_order")
    n_preceding = count_if("ends").over(
        block_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    record_no = when(is_header, HEADER_RECORD_NO).otherwise(
        col("offset") + n_preceding + 1
    )
    is_end = ~is_header & _is_record_end()
    stripped_text = strip_ends(
        "text", 0, when(is_end, octet_length("suffix")).otherwise(0)
    )
    sorted_lines = sort_array(collect_list(struct("src_order", "text")))
    record = when(col("record_no") == HEADER_RECORD_NO, col("text")).otherwise(
        unwrap_record("text")
    )
    return (
        lines.filter(
            is_header | expr("src_order > header_order AND src_order <= last_end")
        )
        .select(
            *_BLOCK_KEY,
            "src_order",
            "offset",
            is_end.alias("ends"),
            stripped_text.alias("text"),
        )
        .withColumn("record_no", record_no)
        .groupBy(*_BLOCK_KEY, "offset", "record_no")
        .agg(array_join(sorted_lines["text"], "\n").alias("text"))
        .select("file_name", "offset", "record_no", record.alias("record"))
    )


def _link_blocks_per_file(blocks: DataFrame) -> DataFrame:
    """Add ``offset`` and ``closed_in`` using per-file windows, for a dump that fits in one task."""
    file_window = Window.partitionBy("file_name")
    preceding, following = (
        file_window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        for order in (asc("block"), desc("block"))
    )
    closed_in = F.min(when(col("size") > 0, col("block"))).over(following)
    offset = zeroifnull(F.sum("size").over(preceding))
    return blocks.withColumns({"offset": offset, "closed_in": closed_in})


def _link_blocks_by_offset(blocks: DataFrame) -> DataFrame:
    """Add ``offset`` and ``closed_in`` at any scale, by joining end offsets to start offsets."""
    counts = with_block_offsets(blocks.select(*_BLOCK_KEY, "size"), ["file_name"])
    closing_blocks = counts.filter(col("size") > 0).select(
        "file_name", col("offset").alias("ended"), col("block").alias("closed_in")
    )
    end_offsets = counts.select(
        *_BLOCK_KEY, "offset", (col("offset") + col("size")).alias("ended")
    )
    return blocks.join(
        end_offsets.join(closing_blocks, ["file_name", "ended"], "left"), _BLOCK_KEY
    ).drop("ended")


def _is_record_end() -> Column:
    return col("text").endswith(col("suffix"))
