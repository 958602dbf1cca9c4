"""Exact text deduplication with an extendible hash index, using only Spark built-in functions.

1. Per-hash row counts and sizes determine the size of the directory; see ``hash_directory``.
2. Each page of a bucket is processed by one task. It chains texts with the same hash, assigns one
   ``link`` number per distinct byte string, and writes the page to shared storage.
3. When duplicates overflow into several pages, one representative text per link is compared byte
   for byte with the representatives from the other pages.

Equality is never decided by hash alone. A unique hash does prove that a text is unique, so such
texts are normally not shuffled. The index can be updated incrementally: the existing directory is
extended, and only the hash chains affected by the new batch are compared again.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    dense_rank,
    desc,
    equal_null,
    isnotnull,
    isnull,
    length,
    lit,
    pmod,
    row_number,
    sha2,
    shiftleft,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from vinculo.llm.documents import DOCUMENT_KEY, digest, join_doc_results
from vinculo.llm.hash_directory import Directory, grow_directory
from vinculo.llm.spreading import KeyFilter, get_shuffle_partitions
from vinculo.operators.aggregates import union_by_name, top_per_group
from vinculo.operators.joins import salted_join
from vinculo.runtime.scratch import materialize, scratch_folder

PAGE_BYTES = 64 << 20

_ENTRY_BYTES = 100
_BUCKETS_PER_TASK = 4
_LINK_KEY = ["key", "page", "link"]


def exact_duplicate_groups(docs: DataFrame, **options: Column | int) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Among rows with identical text, the one with the largest id is ``kept``, and its id is the
    group's ``keep_id``. Null text is treated as empty, and a null id sorts lowest. Duplicate rows
    are each counted and returned, but only one row per group is kept. Other columns are ignored,
    and empty input gives an empty result. ``options`` are passed to ``write_index``.
    """
    return _build_and_read_index(docs, **options).drop("digest")


def drop_exact_duplicates(docs: DataFrame, **options: Column | int) -> DataFrame:
    """Return the rows that ``exact_duplicate_groups`` keeps, unchanged.

    Among rows with the same id and text, the one whose string representation sorts first is kept.
    """
    duplicates = _build_and_read_index(docs, **options).filter(col("group_size") > 1)
    flagged = join_doc_results(
        docs, duplicates.groupBy(*DOCUMENT_KEY).agg(F.max("kept").alias("kept")), "text"
    )
    deduplicated = top_per_group(
        flagged.filter("kept"), DOCUMENT_KEY, [col("row").cast("string")], 1
    )
    return union_by_name(flagged.filter(isnull("kept")), deduplicated).select("row.*")


def write_index(
    docs: DataFrame,
    path: str,
    *,
    text: Column | str = "text",
    page_bytes: int = PAGE_BYTES,
    hash_bits: int = 64,
) -> None:
    """Index ``docs`` in a new folder, as ``census``, ``directory``, ``pages`` and ``overflow``.

    ``text`` is the column or expression to compare, such as normalized text. Pages hold about
    ``page_bytes``, or less if that would leave tasks idle. Lowering ``hash_bits`` only makes the
    collision chains longer.
    """
    if not 0 < hash_bits <= 64:
        raise ValueError(f"a hash has 1 to 64 bits: {hash_bits}")
    hashed_docs = _add_hash_key(docs, text, hash_bits)
    key_stats = _write_and_reload(_compute_key_stats(hashed_docs), f"{path}/census")
    directory = _write_directory(key_stats, path, page_bytes, hash_bits)
    _write_pages(_build_page_entries(hashed_docs, key_stats, directory), path)


def extend_index(
    existing_path: str,
    existing_docs: DataFrame,
    new_docs: DataFrame,
    path: str,
    *,
    text: Column | str = "text",
    page_bytes: int = PAGE_BYTES,
) -> None:
    """Add ``new_docs`` to the index of ``existing_docs``, writing the result to a new folder.

    The index stores almost no text, so ``existing_docs`` is scanned once for documents that may
    share a hash with a new one. The scan is skipped if there are no such candidates. Raises
    ``ValueError`` if the candidates differ from those indexed with this ``text`` expression. All
    other entries are carried over without their text.

    Rows are counted as in ``exact_duplicate_groups``: a re-ingested row is another duplicate, and
    an empty batch leaves all groups unchanged. The existing index is not modified.
    """
    spark = new_docs.sparkSession
    slots = spark.read.parquet(f"{existing_path}/directory")
    depth, hash_bits = slots.agg(F.max("depth"), F.max("hash_bits")).first()
    hashed_docs = _add_hash_key(new_docs, text, hash_bits)
    new_key_stats = materialize(_compute_key_stats(hashed_docs))
    new_key_filter = KeyFilter(new_key_stats, "key")
    entries = new_key_filter.mark(_read_entries(spark, existing_path))
    if (index_checksum := _checksum(entries.filter("suspect"))).rows:
        candidates = materialize(
            new_key_filter.mark(_add_hash_key(existing_docs, text, hash_bits)).filter(
                "suspect"
            )
        )
        if _checksum(candidates) != index_checksum:
            raise ValueError(
                f"the earlier documents are not those indexed in {existing_path}"
            )
        hashed_docs = union_by_name(hashed_docs, candidates.drop("suspect"))

    stats_by_key = union_by_name(
        spark.read.parquet(f"{existing_path}/census"), new_key_stats
    ).groupBy("key")
    sums = (F.sum(name).alias(name) for name in ("rows", "load"))
    key_stats = _write_and_reload(stats_by_key.agg(*sums), f"{path}/census")
    directory = _write_directory(
        key_stats, path, page_bytes, hash_bits, Directory(depth, slots)
    )
    unaffected = directory.locate(entries.filter(~col("suspect"))).withColumns(
        {"page": _assign_page(), "overflows": lit(False)}
    )
    _write_pages(
        union_by_name(
            _build_page_entries(hashed_docs, key_stats, directory),
            unaffected.drop("suspect", "pages"),
        ),
        path,
    )


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``exact_duplicate_groups`` rows from an index, plus each raw text's ``digest``."""
    return _read_entries(spark, path).select(
        "doc_id",
        "keep_id",
        "group_size",
        (col("leads") & equal_null("doc_id", "keep_id")).alias("kept"),
        "text_sha256",
        "digest",
    )


def _build_and_read_index(docs: DataFrame, **options: Column | int) -> DataFrame:
    path = scratch_folder(docs.sparkSession, "index")
    write_index(docs, path, **options)
    return read_index(docs.sparkSession, path)


def _add_hash_key(docs: DataFrame, text: Column | str, hash_bits: int) -> DataFrame:
    content = coalesce(text, lit("")).cast("binary")
    return docs.select("doc_id", digest("text"), content.alias("content")).withColumn(
        "key", shiftleft(xxhash64("content"), 64 - hash_bits)
    )


def _compute_key_stats(hashed_docs: DataFrame) -> DataFrame:
    total_bytes = F.sum(length("content") + lit(_ENTRY_BYTES).cast("bigint"))
    return hashed_docs.groupBy("key").agg(
        count("*").alias("rows"), total_bytes.alias("load")
    )


def _checksum(df: DataFrame) -> Row:
    hashes = xxhash64("key", col("doc_id").cast("bigint"), "digest").cast("decimal(38)")
    return df.agg(count("*").alias("rows"), F.sum(hashes)).first()


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _write_directory(
    key_stats: DataFrame,
    path: str,
    page_bytes: int,
    hash_bits: int,
    initial: Directory | None = None,
) -> Directory:
    balanced_bytes = (key_stats.agg(F.sum("load")).first()[0] or 1) / (
        _BUCKETS_PER_TASK * get_shuffle_partitions(key_stats)
    )
    directory = grow_directory(
        key_stats,
        max(_ENTRY_BYTES, min(page_bytes, math.ceil(balanced_bytes))),
        initial,
    )
    directory.slots.withColumn("hash_bits", lit(hash_bits)).write.parquet(
        f"{path}/directory"
    )
    return directory


def _write_pages(pages: DataFrame, path: str) -> None:
    stored_pages = _write_and_reload(pages, f"{path}/pages")
    _aggregate_across_pages(stored_pages.filter(isnotnull("content"))).write.parquet(
        f"{path}/overflow"
    )


def _read_entries(spark: SparkSession, path: str) -> DataFrame:
    """Read one entry per indexed row, with its group's totals aggregated across all pages."""
    pages, overflow = (
        spark.read.parquet(f"{path}/{name}") for name in ("pages", "overflow")
    )
    merged = (
        pages.filter("overflows")
        .drop("keep_id", "group_size")
        .join(overflow, _LINK_KEY)
    )
    merged = merged.withColumn(
        "leads", col("leads") & (col("page") == col("keep_page"))
    )
    return union_by_name(pages.filter(~col("overflows")), merged).select(
        "key", *DOCUMENT_KEY, "text_sha256", "leads", "keep_id", "group_size"
    )


def _assign_page() -> Column:
    """Assign a page by id, salted with the input partition id, which is stable across retries."""
    return pmod(xxhash64("doc_id", spark_partition_id()), "pages")


def _build_page_entries(
    hashed_docs: DataFrame, key_stats: DataFrame, directory: Directory
) -> DataFrame:
    """Build all page entries. Only the ``leads`` row of an overflowing link retains its text."""
    duplicate_key_filter = KeyFilter(key_stats.filter(col("rows") > 1), "key")
    entries = duplicate_key_filter.mark(directory.locate(hashed_docs)).select(
        "bucket",
        _assign_page().alias("page"),
        "key",
        *DOCUMENT_KEY,
        sha2("content", 256).alias("text_sha256"),
        when(col("suspect"), col("content")).alias("content"),
        (col("suspect") & (col("pages") > 1)).alias("overflows"),
    )
    chain_window = Window.partitionBy("bucket", "page", "key").orderBy("content")
    link_window = Window.partitionBy("bucket", "page", "key", "link")
    return (
        entries.repartition("bucket", "page")
        .withColumn("link", dense_rank().over(chain_window))
        .withColumn(
            "leads", row_number().over(link_window.orderBy(desc("doc_id"))) == 1
        )
        .withColumn("content", when(col("leads") & col("overflows"), col("content")))
        .withColumns(
            {
                "keep_id": F.max("doc_id").over(link_window),
                "group_size": count("*").over(link_window),
            }
        )
    )


def _aggregate_across_pages(representatives: DataFrame) -> DataFrame:
    """Aggregate group totals across pages for each link of an overflowing bucket."""
    max_entry = F.max(struct("keep_id", "page"))
    totals = representatives.groupBy("key", "content").agg(
        max_entry["keep_id"].alias("keep_id"),
        max_entry["page"].alias("keep_page"),
        F.sum("group_size").alias("group_size"),
    )
    links = representatives.select(*_LINK_KEY, "content")
    return salted_join(links, totals, ["key", "content"], spread_by="page").drop(
        "content"
    )
