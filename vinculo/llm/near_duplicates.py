"""Group near-duplicate documents with MinHash LSH, verified against the full shingle sets.

1. Compute a MinHash signature per text and keep one representative of each distinct shingle set.
2. Bucket together representatives whose signatures match in an LSH band.
3. Compare full signatures within each bucket; the connected documents form candidate clusters.
4. Verify each cluster with exact Jaccard similarity. This is the only step that shuffles texts.
5. Compute connected components of the verified links with the large-star/small-star algorithm.

Bucket and cluster sizes are not capped, and candidate pairs are never enumerated. ``tiles`` splits
large groups, and when many members are similar but below the threshold, ``prefix_filter`` prunes
those that cannot match. The false negative rate is at most about 1 in 50,000 for a pair at the
threshold, and far lower for more similar pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    octet_length,
    struct,
    substring,
    xxhash64,
)

from vinculo.llm import arrays
from vinculo.llm.components import connected_components
from vinculo.llm.documents import sanitize_text
from vinculo.llm.prefix_filter import split_groups_by_prefix
from vinculo.llm.shingles import agreement, build_shingle_sets
from vinculo.llm.spreading import KeyFilter, add_salt, with_key_totals
from vinculo.llm.tiles import Similarity, link_within_groups
from vinculo.operators.aggregates import top_per_group
from vinculo.operators.joins import salted_join
from vinculo.runtime.scratch import materialize

# Probability of missing a pair at the threshold, per stage (banding and signature comparison).
_FALSE_NEGATIVE_RATE = 1e-5


@dataclass(frozen=True)
class MinHash:
    """Near-duplicate detection parameters and per-task tile size limits."""

    shingle_words: int = 5
    threshold: float = 0.8
    hashes: int = 256
    seed: int = 0
    tile_documents: int = 2_048
    tile_bytes: int = 4 << 20

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                f"shingles need a word, and the threshold must be in (0, 1]: {self}"
            )

    @property
    def band_width(self) -> int:
        """The widest (most selective) LSH band that meets the false negative rate."""
        miss_rates = (
            (1 - self.threshold**width) ** (self.hashes // width)
            for width in range(1, self.hashes + 1)
        )
        return max(1, sum(rate <= _FALSE_NEGATIVE_RATE for rate in miss_rates))

    @property
    def least_agreement(self) -> float:
        """The fraction of matching hashes below which a pair is unlikely to meet the threshold."""
        n, p = self.hashes, self.threshold
        binomial_pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return (
            sum(tail <= _FALSE_NEGATIVE_RATE for tail in accumulate(binomial_pmf)) / n
        )


def near_duplicate_groups(docs: DataFrame, config: MinHash = MinHash()) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` per row.

    Texts are split on ASCII whitespace, with A-Z lowercased. Documents are linked if the Jaccard
    similarity of their shingle sets is at least the threshold. ``component_id`` is the smallest ID
    in the connected component, and ``kept`` flags the document with that ID.

    A text shorter than one shingle counts as a single shingle. A null or blank text has no shingles
    and is never linked. Rows that share an ID form one node. A row with a null ID is never linked
    and always kept. Other columns are ignored.
    """
    texts = docs.select(col("doc_id").cast("bigint"), sanitize_text().alias("text"))
    signatures = materialize(_compute_signatures(texts, config))
    linkable = signatures.filter(col("doc_id").isNotNull() & (col("n_shingles") > 0))
    representatives = materialize(
        linkable.groupBy("content", "signature").agg(
            F.min("doc_id").alias("doc_id"),
            F.max("bytes").alias("bytes"),
            count("*").alias("copies"),
        )
    )
    duplicated_sets = representatives.filter(col("copies") > 1).select(
        "content", col("doc_id").alias("other")
    )
    exact_matches = salted_join(
        linkable, duplicated_sets, ["content"], "inner", spread_by="doc_id"
    )

    clusters = connected_components(_find_candidate_links(representatives, config))
    links = _verify_candidate_links(clusters, representatives, texts, config).union(
        exact_matches.select("doc_id", "other")
    )
    return signatures.join(connected_components(links), "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        coalesce("component_id", "doc_id").alias("component_id"),
        col("component_id").isNull().alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, config: MinHash = MinHash()) -> DataFrame:
    """Keep the row with the smallest ID in each group, plus all rows with a null ID, unchanged.

    Ties on the smallest ID are broken by the row's string representation. Rows are cast to strings
    and sorted only if duplicate IDs exist.
    """
    has_id = col("doc_id").isNotNull()
    # Materialize so that Spark knows whether these IDs are few enough to broadcast.
    affected_ids = materialize(
        near_duplicate_groups(docs, config)
        .filter(has_id)
        .groupBy("doc_id", "kept")
        .count()
        .filter(~col("kept") | (col("count") > 1))
    )
    rows = docs.filter(has_id).select("doc_id", struct("*").alias("row"))
    if not affected_ids.filter(col("count") > 1).isEmpty():
        rows = top_per_group(rows, ["doc_id"], [col("row").cast("string")], 1)
    deduplicated = rows.join(
        affected_ids.filter(~col("kept")), "doc_id", "left_anti"
    ).select("row.*")
    return deduplicated.union(docs.filter(~has_id))


def _compute_signatures(texts: DataFrame, config: MinHash) -> DataFrame:
    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in arrays.slice_text_batch(batch["text"]):
                shingle_sets = build_shingle_sets(
                    batch["text"][chunk], config.shingle_words
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][chunk],
                        "bytes": batch["bytes"][chunk],
                        "n_shingles": np.diff(shingle_sets.bounds),
                        "content": list(map(bytes, shingle_sets.digests())),
                        "signature": list(
                            map(
                                bytes,
                                shingle_sets.signatures(config.hashes, config.seed),
                            )
                        ),
                    }
                )

    schema = (
        "doc_id bigint, bytes int, n_shingles bigint, content binary, signature binary"
    )
    return texts.withColumn("bytes", octet_length("text")).mapInArrow(
        hash_batches, schema
    )


def _find_candidate_links(representatives: DataFrame, config: MinHash) -> DataFrame:
    width = config.band_width
    band_hashes = [
        xxhash64(lit(band), substring("signature", band * width + 1, width))
        for band in range(config.hashes // width)
    ]
    bucket_entries = representatives.select(
        "doc_id", explode(array(*band_hashes)).alias("group")
    )
    # Very similar documents collide in most bands, so deduplicate buckets with identical members.
    buckets = materialize(
        bucket_entries.groupBy("group")
        .agg(count("*").alias("size"), bit_xor(xxhash64("doc_id")).alias("members"))
        .filter(col("size") > 1)
        .groupBy("size", "members")
        .agg(F.min("group").alias("group"))
        .select(
            "group", "size", ceil(col("size") / config.tile_documents).alias("blocks")
        )
    )
    members = salted_join(
        bucket_entries, buckets, ["group"], "inner", spread_by="doc_id"
    ).join(
        representatives.select("doc_id", col("signature").alias("payload")), "doc_id"
    )
    return link_within_groups(
        members, agreement, config.least_agreement, _link_all_as_candidates
    )


def _link_all_as_candidates(members: DataFrame) -> DataFrame:
    """Link all members of an oversized bucket, leaving exact verification to split it."""
    linked = with_key_totals(
        add_salt(members, "doc_id"), ["group"], other=(F.min, "doc_id")
    )
    return linked.select("doc_id", "other")


def _verify_candidate_links(
    clusters: DataFrame, representatives: DataFrame, texts: DataFrame, config: MinHash
) -> DataFrame:
    endpoints = explode(array("doc_id", "component_id")).alias("doc_id")
    members = materialize(
        clusters.select(col("component_id").alias("group"), endpoints)
        .groupBy("doc_id")
        .agg(F.min("group").alias("group"))
        .join(representatives.select("doc_id", "bytes"), "doc_id")
    )
    candidate_texts = KeyFilter(members, "doc_id").mark(texts).filter("suspect")

    def with_texts(grouped: DataFrame, payloads: DataFrame) -> DataFrame:
        n_blocks = greatest(
            count("*") / config.tile_documents, F.sum("bytes") / config.tile_bytes
        )
        group_sizes = grouped.groupBy("group").agg(
            count("*").alias("size"), ceil(n_blocks).alias("blocks")
        )
        return salted_join(grouped, group_sizes, ["group"], spread_by="doc_id").join(
            payloads, "doc_id"
        )

    def jaccard(payloads: pa.Array) -> Similarity:
        return build_shingle_sets(payloads, config.shingle_words).jaccard()

    def link_oversized_groups(oversized: DataFrame) -> DataFrame:
        groups = split_groups_by_prefix(
            oversized, config.shingle_words, config.threshold
        )
        regrouped = materialize(groups.join(members.drop("group"), "doc_id"))
        members_with_texts = with_texts(
            regrouped, oversized.select("doc_id", "payload")
        )
        return link_within_groups(members_with_texts, jaccard, config.threshold)

    members_with_texts = with_texts(
        members, candidate_texts.select("doc_id", col("text").alias("payload"))
    ).distinct()
    return link_within_groups(
        members_with_texts, jaccard, config.threshold, link_oversized_groups
    )
