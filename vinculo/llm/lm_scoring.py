"""Score documents with a stupid-backoff n-gram model (Brants et al., 2007).

A word's score is the count of the longest observed n-gram ending in it, divided by the count of its
context, times ``alpha`` for each backoff step. The model stays distributed: blocks of documents are
exploded into n-grams, the n-grams are joined with hash-partitioned count tables, and the counts are
shuffled back to the blocks, where scores are summed per document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    try_divide,
    when,
)

from vinculo.llm import arrays, count_tables, words
from vinculo.llm.documents import sanitize_text
from vinculo.runtime.scratch import materialize

_SCORES_SCHEMA = "doc_id bigint, n_words bigint, n_unknown bigint, log10_score double"


@dataclass(frozen=True)
class StupidBackoff:
    """Model parameters and per-task limits on block size, key count and shuffle fan-out."""

    order: int = 3
    alpha: float = 0.4
    block_bytes: int = 10 << 20
    keys_per_part: int = 3 << 19
    fan_out_bits: int = 11

    def __post_init__(self) -> None:
        if not 1 <= self.order < 128 or not 0 < self.alpha <= 1:
            raise ValueError(
                f"the order must be from 1 to 127, and alpha in (0, 1]: {self}"
            )

    def part_bits(self, n_words: int) -> list[int]:
        """Return the number of hash bits that partition the count tables at each shuffle stage."""
        bits = math.ceil(math.log2(max(n_words / self.keys_per_part, 2)))
        n_stages = math.ceil(bits / self.fan_out_bits)
        return [math.ceil(bits * stage / n_stages) for stage in range(1, n_stages + 1)]


def score_documents(
    docs: DataFrame,
    training: DataFrame | None = None,
    model: StupidBackoff = StupidBackoff(),
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_unknown``, ``log10_score`` and ``perplexity`` per row.

    N-gram counts come from ``training``. If it is omitted, each document is scored leave-one-out
    against ``docs``, since its own n-grams would make any text look likely. Words are lowercased
    and stripped of punctuation. The first words of a text use the available context with no backoff
    penalty, and an out-of-vocabulary word scores ``alpha / (number of training words + 1)``.

    A text that is null or has no words gets a score of 0 and a null perplexity. IDs are only passed
    through, so they may be null, and a duplicate row counts as a separate document. Other columns
    are ignored.
    """
    blocks = _blocks(docs, model, counted=training is None, scored=True)
    if training is not None:
        blocks = blocks.union(_blocks(training, model, counted=True, scored=False))
    # Materialize so that the blocks and their IDs are stable across task retries.
    blocks = materialize(blocks.withColumn("block", monotonically_increasing_id()))
    sums = blocks.agg(
        F.sum("n_words"), F.sum(when(col("counted"), col("n_words")))
    ).first()
    n_total_words, n_training_words = (total or 0 for total in sums)
    part_bits = model.part_bits(n_total_words)

    def explode_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (row for batch in batches for row in batch.to_pylist()):
            ngrams, _ = _build_ngram_keys(
                _deserialize_batch(block["documents"])["text"], model.order
            )
            while ngrams:
                keys, counts = np.unique(ngrams.pop(), return_counts=True)
                yield from count_tables.partition_into_runs(
                    block["block"], keys, counts * block["counted"], part_bits[0]
                ).to_batches()

    def score_group(block_table: pa.Table, totals: pa.Table) -> pa.Table:
        (block,) = block_table.to_pylist()
        documents = _deserialize_batch(block["documents"])
        counts = count_tables.decode_totals(totals)
        return _score_block(
            documents, counts, n_training_words, block["counted"], model
        )

    totals = count_tables.join_with_totals(
        blocks.mapInArrow(explode_ngrams, count_tables.RUN_SCHEMA), part_bits
    )
    blocks_to_score = blocks.filter("scored")
    if training is not None:
        totals = totals.join(
            blocks_to_score.select(col("block").alias("owner")), "owner", "left_semi"
        )
    scores = (
        blocks_to_score.groupBy("block")
        .cogroup(totals.groupBy("owner"))
        .applyInArrow(score_group, _SCORES_SCHEMA)
    )
    return scores.withColumn("perplexity", 10 ** -try_divide("log10_score", "n_words"))


def _blocks(
    docs: DataFrame, model: StupidBackoff, *, counted: bool, scored: bool
) -> DataFrame:
    """Pack whole documents into compressed blocks of roughly equal size."""

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(
            compression=pa.Codec("zstd", 3), use_threads=False
        )
        for batch in batches:
            batch_bytes = batch["text"].nbytes
            target_bytes = math.ceil(
                batch_bytes / math.ceil(batch_bytes / model.block_bytes)
            )
            for chunk in arrays.slice_text_batch(batch["text"], target_bytes):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, batch.schema, options=options) as stream:
                    stream.write(batch[chunk])
                n_words = sum(
                    len(tokens.starts)
                    for tokens in _tokenize_in_slices(batch["text"][chunk])
                )
                yield pa.record_batch(
                    {"n_words": [n_words], "documents": [bytes(sink.getvalue())]}
                )

    return (
        docs.select(col("doc_id").cast("bigint"), sanitize_text().alias("text"))
        .mapInArrow(pack_blocks, "n_words bigint, documents binary")
        .withColumns({"counted": lit(counted), "scored": lit(scored)})
    )


def _deserialize_batch(payload: bytes) -> pa.RecordBatch:
    return pa.ipc.open_stream(payload).read_next_batch()


def _tokenize_in_slices(texts: pa.Array) -> Iterator[words.Words]:
    return (
        words.tokenize_alphanumeric(texts[chunk])
        for chunk in arrays.slice_text_batch(texts)
    )


def _build_ngram_keys(
    texts: pa.Array, order: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the n-gram keys for each n from 1 to ``order``, and the word count of each text.

    Each key stores n in the bits above the hash.
    """
    keys, n_words = [[] for _ in range(order)], []
    for tokens in _tokenize_in_slices(texts):
        n_words.append(np.diff(tokens.bounds))
        word_hashes = ngram_hashes = tokens.hashes()
        positions = arrays.concat_ranges(0, n_words[-1])
        for n, key_chunks in enumerate(keys, 1):
            ngram_hashes = (
                words.extend(np.roll(ngram_hashes, 1), word_hashes)
                if n > 1
                else ngram_hashes
            )
            valid_hashes = ngram_hashes[positions >= n - 1] >> (
                64 - count_tables.HASH_BITS
            )
            key_chunks.append(valid_hashes.view(np.int64) | n << count_tables.HASH_BITS)
    return [np.concatenate(key_chunks) for key_chunks in keys], np.concatenate(n_words)


def _score_block(
    documents: pa.RecordBatch,
    totals: np.ndarray,
    n_training_words: int,
    leave_one_out: bool,
    model: StupidBackoff,
) -> pa.Table:
    """Compute each word's backoff score and sum the log scores per document.

    ``totals`` must be aligned with the block's sorted distinct keys.
    """
    counts, n_words = _build_ngram_keys(documents["text"], model.order)
    offsets = [
        arrays.lengths_to_offsets(np.maximum(n_words - context_len, 0))
        for context_len in range(model.order)
    ]
    for keys, doc_offsets in zip(counts, offsets):
        totals = totals[
            _replace_keys_with_counts(
                keys, totals, doc_offsets if leave_one_out else None
            ) :
        ]

    n_unknown = np.zeros_like(n_words)
    log_scores = np.zeros(len(n_words))
    for doc_idx, length in enumerate(n_words):
        context_counts = np.full(length, n_training_words - length * leave_one_out)
        scores = 1 / (context_counts + 1)
        for context_len, (block_counts, doc_offsets) in enumerate(zip(counts, offsets)):
            ngram_counts = block_counts[doc_offsets[doc_idx] : doc_offsets[doc_idx + 1]]
            scores[context_len:] *= model.alpha
            np.divide(
                ngram_counts,
                np.maximum(context_counts, ngram_counts),
                out=scores[context_len:],
                where=ngram_counts > 0,
            )
            context_counts = ngram_counts[:-1]
            if not context_len:
                n_unknown[doc_idx] = length - np.count_nonzero(ngram_counts)
        log_scores[doc_idx] = np.log10(scores).sum()
    columns = {"n_words": n_words, "n_unknown": n_unknown, "log10_score": log_scores}
    return pa.table({"doc_id": documents["doc_id"], **columns})


def _replace_keys_with_counts(
    keys: np.ndarray, totals: np.ndarray, doc_offsets: np.ndarray | None
) -> int:
    """Replace ``keys`` in place with their total counts and return the number of distinct keys.

    If ``doc_offsets`` is given, each document's own occurrences are subtracted (leave-one-out).
    """
    order = arrays.stable_order(keys)
    sorted_keys = keys[order]
    run_lengths = np.diff(arrays.run_offsets(sorted_keys))
    keys[order] = np.repeat(totals[: len(run_lengths)], run_lengths)
    if doc_offsets is not None:
        in_doc_counts = np.diff(
            arrays.run_offsets(
                sorted_keys, arrays.offsets_to_segment_ids(doc_offsets)[order]
            )
        )
        keys[order] -= np.repeat(in_doc_counts, in_doc_counts)
    return len(run_lengths)
