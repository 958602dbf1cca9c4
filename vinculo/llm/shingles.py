"""Word shingle sets, MinHash signatures, and pairwise similarity of either within a batch."""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from vinculo.llm import arrays, words
from vinculo.llm.tiles import Similarity


class ShingleSets(NamedTuple):
    """Distinct 64-bit shingle hashes per text; text ``i`` spans ``bounds[i]:bounds[i + 1]``."""

    hashes: np.ndarray
    bounds: np.ndarray

    def digests(self) -> np.ndarray:
        """Return a 16-byte fingerprint of each set, for equality checks."""
        halves = (self.hashes, arrays.mix(self.hashes))
        sums = [arrays.segment_sums(half, self.bounds) for half in halves]
        return np.column_stack(sums).view(np.uint8)

    def signatures(self, num_hashes: int, seed: int) -> np.ndarray:
        """Return each set's MinHash signature: one byte per multiply-add hash function.

        With one byte, different minima collide once in 256 times. This adds only a few candidates
        (Li and König, 2010) and reduces the signature to a quarter of its size.
        """
        multipliers, addends = (
            arrays.random_uint64(num_hashes, seed).view(np.uint32).reshape(2, -1)
        )
        values = self.hashes.astype(np.uint32)
        non_empty = np.flatnonzero(np.diff(self.bounds))
        starts = self.bounds[non_empty]
        hashed = np.empty_like(values)
        minima = np.zeros((len(self.bounds) - 1, num_hashes), np.uint64)
        for hash_idx, (multiplier, addend) in enumerate(zip(multipliers | 1, addends)):
            np.multiply(values, multiplier, out=hashed)
            hashed += addend
            minima[non_empty, hash_idx] = np.minimum.reduceat(hashed, starts)
        return arrays.mix(minima).astype(np.uint8)

    def jaccard(self) -> Similarity:
        """Return a function that computes the exact Jaccard similarity between these sets.

        Two sets differ on a shingle when exactly one of them deviates from the batch majority.
        Near-duplicates deviate in few shingles, so an inverted index of deviations is much smaller
        than one of all shingles.
        """
        sizes = np.diff(self.bounds)
        set_ids, shingle_ids = self._departures()
        deviation_counts = np.bincount(set_ids, minlength=len(sizes))
        set_offsets = arrays.lengths_to_offsets(deviation_counts)
        posting_lengths = np.bincount(shingle_ids)
        posting_offsets = arrays.lengths_to_offsets(posting_lengths)
        postings = set_ids[np.argsort(shingle_ids)]

        def similarity(row: int, others: np.ndarray) -> np.ndarray:
            deviations = shingle_ids[set_offsets[row] : set_offsets[row + 1]]
            matches = postings[
                arrays.concat_ranges(
                    posting_offsets[deviations], posting_lengths[deviations]
                )
            ]
            overlap = np.bincount(matches, minlength=len(sizes))[others]
            symmetric_diff = (
                deviation_counts[row] + deviation_counts[others] - 2 * overlap
            )
            total_size = sizes[row] + sizes[others]
            return (total_size - symmetric_diff) / np.maximum(
                total_size + symmetric_diff, 1
            )

        return similarity

    def _departures(self) -> tuple[np.ndarray, np.ndarray]:
        """Return set and shingle ids, by set, of minority shingles present and majority ones absent."""
        num_sets = len(self.bounds) - 1
        set_ids = arrays.offsets_to_segment_ids(self.bounds)
        _, shingle_ids, doc_freq = np.unique(
            self.hashes, return_inverse=True, return_counts=True
        )
        is_majority = 2 * doc_freq > num_sets
        in_majority = is_majority[shingle_ids]
        is_missing = np.ones((num_sets, is_majority.sum()), bool)
        is_missing[
            set_ids[in_majority], (np.cumsum(is_majority) - 1)[shingle_ids[in_majority]]
        ] = False
        missing_rows, missing_cols = np.nonzero(is_missing)
        set_ids = np.concatenate([set_ids[~in_majority], missing_rows])
        shingle_ids = np.concatenate(
            [shingle_ids[~in_majority], np.flatnonzero(is_majority)[missing_cols]]
        )
        order = np.argsort(set_ids, kind="stable")
        return set_ids[order], shingle_ids[order]


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> ShingleSets:
    """Build each text's shingle set. A non-empty text under ``shingle_words`` words has one shingle."""
    tokens = words.tokenize_whitespace(texts)
    word_hashes = tokens.hashes()
    word_counts = np.diff(tokens.bounds)
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    starts = arrays.concat_ranges(tokens.bounds[:-1], shingle_counts)
    text_ends = np.repeat(tokens.bounds[1:], shingle_counts)
    hashes = word_hashes[starts]
    for step in range(1, shingle_words):
        next_hashes = word_hashes.take(starts + step, mode="clip")
        hashes = words.extend(hashes, next_hashes * (starts + step < text_ends))
    bounds = arrays.lengths_to_offsets(shingle_counts)
    for start, end in pairwise(bounds.tolist()):
        hashes[start:end].sort()
    distinct_indices = arrays.run_offsets(text_ends, hashes)[:-1]
    return ShingleSets(
        hashes[distinct_indices], np.searchsorted(distinct_indices, bounds)
    )


def agreement(signatures: pa.Array) -> Similarity:
    """Return a function that estimates similarity as the fraction of matching MinHash values."""
    minima = np.frombuffer(b"".join(signatures.to_pylist()), np.uint8).reshape(
        len(signatures), -1
    )
    return (
        lambda row, others: (minima[others] == minima[row]).sum(1, np.uint16)
        / minima.shape[1]
    )
