"""NumPy and Arrow steps that several operators take inside their tasks."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Odd, so that multiplying by it loses no bits: 2**64 divided by the golden ratio.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

# Work arrays are some tens of times larger than their text; this keeps them near the cache.
_SLICE_BYTES = 1 << 19


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one, with the finalizer of SplitMix64."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def random_uint64(count: int, *seeds: int) -> np.ndarray:
    """Pseudo-random 64-bit values that depend on the seeds alone, not on the NumPy version."""
    state = np.zeros(1, np.uint64)
    for seed in seeds:
        state = mix(state + GOLDEN_RATIO_64 + np.uint64(seed % 2**64))
    return mix(state + np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_RATIO_64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive pieces of the given lengths start, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(bounds: np.ndarray) -> np.ndarray:
    """For every element of consecutive pieces, the number of its piece."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of all ranges ``[start, start + length)``, one range after the other."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """The bounds of the runs of rows that are equal in all columns."""
    changes = np.ones(len(columns[0]) + 1, bool)
    changes[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(changes)


def stable_order(keys: np.ndarray) -> np.ndarray:
    """A stable argsort of 64-bit hashes.

    Sorting values is several times faster, so indexes first ride in the keys' low bits. That leaves
    next to nothing for the exact sort.
    """
    low_bits = (1 << len(keys).bit_length()) - 1
    rough = keys & ~low_bits
    rough |= np.arange(len(keys))
    rough.sort()
    rough &= low_bits
    return rough[np.argsort(keys[rough], kind="stable")]


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each piece along the first axis; zero for an empty piece."""
    sums = np.zeros((len(bounds) - 1, *values.shape[1:]), values.dtype)
    filled = np.flatnonzero(np.diff(bounds))
    sums[filled] = np.add.reduceat(values, bounds[filled])
    return sums


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices whose sizes sum to at most ``limit`` plus that of their last element."""
    for start, end in pairwise(
        run_offsets(lengths_to_offsets(sizes)[:-1] // limit).tolist()
    ):
        yield slice(start, end)


def slice_text_batch(texts: pa.Array, limit: int = _SLICE_BYTES) -> Iterator[slice]:
    """Cut a batch into slices of about ``limit`` bytes. A text is never cut."""
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), limit)
