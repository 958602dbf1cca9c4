"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003).

A rolling hash is computed for every k-gram of code points, and the minimum of each ``window`` of
consecutive hashes is selected, taking the rightmost on ties. Two texts with a common substring of
``k + window - 1`` code points are therefore guaranteed to share a hash, and the positions locate
the match. No shuffle is required.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    arrow_udf,
    coalesce,
    col,
    lit,
    size,
    struct,
    try_divide,
)
from pyspark.sql.types import StructType

from vinculo.llm import arrays
from vinculo.llm.documents import sanitize_text, unpack_row

K = 20
WINDOW = 31

# Process long texts in chunks so that only the selected hashes accumulate in memory.
_WINDOWS_AT_ONCE = 1 << 16

SelectedHashes = tuple[np.ndarray, np.ndarray]


def winnow(text: Column | str, k: int = K, window: int = WINDOW) -> Column:
    """Return a text's selected ``hashes`` and their ascending, zero-based k-gram ``positions``.

    Null or empty text has no hashes. Text shorter than ``k`` is treated as one k-gram, and text
    with fewer than ``window`` k-grams as one window, so any non-empty text has at least one hash.
    """
    if k < 1 or window < 1:
        raise ValueError(f"grams and windows cannot be empty: {k}, {window}")

    @arrow_udf("hashes array<bigint>, positions array<int>")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return winnow_batch(texts, k, window)

    return fingerprint(sanitize_text(text))


def fingerprint_documents(
    docs: DataFrame, k: int = K, window: int = WINDOW
) -> DataFrame:
    """Add or replace the ``fingerprint`` column, computed from each row's text alone."""
    return docs.withColumn("fingerprint", winnow("text", k, window))


def fingerprint_similarity(fingerprint: Column, other: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, or 1 if both are empty."""
    intersection_size = size(array_intersect(fingerprint["hashes"], other["hashes"]))
    union_size = size(array_union(fingerprint["hashes"], other["hashes"]))
    return coalesce(try_divide(intersection_size, union_size), lit(1.0))


def compare_texts(
    df: DataFrame,
    other_cols: Sequence[str],
    fingerprint_cols: Sequence[str] = ("text",),
    k: int = K,
    window: int = WINDOW,
) -> DataFrame:
    """Replace ``text`` and ``other_cols`` with their fingerprints and similarity scores.

    Each of ``other_cols`` produces ``near_<name>``, its Jaccard similarity to ``text``. Each of
    ``fingerprint_cols`` produces ``<name>_fingerprint``, formatted by ``format_fingerprint``. Null
    is treated as empty. Other columns pass through unless their names collide with an output
    column. Fingerprints are cached, so a text from the previous row is not winnowed again.
    """
    text_cols = ["text", *other_cols]
    output_types = {f"{name}_fingerprint": "string" for name in fingerprint_cols}
    output_types |= {f"near_{name}": "double" for name in other_cols}
    passthrough_cols = (
        f"`{name.replace('`', '``')}`" for name in df.drop(*text_cols).columns
    )
    packed = df.select(
        *(sanitize_text(name).alias(name) for name in text_cols),
        struct(*passthrough_cols).alias("row"),
    )

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        @lru_cache(2 * len(text_cols))
        def compute_fingerprint(text: str) -> tuple[list[SelectedHashes], np.ndarray]:
            chunks = list(_winnow(text, k, window))
            return chunks, _distinct_hashes(
                np.concatenate([_distinct_hashes(hashes) for hashes, _ in chunks])
            )

        def compare_row(*texts: str) -> list:
            chunks, (text_hashes, *other_hashes) = zip(*map(compute_fingerprint, texts))
            formatted = [
                format_fingerprint(chunks[text_cols.index(name)])
                for name in fingerprint_cols
            ]
            return [
                *formatted,
                *(_jaccard(text_hashes, other) for other in other_hashes),
            ]

        for batch in batches:
            for sub_batch in map(
                batch.__getitem__, arrays.slice_text_batch(batch["text"])
            ):
                output_columns = zip(
                    *map(
                        compare_row,
                        *(sub_batch[name].to_pylist() for name in text_cols),
                    )
                )
                yield pa.record_batch(
                    [sub_batch["row"], *map(pa.array, output_columns)],
                    ["row", *output_types],
                )

    schema = StructType.fromDDL(
        ", ".join(f"`{name}` {dtype}" for name, dtype in output_types.items())
    )
    compared = packed.mapInArrow(
        compare_batches, StructType([packed.schema["row"], *schema])
    )
    return unpack_row(compared, {name: col(name) for name in output_types})


def format_fingerprint(chunks: Sequence[SelectedHashes]) -> str:
    """Format as hex ``position:hash`` tokens, omitting consecutive repeats of a hash in a chunk."""
    formatted_chunks = []
    for hashes, positions in chunks:
        n_digits = len(f"{positions.max(initial=0):x}")
        separators = np.broadcast_to(np.frombuffer(b": ", np.uint8), (len(hashes), 2))
        chars = np.hstack(
            [
                _to_hex_digits(positions)[:, -n_digits:],
                separators[:, :1],
                _to_hex_digits(hashes),
                separators[:, 1:],
            ]
        )
        chars[1:][hashes[1:] == hashes[:-1], n_digits:-1] = 0
        formatted_chunks.append(chars.tobytes().replace(b"\0", b"")[:-1].decode())
    return " ".join(filter(None, formatted_chunks))


def winnow_batch(texts: pa.Array, k: int, window: int) -> pa.Array:
    """Compute the ``winnow`` fingerprints for an Arrow array of non-null texts."""
    chunks_per_text = [list(_winnow(text.as_py(), k, window)) for text in texts]
    offsets = arrays.lengths_to_offsets(
        [sum(len(hashes) for hashes, _ in chunks) for chunks in chunks_per_text]
    )
    columns = zip(*(chunk for chunks in chunks_per_text for chunk in chunks))
    list_arrays = [
        pa.ListArray.from_arrays(offsets, np.concatenate(column)) for column in columns
    ]
    return pa.StructArray.from_arrays(list_arrays, ["hashes", "positions"])


def hash_kgrams(text: str, k: int) -> np.ndarray:
    """Return each k-gram's Karp-Rabin hash modulo 2**64, mixed to distribute minima uniformly."""

    def append(left: np.ndarray, right: np.ndarray, length: int) -> np.ndarray:
        return left * np.uint64(pow(int(arrays.GOLDEN_RATIO_64), length, 2**64)) + right

    codes = arrays.code_points(text).astype(np.uint64) + 1
    return arrays.mix(_rolling_reduce(codes, k, append)).view(np.int64)


def _winnow(text: str, k: int, window: int) -> Iterator[SelectedHashes]:
    """Yield the selected hashes and their positions in one or more chunks."""
    if not text:
        yield np.empty(0, np.int64), np.empty(0, np.int32)
        return
    k, last_position = min(k, len(text)), -1
    window = min(window, len(text) - k + 1)
    overlap = k + window - 2
    for start in range(0, len(text) - overlap, _WINDOWS_AT_ONCE):
        kgram_hashes = hash_kgrams(text[start : start + _WINDOWS_AT_ONCE + overlap], k)
        hashes, positions = _sliding_window_minima(kgram_hashes, window)
        positions += start
        is_repeat = int(positions[0] == last_position)
        yield hashes[is_repeat:], positions[is_repeat:]
        last_position = positions[-1]


def _distinct_hashes(hashes: np.ndarray) -> np.ndarray:
    ordered = np.sort(hashes)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def _jaccard(hashes: np.ndarray, other: np.ndarray) -> float:
    union_size = len(_distinct_hashes(np.concatenate([hashes, other])))
    return (len(hashes) + len(other) - union_size) / union_size if union_size else 1.0


def _to_hex_digits(numbers: np.ndarray) -> np.ndarray:
    digits = numbers.astype(">i8").tobytes().hex().encode()
    return np.frombuffer(digits, np.uint8).reshape(-1, 16)


def _sliding_window_minima(hashes: np.ndarray, window: int) -> SelectedHashes:
    minima = _rolling_reduce(
        hashes, window, lambda left, right, _: np.minimum(left, right)
    )
    # The selection changes only if the newest hash is a minimum or the old one left the window.
    selection_changed = hashes[window - 1 :] == minima
    selection_changed[0] = True
    selection_changed[1:] |= minima[1:] > minima[:-1]
    starts = np.flatnonzero(selection_changed)
    offsets_from_right = sliding_window_view(hashes, window)[starts, ::-1].argmin(
        axis=1
    )
    return minima[starts], (starts + window - 1 - offsets_from_right).astype(np.int32)


def _rolling_reduce(
    values: np.ndarray,
    width: int,
    append: Callable[[np.ndarray, np.ndarray, int], np.ndarray],
) -> np.ndarray:
    """Reduce every sliding window of ``width`` values, vectorized by recursive doubling."""
    if width == 1:
        return values
    if width % 2:
        return append(
            _rolling_reduce(values[:-1], width - 1, append), values[width - 1 :], 1
        )
    half = width // 2
    halves = _rolling_reduce(values, half, append)
    return append(halves[:-half], halves[half:], half)
