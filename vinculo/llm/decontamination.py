"""Detect benchmark items that leaked into documents, either verbatim or lightly edited.

Both sides are normalized to lowercase words separated by single spaces, so matching ignores case,
punctuation and whitespace. An item has leaked if a substring of a document is within the item's
maximum character edit distance. ``edit_search`` finds all such matches, for items of any length.
The items are shipped to the tasks that scan the documents, in blocks of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    exists,
    explode,
    length,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from vinculo.llm import arrays, words
from vinculo.llm.documents import (
    DOCUMENT_KEY,
    digest,
    sanitize_text,
    unpack_row,
    join_doc_results,
)
from vinculo.llm.edit_search import Match, PatternSet
from vinculo.operators.aggregates import union_by_name
from vinculo.runtime.scratch import materialize

# Items shorter than this, such as "yes" or "42", often match by chance.
TRIVIAL_BYTES = 10

_MATCH_FIELDS = dict.fromkeys(["distance", "start", "end"], pa.int32())
_LEAKS_TYPE = pa.list_(
    pa.struct({"item_id": pa.int64(), **_MATCH_FIELDS, "trivial": pa.bool_()})
)


class _NormalizedBatch:
    """A batch of texts joined into one normalized string, with a mapping to the original offsets."""

    def __init__(self, texts: pa.Array) -> None:
        self._words = words.tokenize_alphanumeric(texts)
        self.text = self._words.joined()
        self._word_ends = np.flatnonzero(arrays.code_points(self.text) == ord(" "))
        self.bounds = np.concatenate([[0], self._word_ends + 1])[self._words.bounds]

    def __getitem__(self, index: int) -> str:
        return self.text[self.bounds[index] : self.bounds[index + 1]].rstrip(" ")

    def span(self, text_idx: int, match: Match) -> tuple[int, int]:
        """Return the code point range of the matched words in the original text."""
        first_word = np.searchsorted(self._word_ends, match.start, "right")
        last_word = np.searchsorted(self._word_ends, match.end - 1)
        return self._words.span(text_idx, first_word, last_word)


def mark_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    error_rate: float = 0.1,
    block_chars: int = 1 << 22,
) -> DataFrame:
    """Add or replace ``leaks``: the ``benchmark`` items (``item_id``, ``text``) found in each text.

    Each leak has the ``item_id`` and the edit ``distance``, ``start`` and ``end`` (in code points)
    of the closest match, with ties going to the earliest. Items of any length are allowed
    ``error_rate`` edits per character, rounded down. A leak is flagged as ``trivial`` if the
    normalized item is shorter than ``TRIVIAL_BYTES``. Null items and items with no words never
    match, and items are deduplicated. The result for a row of ``docs`` depends only on its text;
    null or empty texts have no leaks.

    A benchmark of up to about ``block_chars`` characters takes a single pass with no shuffle. A
    larger one takes one pass per block, plus a join. A task needs roughly 100 bytes per character
    in a block, so set ``block_chars`` as high as memory allows.
    """
    if not 0 <= error_rate < 0.5:
        raise ValueError(
            f"the error rate must be at least 0 and below 0.5: {error_rate}"
        )
    items = benchmark.select(
        col("item_id").cast("bigint"), sanitize_text().alias("text")
    )
    items = items.distinct()
    num_blocks = math.ceil(
        (items.agg(F.sum(length("text") + 1)).first()[0] or 1) / block_chars
    )

    def find_block_leaks(block: int) -> Column:
        block_items = items.where(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block
        )
        return _find_leaks(block_items.toArrow(), error_rate)

    if num_blocks == 1:
        return docs.withColumn("leaks", sort_array(find_block_leaks(0)))
    block_dfs = (
        materialize(
            docs.select(
                "doc_id", digest("text"), explode(find_block_leaks(block)).alias("leak")
            )
        )
        for block in range(num_blocks)
    )
    leaks_df = (
        union_by_name(*block_dfs)
        .groupBy(*DOCUMENT_KEY)
        .agg(sort_array(collect_set("leak")).alias("leaks"))
    )
    return unpack_row(
        join_doc_results(docs, leaks_df, "text"), {"leaks": coalesce("leaks", array())}
    )


def is_contaminated(count_trivial: bool = False) -> Column:
    """Check whether a row from ``mark_leaks`` has any leak, ignoring trivial ones by default."""
    return exists("leaks", lambda leak: ~leak["trivial"] | count_trivial)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    count_trivial: bool = False,
    **options: float,
) -> DataFrame:
    """Return the uncontaminated rows unchanged. ``options`` are passed to ``mark_leaks``."""
    marked_df = mark_leaks(
        docs.select("doc_id", "text", struct("*").alias("original")),
        benchmark,
        **options,
    )
    return marked_df.where(~is_contaminated(count_trivial)).select("original.*")


def _find_leaks(items: pa.Table, error_rate: float) -> Column:
    normalized_items = _NormalizedBatch(items["text"].combine_chunks())
    id_text_pairs = zip(
        items["item_id"].to_pylist(),
        map(normalized_items.__getitem__, range(len(items))),
    )
    non_empty_items = [(item_id, text) for item_id, text in id_text_pairs if text]
    if not non_empty_items:
        return array().cast(from_arrow_type(_LEAKS_TYPE))

    @arrow_udf(from_arrow_type(_LEAKS_TYPE))
    def find_leaks_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        patterns = PatternSet([text for _, text in non_empty_items], error_rate)
        for texts in batches:
            leaks = [[] for _ in range(len(texts))]
            for batch_slice in arrays.slice_text_batch(texts):
                normalized_docs = _NormalizedBatch(texts[batch_slice])
                for text_idx, item_idx, match in patterns.search(
                    normalized_docs.text, normalized_docs.bounds
                ):
                    item_id, item_text = non_empty_items[item_idx]
                    is_trivial = len(item_text.encode()) < TRIVIAL_BYTES
                    leak = (
                        item_id,
                        match.distance,
                        *normalized_docs.span(text_idx, match),
                        is_trivial,
                    )
                    leaks[batch_slice.start + text_idx].append(leak)
            yield pa.array(leaks, _LEAKS_TYPE)

    return find_leaks_udf(sanitize_text())
