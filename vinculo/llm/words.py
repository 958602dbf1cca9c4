"""Tokenize and hash a batch of texts directly in its UTF-8 buffer, without allocating strings."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from vinculo.llm.arrays import GOLDEN_RATIO_64, lengths_to_offsets, mix

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 40

# Start and end code points of three-byte punctuation and symbol ranges: general, CJK, full-width.
_SYMBOL_RANGES = [
    0x2000,
    0x3005,
    0x3008,
    0x3021,
    0xFF01,
    0xFF10,
    0xFF1A,
    0xFF21,
    0xFF5B,
    0xFF66,
]


@dataclass(frozen=True)
class Words:
    """Words as byte ranges of ``data``. Text ``i`` has words ``bounds[i]`` to ``bounds[i + 1]``."""

    data: np.ndarray
    offsets: np.ndarray
    inside: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, covering all of its bytes."""
        hashes = (
            mix(self.load(self.starts, self.lengths))
            + self.lengths.astype(np.uint64) * GOLDEN_RATIO_64
        )
        long_words = np.flatnonzero(self.lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining = self.lengths[long_words] - offset
            hashes[long_words] = mix(
                hashes[long_words]
                ^ self.load(self.starts[long_words] + offset, remaining)
            )
            long_words = long_words[remaining > 8]
        for index in long_words:
            start = self.starts[index]
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.data[start : start + self.lengths[index]]
            )
        return hashes

    def ids(self) -> np.ndarray:
        """Dictionary-encode the words. Two words share an id if and only if their bytes match."""
        buffers = map(
            pa.py_buffer, (lengths_to_offsets(self.lengths), self.data[self.inside])
        )
        word_array = pa.LargeStringArray.from_buffers(len(self.lengths), *buffers)
        return word_array.dictionary_encode().indices.to_numpy()

    def joined(self) -> str:
        """Concatenate all words in the batch, each followed by a single space."""
        keep_mask = self.inside | np.roll(self.inside, 1)
        return (
            np.maximum(self.data * self.inside, ord(" "))[keep_mask].tobytes().decode()
        )

    def span(self, text_index: int, first_word: int, last_word: int) -> tuple[int, int]:
        """Return the code point span of ``first_word`` through ``last_word`` within their text."""
        byte_offsets = [
            self.offsets[text_index],
            self.starts[first_word],
            self.starts[last_word] + self.lengths[last_word],
        ]
        text_start, start, end = (
            byte_offsets - np.searchsorted(self._continuation_bytes, byte_offsets)
        ).tolist()
        return start - text_start, end - text_start

    def load(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Read up to eight bytes at each start offset as a little-endian uint64."""
        uint64_view = np.ndarray(
            max(len(self.data) - 7, 0), "<u8", self.data, strides=(1,)
        )
        return uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    @cached_property
    def _continuation_bytes(self) -> np.ndarray:
        return np.flatnonzero(self.data >> 6 == 0b10)


def tokenize_whitespace(texts: pa.Array, fold_case: bool = True) -> Words:
    """Split texts on ASCII whitespace, lowercasing A-Z by default."""
    data, offsets = _pad_texts(pc.ascii_lower(texts) if fold_case else texts)
    return _words_from_mask(
        data, offsets, (data != ord(" ")) & ~_in_char_range(data, "\t", "\r")
    )


def tokenize_alphanumeric(texts: pa.Array) -> Words:
    """Split texts into lowercase words of any script, dropping punctuation and symbols."""
    data, offsets = _pad_texts(pc.utf8_lower(texts))
    word_mask = (
        _in_char_range(data, "a", "z") | _in_char_range(data, "0", "9") | (data >= 0x80)
    )
    # 0xC2 is the lead byte of U+0080 to U+00BF, the Latin-1 control characters and symbols.
    word_mask[np.flatnonzero(data == 0xC2)[:, None] + np.arange(2)] = False
    three_byte_indices = np.flatnonzero(data >> 4 == 0xE)[:, None] + np.arange(3)
    code_points = (data[three_byte_indices] & [0x0F, 0x3F, 0x3F]) @ [1 << 12, 1 << 6, 1]
    word_mask[
        three_byte_indices[
            np.searchsorted(_SYMBOL_RANGES, code_points, "right") % 2 == 1
        ]
    ] = False
    return _words_from_mask(data, offsets, word_mask)


def extend(ngram_hashes: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    """Extend each n-gram hash by one word."""
    return mix(ngram_hashes * GOLDEN_RATIO_64 + word_hashes)


def _pad_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return bytes and offsets, adding eight spaces per text as a separator and for 64-bit loads."""
    empty, padding = (pa.scalar(text, pa.large_string()) for text in ("", " " * 8))
    padded = pc.binary_join_element_wise(
        texts.cast(pa.large_string()), empty, padding, null_handling="replace"
    )
    _, offsets, data = padded.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(padded) + 1)
    return np.frombuffer(data, np.uint8, offsets[-1]), offsets


def _in_char_range(data: np.ndarray, first: str, last: str) -> np.ndarray:
    return (data >= ord(first)) & (data <= ord(last))


def _words_from_mask(
    data: np.ndarray, offsets: np.ndarray, word_mask: np.ndarray
) -> Words:
    transitions = np.flatnonzero(np.diff(word_mask, prepend=False))
    starts = transitions[::2].copy()
    bounds = np.searchsorted(starts, offsets)
    return Words(data, offsets, word_mask, starts, transitions[1::2] - starts, bounds)
