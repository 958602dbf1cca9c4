"""Approximate multi-pattern string matching over a batch of texts, with no false negatives.

A pattern that allows ``k`` edits is split into ``k + 1`` seeds, so every occurrence contains at
least one seed exactly. Short seeds also match by chance, so each hit is first verified against its
group of adjacent seeds, which fits in a machine word. Every occurrence has a group with fewer edits
than seeds (Navarro and Baeza-Yates, 1999), so only those hits are verified against the full pattern.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, groupby
from typing import NamedTuple, TypeVar

import ahocorasick
import numpy as np

from vinculo.llm import arrays

_WORD_BITS = 64
_SYMBOLS = 64
_PIECES_PER_GROUP = 3
_HITS_PER_BATCH = 1 << 13

Bits = TypeVar("Bits", int, np.ndarray)


class Match(NamedTuple):
    distance: int
    start: int
    end: int


def myers_distances(match_masks: Iterable[Bits], length: Bits) -> Iterator[Bits]:
    """Yield the pattern's minimum edit distance to a substring ending at each text position.

    ``match_masks`` holds, for each text character, a bitmask of the pattern positions that match it
    (Myers, 1999). Use Python integers for a single pattern of any length, or uint64 arrays to
    vectorize over many short patterns.
    """
    high_bit = 1 << (length - 1)
    all_ones = high_bit | (high_bit - 1)
    vert_pos = all_ones
    vert_neg = all_ones ^ all_ones
    distance = length
    for mask in match_masks:
        diag_zero = (((mask & vert_pos) + vert_pos) ^ vert_pos) | mask | vert_neg
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance = (
            distance + ((horiz_pos & high_bit) != 0) - ((horiz_neg & high_bit) != 0)
        )
        horiz_pos = horiz_pos << 1
        vert_pos = ((horiz_neg << 1) | ~(diag_zero | horiz_pos)) & all_ones
        vert_neg = horiz_pos & diag_zero & all_ones
        yield distance


def find_closest_match(pattern: str, text: str, start: int, end: int) -> Match:
    """Find the substring of ``text[start:end]`` closest to ``pattern``; the earliest end wins ties."""
    distance, end_offset = _find_best_end(pattern, text[start:end])
    _, length = _find_best_end(pattern[::-1], text[start : start + end_offset][::-1])
    return Match(distance, start + end_offset - length, start + end_offset)


class PatternSet:
    """An index of non-empty patterns, each allowed ``error_rate`` edits per character, rounded down."""

    def __init__(self, patterns: Sequence[str], error_rate: float) -> None:
        self.patterns = patterns
        self.budgets = [int(len(pattern) * error_rate) for pattern in patterns]
        groups, postings = [], defaultdict(list)
        for pattern_idx, (pattern, max_edits) in enumerate(zip(patterns, self.budgets)):
            seed_offsets = [
                len(pattern) * seed_idx // (max_edits + 1)
                for seed_idx in range(max_edits + 2)
            ]
            seeds_per_group = max(
                1, min(_PIECES_PER_GROUP, _WORD_BITS // (seed_offsets[1] + 1))
            )
            for seed_indices in np.array_split(
                range(max_edits + 1), math.ceil((max_edits + 1) / seeds_per_group)
            ):
                start = seed_offsets[seed_indices[0]]
                end = seed_offsets[seed_indices[-1] + 1]
                for seed_idx in seed_indices:
                    seed = pattern[seed_offsets[seed_idx] : seed_offsets[seed_idx + 1]]
                    postings[seed].append(
                        (len(groups), seed_offsets[seed_idx + 1] - 1 - start)
                    )
                groups.append(
                    (
                        pattern_idx,
                        start,
                        min(end - start, _WORD_BITS),
                        len(seed_indices) - 1,
                    )
                )

        self._pattern, self._start, self._length, self._budget = np.array(groups).T
        self._uses = np.concatenate(list(postings.values()))
        self._use_bounds = arrays.lengths_to_offsets(
            [len(entries) for entries in postings.values()]
        )
        self._masks = self._group_masks()
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for seed_id, seed in enumerate(postings):
            self._automaton.add_word(seed, seed_id)
        self._automaton.make_automaton()

    def search(
        self, texts: str, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, Match]]:
        """Yield (text index, pattern index, best match) for ``texts`` concatenated at ``offsets``."""
        candidates = sorted(set(self._candidates(texts, offsets)))
        for (text_idx, pattern_idx), hits in groupby(
            candidates, lambda candidate: candidate[:2]
        ):
            pattern, max_edits = self.patterns[pattern_idx], self.budgets[pattern_idx]
            text_start, text_end = offsets[text_idx : text_idx + 2].tolist()
            windows = _merge_overlapping_windows(
                (
                    max(start - max_edits, text_start),
                    min(start + len(pattern) + max_edits, text_end),
                )
                for *_, start in hits
            )
            best = _select_best_match(
                find_closest_match(pattern, texts, *window) for window in windows
            )
            if best.distance <= max_edits:
                yield text_idx, pattern_idx, best

    def _group_masks(self) -> np.ndarray:
        """Build match bitmasks by group and symbol. Symbol collisions only add false positives."""
        pattern_starts = arrays.lengths_to_offsets(
            [len(pattern) for pattern in self.patterns]
        )
        positions = arrays.concat_ranges(
            pattern_starts[self._pattern] + self._start, self._length
        )
        symbols = _encode_symbols("".join(self.patterns))[positions]
        bits = 1 << arrays.concat_ranges(0, self._length).astype(np.uint64)
        masks = np.zeros((len(self._length), _SYMBOLS), np.uint64)
        np.bitwise_or.at(
            masks,
            (
                arrays.offsets_to_segment_ids(arrays.lengths_to_offsets(self._length)),
                symbols,
            ),
            bits,
        )
        return masks.ravel()

    def _candidates(
        self, texts: str, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, pattern index, estimated start) for seed hits passing the group check."""
        symbols = _encode_symbols(texts)
        hits = np.fromiter(chain.from_iterable(self._automaton.iter(texts)), np.int64)
        ends, seed_ids = hits[::2], hits[1::2]
        counts = self._use_bounds[seed_ids + 1] - self._use_bounds[seed_ids]
        for batch in arrays.slice_by_size(counts, _HITS_PER_BATCH):
            posting_indices = arrays.concat_ranges(
                self._use_bounds[seed_ids[batch]], counts[batch]
            )
            groups, offsets_in_group = self._uses[posting_indices].T
            hit_ends = np.repeat(ends[batch], counts[batch])
            is_candidate = self._within_budget(
                symbols, groups, hit_ends - offsets_in_group
            )
            yield from zip(
                (
                    np.searchsorted(offsets, hit_ends[is_candidate], "right") - 1
                ).tolist(),
                self._pattern[groups[is_candidate]].tolist(),
                (hit_ends - offsets_in_group - self._start[groups])[
                    is_candidate
                ].tolist(),
            )

    def _within_budget(
        self, symbols: np.ndarray, groups: np.ndarray, starts: np.ndarray
    ) -> np.ndarray:
        lengths = self._length[groups]
        max_edits = self._budget[groups]
        mask_offsets = groups * _SYMBOLS
        window_starts = starts - max_edits
        match_masks = (
            self._masks[mask_offsets + symbols.take(window_starts + step, mode="clip")]
            for step in range((lengths + 2 * max_edits).max())
        )
        min_distances = lengths.astype(np.uint64)
        for distances in myers_distances(match_masks, min_distances):
            min_distances = np.minimum(min_distances, distances)
        return min_distances <= max_edits


def _encode_symbols(text: str) -> np.ndarray:
    return arrays.code_points(text).astype(np.uint8) & (_SYMBOLS - 1)


def _select_best_match(matches: Iterator[Match]) -> Match:
    """Return the earliest match with the lowest distance, stopping early on an exact match."""
    best = next(matches)
    while best.distance and (match := next(matches, None)):
        best = min(best, match)
    return best


def _find_best_end(pattern: str, text: str) -> tuple[int, int]:
    masks = defaultdict(int)
    for position, character in enumerate(pattern):
        masks[character] |= 1 << position
    distances = myers_distances((masks[character] for character in text), len(pattern))
    return min((distance, end) for end, distance in enumerate(distances, 1))


def _merge_overlapping_windows(windows: Iterable[tuple[int, int]]) -> list[list[int]]:
    """Merge overlapping windows. The input must be sorted in ascending order."""
    merged = []
    for start, end in windows:
        if merged and start <= merged[-1][1]:
            merged[-1][1] = end
        else:
            merged.append([start, end])
    return merged
