"""Vectorized quote and separator parsing for the consecutive CSV lines within one task.

A multiline record starts at an *odd* line, one with an odd number of quotes, and ends at the next
odd line. The *width* of such a span, or of a single line, is its number of unquoted separators. It
is a valid record if and only if its width equals the header's. A stray quote adds ``MALFORMED`` to
the width.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from vinculo.functions.delimited import NULL_TOKEN

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Sentinel width that exceeds any header's, since a line has fewer bytes than this.
MALFORMED = 1 << 31

_QUOTE = ord('"')


class QuotedLines:
    """A buffer of lines, with each line's width if it starts ``outside`` or ``inside`` quotes."""

    def __init__(self, lines: pa.Array, separator: str) -> None:
        empty, line_feed = (pa.scalar(text, pa.large_string()) for text in ("", "\n"))
        terminated = pc.binary_join_element_wise(
            lines.cast(pa.large_string()), empty, line_feed
        )
        self._offsets = np.frombuffer(terminated.buffers()[1], np.int64, len(lines) + 1)
        self._data = data = np.frombuffer(
            terminated.buffers()[2], np.uint8, self._offsets[-1]
        )

        quote_offsets = np.flatnonzero(data == _QUOTE)
        quote_bounds = np.searchsorted(quote_offsets, self._offsets)
        n_quotes = np.diff(quote_bounds)
        self.odd = np.flatnonzero(n_quotes & 1)

        self._separators = np.flatnonzero(data == ord(separator))
        separator_bounds = np.searchsorted(self._separators, self._offsets)
        self._n_separators = np.diff(separator_bounds)
        quotes_before_line = np.repeat(quote_bounds[:-1], self._n_separators)
        self._parity = (
            np.searchsorted(quote_offsets, self._separators) - quotes_before_line
        ) & 1
        self.inside = np.diff(np.append(0, self._parity.cumsum())[separator_bounds])
        self.outside = self._n_separators - self.inside

        # An opening quote must follow one of these bytes, and a closing quote must precede one.
        is_boundary = np.isin(np.arange(256), [_QUOTE, ord(separator), ord("\n")])
        can_open = is_boundary[data[quote_offsets - 1]]
        can_close = is_boundary[data[quote_offsets + 1]]
        line_indices = np.repeat(np.arange(len(lines)), n_quotes)
        quote_parity = (np.arange(len(quote_offsets)) - quote_bounds[line_indices]) & 1
        self.outside[line_indices[~np.where(quote_parity, can_close, can_open)]] = (
            MALFORMED
        )
        self.inside[line_indices[~np.where(quote_parity, can_open, can_close)]] = (
            MALFORMED
        )

    def span_widths(self) -> np.ndarray:
        """Return the width from each odd line through the next one, or through the buffer's end."""
        cumulative_widths = self.inside.cumsum()
        return self.outside[self.odd] + np.diff(
            cumulative_widths[self.odd], append=cumulative_widths[-1:]
        )

    def records(self, header_width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return masks of record lines and continuation lines, parsing from the first line."""
        is_valid_span = self.span_widths()[:-1] == header_width
        # Adjacent spans share a line, so only every other span in a run of valid ones is a record.
        span_indices = np.arange(len(is_valid_span))
        run_lengths = span_indices - np.maximum.accumulate(
            np.where(is_valid_span, -1, span_indices)
        )
        record_spans = np.flatnonzero(run_lengths & 1)
        deltas = np.zeros(len(self.inside) + 1, np.int8)
        deltas[self.odd[record_spans] + 1], deltas[self.odd[record_spans + 1] + 1] = (
            1,
            -1,
        )
        is_continuation = deltas.cumsum() > 0
        is_single_line = self.outside == header_width
        is_single_line[self.odd] = False
        return (
            is_single_line | is_continuation[:-1] | is_continuation[1:],
            is_continuation[:-1],
        )

    def fields(
        self,
        in_record: np.ndarray,
        is_continuation: np.ndarray,
        field_indices: Sequence[int],
        header_width: int,
    ) -> Iterator[pa.Array]:
        """Yield the unquoted values of ``records`` per field index; all null for a negative one."""
        starts = self._offsets[:-1][in_record & ~is_continuation]
        ends = self._offsets[1:][in_record & ~np.append(is_continuation[1:], False)] - 1
        expected_parity = np.repeat(
            np.where(in_record, is_continuation, -1), self._n_separators
        )
        separator_offsets = self._separators[self._parity == expected_parity].reshape(
            len(starts), header_width
        )
        field_bounds = np.vstack([starts - 1, separator_offsets.T, ends])
        for index in field_indices:
            if index < 0:
                yield pa.nulls(len(starts), pa.string())
            else:
                yield self._values(field_bounds[index] + 1, field_bounds[index + 1])

    def _values(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        is_quoted = self._data[starts] == _QUOTE
        offsets = np.append(
            np.column_stack([starts + is_quoted, ends - is_quoted]), len(self._data)
        )
        buffers = map(pa.py_buffer, (offsets, self._data))
        values_and_gaps = pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers)
        values = values_and_gaps.take(2 * np.arange(len(starts))).cast(pa.string())
        if is_quoted.any():
            values = pc.replace_substring(values, '""', '"')
        return pc.if_else(pc.is_in(values, pa.array(["", NULL_TOKEN])), None, values)


def summarize_block(
    batches: Iterable[pa.Array], separator: str
) -> dict[str, int | None]:
    """Summarize a block of lines so that records crossing block boundaries can be resolved.

    The summary is independent of the header's width. ``head`` is the width through the first odd
    line, or of all lines if none is odd, and ``tail`` is the width from the last odd line onward.
    ``chain`` counts the consecutive spans just before that line whose width is ``chain_width``.
    """
    n_lines = n_odd = width = chain_length = 0
    first_odd = last_odd = head_width = chain_width = None
    for batch in filter(len, batches):
        lines = QuotedLines(batch, separator)
        if lines.odd.size:
            width += lines.inside[: lines.odd[0] + 1].sum()
            widths = np.append(width, lines.span_widths())
            if not n_odd:
                first_odd = n_lines + lines.odd[0]
                head_width = width
                widths = widths[1:]
            for span_width in widths[:-1].tolist():
                chain_length = chain_length + 1 if span_width == chain_width else 1
                chain_width = span_width
            n_odd = n_odd + lines.odd.size
            last_odd = n_lines + lines.odd[-1]
            width = widths[-1]
        else:
            width += lines.inside.sum()
        n_lines += len(batch)
    return {
        "n_lines": n_lines,
        "n_odd": n_odd,
        "first_odd": first_odd,
        "last_odd": last_odd,
        "head": min(head_width if n_odd else width, MALFORMED),
        "tail": min(width, MALFORMED),
        "chain": chain_length,
        "chain_width": chain_width,
    }


def parse_batches(
    batches: Iterable[pa.Array],
    separator: str,
    field_indices: Sequence[int],
    header_width: int,
) -> Iterator[list[pa.Array]]:
    """Parse batches of lines into columnar batches of valid records and of rejected lines.

    The input must start and end on record boundaries. The output columns are the zero-based index
    of the record's first line, the fields at ``field_indices``, the reject reason and the raw text
    of a rejected line.
    """
    batches = iter(batches)
    pending = []
    line_offset = 0
    min_lines = 0
    while (batch := next(batches, None)) is not None or pending:
        pending += [] if batch is None else [batch]
        # Wait for the buffer to double before reparsing, so an unclosed quote costs linear time.
        if batch is not None and sum(map(len, pending)) < min_lines:
            continue
        raw_lines = pa.concat_arrays(pending)
        lines = QuotedLines(raw_lines, separator)
        n_resolved = len(raw_lines)
        in_record, is_continuation = lines.records(header_width)
        if batch is not None and lines.odd.size and not in_record[lines.odd[-1]]:
            n_resolved = (
                lines.odd[-1] if lines.span_widths()[-1] <= header_width else n_resolved
            )
        in_record[n_resolved:] = False

        starts = np.flatnonzero(in_record & ~is_continuation)
        rejects = np.flatnonzero(~in_record[:n_resolved])
        values = lines.fields(in_record, is_continuation, field_indices, header_width)
        yield [
            pa.array(line_offset + starts),
            *values,
            *[pa.nulls(len(starts), pa.string())] * 2,
        ]
        if rejects.size:
            has_stray_quote = np.isin(rejects, lines.odd) | (
                lines.outside[rejects] == MALFORMED
            )
            reject_reasons = pc.if_else(
                pa.array(has_stray_quote), "stray_quote", "field_count"
            )
            values = [pa.nulls(len(rejects), pa.string())] * len(field_indices)
            yield [
                pa.array(line_offset + rejects),
                *values,
                reject_reasons,
                raw_lines.take(rejects),
            ]
        pending = [raw_lines[n_resolved:]] if n_resolved < len(raw_lines) else []
        line_offset = line_offset + n_resolved
        min_lines = 2 * (len(raw_lines) - n_resolved)
