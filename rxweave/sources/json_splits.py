"""Scan the structure of JSON text from any byte offset, independently of line breaks.

Interpreting a byte requires the parser state: whether it is inside a string, and the nesting depth.
Each split is summarized independently for both cases, starting inside or outside a string, and its
actual state is derived from the summaries of the preceding splits. As in simdjson (Langdale and
Lemire, 2019), only quotes, backslashes and brackets are inspected; a JSON parser validates the rest.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Each entry of a network document is nested in the root object, `elements` and an array.
ENTRY_DEPTH = 3
# Each entry is loaded as a single value, so reading stops if one exceeds this limit.
MAX_ENTRY_BYTES = 256 << 20

_PEEK_BYTES = 4096
_QUOTE, _BACKSLASH = b'"\\'
_DEPTH_DELTAS = np.zeros(256, np.int8)
_DEPTH_DELTAS[list(b"[{")], _DEPTH_DELTAS[list(b"]}")] = 1, -1
_SINGLE_COMMA_PATTERN = r"^[ \t\r\n]*,[ \t\r\n]*$"


class SplitSummary(NamedTuple):
    """A split's unescaped quote count and depth change if it starts outside or inside a string."""

    quotes: int
    rise_outside: int
    rise_inside: int


class EntryRun(NamedTuple):
    """Consecutive array entries, as start and exclusive end offsets into the scanned bytes."""

    starts: np.ndarray
    ends: np.ndarray


def _find_unescaped_quotes(data: np.ndarray, starts_escaped: bool) -> np.ndarray:
    """Return the offsets of quotes preceded by an even number of backslashes."""
    quotes = np.flatnonzero(data == _QUOTE)
    slashes = np.flatnonzero(data == _BACKSLASH)
    if starts_escaped:
        slashes = np.append(-1, slashes)
    run_start = np.maximum.accumulate(
        np.where(np.diff(slashes, prepend=-3) > 1, slashes, -1)
    )
    return quotes[~np.isin(quotes, slashes[(slashes - run_start) % 2 == 0] + 1)]


def _is_escaped(source: pa.NativeFile, offset: int) -> bool:
    """Return whether an odd number of backslashes immediately precedes `offset`."""
    end = offset
    while end:
        start = max(end - _PEEK_BYTES, 0)
        prefix = source.read_at(end - start, start).rstrip(b"\\")
        end = start + len(prefix)
        if prefix:
            break
    return (offset - end) % 2 == 1


def _find_brackets(
    text: bytes, starts_escaped: bool
) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Return each bracket's offset, depth delta and preceding quote parity, and the quote count."""
    data = np.frombuffer(text, np.uint8)
    deltas = _DEPTH_DELTAS[data]
    quotes = _find_unescaped_quotes(data, starts_escaped)
    offsets = np.flatnonzero(deltas)
    return (
        offsets,
        deltas[offsets].astype(np.int64),
        np.searchsorted(quotes, offsets) % 2,
        len(quotes),
    )


def summarize_split(source: pa.NativeFile, start: int, length: int) -> SplitSummary:
    _, deltas, parity, n_quotes = _find_brackets(
        source.read_at(length, start), _is_escaped(source, start)
    )
    return SplitSummary(
        n_quotes, int(deltas[parity == 0].sum()), int(deltas[parity == 1].sum())
    )


def scan_split(
    source: pa.NativeFile, start: int, length: int, in_string: bool, depth: int
) -> tuple[bytes, list[bytes | EntryRun]]:
    """Return the scanned bytes and the split's outline: its entry runs and the text around them.

    An entry belongs to the split it starts in, and the scan reads past the split boundary to finish
    it. An unterminated entry produces mismatched brackets, making the outline invalid JSON.
    """
    text = source.read_at(length, start)
    starts_escaped = _is_escaped(source, start)
    split_size, lookahead = len(text), _PEEK_BYTES
    while True:
        offsets, deltas, parity, _ = _find_brackets(text, starts_escaped)
        offsets = offsets[parity == in_string]
        deltas = deltas[parity == in_string]
        depth_after = depth + np.cumsum(deltas)
        starts = offsets[
            (depth_after == ENTRY_DEPTH + 1) & (deltas > 0) & (offsets < split_size)
        ]
        ends = offsets[(depth_after == ENTRY_DEPTH) & (deltas < 0)] + 1
        cursor = 0
        if depth > ENTRY_DEPTH:
            cursor = ends[0] if len(ends) else split_size
            ends = ends[1:]
        is_unterminated = len(ends) < len(starts)
        if not is_unterminated or len(text) - split_size > MAX_ENTRY_BYTES:
            break
        if not (chunk := source.read_at(lookahead, start + len(text))):
            break
        text, lookahead = text + chunk, 8 * lookahead
    if is_unterminated:
        return text, [b"[}"]

    ends, outline = ends[: len(starts)], []
    for run in _group_entry_runs(text, starts, ends):
        outline += [text[cursor : run.starts[0]], run]
        cursor = run.ends[-1]
    return text, [*outline, text[cursor:split_size]]


def _group_entry_runs(
    text: bytes, starts: np.ndarray, ends: np.ndarray
) -> list[EntryRun]:
    """Group entries into runs, starting a new run wherever the separator is not a single comma."""
    if not len(starts):
        return []
    offsets = pa.py_buffer(np.column_stack([starts, ends]).ravel())
    buffers = [None, offsets, pa.py_buffer(text)]
    gaps = pa.Array.from_buffers(pa.large_binary(), 2 * len(starts) - 1, buffers)[1::2]
    is_comma = pc.match_substring_regex(gaps, _SINGLE_COMMA_PATTERN).to_numpy(
        zero_copy_only=False
    )
    run_boundaries = np.flatnonzero(~is_comma) + 1
    return list(
        map(EntryRun, np.split(starts, run_boundaries), np.split(ends, run_boundaries))
    )
