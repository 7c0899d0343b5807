"""Vectorised helpers for the NumPy steps that run inside tasks.

Sequences of unequal length lie end to end in one array. Their `bounds` hold the position at which
each begins, followed by the total length.
"""

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_sequence_indices(bounds: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """The number of the sequence that holds each position."""
    return np.searchsorted(bounds, positions, side="right") - 1


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The integers from each start on, as many as its length, end to end."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def window_starts(bounds: np.ndarray, width: int) -> np.ndarray:
    """Every position from which `width` values lie within one sequence."""
    return concat_ranges(bounds[:-1], np.maximum(np.diff(bounds) - width + 1, 0))


def mark_group_starts(*columns: np.ndarray) -> np.ndarray:
    """True for the first row, and wherever a column differs from the row before."""
    fresh = np.zeros(len(columns[0]), dtype=bool)
    fresh[:1] = True
    for column in columns:
        fresh[1:] |= column[1:] != column[:-1]
    return fresh


def runs(fresh: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first row and the length of each run, given the rows at which runs begin."""
    firsts = np.flatnonzero(fresh)
    return firsts, np.diff(firsts, append=len(fresh))


def first_occurrence_indices(values: np.ndarray) -> np.ndarray:
    """For each row, the number of the first row with the same value."""
    _, firsts, inverse = np.unique(values, return_index=True, return_inverse=True)
    return firsts[inverse]


def lookup_sorted(
    ascending: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The positions of the `values` that occur in a sorted array, and where they occur there."""
    slots = np.searchsorted(ascending, values)
    found = np.flatnonzero(slots < len(ascending))
    found = found[ascending[slots[found]] == values[found]]
    return found, slots[found]


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers, one to one."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def _doubling_steps(width: int) -> list[int]:
    """The shifts at which to combine two windows, so that they grow from one value to `width`."""
    return [
        min(1 << power, width - (1 << power))
        for power in range((width - 1).bit_length())
    ]


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of the `width` values from each position on."""
    steps = _doubling_steps(width)
    multipliers = mix64(np.arange(1, len(steps) + 1, dtype=np.uint64)) | 1
    hashes = values.astype(np.uint64)
    for step, multiplier in zip(steps, multipliers, strict=True):
        hashes = hashes[:-step] * multiplier + hashes[step:]
    return hashes * GOLDEN_GAMMA


def rolling_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of the `width` values from each position on."""
    for step in _doubling_steps(width):
        values = np.minimum(values[:-step], values[step:])
    return values


def get_bytes_and_offsets(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and bounds of a string or binary column that has no nulls."""
    values = column.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Each sequence's raw bytes, without copying them."""
    offsets = pa.py_buffer(bounds.astype(np.int64) * values.itemsize)
    buffers = [None, offsets, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)
