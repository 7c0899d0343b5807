"""Suffix array construction and search over one shard's text, within a single task."""

from collections.abc import Iterator

import numpy as np

from rxweave.llm.arrays import mark_group_starts, runs


def rank_suffixes(
    symbols: np.ndarray, stride: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and rank array for the suffixes `symbols[i::stride]`.

    Uses prefix doubling, re-sorting only the suffixes that are still tied in each round (Larsson
    and Sadakane, 2007). If two tied suffixes both reach the end, the later one sorts first.
    """
    size = len(symbols)
    suffix_array = np.arange(size)
    ranks = np.zeros(size, np.int64)
    tied = np.arange(size)
    keys = symbols
    offset = stride
    while len(tied):
        sort_order = np.argsort(keys)
        suffix_array[tied] = suffixes = suffix_array[tied][sort_order]
        run_starts, run_lengths = runs(mark_group_starts(keys[sort_order]))
        ranks[suffixes] = group_ranks = np.repeat(tied[run_starts], run_lengths)
        is_tied = np.repeat(run_lengths > 1, run_lengths)
        tied = tied[is_tied]
        next_positions = suffixes[is_tied] + offset
        next_ranks = np.where(
            next_positions < size,
            ranks.take(next_positions, mode="clip"),
            size - 1 - next_positions,
        )
        keys = (group_ranks[is_tied] << 32) + next_ranks
        offset = 2 * offset
    return suffix_array, ranks


def find_match_ranges(
    text: np.ndarray,
    suffix_array: np.ndarray,
    pattern: np.ndarray,
    max_lengths: np.ndarray,
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Run a vectorized binary search for every suffix of `pattern` in `suffix_array`.

    Suffix `i` is `max_lengths[i]` symbols long, and `text` must end in a sentinel symbol that does
    not occur in `pattern`. For each prefix length from 1, yields the length, the suffixes that
    still match, and the start and end of each one's matching range in `suffix_array`.
    """

    def lower_bound(
        targets: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        low, high = low.copy(), high.copy()
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            is_less = text[suffix_array[middle] + length] < targets[active]
            low[active[is_less]], high[active[~is_less]] = (
                middle[is_less] + 1,
                middle[~is_less],
            )
        return low

    suffixes, length = np.arange(len(pattern)), 0
    low, high = np.zeros_like(suffixes), np.full_like(suffixes, len(suffix_array))
    while len(suffixes):
        targets = pattern[suffixes + length]
        low = lower_bound(targets, low, high)
        high = lower_bound(targets + 1, low, high)
        length, is_match = length + 1, low < high
        yield length, suffixes[is_match], low[is_match], high[is_match]
        can_extend = is_match & (length < max_lengths[suffixes])
        suffixes, low, high = suffixes[can_extend], low[can_extend], high[can_extend]


def build_difference_cover(order: int) -> tuple[int, np.ndarray]:
    """Return a period and a difference cover modulo that period (Colbourn and Ling, 2000)."""
    gaps = [1, order + 1, 2 * order + 1, 4 * order + 3, 2 * order + 2, 1]
    repeats = [order, 1, order, 2 * order + 1, order + 1, order]
    return 24 * order * order + 36 * order + 13, np.cumsum(
        [0, *np.repeat(gaps, repeats)]
    )


class BlockwiseSorter:
    """Builds a suffix array of bytes one bucket at a time (Kärkkäinen, 2007).

    Only the suffixes sampled by a difference cover are ranked up front. For any two suffixes, some
    common offset smaller than the period moves both to sampled positions. A comparison therefore
    needs at most one period of bytes (the head) and two ranks, regardless of common prefix length.
    """

    def __init__(self, data: np.ndarray, cover_order: int = 1):
        period, cover = build_difference_cover(cover_order)
        n_periods = len(data) // period + 2
        self._period = period
        self._cover_size = len(cover)
        self._heads = sliding_byte_windows(np.pad(data, (0, 3 * period)), period)
        self._sample = (np.arange(n_periods)[:, None] * period + cover).ravel()
        self._sample_order, ranks = rank_suffixes(self._heads[self._sample], len(cover))
        self._ranks = ranks.astype(np.int32)

        # For each residue pair, precompute the first one's rank index after shifting both into the sample.
        residue_by_diff = np.zeros(period, np.int64)
        residue_by_diff[(cover - cover[:, None]) % period] = cover[:, None]
        left_residue, right_residue = np.indices((period, period))
        shifted = (
            left_residue
            + (residue_by_diff[(right_residue - left_residue) % period] - left_residue)
            % period
        )
        self._slots = np.searchsorted(self._sample, shifted).ravel()

    def buckets(
        self, suffixes: np.ndarray, bucket_size: int = 1 << 15
    ) -> Iterator[np.ndarray]:
        """Yield the sorted suffixes in buckets of about `bucket_size`. The text is zero-padded."""
        sorted_sample = self._sample[self._sample_order]
        splitters = sorted_sample[np.isin(sorted_sample, suffixes)]
        splitters = splitters[
            :: max(bucket_size * self._cover_size // self._period, 1)
        ][1:]
        batches = np.split(suffixes, range(bucket_size, len(suffixes), bucket_size))
        bucket_ids = np.concatenate(
            [self._count_below(splitters, batch) for batch in batches]
        )
        for bucket_id in range(len(splitters) + 1):
            yield self._sort(suffixes[bucket_ids == bucket_id])

    def _precedes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each `left` suffix sorts before its `right` suffix, given equal heads."""
        period = self._period
        cover_size = self._cover_size
        left_period = left // period
        right_period = right // period
        left_residue = left - left_period * period
        right_residue = right - right_period * period
        left_rank = self._ranks[
            left_period * cover_size
            + self._slots[left_residue * period + right_residue]
        ]
        return (
            left_rank
            < self._ranks[
                right_period * cover_size
                + self._slots[right_residue * period + left_residue]
            ]
        )

    def _count_below(self, splitters: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
        """Count how many of the sorted `splitters` precede each suffix."""
        splitter_heads = self._heads[splitters]
        heads = self._heads[suffixes]
        low = np.searchsorted(splitter_heads, heads)
        high = np.searchsorted(splitter_heads, heads, side="right")
        while len(tied := np.flatnonzero(low < high)):
            middle = (low[tied] + high[tied]) // 2
            is_less = self._precedes(splitters[middle], suffixes[tied])
            low[tied[is_less]], high[tied[~is_less]] = (
                middle[is_less] + 1,
                middle[~is_less],
            )
        return low

    def _sort(self, suffixes: np.ndarray) -> np.ndarray:
        """Sort suffixes by head, then break ties with a vectorized quicksort on sample ranks."""
        heads = self._heads[suffixes]
        head_order = np.argsort(heads)
        suffixes = suffixes[head_order]
        positions = np.arange(len(suffixes))
        is_run_start = mark_group_starts(heads[head_order])
        rng = np.random.default_rng(0)
        while True:
            _, run_lengths = runs(is_run_start)
            positions = positions[np.repeat(run_lengths > 1, run_lengths)]
            run_lengths = run_lengths[run_lengths > 1]
            if not len(positions):
                return suffixes
            tied = suffixes[positions]
            pivots = np.repeat(
                tied[np.cumsum(run_lengths) - 1 - rng.integers(run_lengths)],
                run_lengths,
            )
            partition_keys = np.repeat(3 * np.arange(len(run_lengths)), run_lengths)
            partition_keys += np.where(self._precedes(tied, pivots), -1, tied != pivots)
            partition_order = np.argsort(partition_keys, kind="stable")
            suffixes[positions], is_run_start = tied[
                partition_order
            ], mark_group_starts(partition_keys[partition_order])


def sliding_byte_windows(data: np.ndarray, width: int) -> np.ndarray:
    """Return a view of every `width`-byte sliding window, as values that compare bytewise."""
    return np.ndarray(max(len(data) - width + 1, 0), f"S{width}", data, strides=1)
