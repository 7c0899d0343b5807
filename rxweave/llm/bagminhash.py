"""Bags of word shingles and their BagMinHash signatures (Ertl, KDD 2018)."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from rxweave.llm import arrays
from rxweave.llm.arrays import GOLDEN_GAMMA, mix64
from rxweave.llm.words import split_words


class Bags(NamedTuple):
    """Concatenated non-empty bags of distinct 64-bit `elements` with positive integer `weights`."""

    elements: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    def occurrences(self) -> tuple[np.ndarray, np.ndarray]:
        """Expand each bag into a set with one member per unit of weight.

        Returns the members and set offsets. The expansion preserves overlap and Jaccard similarity.
        """
        occurrence_indices = arrays.concat_ranges(0, self.weights).astype(np.uint64)
        members = (
            np.repeat(self.elements, self.weights) + occurrence_indices * GOLDEN_GAMMA
        )
        return (
            members.view(np.int64),
            arrays.lengths_to_offsets(self.weights)[self.bounds],
        )


def build_shingle_bags(texts: pa.Array, width: int) -> Bags:
    """Count the shingles of `width` words in each text. A shorter text forms a single shingle."""
    words = split_words(texts)
    word_counts = np.diff(words.bounds)
    padded_offsets = arrays.lengths_to_offsets(np.maximum(word_counts, width))
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[arrays.concat_ranges(padded_offsets[:-1], word_counts)] = words.hashes()
    shingles = arrays.rolling_hashes(padded, width)[
        arrays.window_starts(padded_offsets, width)
    ]
    offsets = arrays.lengths_to_offsets(np.diff(padded_offsets) - width + 1)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_start = arrays.mark_group_starts(shingles)
    is_start[offsets[:-1]] = True
    run_starts, counts = arrays.runs(is_start)
    return Bags(shingles[run_starts], counts, np.searchsorted(run_starts, offsets))


def compute_signatures(bags: Bags, size: int, seed: int = 0) -> np.ndarray:
    """Compute a BagMinHash signature of `size` components for each bag.

    Two bags match on a component with probability equal to their weighted Jaccard similarity.

    Each weight level of an element has a Poisson process whose points are assigned to random
    signature components. A component stores its earliest arrival time over the levels covered by
    the bag's weights. Levels are simulated as a tree rather than individually: one process covers
    each of the ranges 1, 2, 3-4, 5-8, ... and uses random bits to assign its points to levels. The
    cost is therefore logarithmic in the weight, and a process stops once its time exceeds every
    component.
    """
    n_bags = len(bags.bounds) - 1
    n_ranges = np.frexp(bags.weights - 1)[1] + 1
    range_idx = arrays.concat_ranges(0, n_ranges)
    range_offset = (1 << range_idx) >> 1
    range_width = np.maximum(range_offset, 1)
    residual_weight = np.repeat(bags.weights, n_ranges) - range_offset
    bag_idx = np.repeat(np.repeat(np.arange(n_bags), np.diff(bags.bounds)), n_ranges)
    salt = (range_idx + 1 + 64 * seed).astype(np.uint64) * GOLDEN_GAMMA
    stream_seed = mix64(np.repeat(bags.elements, n_ranges) ^ salt)

    signatures, last_arrival, n_drawn = (
        np.full((n_bags, size), np.inf),
        np.zeros(len(bag_idx)),
        0,
    )
    while len(bag_idx):
        # Double the number of points drawn each round so that small bags finish in few rounds.
        counters = np.arange(n_drawn + 1, 2 * n_drawn + 2, dtype=np.uint64)[:, None]
        time_bits = mix64(stream_seed + counters * GOLDEN_GAMMA)
        assignment_bits = (mix64(time_bits) >> 1).view(np.int64)
        uniform = ((time_bits >> 11).view(np.int64) + 1) * 2.0**-53
        arrival_times = last_arrival - np.cumsum(np.log(uniform), axis=0) / range_width
        component = bag_idx * size + ((assignment_bits >> 32) * size >> 31)
        is_accepted = (assignment_bits & (range_width - 1)) < residual_weight
        np.minimum.at(
            signatures.ravel(), component[is_accepted], arrival_times[is_accepted]
        )

        last_arrival, n_drawn = arrival_times[-1], 2 * n_drawn + 1
        active = np.flatnonzero(last_arrival < signatures.max(axis=1)[bag_idx])
        bag_idx, stream_seed, last_arrival, range_width, residual_weight = (
            values[active]
            for values in (
                bag_idx,
                stream_seed,
                last_arrival,
                range_width,
                residual_weight,
            )
        )
    return signatures


def compute_band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Hash each band of each signature to a 64-bit LSH key, salted with the band index."""
    bands = signatures.view(np.uint64).reshape(len(signatures), n_bands, -1)
    keys = np.arange(n_bands, dtype=np.uint64) * GOLDEN_GAMMA
    for row in range(bands.shape[2]):
        keys = mix64(keys ^ bands[:, :, row])
    return keys.view(np.int64)
