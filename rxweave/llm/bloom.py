"""Blocked Bloom filters over 64-bit hashes (Putze, Sanders and Singler, 2007).

A block is one cache line of eight 64-bit lanes. Each key selects a block by its upper 32 bits and
sets one bit per lane, so a probe touches a single cache line. Most probes exit after one or two
lanes.
"""

import numpy as np

from rxweave.llm.arrays import mix64

LANES = 8
BLOCK_BITS = 64 * LANES


def get_block_indices(hashes: np.ndarray, n_blocks: np.ndarray | int) -> np.ndarray:
    """Return the block index of each hash. `n_blocks` must be less than 2^32."""
    return ((hashes >> 32) * np.asarray(n_blocks, np.uint64) >> 32).view(np.int64)


def _bit(mixed_hashes: np.ndarray, lane: int) -> np.ndarray:
    return np.uint64(1) << ((mixed_hashes >> 6 * lane) & 63)


def build(hashes: np.ndarray, block_indices: np.ndarray, n_blocks: int) -> np.ndarray:
    """Build a filter of `n_blocks` blocks, inserting each hash into its assigned block."""
    bits = np.zeros((n_blocks, LANES), np.uint64)
    mixed_hashes = mix64(hashes)
    for lane in range(LANES):
        np.bitwise_or.at(bits[:, lane], block_indices, _bit(mixed_hashes, lane))
    return bits


def probe(
    bits: np.ndarray, hashes: np.ndarray, block_indices: np.ndarray
) -> np.ndarray:
    """Return the indices of hashes that may be in the filter. Out-of-range blocks never match."""
    candidates = np.flatnonzero((block_indices >= 0) & (block_indices < len(bits)))
    mixed_hashes = mix64(hashes[candidates])
    offsets = block_indices[candidates] * LANES
    for lane in range(LANES):
        hits = np.flatnonzero(bits.ravel()[offsets + lane] & _bit(mixed_hashes, lane))
        candidates = candidates[hits]
        mixed_hashes = mixed_hashes[hits]
        offsets = offsets[hits]
    return candidates
