"""Count and locate units (characters, words or lines) in UTF-8 using SWAR (SIMD within a register).

Bytes are viewed as little-endian 64-bit words, so a word's first byte is its least significant.
Word-level arithmetic sets the high bit of every byte that ends a unit. Counting units is then a
popcount, and finding the end of the k-th unit is a search over prefix sums plus a select within one
word (Vigna, "Broadword implementation of rank/select queries", 2008). The text is never decoded.
"""

import numpy as np

from rxweave.llm.arrays import lengths_to_offsets

_WORD_DTYPE = np.dtype("<u8")
_ONES = np.uint64(0x0101010101010101)
_HIGH_BITS = _ONES * 0x80
_LOW_BITS = _ONES * 0x7F


def _mask_at_least(words: np.ndarray, thresholds: np.ndarray | int) -> np.ndarray:
    """Flag bytes >= a threshold, which must be at most 128. Borrows never cross byte boundaries."""
    return (((words | _HIGH_BITS) - _ONES * thresholds) | words) & _HIGH_BITS


def _mask_equal(words: np.ndarray, byte: int) -> np.ndarray:
    diff_bits = words ^ (_ONES * byte)
    return ~(((diff_bits & _LOW_BITS) + _LOW_BITS) | diff_bits) & _HIGH_BITS


def _mask_preceding(mask: np.ndarray) -> np.ndarray:
    """Flag each byte that immediately precedes a byte flagged in `mask`."""
    shifted = mask >> 8
    shifted[:-1] |= mask[1:] << 56
    return shifted


def _mask_char_ends(words: np.ndarray) -> np.ndarray:
    """Flag code point ends: bytes that are not followed by a continuation byte (10xxxxxx)."""
    return _mask_preceding(words & ~(words << 1) & _HIGH_BITS) ^ _HIGH_BITS


def _mask_word_ends(words: np.ndarray) -> np.ndarray:
    """Flag word ends before ASCII whitespace. As in tokenizers, words include leading whitespace."""
    whitespace = _mask_equal(words, ord(" ")) | (
        _mask_at_least(words, 0x09) & ~_mask_at_least(words, 0x0E)
    )
    return _mask_preceding(whitespace) & ~whitespace


def _mask_line_ends(words: np.ndarray) -> np.ndarray:
    return _mask_equal(words, ord("\n"))


UNITS = {"char": _mask_char_ends, "word": _mask_word_ends, "line": _mask_line_ends}


class UnitIndex:
    """A rank/select index of the units in concatenated texts. A text's last byte always ends a unit.

    `counts` holds the number of units in each text. The index uses two bytes per byte of text.
    """

    def __init__(self, data: np.ndarray, text_offsets: np.ndarray, unit: str):
        words = np.zeros(len(data) // 8 + 1, _WORD_DTYPE)
        words.view(np.uint8)[: len(data)] = data
        self._marks = UNITS[unit](words).astype(_WORD_DTYPE, copy=False)
        self._marks.view(np.uint8)[text_offsets[text_offsets > 0] - 1] = 0x80
        self._running = lengths_to_offsets(np.bitwise_count(self._marks))
        self._bounds = text_offsets
        self._earlier = self._rank(text_offsets)
        self.counts = np.diff(self._earlier)

    def offsets(self, n_units: np.ndarray) -> np.ndarray:
        """Return the byte offset in the data where the first `n_units[t]` units of text `t` end."""
        end_offsets = self._bounds[:-1].copy()
        has_units = n_units > 0
        end_offsets[has_units] = (
            self._select((self._earlier[:-1] + n_units)[has_units]) + 1
        )
        return end_offsets

    def _rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the unit ends before each byte position."""
        word_idx, byte_idx = np.divmod(positions, 8)
        prefix_mask = (np.uint64(1) << (8 * byte_idx).astype(np.uint64)) - np.uint64(1)
        return self._running[word_idx] + np.bitwise_count(
            self._marks[word_idx] & prefix_mask
        )

    def _select(self, ranks: np.ndarray) -> np.ndarray:
        """Return the byte position of the unit end at each 1-based rank."""
        word_idx = np.searchsorted(self._running, ranks) - 1
        rank_in_word = (ranks - self._running[word_idx]).astype(np.uint64)
        # A single multiplication stores the inclusive prefix sum of the flags in each byte.
        prefix_sums = (self._marks[word_idx] >> 7) * _ONES
        return (
            8 * word_idx
            + 8
            - np.bitwise_count(_mask_at_least(prefix_sums, rank_in_word))
        )
