"""Vectorized word tokenization for batches of texts."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from rxweave.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    get_bytes_and_offsets,
)

# Word delimiters, for use inside a regex character class.
WHITESPACE_CHARS = r"\x20\x09-\x0D"
WORD_PATTERN = f"[^{WHITESPACE_CHARS}]+"

# A translation table maps each byte to its normalized form, and word delimiters to a space.
WHITESPACE_TABLE = bytes.maketrans(b"\t\n\v\f\r", b" " * 5)
_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
ALPHANUMERIC_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)


class TokenizedTexts(NamedTuple):
    """The concatenated, dictionary-encoded words of a batch of texts.

    Word `i` is `vocabulary[codes[i]]` and is stored at `data[starts[i]:ends[i]]`. The words of text
    `t` are those from `bounds[t]` up to `bounds[t + 1]`.
    """

    codes: np.ndarray
    vocabulary: pa.Array
    bounds: np.ndarray
    data: bytes
    starts: np.ndarray
    ends: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word. Unlike codes, hashes are stable across batches."""
        distinct_words = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxh3_64_intdigest, distinct_words), np.uint64, len(distinct_words)
        )[self.codes]


def split_words(
    texts: pa.Array | pa.ChunkedArray, translation_table: bytes = WHITESPACE_TABLE
) -> TokenizedTexts:
    raw, text_offsets = get_bytes_and_offsets(texts)
    data = np.insert(raw, text_offsets, ord(" ")).tobytes().translate(translation_table)
    is_space = np.frombuffer(data, np.uint8) == ord(" ")
    word_boundaries = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
    starts = word_boundaries[::2]
    ends = word_boundaries[1::2]
    word_bytes = np.frombuffer(data.translate(None, b" "), np.uint8)
    encoded = to_binary_array(
        word_bytes, lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    bounds = np.searchsorted(starts, text_offsets + np.arange(len(text_offsets)))
    return TokenizedTexts(
        encoded.indices.to_numpy(), encoded.dictionary, bounds, data, starts, ends
    )
