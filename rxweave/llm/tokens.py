"""Encode full texts as token ids using a vocabulary file from the `tokenizers` library."""

import json
import os
import string
from array import array
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from rxweave.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    get_bytes_and_offsets,
    concat_ranges,
)

# Storage format of token ids in a binary column.
ID_TYPE = np.dtype("<u4")

# A task needs about this much text to get a high hit rate from the word cache.
TASK_BYTES = 128 << 20

_MAX_CACHED_WORDS = 1_000_000
_WORDS_PER_TEXT = 64
_TEXTS_PER_CALL = 16
_PLAIN_WORD_PATTERN = r"^ \pL+$"
# The space character as represented in a byte-level vocabulary.
_SPACE = "Ġ"

# Normalizers and pre-tokenizers for which no token crosses a boundary from `_find_word_boundaries`.
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_LOWERCASE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    _BYTE_LEVEL | {"use_regex": False},
]
_WORDWISE_CONFIGS = [
    (None, _BYTE_LEVEL | {"use_regex": True}),
    (
        {"type": "Sequence", "normalizers": _LOWERCASE_NORMALIZERS},
        {"type": "Sequence", "pretokenizers": _WORD_PRE_TOKENIZERS},
    ),
]

# The lead bytes of all whitespace characters in UTF-8.
_WHITESPACE_LEAD_BYTES = b" \t\n\v\f\r\x1c\x1d\x1e\x1f\xc2\xe1\xe2\xe3"
# Adjacent bytes indicate a word boundary when their entries in these tables share a flag. Flag 1 is
# a letter before punctuation or a newline; flag 2 is a space before a non-whitespace character.
_LEFT_BOUNDARY_FLAGS = bytes(
    (chr(code) in string.ascii_letters) | (code == 32) << 1 for code in range(256)
)
_RIGHT_BOUNDARY_FLAGS = bytes(
    (code in b".,;:!?\n") | (code not in _WHITESPACE_LEAD_BYTES) << 1
    for code in range(256)
)


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encodes each text as its tokenizer would without adding special tokens, then appends `end_id`.

    The vocabulary is read when the encoder is constructed and is serialized with the job. If the
    tokenizer is known to encode words independently, each task caches the ids of distinct words.

    By default, a special token that appears literally in a text maps to its id, as in the tokenizer.
    With `specials_as_text` it is encoded as plain text, so documents cannot inject control tokens.
    """

    def __init__(self, path: str, end_id: int, *, specials_as_text: bool = False):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._end_id = end_id
        self._specials_as_text = specials_as_text
        config = json.loads(self._definition)
        self._wordwise = _is_wordwise(config)
        if self._wordwise:
            self._end_suffix = suffix = config["model"].get("end_of_word_suffix")
            self._is_mark = np.zeros(self.largest_id() + 1, dtype=bool)
            for token, token_id in config["model"]["vocab"].items():
                self._is_mark[token_id] = (
                    token.endswith(suffix) if suffix else token[0] == _SPACE
                )
        self._forget()

    def largest_id(self) -> int:
        return max(
            self._end_id, *Tokenizer.from_str(self._definition).get_vocab().values()
        )

    def encode(
        self, texts: pa.Array | pa.ChunkedArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if self._wordwise:
            ids, offsets = self._encode_by_word(texts)
        else:
            ids, offsets = self._encode_each(texts)
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = self._specials_as_text
        return tokenizer

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_binary())
        self._ids = np.zeros(0, ID_TYPE)
        self._starts, self._lengths = np.zeros((2, 0), np.int64)

    def _encode_by_word(
        self, texts: pa.Array | pa.ChunkedArray
    ) -> tuple[np.ndarray, np.ndarray]:
        if len(self._words) > _MAX_CACHED_WORDS:
            self._forget()
        data, text_offsets = get_bytes_and_offsets(texts)
        word_offsets = _find_word_boundaries(data, text_offsets)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        cache_indices = self._entries_of(words.dictionary)
        codes = words.indices.to_numpy()
        lengths = self._lengths[cache_indices][codes]
        ids = self._ids[concat_ranges(self._starts[cache_indices][codes], lengths)]
        return (
            ids,
            lengths_to_offsets(lengths)[np.searchsorted(word_offsets, text_offsets)],
        )

    def _entries_of(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each of the distinct `words`, encoding and caching any misses."""
        positions = pc.index_in(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[positions.drop_null()] = pc.indices_nonzero(positions.is_valid())
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._learn(words.take(misses).cast(pa.large_string()))
        self._words = pa.concat_arrays([self._words, words.take(misses)])
        return cache_indices

    def _learn(self, words: pa.Array) -> None:
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        starts, lengths = np.zeros((2, len(words)), np.int64)
        for mask, encode in (
            (is_plain, self._encode_plain),
            (~is_plain, self._encode_each),
        ):
            ids, offsets = encode(words.filter(mask))
            starts[mask], lengths[mask] = len(self._ids) + offsets[:-1], np.diff(
                offsets
            )
            self._ids = np.concatenate([self._ids, ids])
        self._starts = np.concatenate([self._starts, starts])
        self._lengths = np.concatenate([self._lengths, lengths])

    def _encode_plain(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode words in concatenated batches, then split on each word's start or end marker token."""
        data, offsets = get_bytes_and_offsets(words)
        batches = to_binary_array(
            data, np.append(offsets[::_WORDS_PER_TEXT], len(data))
        )
        ids, _ = self._encode_each(batches.cast(pa.large_string()))
        marker_positions = np.flatnonzero(self._is_mark[ids])
        if len(marker_positions) != len(words):
            return self._encode_each(words)
        return ids, (
            np.append(0, marker_positions + 1)
            if self._end_suffix
            else np.append(marker_positions, len(ids))
        )

    def _encode_each(
        self, texts: pa.Array | pa.ChunkedArray
    ) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = array("I"), array("q")
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            batch = texts[start : start + _TEXTS_PER_CALL].to_pylist()
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                ids.fromlist(encoding.ids)
                lengths.append(len(encoding))
        return np.array(ids, ID_TYPE), lengths_to_offsets(lengths)


def _is_wordwise(config: dict) -> bool:
    def is_safe_added_token(token: dict) -> bool:
        content = np.frombuffer(token["content"].encode(), np.uint8)
        is_unsplit = (
            len(_find_word_boundaries(content, np.array([0, len(content)]))) == 2
        )
        is_context_sensitive = any(
            token[flag] for flag in ("lstrip", "rstrip", "single_word", "normalized")
        )
        return is_unsplit and not is_context_sensitive and " " not in token["content"]

    preprocessing = config["normalizer"], config["pre_tokenizer"]
    is_supported = (
        config["model"]["type"] == "BPE" and preprocessing in _WORDWISE_CONFIGS
    )
    return is_supported and all(map(is_safe_added_token, config["added_tokens"]))


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which to split texts into words.

    Boundaries fall between texts, before a word's leading space, and between a letter and the
    punctuation or newline that follows it.
    """
    raw = data.tobytes()
    left, right = (
        np.frombuffer(raw.translate(table), np.uint8)
        for table in (_LEFT_BOUNDARY_FLAGS, _RIGHT_BOUNDARY_FLAGS)
    )
    shared_flags = left[:-1] & right[1:]
    is_boundary = np.zeros(len(data) + 1, dtype=bool)
    is_boundary[1 : len(shared_flags) + 1] = shared_flags == 1
    is_boundary[: len(shared_flags)] |= shared_flags == 2
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
