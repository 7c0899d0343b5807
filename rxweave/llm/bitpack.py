"""File format for token ids, bit-packed to the minimum width the vocabulary requires.

All numbers are little-endian, and ids are packed into 64-bit words starting at the least
significant bit. File layout:

    blocks      the concatenated token ids of all documents; the last block is zero-padded
    block table each block's byte offset and CRC-32
    documents   each document's id and token count
    footer      the counts needed to locate the two tables, and the magic bytes
"""

import zlib
from typing import BinaryIO

import numpy as np
import pyarrow as pa

from rxweave.llm.arrays import lengths_to_offsets
from rxweave.llm.tokens import ID_TYPE

BLOCK_TOKENS = 4096

_MAGIC = b"RXTOKEN1"
_LANES = 64
_BLOCK_DTYPE = np.dtype([("offset", "<i8"), ("crc32", "<u4")])
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<i8")])
_FOOTER_DTYPE = np.dtype(
    [
        ("bits", "<i4"),
        ("block_tokens", "<i4"),
        ("blocks", "<i8"),
        ("docs", "<i8"),
        ("magic", "S8"),
    ]
)


def pack_ids(token_ids: np.ndarray, bits: int) -> bytes:
    """Pack each group of 64 ids into `bits` 64-bit words, vectorised across groups."""
    lanes = token_ids.reshape(-1, _LANES).T.astype("<u8", order="C")
    words = np.zeros((bits, lanes.shape[1]), "<u8")
    for lane_idx, lane in enumerate(lanes):
        word_idx, shift = divmod(lane_idx * bits, 64)
        words[word_idx] |= lane << shift
        if shift + bits > 64:
            words[word_idx + 1] |= lane >> (64 - shift)
    return words.T.tobytes()


def unpack_ids(packed: bytes, bits: int) -> np.ndarray:
    words = np.frombuffer(packed, "<u8").reshape(-1, bits).T.copy()
    lanes = np.empty((_LANES, words.shape[1]), ID_TYPE)
    for lane_idx in range(_LANES):
        word_idx, shift = divmod(lane_idx * bits, 64)
        lane = words[word_idx] >> shift
        if shift + bits > 64:
            lane |= words[word_idx + 1] << (64 - shift)
        lanes[lane_idx] = lane & ((1 << bits) - 1)
    return lanes.T.ravel()


class TokenWriter:
    """Appends documents to a new token file. The file is incomplete until `finish` is called."""

    def __init__(self, stream: BinaryIO, bits: int):
        self._stream, self._bits = stream, bits
        self._unwritten = np.zeros(0, ID_TYPE)
        self._blocks: list[tuple[int, int]] = []
        self._documents = [np.zeros(0, _DOCUMENT_DTYPE)]
        self.n_tokens = 0

    def append(
        self, doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray
    ) -> None:
        if int(token_ids.max(initial=0)) >> self._bits:
            raise ValueError(f"the id {token_ids.max()} does not fit {self._bits} bits")
        columns = [doc_ids.fill_null(0), doc_ids.is_valid(), np.diff(offsets)]
        self._documents.append(np.rec.fromarrays(columns, dtype=_DOCUMENT_DTYPE))
        self._write_blocks(token_ids)
        self.n_tokens += len(token_ids)

    def finish(self) -> None:
        self._write_blocks(np.zeros(-len(self._unwritten) % BLOCK_TOKENS, ID_TYPE))
        documents = np.concatenate(self._documents)
        footer = (self._bits, BLOCK_TOKENS, len(self._blocks), len(documents), _MAGIC)
        for table in (
            np.array(self._blocks, _BLOCK_DTYPE),
            documents,
            np.array([footer], _FOOTER_DTYPE),
        ):
            self._stream.write(table.tobytes())

    def _write_blocks(self, token_ids: np.ndarray) -> None:
        token_ids = np.concatenate([self._unwritten, token_ids])
        full_blocks, self._unwritten = np.split(
            token_ids, [len(token_ids) - len(token_ids) % BLOCK_TOKENS]
        )
        packed = pack_ids(full_blocks, self._bits)
        block_bytes = BLOCK_TOKENS * self._bits // 8
        offset = self._stream.tell()
        for start in range(0, len(packed), block_bytes):
            self._blocks.append(
                (offset + start, zlib.crc32(packed[start : start + block_bytes]))
            )
        self._stream.write(packed)


class TokenReader:
    """Random-access reader for a token file.

    Document `i` has id `doc_ids[i]` and spans the token range `[bounds[i], bounds[i + 1])`.
    """

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        offset = stream.seek(0, 2) - _FOOTER_DTYPE.itemsize
        if (
            offset < 0
            or (footer := self._table(offset, _FOOTER_DTYPE, 1)[0])["magic"] != _MAGIC
        ):
            raise ValueError("this is not a complete token file")
        self.bits, self._block_tokens, n_blocks, n_docs, _ = footer.item()
        offset -= n_docs * _DOCUMENT_DTYPE.itemsize
        documents = self._table(offset, _DOCUMENT_DTYPE, n_docs)
        self.doc_ids = pa.array(documents["doc_id"].copy(), mask=~documents["has_id"])
        self.bounds = lengths_to_offsets(documents["n_tokens"])
        offset -= n_blocks * _BLOCK_DTYPE.itemsize
        blocks = self._table(offset, _BLOCK_DTYPE, n_blocks)
        self._offsets = np.append(blocks["offset"], offset)
        self._checksums = blocks["crc32"]

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in `[start, stop)`, reading and checksumming only their blocks."""
        if not 0 <= start <= stop <= self.bounds[-1]:
            raise IndexError(
                f"the file holds {self.bounds[-1]} ids, not {start} to {stop}"
            )
        start_block, offset_in_block = divmod(start, self._block_tokens)
        stop_block = -(-stop // self._block_tokens)
        offsets = (
            self._offsets[start_block : stop_block + 1] - self._offsets[start_block]
        )
        packed = self._table(
            self._offsets[start_block], np.dtype(np.uint8), offsets[-1]
        )
        for block, (begin, end) in enumerate(
            zip(offsets[:-1], offsets[1:], strict=True), start_block
        ):
            if zlib.crc32(packed[begin:end]) != self._checksums[block]:
                raise ValueError(f"block {block} of the token file is damaged")
        return unpack_ids(packed, self.bits)[
            offset_in_block : offset_in_block + stop - start
        ]

    def _table(self, offset: int, dtype: np.dtype, count: int) -> np.ndarray:
        self._stream.seek(int(offset))
        return np.frombuffer(self._stream.read(int(count) * dtype.itemsize), dtype)
