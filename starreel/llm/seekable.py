"""Read and write token files in the Zstandard seekable format, with one frame per document.

::

    frame 0 ... frame n-1   little-endian token ids, compressed independently
    skippable frame         bytes per token id, then each document's id and not-null flag
    skippable frame         each frame's compressed size, raw size and checksum, then the footer

Any Zstandard tool can decompress the file to raw token ids. Readers can use the footer and seek
table to fetch and verify individual documents.
"""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa
import zstandard
from xxhash import xxh64_intdigest

# Magic numbers, checksum flag and binary layouts defined by the seekable format.
SEEK_TABLE_MAGIC = 0x184D2A5E
FOOTER_MAGIC = 0x8F92EAB1
CHECKSUM_FLAG = 0x80
SKIPPABLE_HEADER = struct.Struct("<II")
FOOTER = struct.Struct("<IBI")
SEEK_ENTRY = np.dtype([("stored", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])

DOCUMENTS_MAGIC = 0x184D2A50
DOCUMENT_ENTRY = np.dtype([("doc_id", "<i8"), ("has_id", "?")])


class CorruptFileError(ValueError):
    """Raised when a token file is truncated or inconsistent with its metadata."""


def _checksum(data: bytes) -> int:
    return xxh64_intdigest(data) & 0xFFFFFFFF


class FrameWriter:
    def __init__(self, sink: pa.NativeFile, id_bytes: int):
        self._sink, self._id_bytes = sink, id_bytes
        self._compressor = zstandard.ZstdCompressor(level=1)
        self._frames: list[tuple[int, int, int]] = []
        self.doc_ids: list[int | None] = []
        self.n_tokens = 0

    def add(self, doc_id: int | None, token_ids: np.ndarray) -> None:
        uncompressed = token_ids.astype(f"<u{self._id_bytes}").tobytes()
        frame = self._compressor.compress(uncompressed)
        self._sink.write(frame)
        self._frames.append((len(frame), len(uncompressed), _checksum(uncompressed)))
        self.doc_ids.append(doc_id)
        self.n_tokens += len(token_ids)

    def finish(self) -> None:
        entries = [(doc_id or 0, doc_id is not None) for doc_id in self.doc_ids]
        doc_table = (
            bytes([self._id_bytes]) + np.array(entries, DOCUMENT_ENTRY).tobytes()
        )
        footer = FOOTER.pack(len(self._frames), CHECKSUM_FLAG, FOOTER_MAGIC)
        seek_table = np.array(self._frames, SEEK_ENTRY).tobytes() + footer
        for magic, payload in (
            (DOCUMENTS_MAGIC, doc_table),
            (SEEK_TABLE_MAGIC, seek_table),
        ):
            self._sink.write(SKIPPABLE_HEADER.pack(magic, len(payload)) + payload)


class FrameReader:
    """Token file reader that loads the trailing metadata eagerly and reads frames on demand."""

    def __init__(self, source: pa.NativeFile):
        self._source, self._unread = source, source.size()
        self._decompressor = zstandard.ZstdDecompressor()
        n_frames, flags, magic = FOOTER.unpack(self._read_backwards(FOOTER.size))
        if (flags, magic) != (CHECKSUM_FLAG, FOOTER_MAGIC):
            raise CorruptFileError("The file does not end in a seek table.")
        seek_table = self._read_table(SEEK_TABLE_MAGIC, n_frames * SEEK_ENTRY.itemsize)
        doc_table = self._read_table(
            DOCUMENTS_MAGIC, 1 + n_frames * DOCUMENT_ENTRY.itemsize
        )
        self._frames = np.frombuffer(seek_table, SEEK_ENTRY)
        self._id_bytes = doc_table[0]
        self._ends = np.cumsum(self._frames["stored"], dtype=np.int64)
        entries = np.frombuffer(doc_table[1:], DOCUMENT_ENTRY)
        self.doc_ids = pa.array(entries["doc_id"].copy(), mask=~entries["has_id"])
        self.sizes = self._frames["plain"].astype(np.int64) // self._id_bytes

    def read(self, frame_index: int) -> np.ndarray:
        compressed_size, uncompressed_size, checksum = self._frames[
            frame_index
        ].tolist()
        compressed = self._source.read_at(
            compressed_size, self._ends[frame_index] - compressed_size
        )
        try:
            uncompressed = self._decompressor.decompress(compressed)
        except zstandard.ZstdError as error:
            raise CorruptFileError(
                f"Frame {frame_index} cannot be decompressed."
            ) from error
        if (len(uncompressed), _checksum(uncompressed)) != (
            uncompressed_size,
            checksum,
        ):
            raise CorruptFileError(f"Frame {frame_index} does not match its checksum.")
        return np.frombuffer(uncompressed, f"<u{self._id_bytes}")

    def _read_table(self, magic: int, size: int) -> bytes:
        frame = self._read_backwards(SKIPPABLE_HEADER.size + size)
        if SKIPPABLE_HEADER.unpack_from(frame)[0] != magic:
            raise CorruptFileError("A table is not where the footer says.")
        return frame[SKIPPABLE_HEADER.size :]

    def _read_backwards(self, size: int) -> bytes:
        self._unread -= size
        if self._unread < 0:
            raise CorruptFileError("The file is too short for its tables.")
        return self._source.read_at(size, self._unread)
