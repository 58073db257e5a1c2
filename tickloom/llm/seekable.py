"""The Zstandard seekable format: independent frames followed by a seek table of sizes and checksums.

The seek table is a skippable frame, so any Zstandard tool can also read the file sequentially.
"""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa
from xxhash import xxh64_intdigest
from zstandard import ZstdCompressor, ZstdDecompressor, ZstdError

from tickloom.llm.texts import sizes_to_offsets

# Magic numbers, flag and binary layouts defined by the format specification.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80
_HEADER_FORMAT = "<II"
_ENTRY_DTYPE = np.dtype([("stored", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
_FOOTER_FORMAT = "<IBI"
_FOOTER_SIZE = struct.calcsize(_FOOTER_FORMAT)


class CorruptFile(ValueError):
    """Raised when a file's seek table is missing or doesn't match its contents."""


def _checksum(content: bytes) -> int:
    return xxh64_intdigest(content) & 0xFFFFFFFF


class FrameWriter:
    """Appends compressed frames to a stream."""

    def __init__(self, stream: pa.NativeFile) -> None:
        self._stream = stream
        self._compressor = ZstdCompressor()
        self._entries: list[tuple[int, int, int]] = []

    def write(self, content: bytes) -> None:
        frame = self._compressor.compress(content)
        self._stream.write(frame)
        self._entries.append((len(frame), len(content), _checksum(content)))

    def finish(self) -> None:
        """Write the seek table at the end of the file."""
        seek_table = np.array(self._entries, _ENTRY_DTYPE).tobytes()
        seek_table += struct.pack(
            _FOOTER_FORMAT, len(self._entries), _CHECKSUM_FLAG, _SEEKABLE_MAGIC
        )
        self._stream.write(
            struct.pack(_HEADER_FORMAT, _SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )


class FrameReader:
    """Reads individual frames. ``offsets`` holds the frame boundaries in the decompressed content."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        self._decompressor = ZstdDecompressor()
        table_end = file.size() - _FOOTER_SIZE
        footer = (
            file.read_at(_FOOTER_SIZE, table_end)
            if table_end >= 0
            else bytes(_FOOTER_SIZE)
        )
        n_frames, flags, magic = struct.unpack(_FOOTER_FORMAT, footer)
        table_size = n_frames * _ENTRY_DTYPE.itemsize
        if (magic, flags) != (
            _SEEKABLE_MAGIC,
            _CHECKSUM_FLAG,
        ) or table_size > table_end:
            raise CorruptFile("the file doesn't end in a seek table with checksums")
        self._entries = np.frombuffer(
            file.read_at(table_size, table_end - table_size), _ENTRY_DTYPE
        )
        self._stored_at = sizes_to_offsets(self._entries["stored"])
        self.offsets = sizes_to_offsets(self._entries["size"])

    def __len__(self) -> int:
        return len(self._entries)

    def read(self, frame_idx: int) -> bytes:
        """Decompress one frame and return its content after verifying the size and checksum."""
        compressed_size, decompressed_size, checksum = self._entries[frame_idx].tolist()
        try:
            frame = self._file.read_at(compressed_size, int(self._stored_at[frame_idx]))
            content = self._decompressor.decompress(frame)
        except ZstdError as error:
            raise CorruptFile(f"frame {frame_idx} can't be decompressed") from error
        if len(content) != decompressed_size or _checksum(content) != checksum:
            raise CorruptFile(f"frame {frame_idx} fails its checksum")
        return content
