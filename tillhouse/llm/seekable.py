"""The Zstandard seekable format: independent frames followed by a seek table of their sizes.

The seek table is a skippable frame, so any zstd tool can decompress the file as usual. Readers that
support the format get random access by reading the table and then only the frames they need.
"""

from __future__ import annotations

import struct
from itertools import accumulate

import pyarrow as pa
import xxhash
import zstandard

# The format's magic numbers and the seek table's checksum flag.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_HEADER = struct.Struct("<II")
_ENTRY = struct.Struct("<III")
_FOOTER = struct.Struct("<IBI")


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


class FrameWriter:
    """Buffers records into frames of about ``frame_bytes``. Records never span frames."""

    def __init__(self, file: pa.NativeFile, frame_bytes: int, level: int):
        self._file, self._frame_bytes = file, frame_bytes
        self._compressor = zstandard.ZstdCompressor(level)
        self._content, self._entries = bytearray(), []
        self.stored_bytes = 0

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and offset in the uncompressed frame."""
        if len(self._content) + len(record) > self._frame_bytes:
            self._end_frame()
        position = len(self._entries), len(self._content)
        self._content += record
        return position

    def finish(self) -> None:
        """Write the last frame and the seek table."""
        self._end_frame()
        footer = _FOOTER.pack(len(self._entries), _HAS_CHECKSUMS, _SEEKABLE_MAGIC)
        seek_table = b"".join(self._entries) + footer
        self._file.write(_HEADER.pack(_SKIPPABLE_MAGIC, len(seek_table)) + seek_table)

    def _end_frame(self) -> None:
        if self._content:
            compressed_size = self._file.write(self._compressor.compress(self._content))
            self._entries.append(
                _ENTRY.pack(
                    compressed_size, len(self._content), _checksum(self._content)
                )
            )
            self.stored_bytes += compressed_size
            self._content = bytearray()


class FrameReader:
    """Reads individual frames by index. Raises ``ValueError`` on a corrupt seek table or frame."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        footer_offset = file.size() - _FOOTER.size
        footer = (
            file.read_at(_FOOTER.size, footer_offset)
            if footer_offset >= 0
            else bytes(_FOOTER.size)
        )
        n_frames, flags, magic = _FOOTER.unpack(footer)
        table_size = n_frames * _ENTRY.size
        if (flags, magic) != (
            _HAS_CHECKSUMS,
            _SEEKABLE_MAGIC,
        ) or table_size > footer_offset:
            raise ValueError("the file does not end in a seek table with checksums")
        self._entries = list(
            _ENTRY.iter_unpack(file.read_at(table_size, footer_offset - table_size))
        )
        self._starts = list(
            accumulate((entry[0] for entry in self._entries), initial=0)
        )

    def __len__(self) -> int:
        return len(self._entries)

    def frame(self, index: int) -> bytes:
        compressed_size, content_size, checksum = self._entries[index]
        try:
            content = zstandard.decompress(
                self._file.read_at(compressed_size, self._starts[index]), content_size
            )
        except zstandard.ZstdError as error:
            raise ValueError(f"frame {index} is damaged") from error
        if _checksum(content) != checksum:
            raise ValueError(f"frame {index} is damaged")
        return content
