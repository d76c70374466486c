"""The Zstandard seekable format: independent frames, then a seek table in a skippable frame.

Any Zstandard decoder can decompress such a file into the concatenated contents of its frames.
"""

from __future__ import annotations

import struct
from itertools import accumulate

import pyarrow as pa
import zstandard

# Magic numbers and binary layouts: skippable frame header (magic, size), seek table entry
# (compressed size, decompressed size) and seek table footer (frame count, descriptor, magic).
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HEADER = struct.Struct("<II")
_ENTRY = struct.Struct("<II")
_FOOTER = struct.Struct("<IBI")
_CHECKSUM_FLAG = 0x80


class SeekableWriter:
    """Writes frames to an open file and appends the seek table on `finish`."""

    def __init__(self, sink: pa.NativeFile, level: int):
        self._sink = sink
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._entries: list[bytes] = []

    def add_frame(self, content: bytes) -> int:
        """Append one compressed frame and return its index."""
        frame = self._compressor.compress(content)
        self._sink.write(frame)
        self._entries.append(_ENTRY.pack(len(frame), len(content)))
        return len(self._entries) - 1

    def finish(self) -> None:
        """Append the seek table."""
        table = b"".join(self._entries) + _FOOTER.pack(
            len(self._entries), 0, _SEEKABLE_MAGIC
        )
        self._sink.write(_HEADER.pack(_SKIPPABLE_MAGIC, len(table)) + table)


class SeekableReader:
    """Reads individual frames from an open file using its trailing seek table."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        self._decompressor = zstandard.ZstdDecompressor()
        footer_offset = source.size() - _FOOTER.size
        footer = (
            source.read_at(_FOOTER.size, footer_offset)
            if footer_offset >= 0
            else bytes(_FOOTER.size)
        )
        n_frames, descriptor, magic = _FOOTER.unpack(footer)
        if magic != _SEEKABLE_MAGIC:
            raise ValueError("the file does not end with a seek table")
        entry = struct.Struct("<I8x" if descriptor & _CHECKSUM_FLAG else "<I4x")
        table = source.read_at(
            n_frames * entry.size, footer_offset - n_frames * entry.size
        )
        self._offsets = list(
            accumulate((size for (size,) in entry.iter_unpack(table)), initial=0)
        )

    def __len__(self) -> int:
        return len(self._offsets) - 1

    def frame(self, index: int) -> bytes:
        """Return the decompressed frame at ``index``, verifying its checksum."""
        start, end = self._offsets[index : index + 2]
        return self._decompressor.decompress(self._source.read_at(end - start, start))
