"""Read and write the Zstandard seekable format: independent frames followed by a seek table.

The seek table is a skippable frame, so any Zstandard tool can read the whole file as one stream.
"""

import struct
from itertools import accumulate
from typing import BinaryIO

import zstandard

# Magic numbers for the seek table's skippable frame and its footer.
_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_HEADER, _ENTRY, _FOOTER = "<II", "<II", "<IBI"
_CHECKSUM_FLAG = 0x80


class FrameWriter:
    """Groups records into frames of about `frame_bytes`. A record never spans two frames."""

    def __init__(self, sink: BinaryIO, frame_bytes: int, level: int):
        self._sink, self._frame_bytes = sink, frame_bytes
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._pending, self._entries = bytearray(), []

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and offset within the uncompressed frame."""
        if len(self._pending) + len(record) > self._frame_bytes:
            self._flush()
        location = len(self._entries), len(self._pending)
        self._pending += record
        return location

    def finish(self) -> None:
        """Write the last frame and the seek table."""
        self._flush()
        seek_table = b"".join(self._entries) + struct.pack(
            _FOOTER, len(self._entries), 0, _FOOTER_MAGIC
        )
        self._sink.write(
            struct.pack(_HEADER, _TABLE_MAGIC, len(seek_table)) + seek_table
        )

    def _flush(self) -> None:
        if self._pending:
            frame = self._compressor.compress(self._pending)
            self._sink.write(frame)
            self._entries.append(struct.pack(_ENTRY, len(frame), len(self._pending)))
            self._pending = bytearray()


class FrameReader:
    """Provides random access to the frames of a seekable file, reading each on demand."""

    def __init__(self, source: BinaryIO):
        self._source = source
        self._decompressor = zstandard.ZstdDecompressor()
        footer_bytes = struct.calcsize(_FOOTER)
        source.seek(-footer_bytes, 2)
        n_frames, flags, magic = struct.unpack(_FOOTER, source.read(footer_bytes))
        if magic != _FOOTER_MAGIC:
            raise ValueError("The file doesn't end with a seek table.")
        entry_format = _ENTRY + "I" * bool(flags & _CHECKSUM_FLAG)
        table_bytes = n_frames * struct.calcsize(entry_format)
        source.seek(-footer_bytes - table_bytes, 2)
        compressed_sizes = (
            fields[0]
            for fields in struct.iter_unpack(entry_format, source.read(table_bytes))
        )
        self._starts = [0, *accumulate(compressed_sizes)]

    def __len__(self) -> int:
        return len(self._starts) - 1

    def __getitem__(self, index: int) -> bytes:
        start = self._starts[index]
        end = self._starts[index + 1]
        self._source.seek(start)
        return self._decompressor.decompress(self._source.read(end - start))
