"""Reader and writer for the Zstandard seekable format: independent frames, then a seek table in a skippable frame.

Any Zstandard tool can decompress the file sequentially. The seek table stores frame sizes to allow random access.
"""

from __future__ import annotations

import struct
from itertools import accumulate

import pyarrow as pa
import zstandard

# Magic numbers defined by the format specification.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1

_FRAME_HEADER = "<II"
_ENTRY, _ENTRY_BYTES = "<II", 8
_FOOTER, _FOOTER_BYTES = "<IBI", 9


class FrameWriter:
    """Buffers records into frames of about ``frame_bytes``. A record never spans two frames."""

    def __init__(self, stream: pa.NativeFile, frame_bytes: int) -> None:
        self._stream = stream
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor(write_checksum=True)
        self._pending = bytearray()
        self._entries: list[bytes] = []
        self.written_bytes = 0

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and its offset in the decompressed frame."""
        position = len(self._entries), len(self._pending)
        self._pending += record
        if len(self._pending) >= self._frame_bytes:
            self._end_frame()
        return position

    def finish(self) -> None:
        """Write the last frame and the seek table."""
        if self._pending:
            self._end_frame()
        seek_table = b"".join(self._entries) + struct.pack(
            _FOOTER, len(self._entries), 0, _SEEKABLE_MAGIC
        )
        self._stream.write(
            struct.pack(_FRAME_HEADER, _SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )

    def _end_frame(self) -> None:
        compressed_size = self._stream.write(self._compressor.compress(self._pending))
        self._entries.append(struct.pack(_ENTRY, compressed_size, len(self._pending)))
        self.written_bytes += compressed_size
        self._pending.clear()


class FrameReader:
    """Reads individual frames from a file written by ``FrameWriter``, verifying each frame's checksum."""

    def __init__(self, file: pa.NativeFile) -> None:
        footer_start = file.size() - _FOOTER_BYTES
        frame_count, descriptor, magic = struct.unpack(
            _FOOTER, file.read_at(_FOOTER_BYTES, footer_start)
        )
        if magic != _SEEKABLE_MAGIC or descriptor:
            raise ValueError("The file does not end in a seek table.")
        seek_table = file.read_at(
            frame_count * _ENTRY_BYTES, footer_start - frame_count * _ENTRY_BYTES
        )
        self._starts = list(
            accumulate(
                (size for size, _ in struct.iter_unpack(_ENTRY, seek_table)), initial=0
            )
        )
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()

    def frame(self, index: int) -> bytes:
        """Read and decompress the frame at ``index``."""
        start, end = self._starts[index : index + 2]
        return self._decompressor.decompress(self._file.read_at(end - start, start))
