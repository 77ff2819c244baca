"""Read and write the Zstandard seekable format: independent frames followed by a seek table of their sizes.

The seek table is a skippable frame, so any Zstandard tool can decompress the file as usual.
"""

import struct

import numpy as np
import pyarrow as pa
import zstandard

from gaugeline.llm.arrays import sizes_to_offsets

# Magic numbers for the seek table's skippable frame and for its footer (the last four bytes).
_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_PAIR, _FOOTER = "<II", "<IBI"
_FOOTER_BYTES = struct.calcsize(_FOOTER)
_CHECKSUM_FLAG = 0x80


class FrameWriter:
    """Appends individually checksummed frames to a new file."""

    def __init__(self, stream: pa.NativeFile, level: int):
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._entries: list[bytes] = []

    def append(self, content: bytes) -> int:
        """Compress and write one frame, and return its index."""
        frame = self._compressor.compress(content)
        self._stream.write(frame)
        self._entries.append(struct.pack(_PAIR, len(frame), len(content)))
        return len(self._entries) - 1

    def finish(self) -> None:
        """Write the seek table."""
        seek_table = b"".join(self._entries) + struct.pack(
            _FOOTER, len(self._entries), 0, _FOOTER_MAGIC
        )
        self._stream.write(
            struct.pack(_PAIR, _TABLE_MAGIC, len(seek_table)) + seek_table
        )


class FrameReader:
    """Provides random access to a file's frames using its seek table."""

    def __init__(self, stream: pa.NativeFile):
        self._stream = stream
        footer_start = stream.size() - _FOOTER_BYTES
        n_frames, flags, magic = struct.unpack(
            _FOOTER, stream.read_at(_FOOTER_BYTES, footer_start)
        )
        if magic != _FOOTER_MAGIC:
            raise ValueError("the file does not end in a seek table")
        n_fields = 3 if flags & _CHECKSUM_FLAG else 2
        seek_table = stream.read_at(
            4 * n_fields * n_frames, footer_start - 4 * n_fields * n_frames
        )
        self._starts = sizes_to_offsets(
            np.frombuffer(seek_table, "<u4")[::n_fields]
        ).tolist()

    def __len__(self) -> int:
        return len(self._starts) - 1

    def __getitem__(self, index: int) -> bytes:
        start = self._starts[index]
        end = self._starts[index + 1]
        return zstandard.decompress(self._stream.read_at(end - start, start))
