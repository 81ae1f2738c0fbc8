"""Seekable Zstandard files: independent frames and a table of their places at the end.

The layout is the public seekable format: ordinary frames, then a skippable
frame with the compressed and the plain size of each.  Any Zstandard tool can
unpack such a file as a whole; a reader that knows the table unpacks single
frames.
"""

from __future__ import annotations

import struct
from typing import BinaryIO, NamedTuple

import zstandard

SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
_FOOTER = struct.Struct("<IBI")  # number of frames, descriptor, magic


class Frame(NamedTuple):
    number: int
    offset: int
    compressed_size: int
    plain_size: int


class SeekableWriter:
    """Writes frames to a binary stream; :meth:`finish` adds the seek table."""

    def __init__(self, stream: BinaryIO, level: int = 3):
        self.stream = stream
        self.compressor = zstandard.ZstdCompressor(level=level)
        self.sizes: list[tuple[int, int]] = []
        self.written = 0

    def add_frame(self, data: bytes) -> int:
        """Append ``data`` as a frame of its own and return the frame's number."""
        packed = self.compressor.compress(data)
        self.stream.write(packed)
        self.written += len(packed)
        self.sizes.append((len(packed), len(data)))
        return len(self.sizes) - 1

    def finish(self) -> None:
        table = b"".join(struct.pack("<II", *sizes) for sizes in self.sizes)
        table += _FOOTER.pack(len(self.sizes), 0, SEEKABLE_MAGIC)
        self.stream.write(struct.pack("<II", SKIPPABLE_MAGIC, len(table)) + table)


def read_seek_table(file: BinaryIO, size: int) -> list[Frame]:
    """Places of all frames of an open file of ``size`` bytes."""
    file.seek(size - _FOOTER.size)
    count, descriptor, magic = _FOOTER.unpack(file.read(_FOOTER.size))
    if magic != SEEKABLE_MAGIC:
        raise ValueError("the file has no seek table")
    entry = 12 if descriptor & 0x80 else 8  # with or without a checksum
    file.seek(size - _FOOTER.size - count * entry)
    table = file.read(count * entry)
    frames, offset = [], 0
    for number in range(count):
        packed, plain = struct.unpack_from("<II", table, number * entry)
        frames.append(Frame(number, offset, packed, plain))
        offset += packed
    return frames


def read_frame(file: BinaryIO, offset: int, compressed_size: int) -> bytes:
    file.seek(offset)
    return zstandard.ZstdDecompressor().decompress(file.read(compressed_size))
