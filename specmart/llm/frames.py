"""Texts kept as seekable compressed frames.

A text is a row of independent zstandard frames followed by a table of what each
frame holds. Any zstandard tool reads the whole text, since the table lies in a frame
that they skip. With the table, a place in the text is found by decompressing one
frame, and whole frames move into another text as they are.

Places are counted in units: a run of letters A to Z and a to z is one unit, every
other character one of its own. A unit may go on over several frames.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import zstandard

FRAME_BYTES = 1 << 16
#: Magic number and length of a frame that zstandard readers skip.
SKIPPED_FRAME = np.dtype([("magic", "<u4"), ("length", "<u4")])
SKIPPED_MAGIC = 0x184D2A5E
#: Compressed bytes, characters and units of a frame, as if no unit came over from the
#: frame before, and whether it begins and ends with a letter.
ENTRY = np.dtype([("packed", "<u4"), ("chars", "<u4"), ("units", "<u4"), ("begins", "?"), ("ends", "?")])
#: Frame and byte in it.
Place = tuple[int, int]


def scan(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which bytes of a UTF-8 text are letters, begin a character and begin a unit."""
    codes = np.frombuffer(data, np.uint8)
    letter = (codes | np.uint8(32)) - np.uint8(97) < 26
    char = codes & 0xC0 != 0x80
    unit = char.copy()
    unit[1:] &= ~(letter[1:] & letter[:-1])
    return letter, char, unit


class FrameWriter:
    """Collects pieces of text and finished frames. A piece never spans two frames."""

    def __init__(self) -> None:
        self.compressor = zstandard.ZstdCompressor()
        self.frames: list[bytes] = []
        self.entries: list[tuple | np.void] = []
        self.waiting = bytearray()

    def add_text(self, data: bytes) -> None:
        self.waiting += data
        if len(self.waiting) >= FRAME_BYTES:
            self.end_frame()

    def add_frame(self, frame: bytes, entry: np.void) -> None:
        self.end_frame()
        self.frames.append(frame)
        self.entries.append(entry)

    def end_frame(self) -> None:
        if self.waiting:
            data = bytes(self.waiting)
            self.waiting.clear()
            letter, char, unit = scan(data)
            self.frames.append(self.compressor.compress(data))
            self.entries.append((len(self.frames[-1]), char.sum(), unit.sum(), letter[0], letter[-1]))

    def finish(self) -> bytes:
        self.end_frame()
        table = np.array([tuple(e) for e in self.entries], ENTRY).tobytes() + len(self.entries).to_bytes(4, "little")
        head = np.array((SKIPPED_MAGIC, len(table)), SKIPPED_FRAME).tobytes()
        return b"".join((*self.frames, head, table))


def pack_text(data: bytes | None) -> bytes:
    """A UTF-8 text as frames; null is an empty text."""
    data, writer, start = data or b"", FrameWriter(), 0
    while start < len(data):
        end = start + FRAME_BYTES
        while end < len(data) and data[end] & 0xC0 == 0x80:  # inside a character
            end += 1
        writer.add_text(data[start:end])
        start = end
    return writer.finish()


class FramedText:
    """Reads places and stretches of a packed text."""

    def __init__(self, packed: bytes) -> None:
        self.packed = packed
        self.count = int.from_bytes(packed[-4:], "little")
        self.table = np.frombuffer(packed, ENTRY, self.count, len(packed) - 4 - self.count * ENTRY.itemsize)
        self.offsets = np.append(0, np.cumsum(self.table["packed"], dtype=np.int64))
        self.chars = np.append(0, np.cumsum(self.table["chars"], dtype=np.int64))
        #: Frames that begin inside a unit of the frame before.
        self.inside = np.append(False, self.table["begins"][1:] & self.table["ends"][:-1])
        self.units = np.append(0, np.cumsum(self.table["units"] - self.inside[:self.count].astype(np.int64)))
        self.decompressor = zstandard.ZstdDecompressor()
        self.opened: tuple[int, bytes] = (-1, b"")

    def frame(self, number: int) -> bytes:
        return self.packed[self.offsets[number]:self.offsets[number + 1]]

    def read(self, number: int) -> bytes:
        """The text of one frame; the last one read is kept."""
        if number == self.count:
            return b""
        if self.opened[0] != number:
            self.opened = number, self.decompressor.decompress(self.frame(number))
        return self.opened[1]

    def stream(self) -> Iterator[bytes]:
        """The text, frame by frame."""
        return map(self.read, range(self.count))

    def find_unit(self, number: int) -> tuple[Place, int]:
        """Where a unit begins, and the characters before it; the end of the text for the unit after the last."""
        if number >= self.units[-1]:
            return (self.count, 0), int(self.chars[-1])
        frame = int(np.searchsorted(self.units, number, "right")) - 1
        _, char, unit = scan(self.read(frame))
        byte = int(np.flatnonzero(unit)[number - self.units[frame] + self.inside[frame]])
        return (frame, byte), int(self.chars[frame] + char[:byte].sum())

    def find_text(self, wanted: bytes, start: Place = (0, 0)) -> Place:
        """First place from ``start`` on of a text that was added as one piece."""
        number, byte = start
        while (at := self.read(number).find(wanted, byte)) < 0:
            number, byte = number + 1, 0
            if number >= self.count:
                raise ValueError(f"the text holds no {wanted!r}")
        return number, at

    def copy(self, start: Place, end: Place, writer: FrameWriter) -> None:
        """Add the text between two places; only the frames that they cut are decompressed."""
        (first, low), (last, high) = start, end
        if first == last:
            writer.add_text(self.read(first)[low:high])
            return
        if low:
            writer.add_text(self.read(first)[low:])
            first += 1
        for number in range(first, last):
            if len(writer.waiting) + self.table["chars"][number] < FRAME_BYTES:  # small frames are joined
                writer.add_text(self.read(number))
            else:
                writer.add_frame(self.frame(number), self.table[number])
        writer.add_text(self.read(last)[:high])
