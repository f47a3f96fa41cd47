"""Words of Arrow text columns as NumPy arrays.

The operators that compare passages need the hash of every word, or of
every run of k words, of every document.  Here a whole Arrow batch is
handled at once: word borders come from a byte table and hashes from
running sums, so no Python object is made per word.

A word is a maximal run of characters other than space and the control
characters tab to carriage return.  A null text has no words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
"""Text handled at once; scratch arrays take some 60 times as much."""



def byte_set(values) -> np.ndarray:
    """A mark for each byte value of whether it is among ``values``."""
    marks = np.zeros(256, bool)
    marks[list(values)] = True
    return marks


_SPACE = byte_set([0x20, *range(0x09, 0x0E)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20

_BYTE_VALUES = np.random.Generator(np.random.PCG64(20)).integers(
    0, 1 << 64, 256, dtype=np.uint64, endpoint=False)
_BASE = 0x9E3779B97F4A7C1B
_powers: list[np.ndarray] = [np.ones(1, np.uint64)] * 2


def _power_tables(n: int) -> list[np.ndarray]:
    """At least ``n`` powers of an odd base and of its inverse, modulo 2**64."""
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            t = np.full(1 << int(n).bit_length(), base, np.uint64)
            t[0] = 1
            _powers[i] = np.multiply.accumulate(t)
    return _powers


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _range_hash(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the values in each range [start, end)."""
    power, inverse = _power_tables(len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power[:len(values)], out=total[1:])
    return mix((total[ends] - total[starts]) * inverse[starts])


class Words:
    """The words of some texts.

    ``starts``/``ends`` are byte positions of the words in ``data``;
    the words of text d have the indices ``first[d]`` to ``first[d + 1]``;
    ``hashes`` has one 64-bit hash per word.  ``outside`` marks the bytes
    that separate words.
    """

    def __init__(self, texts: pa.Array, lower: bool = False, outside: np.ndarray = _SPACE):
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[
            texts.offset:texts.offset + len(texts) + 1]
        buffer = texts.buffers()[2]
        data = np.frombuffer(buffer, np.uint8) if buffer else np.zeros(0, np.uint8)
        data = data[offsets[0]:offsets[-1]]
        offsets = offsets - offsets[0]
        if lower:
            data = _LOWER[data]
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = ~outside[data]
        first_byte = np.zeros(len(data) + 1, bool)
        first_byte[offsets] = True
        self.starts = np.flatnonzero(inside[1:] & (~inside[:-1] | first_byte))
        self.ends = np.flatnonzero(inside[:-1] & (~inside[1:] | first_byte))
        self.data, self.offsets = data, offsets
        self.first = np.searchsorted(self.starts, offsets)
        self.counts = np.diff(self.first)
        self.hashes = _range_hash(_BYTE_VALUES[data], self.starts, self.ends)

    def text_of_word(self) -> np.ndarray:
        """Index of each word's text."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def windows_at(self, size: int) -> np.ndarray:
        """First word of every run of ``size`` words of one text."""
        left = self.first[1:].repeat(self.counts) - np.arange(len(self.hashes))
        return np.flatnonzero(left >= size)

    def window_hashes(self, at: np.ndarray, size: int) -> np.ndarray:
        """Hash of the ``size`` words from each given word on."""
        return _range_hash(self.hashes, at, at + size)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``size`` words of one text."""
        at = self.windows_at(size)
        return at, self.window_hashes(at, size)

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Text and hash of every run of ``size`` words; a shorter text
        that has words counts as one run of all of them."""
        at, h = self.windows(size)
        short = np.flatnonzero((self.counts > 0) & (self.counts < size))
        if not len(short):
            return self.text_of_word()[at], h
        text = np.concatenate([self.text_of_word()[at], short])
        h = np.concatenate([h, _range_hash(self.hashes, self.first[short],
                                           self.first[short + 1])])
        order = np.argsort(text, kind="stable")
        return text[order], h[order]


def chunks(batches: Iterator[pa.RecordBatch], column: str,
           size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that a column's texts take about ``size`` bytes each.

    A longer single text stays whole.
    """
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(
            zero_copy_only=False)
        total = np.cumsum(lengths)
        start = 0
        while start < batch.num_rows:
            before = total[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(total, before + size, "right")))
            yield batch.slice(start, end - start)
            start = end


def text_parts(texts: pa.Array, outside: np.ndarray = _SPACE, overlap: int = 0,
               size: int = CHUNK_BYTES) -> Iterator[tuple[pa.Array, int | None]]:
    """Cut a column of one very long text between words.

    Every part comes with the number of its own bytes.  What follows them
    are up to ``overlap`` words with which the next part begins.  Other
    columns come as they are, with None.
    """
    if len(texts) != 1 or not texts[0].is_valid or texts[0].as_buffer().size <= size:
        yield texts, None
        return
    text = memoryview(texts[0].as_buffer())
    gap = re.escape(bytes(np.flatnonzero(outside).tolist()))
    word = re.compile(b"[^%b]*" % gap)
    words = re.compile(b"(?:[%b]+[^%b]+){0,%d}" % (gap, gap, overlap))
    start = 0
    while start < len(text):
        own = word.match(text, min(start + size, len(text))).end()
        end = words.match(text, own).end()
        yield pa.array([text[start:end]], pa.binary()).cast(pa.string()), own - start
        start = own
