"""Words and word windows of whole Arrow columns as NumPy hash arrays.

Works on the bytes of a string column at once, so no Python object is made per word.
A word is a maximal run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; null texts have no words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = b" \t\n\x0b\x0c\r"
# Text handled at once, which bounds the memory of a Python worker; a longer single text
# is handled alone.
SLICE_BYTES = 4 << 20

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(SPACES)] = True
_IS_LETTER = np.zeros(256, bool)
_IS_LETTER[65:91] = _IS_LETTER[97:123] = _IS_LETTER[128:] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_KEEP = np.array([(1 << (8 * n)) - 1 for n in range(9)], np.uint64)
_A = np.uint64(0x9E3779B97F4A7C15)
_B = np.uint64(0xD6E8FEB86659FD93)
_C = np.uint64(0xC2B2AE3D27D4EB4F)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    x = (x ^ (x >> np.uint64(32))) * _B
    x = (x ^ (x >> np.uint64(29))) * _C
    return x ^ (x >> np.uint64(32))


def slices(table: pa.Table | pa.RecordBatch, column: str) -> Iterator[pa.Table]:
    """Consecutive row ranges whose texts take about SLICE_BYTES each."""
    if isinstance(table, pa.RecordBatch):
        table = pa.Table.from_batches([table])
    if not table.num_rows:
        return
    ends = np.cumsum(pc.binary_length(table[column]).fill_null(0).to_numpy())
    start = 0
    while start < table.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + SLICE_BYTES, "right")))
        yield table.slice(start, stop - start)
        start = stop


class Words:
    """Word positions and hashes of one string column.

    ``starts`` and ``ends`` are byte positions in ``data``, ``row`` is each word's row,
    ``first`` gives each row's first word and has one more entry than there are rows.
    With ``letters``, ASCII characters other than letters part words too.
    """

    def __init__(self, texts: pa.ChunkedArray, lower: bool = False, letters: bool = False):
        array = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
        array = pa.concat_arrays(array.chunks) if isinstance(array, pa.ChunkedArray) else array
        array = array.cast(pa.large_string()).fill_null("")
        offsets = np.frombuffer(array.buffers()[1], np.int64)[array.offset: array.offset + len(array) + 1]
        size = int(offsets[-1] - offsets[0]) if len(offsets) else 0
        data = np.zeros(size + 8, np.uint8)
        if size:
            data[:size] = np.frombuffer(array.buffers()[2], np.uint8)[offsets[0]: offsets[-1]]
        offsets = offsets - offsets[0] if len(offsets) else np.zeros(1, np.int64)
        inside = np.zeros(size + 1, bool)
        inside[:size] = _IS_LETTER[data[:size]] if letters else ~_IS_SPACE[data[:size]]
        cut = np.zeros(size + 1, bool)
        cut[offsets] = True
        after_space = np.concatenate(([True], ~inside[:-1]))
        self.starts = np.flatnonzero(inside & (after_space | cut))
        self.ends = np.flatnonzero(inside[:-1] & (~inside[1:] | cut[1:])) + 1
        self.data, self.offsets = data, offsets
        if lower:
            self.data = _LOWER[data]
        self.first = np.searchsorted(self.starts, offsets)
        self.row = np.repeat(np.arange(len(offsets) - 1), np.diff(self.first))

    def beginnings(self, size: int) -> np.ndarray:
        """A 64-bit hash of each word's first bytes, eight at most."""
        chunk = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return mix((chunk[self.starts] & _KEEP[np.minimum(self.ends - self.starts, size)]) ^ np.uint64(size))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, from eight bytes at a time."""
        left = self.ends - self.starts
        out = left.astype(np.uint64) * _A
        chunk = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        at, which = self.starts, None
        while len(left):
            piece = chunk[at] & _KEEP[np.minimum(left, 8)]
            if which is None:
                out = mix(out ^ piece)
                which = np.flatnonzero(left > 8)
                at, left = at[which] + 8, left[which] - 8
            else:
                out[which] = mix(out[which] ^ piece)
                more = left > 8
                at, left, which = at[more] + 8, left[more] - 8, which[more]
        return out


def window_hashes(words: np.ndarray, size: int, multiplier: int = 0x9E3779B97F4A7C15) -> np.ndarray:
    """Hash of each run of ``size`` consecutive word hashes, by doubling run lengths."""
    if len(words) < size:
        return words[:0]
    factor = multiplier | 1
    run, length, out, done = words, 1, None, 0
    while True:
        if size & length:
            if out is None:
                out = run
            else:
                both = min(len(out), len(run) - done)
                out = out[:both] * np.uint64(factor) + run[done: done + both]
            done += length
        if done == size:
            return mix(out)
        run = run[:-length] * np.uint64(factor) + run[length:]
        length, factor = 2 * length, (factor * factor + 2) % (1 << 64)


def document_windows(words: Words, hashes: np.ndarray, size: int, multiplier: int = 0x9E3779B97F4A7C15) -> tuple[np.ndarray, np.ndarray]:
    """Windows that lie within one text: positions of their first words, and their hashes."""
    found = window_hashes(hashes, size, multiplier)
    at = np.flatnonzero(words.row[: len(found)] == words.row[size - 1:]) if len(found) else np.zeros(0, np.int64)
    return at, found[at]


def shingle_sets(texts: pa.ChunkedArray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct word shingles of every text, with A to Z lower-cased.

    Returns all sets' hashes, ascending within each set, and where each set starts, with one
    entry more than there are texts. Fewer words than a shingle has are one shingle; a text
    without words has none.
    """
    words = Words(texts, lower=True)
    hashes = words.hashes()
    at, found = document_windows(words, hashes, size)
    row = words.row[at]
    counts = np.diff(words.first)
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        row = np.concatenate((row, short))
        found = np.concatenate((found, *[window_hashes(hashes[words.first[i]: words.first[i + 1]], int(counts[i])) for i in short]))
    order = np.lexsort((found, row))
    row, found = row[order], found[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (row[1:] != row[:-1])
    return found[new], np.searchsorted(row[new], np.arange(len(counts) + 1))
