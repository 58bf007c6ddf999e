"""Texts of an Arrow column as flat numpy arrays: bytes, words, hashes and word windows.

A word is a run of bytes other than the six ASCII white-space characters
(0x20, 0x09-0x0D). All functions work on one batch of whole texts at a time;
``slices`` keeps such a batch small however the rows arrive, so memory is
bounded by the longest single text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; one longer text is handled alone.
SLICE_BYTES = 1 << 20

WHITE = np.zeros(256, bool)
WHITE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

#: Maps A-Z to a-z and keeps every other byte.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
#: Keeps the first n of eight bytes read as a little-endian number.
_FIRST = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and the offsets of its texts in them; a null is an empty text."""
    flat = column.cast(pa.large_binary())
    if flat.null_count:
        flat = flat.fill_null(b"")
    _, offsets, data = flat.buffers()
    at = np.frombuffer(offsets, np.int64)[flat.offset: flat.offset + len(flat) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0]: at[-1]], at - at[0]


def slices(batches: Iterator[pa.RecordBatch], text: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``limit`` text bytes, or of one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = np.diff(text_buffer(batch.column(text))[1])
        ends = np.cumsum(sizes)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits, one to one."""
    x = (x ^ (x >> np.uint64(30))) * _MIX[0]
    x = (x ^ (x >> np.uint64(27))) * _MIX[1]
    return x ^ (x >> np.uint64(31))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices start, start + 1, ... of every range, one range after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)


class Words:
    """Words of a batch of texts: ``start`` and ``stop`` byte positions, and ``first``,
    where the words of text i are numbers first[i] to first[i + 1] - 1."""

    def __init__(self, column: pa.Array):
        self.data, self.offsets = text_buffer(column)
        inside = np.zeros(len(self.data) + 2, bool)
        inside[1:-1] = ~WHITE[self.data]
        opens = inside[1:-1] & ~inside[:-2]
        closes = inside[1:-1] & ~inside[2:]
        cut = self.offsets[1:-1]
        cut = cut[(cut > 0) & (cut < len(self.data))]
        opens[cut] = inside[1:-1][cut]
        closes[cut - 1] = inside[1:-1][cut - 1]
        self.start = np.flatnonzero(opens)
        self.stop = np.flatnonzero(closes) + 1
        self.first = np.searchsorted(self.start, self.offsets)

    def __len__(self) -> int:
        return len(self.start)

    @property
    def counts(self) -> np.ndarray:
        """Number of words of each text."""
        return np.diff(self.first)

    def owner(self) -> np.ndarray:
        """Number of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self, lower: bool = False) -> np.ndarray:
        """A 64-bit hash of each word's bytes; ``lower`` ignores the case of A-Z."""
        if not len(self):
            return np.zeros(0, np.uint64)
        return hash_spans(self.data, self.start, self.stop, lower)


def hash_spans(data: np.ndarray, start: np.ndarray, stop: np.ndarray, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of the bytes start[i] to stop[i] - 1 for each i; spans must not be empty.

    Every eight bytes are mixed with their place in the span before they are
    added up, so that no pattern of repeated bytes cancels out.
    """
    length = stop - start
    blocks = (length + 7) >> 3
    number = ranges(np.zeros(len(blocks), np.int64), blocks)
    padded = np.concatenate([LOWER[data] if lower else data, np.zeros(8, np.uint8)])
    eight = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    value = eight[np.repeat(start, blocks) + 8 * number] & _FIRST[np.minimum(np.repeat(length, blocks) - 8 * number, 8)]
    value = mix(value ^ mix((number + 1).astype(np.uint64) * _BASE))
    return mix(np.add.reduceat(value, np.cumsum(blocks) - blocks) + length.astype(np.uint64))


def window_hashes(words: np.ndarray, size: int, seed: int = 0) -> np.ndarray:
    """Hash of words i to i + size - 1 for each i that has so many words after it.

    Windows run on over the borders of texts; callers leave those out.
    """
    n = max(0, len(words) - size + 1)
    out = np.full(n, np.uint64(seed * 2 + 1), np.uint64)
    factor = _BASE + np.uint64(4 * seed)
    for k in range(size):
        out = (out ^ (out >> np.uint64(32))) * factor + words[k: k + n]
    return mix(out)


def distinct_words(words: Words, lower: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each word's number among the batch's distinct words, then their bytes and offsets.

    Work that depends on a word alone is done once per distinct word.
    """
    length = words.stop - words.start
    data = words.data[ranges(words.start, length)]
    if lower:
        data = LOWER[data]
    offsets = np.concatenate([[0], np.cumsum(length)]).astype(np.int64)
    plain = pa.Array.from_buffers(pa.large_binary(), len(length),
                                  [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))])
    coded = plain.dictionary_encode()
    raw, at = text_buffer(coded.dictionary)
    return coded.indices.to_numpy(zero_copy_only=False), raw, at


def sums(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Sum of values[edges[i]] to values[edges[i + 1] - 1] for each i, 0 for an empty range."""
    total = np.concatenate([np.zeros((1, *values.shape[1:])), np.cumsum(values, axis=0, dtype=np.float64)])
    return total[edges[1:]] - total[edges[:-1]]


def counts_in(mask: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """How many values of a mask are true in each range."""
    total = np.concatenate([[0], np.cumsum(mask, dtype=np.int64)])
    return total[edges[1:]] - total[edges[:-1]]


def byte_grams(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``size`` bytes (up to 8, as a number) ending at each byte of each word and at a blank
    after it, blanks standing before the word; and where each word's grams begin and end."""
    length = np.diff(offsets)
    begin = np.cumsum(length + size) - (length + size) + size - 1
    padded = np.full(int((length + size).sum()), 32, np.uint8)
    padded[ranges(begin, length)] = data
    at = ranges(begin, length + 1)
    code = np.zeros(len(at), np.uint64)
    for k in range(size):
        code |= padded[at - k].astype(np.uint64) << np.uint64(8 * k)
    return code, np.concatenate([[0], np.cumsum(length + 1)])
