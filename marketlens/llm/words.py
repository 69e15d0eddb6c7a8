"""Words of many texts at once, as numpy arrays.

A word is a maximal run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return. All of these are single bytes in
UTF-8, so words are found and hashed on the raw bytes of an Arrow column,
without a Python object for each word. Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

WORD = "[^\\x20\\x09-\\x0D]+"
_BLANK = np.zeros(256, dtype=bool)
_BLANK[[0x20, 9, 10, 11, 12, 13]] = True
_BYTE_BASE, _WORD_BASE = 0x9E3779B97F4A7C15, 0xD1342543DE82EF95
_BLOCK = 1 << 20
# Words of more bytes are hashed like any other span.
_LONG = 256


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values, so that every bit depends on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_CODES = mixed(np.arange(1, 257, dtype=np.uint64))
_LOWER_CODES = _CODES.copy()
_LOWER_CODES[ord("A") : ord("Z") + 1] = _CODES[ord("a") : ord("z") + 1]
_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)


def _powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2**64."""
    inverse = pow(base, -1, 1 << 64)
    up, down = (np.full(n + 1, b, dtype=np.uint64) for b in (base, inverse))
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


_TABLES: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Polynomial hash of ``codes[start:end]`` for each span, from one running sum."""
    if base not in _TABLES or len(_TABLES[base][0]) <= len(codes):
        _TABLES[base] = _powers(base, max(_BLOCK * 2, len(codes)))
    up, down = _TABLES[base]
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(codes * up[: len(codes)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and where each text starts (one more entry at the end)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("").cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    flat = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return flat[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(column: pa.Array, limit: int = 4 << 20) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``limit`` bytes of text each, or of one longer text."""
    _, offsets = text_bytes(column)
    start = 0
    while start < len(column):
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1)
        yield start, min(end, len(column))
        start = end


def spans(flat: np.ndarray, offsets: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of bytes that are not ``breaks``, never across two texts: starts, ends and runs per text."""
    inside = np.zeros(len(flat) + 2, dtype=bool)
    inside[1:-1] = np.frombuffer(flat.tobytes().translate((~breaks).tobytes()), dtype=bool)
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    # A run that goes on from one text into the next is cut there.
    cuts = np.unique(offsets)
    cuts = cuts[inside[cuts] & inside[cuts + 1]]
    if len(cuts):
        starts, ends = np.sort(np.concatenate([starts, cuts])), np.sort(np.concatenate([ends, cuts]))
    return starts, ends, np.diff(np.searchsorted(starts, offsets))


def hash_spans(flat: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of each span's bytes, worked through in blocks to bound memory."""
    codes, out, i = _LOWER_CODES if lower else _CODES, np.empty(len(starts), dtype=np.uint64), 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + _BLOCK, side="right")))
        low = starts[i]
        out[i:j] = _span_hashes(codes[flat[low : ends[j - 1]]], starts[i:j] - low, ends[i:j] - low, _BYTE_BASE)
        i = j
    return out


def hash_words(flat: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """Like :func:`hash_spans`, with other hashes. Faster for words, as it takes eight bytes of each at a time."""
    flat, sizes = np.frombuffer(flat.tobytes().lower(), np.uint8) if lower else flat, ends - starts
    eight = np.ndarray((len(flat) + 1,), "<u8", np.concatenate([flat, np.zeros(8, np.uint8)]), strides=(1,))
    out = mixed((eight[starts] & _FIRST_BYTES[np.minimum(sizes, 8)]) + sizes.astype(np.uint64) * np.uint64(_WORD_BASE))
    left, done = np.flatnonzero((sizes > 8) & (sizes <= _LONG)), 8
    while len(left):
        out[left] = mixed(out[left] + (eight[starts[left] + done] & _FIRST_BYTES[np.minimum(sizes[left] - done, 8)]))
        done += 8
        left = left[sizes[left] > done]
    long = np.flatnonzero(sizes > _LONG)
    if len(long):
        out[long] = hash_spans(flat, starts[long], ends[long])
    return out


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions ``start, start + 1, ...`` of all spans in a row."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)


class Words:
    """The words of a column of texts: byte spans, hashes and how many each text has."""

    def __init__(self, column: pa.Array, lower: bool = False, hashed: Callable[..., np.ndarray] = hash_spans):
        self.flat, self.offsets = text_bytes(column)
        self.starts, self.ends, self.counts = spans(self.flat, self.offsets, _BLANK)
        self.hashes = hashed(self.flat, self.starts, self.ends, lower)
        self.firsts = np.concatenate([[0], np.cumsum(self.counts)])

    def rows(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash and first word of each run of ``size`` words within one text."""
        return windows(self.hashes, self.firsts, size)


def windows(hashes: np.ndarray, firsts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first position of each window of ``size`` items that stays within one sequence."""
    counts = np.diff(firsts)
    left = np.repeat(firsts[1:], counts) - np.arange(len(hashes))
    at = np.flatnonzero(left >= size)
    out, i = np.empty(len(at), dtype=np.uint64), 0
    while i < len(at):
        j = max(i + 1, int(np.searchsorted(at, at[i] + _BLOCK)))
        low = at[i]
        out[i:j] = _span_hashes(hashes[low : at[j - 1] + size], at[i:j] - low, at[i:j] - low + size, _WORD_BASE)
        i = j
    return out, at


def shingles(words: Words, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text of each ``size``-word shingle; a shorter text with words gives its whole sequence as one."""
    found, at = words.windows(size)
    rows = np.searchsorted(words.firsts, at, side="right") - 1
    short = np.flatnonzero((words.counts > 0) & (words.counts < size))
    if len(short):
        low, high = words.firsts[short], words.firsts[short + 1]
        whole = [_span_hashes(words.hashes[a:b], np.array([0]), np.array([b - a]), _WORD_BASE)[0] for a, b in zip(low, high)]
        found, rows = np.concatenate([found, np.array(whole, dtype=np.uint64)]), np.concatenate([rows, short])
    return found, rows
