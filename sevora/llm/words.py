"""Splitting many texts at once into hashed words, on the UTF-8 bytes Arrow hands over.

Words are runs of bytes other than blank, tab, line feed, vertical tab, form feed
and carriage return. All work is on whole arrays; a word's 64-bit hash depends on
its bytes alone.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SEPARATORS = np.zeros(256, bool)
SEPARATORS[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
#: Lower case, with a blank for each mark.
PLAIN = LOWER.copy()
PLAIN[np.frombuffer(string.punctuation.encode(), np.uint8)] = 0x20
#: Bytes of text worked on at a time; the arrays for one slice take about 30 times as much.
SLICE_BYTES = 2 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers evenly (the finalizer of the splitmix64 generator)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
BASE = 0xD1342543DE82EF95
INVERSE = pow(BASE, -1, 1 << 64)


@lru_cache(2)
def _power_table(base: int, size: int) -> np.ndarray:
    return np.concatenate([[np.uint64(1)], np.full(size, base, np.uint64)]).cumprod(dtype=np.uint64)


def _powers(base: int, n: int) -> np.ndarray:
    """Powers of ``base`` from 0 to at least ``n``, modulo 2**64; one table serves all slices."""
    return _power_table(base, 1 << max(SLICE_BYTES - 1, int(n) - 1).bit_length())


def gather(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Positions of all ranges, one range after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values; faster than ``np.unique`` on many hashes."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range of ``data``, the same wherever the bytes stand."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_CODES[data] * _powers(BASE, len(data))[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers(INVERSE, len(data))[starts])


class Words(NamedTuple):
    """Words of a run of texts: their hashes, byte ranges in ``data`` and the row each belongs to."""

    data: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    #: Position in ``hashes`` of each row's first word, and one past the last row's.
    firsts: np.ndarray


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column, null as empty, and each row's offset in them."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8) if len(column) else np.zeros(1, np.int64)
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), offsets


def split_words(data: np.ndarray, offsets: np.ndarray, fold: np.ndarray | None) -> Words:
    """Words of the texts that ``offsets`` mark in ``data``, after replacing bytes by the table ``fold``."""
    data = data[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    if fold is not None:
        data = fold[data]
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~SEPARATORS[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | edge[1:]
    stops = ~inside | edge
    stops[1:] &= inside[:-1]
    stops[0] = False
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops)
    hashes = hash_ranges(data, starts, ends)
    firsts = np.searchsorted(starts, offsets)
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(firsts))
    return Words(data, hashes, starts, ends, rows, firsts)


def word_slices(column: pa.Array | pa.ChunkedArray, fold: np.ndarray | None = None) -> Iterator[tuple[int, int, Words]]:
    """``first row, end row, words`` for runs of whole texts of about ``SLICE_BYTES`` each."""
    data, offsets = text_bytes(column)
    start, rows = 0, len(offsets) - 1
    while start < rows:
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES, "right")) - 1)
        yield start, end, split_words(data, offsets[start:end + 1], fold)
        start = end


def windows(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash for every run of ``length`` words within one row, and the position of its first word."""
    n = len(words.hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    hashes = np.zeros(n, np.uint64)
    for k in range(length):
        hashes = hashes * np.uint64(BASE) + words.hashes[k:n + k]
    whole = words.rows[:n] == words.rows[length - 1:]
    return mix(hashes[whole]), np.flatnonzero(whole)


def joined(words: Words, kept: np.ndarray) -> pa.Array:
    """Each row's text again, of the words that ``kept`` marks, with one blank between them."""
    sizes = (words.ends - words.starts + 1)[kept]
    data = np.append(words.data, np.uint8(0x20))[gather(words.starts[kept], sizes)]
    data[np.cumsum(sizes) - 1] = 0x20
    edges = np.concatenate([[0], np.cumsum(sizes)])[np.concatenate([[0], np.cumsum(kept)])[words.firsts]]
    filled = np.diff(edges) > 0
    data = np.delete(data, edges[1:][filled] - 1)  # the blank behind a row's last word
    edges[1:] -= np.cumsum(filled)
    return pa.Array.from_buffers(pa.large_string(), len(filled), [None, pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(data)]).cast(pa.string())
