"""Hashes of byte strings, words and word sequences over whole Arrow columns.

Texts of a column lie back to back in one buffer. All positions of a run of texts
are hashed by a few numpy passes over that buffer instead of one call per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Odd, and 5 modulo 8, so that its powers have the longest period modulo 2**64.
BASE = 0x9E3779B97F4A7C15
RUN_BYTES = 1 << 17
WORDS_APART = np.zeros(256, bool)
WORDS_APART[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
BYTE_CODES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.full(size, BASE, np.uint64)
    down = np.full(size, pow(BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n of the base and of its inverse modulo 2**64."""
    return _powers(max(2 * RUN_BYTES, 1 << (n + 1).bit_length()))


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts back to back, and each text's bounds; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks() if column.num_chunks != 1 else column.chunk(0)
    column = pc.fill_null(column.cast(pa.large_string()), "")
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(column) or bounds[0] == bounds[-1]:
        return np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(column.buffers()[2], np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def runs(data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Consecutive texts of about RUN_BYTES together: first index, bytes, bounds.

    Small runs keep the temporary arrays in the CPU's cache; a longer text is its own run.
    """
    at, n = 0, len(bounds) - 1
    while at < n:
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + RUN_BYTES, "right")) - 1)
        yield at, data[bounds[at]:bounds[to]], bounds[at:to + 1] - bounds[at]
        at = to


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Sums from which ``span_hashes`` gets the hash of any span of ``data``."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_CODES[data] * powers(len(data))[0][:len(data)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Equal byte strings have equal hashes, wherever they stand."""
    return mix((sums[ends] - sums[starts]) * powers(len(sums))[1][starts])


def words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of each word: what stands between ASCII white space."""
    solid = np.zeros(len(data) + 2, bool)
    solid[1:-1] = ~WORDS_APART[data]
    first = np.zeros(len(data) + 1, bool)
    first[bounds] = True
    starts = np.flatnonzero(solid[1:-1] & (first[:-1] | ~solid[:-2]))
    ends = np.flatnonzero(solid[1:-1] & (first[1:] | ~solid[2:])) + 1
    return starts, ends, np.searchsorted(bounds, starts, "right") - 1


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in order. Sorting beats the hash table of ``np.unique`` by far here."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text number of each word, with A-Z in lower case."""
    starts, ends, text = words(data, bounds)
    return span_hashes(prefix_sums(LOWER[data]), starts, ends), text


def sequence_hashes(hashes: np.ndarray, n: int, apart: int = 1) -> np.ndarray:
    """The hash of the n values from each position on, each ``apart`` positions after the one before."""
    m = max(0, len(hashes) - (n - 1) * apart)
    out = np.full(m, n, np.uint64)
    for k in range(n):
        out = mix(out * np.uint64(BASE) + hashes[k * apart:k * apart + m])
    return out


def shingles(data: np.ndarray, bounds: np.ndarray, n: int) -> Iterator[tuple[int, np.ndarray]]:
    """Text number and sorted distinct hashes of its n-word shingles, for texts with words.

    A text of fewer words has one shingle: all of them.
    """
    for at, part, ends in runs(data, bounds):
        hashes, text = word_hashes(part, ends)
        edges = np.searchsorted(text, np.arange(len(ends)))
        grams = sequence_hashes(hashes, n)
        for k in np.flatnonzero(np.diff(edges)):
            a, b = edges[k], edges[k + 1]
            if b - a < n:
                yield at + k, sequence_hashes(hashes[a:b], b - a)
            else:
                yield at + k, distinct(grams[a:b - n + 1])


def group_starts(*keys: np.ndarray) -> np.ndarray:
    """Where a new combination of the sorted keys begins."""
    new = np.ones(len(keys[0]), bool)
    if len(new):
        new[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
    return np.flatnonzero(new)


def packed_by(owner: np.ndarray, name: str, **columns: np.ndarray) -> pa.Table:
    """One row per value of ``owner``, with the values of each column as bytes."""
    order = np.argsort(owner, kind="stable")
    owner = owner[order]
    first = group_starts(owner)
    to = np.append(first, len(owner))[1:]
    out = {name: pa.array(owner[first].astype(np.int32))}
    for column, values in columns.items():
        values = values[order]
        out[column] = pa.array([values[a:b].tobytes() for a, b in zip(first, to, strict=True)], pa.binary())
    return pa.table(out)


def unpacked(column: pa.ChunkedArray, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """The values of all rows, and the row number of each."""
    parts = [np.frombuffer(x.as_buffer(), kind) for x in column]
    return (np.concatenate([np.empty(0, kind), *parts]),
            np.repeat(np.arange(len(parts)), [len(p) for p in parts]))


def ranges(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """first[0], first[0] + 1, ... count[0] values, then those of the next range."""
    return np.arange(count.sum()) + np.repeat(first - (np.cumsum(count) - count), count)
