"""Removal of long passages that repeat across documents, by suffix arrays.

A string of ``length`` bytes that stands in two documents has the same smallest
k-gram hash in both. That hash is the string's seed. Consecutive strings of a text
with one seed make a fragment, at most ``2 * length`` bytes long. The work goes in
three passes over the documents, which are shuffled once into blocks:

1. Each block sends its distinct seeds; those found in several documents come back.
2. Each block sends its distinct fragments under such seeds. Fragments with a seed in
   common meet in one suffix array. A scan of its common-prefix intervals finds every
   maximal repeat with all fragments that hold it, and its earliest document.
3. Each block marks these repeats in its texts, except in the earliest document.

A seed or fragment counts once per block, however many documents hold it, so a
passage that a third of the corpus shares stays small in every shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridwork.llm.arrays import group_starts, packed_by, powers, prefix_sums, ranges, runs, span_hashes, text_bytes, unpacked


# Text per block. A task holds one block at a time, and about 20 times its size in work arrays.
BLOCK_BYTES = 6_000_000
ZSTD = pa.Codec("zstd")


class Fragments(NamedTuple):
    """Fragments of one run of texts; starts and ends are byte positions in ``data``."""
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    seed: np.ndarray
    content: np.ndarray
    data: np.ndarray
    bounds: np.ndarray


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of the ``width`` values from each position on."""
    have = 1
    while 2 * have <= width:
        values, have = np.minimum(values[:-have], values[have:]), 2 * have
    return values if have == width else np.minimum(values[:have - width], values[width - have:])


def fragments(texts: pa.ChunkedArray, length: int) -> Iterator[tuple[int, Fragments]]:
    """All strings of ``length`` bytes of the texts, in fragments of one seed each."""
    k = max(1, 2 * length // 5)
    width = length - k + 1
    for at, data, bounds in runs(*text_bytes(texts)):
        none = np.empty(0, np.int64)
        if len(data) < length:
            yield at, Fragments(none, none, none, none.view(np.uint64), none.view(np.uint64), data, bounds)
            continue
        sums = prefix_sums(data)
        grams = (sums[k:] - sums[:-k]) * powers(len(data))[1][:len(data) - k + 1]
        seeds = _smallest((grams ^ (grams >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9), width)
        change = np.ones(len(seeds), bool)
        np.not_equal(seeds[1:], seeds[:-1], out=change[1:])
        change[bounds[bounds < len(seeds)]] = True
        start = np.flatnonzero(change)
        text = np.searchsorted(bounds, start, "right") - 1
        stop = np.minimum(np.append(start[1:], len(seeds)), bounds[text + 1] - length + 1)
        pieces = np.maximum(0, -(-(stop - start) // width))
        text, stop, first = (np.repeat(x, pieces) for x in (text, stop, start))
        start = first + width * (np.arange(len(first)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
        end = np.minimum(start + width, stop) + length - 1
        yield at, Fragments(text, start, end, seeds[first], span_hashes(sums, start, end), data, bounds)


def _send_seeds(docs: pa.Table, length: int, buckets: int) -> pa.Table:
    ids = np.asarray(docs["doc_id"])
    seed, owner = map(np.concatenate, zip(*((f.seed, ids[f.text + at]) for at, f in fragments(docs["text"], length)), strict=True))
    order = np.argsort(seed, kind="stable")
    seed, owner = seed[order], owner[order]
    first = group_starts(seed)
    several = (np.minimum.reduceat(owner, first) != np.maximum.reduceat(owner, first)) if len(first) else first > 0
    seed = seed[first]
    out = packed_by((seed % np.uint64(buckets)).astype(np.int64), "bucket", seeds=seed, several=several)
    return out.append_column("block", pa.array(np.full(len(out), docs["block"][0].as_py(), np.int32)))


def _shared_seeds(table: pa.Table) -> pa.Table:
    """Returns to each block those of its seeds that several documents hold."""
    seed, row = unpacked(table["seeds"], np.uint64)
    several, _ = unpacked(table["several"], np.bool_)
    order = np.argsort(seed, kind="stable")
    first = group_starts(seed[order])
    count = np.diff(np.append(first, len(seed)))
    shared = np.empty(len(seed), bool)
    shared[order] = np.repeat((count > 1) | np.logical_or.reduceat(several[order], first), count)
    return packed_by(np.asarray(table["block"])[row[shared]], "block", seeds=seed[shared])


def _send_fragments(docs: pa.Table, shared: pa.Table, length: int, buckets: int) -> pa.Table:
    """The distinct fragments of a block under shared seeds, each with its first document."""
    wanted = np.sort(unpacked(shared["seeds"], np.uint64)[0])
    ids = np.asarray(docs["doc_id"]) if len(docs) else np.empty(0, np.int64)
    content, seed, owner, size, text = [], [], [], [], []
    if len(wanted):
        for at, f in fragments(docs["text"], length):
            keep = np.flatnonzero(wanted[np.minimum(np.searchsorted(wanted, f.seed), len(wanted) - 1)] == f.seed)
            content.append(f.content[keep])
            seed.append(f.seed[keep])
            owner.append(ids[f.text[keep] + at])
            size.append((f.end - f.start)[keep])
            raw = f.data.tobytes()
            text.extend(raw[a:b] for a, b in zip(f.start[keep].tolist(), f.end[keep].tolist(), strict=True))
    if not text:
        return FRAGMENTS.empty_table()
    content, seed, owner, size = map(np.concatenate, (content, seed, owner, size))
    bucket = (seed % np.uint64(buckets)).astype(np.int64)
    order = np.lexsort((owner, content, bucket))
    first = group_starts(content[order])
    last = np.append(first[1:], len(order)) - 1
    keep = order[first]
    several = owner[keep] != owner[order[last]]
    rows = packed_by(bucket[keep], "bucket", content=content[keep], first=owner[keep], several=several,
                   size=size[keep].astype(np.int32))
    edge = group_starts(bucket[keep])
    texts = [ZSTD.compress(b"".join(text[k] for k in keep[a:b]), asbytes=True) for a, b in zip(edge, np.append(edge[1:], len(keep)), strict=True)]
    rows = rows.append_column("text", pa.array(texts, pa.binary()))
    rows = rows.append_column("block", pa.array(np.full(len(rows), docs["block"][0].as_py(), np.int32)))
    return rows.select(FRAGMENTS.names)


FRAGMENTS = pa.schema([("bucket", pa.int32()), ("block", pa.int32()), ("content", pa.binary()), ("first", pa.binary()),
                       ("several", pa.binary()), ("size", pa.binary()), ("text", pa.binary())])


def suffix_array(data: np.ndarray, start: np.ndarray, end: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes data[start:end] that share ``length`` bytes with another one, in order.

    Returns their indexes and the common prefix of each with the one before it (0 if
    shorter than ``length``). Suffixes are refined by eight bytes at a time; one that
    stands alone before ``length`` bytes can't be part of a repeat and is dropped.
    """
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    words = np.ndarray((len(data) + 1,), ">u8", padded.tobytes(), strides=(1,))

    def word(index: np.ndarray, depth: int) -> np.ndarray:
        left = np.clip(end[index] - start[index] - depth, 0, 8)
        value = words[np.minimum(start[index] + depth, len(data))].astype(np.uint64)
        cut = (np.uint64(8) * (8 - left).astype(np.uint64))
        return np.where(left > 0, (value >> np.minimum(cut, np.uint64(63))) << np.minimum(cut, np.uint64(63)), np.uint64(0))

    order, group = np.arange(len(start)), np.zeros(len(start), np.int64)
    longest = int((end - start).max(initial=0))
    sure = length // 8 * 8
    for depth in range(0, longest, 8):
        key = word(order, depth)
        by = np.lexsort((key, group)) if depth else np.argsort(key)
        order, group, key = order[by], group[by], key[by]
        new = group_starts(group, key)
        count = np.diff(np.append(new, len(order)))
        group = np.repeat(np.arange(len(new)), count)
        if depth < sure:
            keep = np.repeat(count > 1, count)
            order, group = order[keep], group[keep]
        if depth == sure - 8:
            same_start = np.zeros(len(start), np.int64)
            same_start[order] = group
    left = end[order] - start[order]
    by = np.lexsort((left, group))
    order, left = order[by], left[by]
    common = np.zeros(len(order), np.int64)
    if len(order) > 1:
        a, b = order[:-1], order[1:]
        equal = same_start[a] == same_start[b]
        common[1:] = np.where(equal, sure, 0)
        for depth in range(sure, longest, 8):
            apart = word(a, depth) ^ word(b, depth)
            same = sum((apart < np.uint64(1 << (8 * k))).astype(np.int64) for k in range(8))
            common[1:] += np.where(equal, same, 0)
            equal &= apart == 0
        common[1:] = np.minimum(common[1:], np.minimum(left[1:], left[:-1]))
        common[common < length] = 0
    return order, common


def maximal_repeats(common: np.ndarray, before: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Rows (from, to, length, earliest) of the maximal repeats across documents.

    A scan with a stack walks the intervals of suffixes with a common prefix. An
    interval that always follows the same byte is part of a longer repeat and is left
    out. ``before`` is the byte before each suffix, -1 at a fragment's edge; ``low``
    and ``high`` are the first and last document known to hold the suffix.
    """
    found, stack = [], []
    previous = None
    for at, (shared, byte, first, last) in enumerate(zip(common.tolist(), before.tolist(), low.tolist(), high.tolist(), strict=True)):
        left, carried = at - 1, previous
        while stack and stack[-1][0] > shared:
            size, left, b, lo, hi = stack.pop()
            if carried:
                b, lo, hi = b if b == carried[0] else -1, min(lo, carried[1]), max(hi, carried[2])
            carried = (b, lo, hi)
            if b < 0 and lo != hi:
                found.append((left, at, size, lo))
        if shared:
            if stack and stack[-1][0] == shared:
                size, left, b, lo, hi = stack.pop()
                carried = (b if b == carried[0] else -1, min(lo, carried[1]), max(hi, carried[2]))
            stack.append((shared, left, *carried))
        previous = (byte, first, last)
    carried, at = previous, len(common)
    while stack:
        size, left, b, lo, hi = stack.pop()
        carried = (b if b == carried[0] else -1, min(lo, carried[1]), max(hi, carried[2]))
        if carried[0] < 0 and carried[1] != carried[2]:
            found.append((left, at, size, carried[1]))
    return np.array(found, np.int64).reshape(-1, 4)


def _find_repeats(table: pa.Table, length: int) -> pa.Table:
    """Returns to each block the repeats in its fragments: where, how long, first document."""
    content, row = unpacked(table["content"], np.uint64)
    first, _ = unpacked(table["first"], np.int64)
    several, _ = unpacked(table["several"], np.bool_)
    size, _ = unpacked(table["size"], np.int32)
    total = np.bincount(row, size, len(table)).astype(np.int64).tolist()
    data = np.frombuffer(b"".join(ZSTD.decompress(x.as_buffer(), n, asbytes=True) for x, n in zip(table["text"], total, strict=True)), np.uint8)
    ends = np.cumsum(size.astype(np.int64))
    order = np.lexsort((first, content))
    new = group_starts(content[order])
    count = np.diff(np.append(new, len(order)))
    own = order[new]
    kind = np.empty(len(order), np.int64)
    kind[order] = np.repeat(np.arange(len(new)), count)
    low = first[own]
    # A fragment that several documents of a block hold has some later document there.
    high = np.maximum(np.maximum.reduceat(first[order], new), low + np.logical_or.reduceat(several[order], new))

    windows = size[own].astype(np.int64) - length + 1
    fragment = np.repeat(np.arange(len(own)), windows)
    end = ends[own][fragment]
    start = ranges(ends[own] - size[own], windows)
    sorted_, common = suffix_array(data, start, end, length)
    of, edge = fragment[sorted_], start[sorted_] == (ends - size)[own][fragment[sorted_]]
    before = np.where(edge, -1, data[np.maximum(start[sorted_] - 1, 0)].astype(np.int64))
    groups = maximal_repeats(common, before, low[of], high[of])
    width = groups[:, 1] - groups[:, 0]
    member = ranges(groups[:, 0], width)
    whole = np.flatnonzero(low != high)
    which = np.concatenate([of[member], whole])
    offset = np.concatenate([(start[sorted_] - (ends - size)[own][of])[member], np.zeros(len(whole), np.int64)])
    long = np.concatenate([np.repeat(groups[:, 2], width), size[own][whole]])
    earliest = np.concatenate([np.repeat(groups[:, 3], width), low[whole]])

    by = np.argsort(which, kind="stable")
    have = np.bincount(which, minlength=len(own))
    copies = np.repeat(np.arange(len(kind)), have[kind])
    pick = by[ranges((np.cumsum(have) - have)[kind], have[kind])]
    later = several[copies] | (first[copies] > earliest[pick])
    copies, pick = copies[later], pick[later]
    return packed_by(np.asarray(table["block"])[row[copies]], "block", content=content[copies],
                   offset=offset[pick].astype(np.int32), size=long[pick].astype(np.int32), first=earliest[pick])


def _remove(docs: pa.Table, repeats: pa.Table, length: int) -> pa.Table:
    """Marks the repeats of a block in its texts and cuts them out."""
    content, _ = unpacked(repeats["content"], np.uint64)
    offset, _ = unpacked(repeats["offset"], np.int32)
    size, _ = unpacked(repeats["size"], np.int32)
    first, _ = unpacked(repeats["first"], np.int64)
    order = np.argsort(content, kind="stable")
    content, offset, size, first = content[order], offset[order], size[order], first[order]
    ids = np.asarray(docs["doc_id"]) if len(docs) else np.empty(0, np.int64)
    total, removed, spans, kept = [], [], [], []
    for at, f in fragments(docs["text"], length) if len(docs) else ():
        a = np.searchsorted(content, f.content, "left")
        count = np.searchsorted(content, f.content, "right") - a
        pick, where = ranges(a, count), np.repeat(np.arange(len(a)), count)
        later = first[pick] < ids[f.text[where] + at]
        begin = f.start[where[later]] + offset[pick[later]]
        depth = (np.bincount(begin, minlength=len(f.data) + 1)
                 - np.bincount(begin + size[pick[later]], minlength=len(f.data) + 1))
        gone = np.cumsum(depth)[:-1] > 0
        for x, y in zip(f.bounds[:-1], f.bounds[1:], strict=True):
            own = gone[x:y]
            total.append(y - x)
            removed.append(int(own.sum()))
            spans.append(int(own[:1].sum() + (own[1:] & ~own[:-1]).sum()))
            kept.append(f.data[x:y][~own].tobytes() if removed[-1] else f.data[x:y].tobytes())
    return pa.table({"doc_id": pa.array(ids), "n_bytes": pa.array(total, pa.int64()), "n_removed": pa.array(removed, pa.int64()),
                     "n_spans": pa.array(spans, pa.int64()), "kept": pa.array(kept, pa.binary())})


def remove_repeats(docs: DataFrame, length: int = 50, digest_only: bool = False, carried: Sequence[str] = (),
                   block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Cuts out of each text every byte of a ``length``-byte string that an earlier document holds.

    Takes doc_id and text; of the other columns, those in ``carried`` are returned as well.
    Earlier means a smaller doc_id;
    strings are compared as UTF-8 bytes of the input texts and never cross documents.
    Returns per row: doc_id, n_bytes, n_removed, n_spans (runs of removed bytes) and
    kept, the remaining text without characters that lost some of their bytes, or with
    ``digest_only`` kept_sha256, the digest of all remaining bytes. A null text counts as empty. Rows without a doc_id are left out;
    rows that repeat a doc_id remove nothing from each other. Larger blocks
    (``block_bytes``) shuffle less and take more memory per task.
    """
    if length < 8:
        raise ValueError("length must be at least 8 bytes")
    last = "kept_sha256" if digest_only else "kept"
    docs = docs.where("doc_id IS NOT NULL")
    n = max(1, (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes)
    docs = docs.select(
        F.pmod(F.xxhash64("doc_id"), F.lit(n)).cast("int").alias("block"), F.col("doc_id").cast("long").alias("doc_id"), "text",
        *(F.col(c).alias(f"carried_{c}") for c in carried))
    blocks = docs.groupBy("block")

    def result(left: pa.Table, right: pa.Table) -> pa.Table:
        out = _remove(left, right, length)
        kept = [hashlib.sha256(x.as_buffer()).hexdigest() if digest_only else str(x.as_buffer(), "utf-8", "ignore") for x in out["kept"]]
        out = out.drop_columns(["kept"]).append_column(last, pa.array(kept, pa.string()))
        for name in carried:
            out = out.append_column(name, left[f"carried_{name}"])
        return out

    seeds = blocks.applyInArrow(lambda t: _send_seeds(t, length, n), "bucket int, seeds binary, several binary, block int")
    shared = seeds.groupBy("bucket").applyInArrow(_shared_seeds, "block int, seeds binary")
    sent = blocks.cogroup(shared.groupBy("block")).applyInArrow(
        lambda a, b: _send_fragments(a, b, length, n),
        "bucket int, block int, content binary, first binary, several binary, size binary, text binary")
    repeats = sent.groupBy("bucket").applyInArrow(
        lambda t: _find_repeats(t, length), "block int, content binary, offset binary, size binary, first binary")
    schema = StructType.fromDDL(f"doc_id long, n_bytes long, n_removed long, n_spans long, {last} string")
    for name in carried:
        schema = schema.add(name, docs.schema[f"carried_{name}"].dataType)
    return blocks.cogroup(repeats.groupBy("block")).applyInArrow(result, schema)
