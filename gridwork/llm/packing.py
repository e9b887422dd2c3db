"""Packing of documents into training sequences of several permitted lengths."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridwork.llm.staging import staged

SIZES = (2048, 4096, 8192, 16384)
# Pieces packed together. More would hardly fill bins better; fewer would leave more gaps.
GROUP = 20_000


def best_fit(lengths: Sequence[int], sizes: Sequence[int], cost: Callable[[int], float] = float) -> tuple[list[int], list[int]]:
    """The bin of each length, and each bin's size. ``lengths`` must fall.

    Each piece goes to the open bin that it leaves the least room in. If none has room,
    a bin opens. Its size is the one that would cost least per unit once the largest
    pieces still to come have filled it. In the end every bin shrinks to the smallest
    size that holds its contents.
    """
    sizes = sorted(sizes)
    rising = [-n for n in lengths]
    bins, used, room, where = [], [], [], []

    def filled(at: int, size: int) -> int:
        left = size - lengths[at]
        at = bisect_left(rising, -left, at + 1)
        while left and at < len(lengths):
            left -= lengths[at]
            at = bisect_left(rising, -left, at + 1)
        return size - left

    for at, length in enumerate(lengths):
        k = bisect_left(room, (length, -1))
        if k < len(room):
            left, b = room.pop(k)
        else:
            b = len(used)
            used.append(0)
            fits = [(s, filled(at, s)) for s in sizes if s >= length]
            left = min(fits, key=lambda x: (cost(sizes[bisect_left(sizes, x[1])]) / x[1], -x[0]))[0]
        used[b] += length
        where.append(b)
        if left > length:
            insort(room, (left - length, b))
    bins = [sizes[bisect_left(sizes, n)] for n in used]
    return where, bins


def pack(docs: DataFrame, length: str = "length", sizes: Sequence[int] = SIZES,
         cost: Callable[[int], float] = float) -> DataFrame:
    """One row per sequence: pack_id, size, used, and parts in order (doc_id, start, length).

    ``docs`` has doc_id and the column ``length``, in any unit that ``sizes`` share.
    A document longer than the largest size is cut into pieces of that size and a rest.
    Every unit of every document is packed once. Documents of length 0 or null have
    nothing to pack. ``cost`` is the price of a sequence by its size.

    Pieces are dealt at random, by a hash, into groups of about GROUP that are packed
    apart, so no task's work grows with the corpus.
    """
    largest = max(sizes)
    pieces = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(length).cast("long").alias("total"))
              .where("total > 0")
              .select("doc_id", "total", F.explode(F.sequence(F.lit(0), F.col("total") - 1, F.lit(largest))).alias("start"))
              .select("doc_id", "start", F.least(F.col("total") - F.col("start"), F.lit(largest)).alias("length")))
    pieces = staged(pieces, "pieces")
    groups = max(1, round(pieces.count() / GROUP))

    def packed(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["length", "doc_id", "start"], ascending=[False, True, True])
        where, size = best_fit(part["length"].tolist(), sizes, cost)
        rows = [[] for _ in size]
        for b, doc, start, n in zip(where, part["doc_id"].tolist(), part["start"].tolist(), part["length"].tolist(), strict=True):
            rows[b].append({"doc_id": doc, "start": start, "length": n})
        return pd.DataFrame({"pack_id": [(int(part["part"].iloc[0]) << 32) + b for b in range(len(size))], "size": size,
                             "used": [sum(x["length"] for x in r) for r in rows], "parts": rows})

    return (pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups)).cast("int"))
            .groupBy("part").applyInPandas(packed, "pack_id long, size long, used long, "
                                                   "parts array<struct<doc_id: long, start: long, length: long>>"))
