"""Sharding of documents by best-fit-decreasing packing of groups that must stay together."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridwork.llm.staging import staged

# A group below this share of a shard is packed in a bundle of about that size. A shard thus holds
# a bounded number of pieces, however many groups there are.
SHARE = 1 / 512
# Shards that are packed together where their number follows from a capacity.
TOGETHER = 64
# Rows that are numbered by one task at a time.
NUMBERED = 50_000


class Gaps:
    """Shards by the room left in them: the leaves of a binary tree over all amounts of room, equally deep."""

    def __init__(self, largest: int):
        self.depth = largest.bit_length()
        self.shards: dict[int, list[int]] = defaultdict(list)
        self.below: Counter[tuple[int, int]] = Counter()

    def _count(self, room: int, by: int) -> None:
        for level in range(self.depth + 1):
            self.below[level, room >> level] += by

    def add(self, room: int, shard: int) -> None:
        self.shards[room].append(shard)
        self._count(room, 1)

    def remove(self, room: int, shard: int) -> None:
        self.shards[room].remove(shard)
        self._count(room, -1)

    def tightest(self, size: int) -> int | None:
        """The least room of ``size`` or more that a shard has."""
        level, node = 0, size
        while not self.below[level, node]:
            node += 1
            while level < self.depth and node % 2 == 0:
                level, node = level + 1, node // 2
            if node >> (self.depth - level):
                return None
        while level:
            level, node = level - 1, node * 2
            node += not self.below[level, node]
        return node


def best_fit(sizes: Sequence[int], capacity: int, most: int | None = None) -> list[int]:
    """The shard of each size; ``sizes`` must fall.

    Each goes to the shard that it leaves the least room in. If none has room, a new shard
    opens, or, once there are ``most``, the emptiest takes it beyond its capacity.
    """
    gaps, used, where = Gaps(capacity), [], []
    for size in sizes:
        room = gaps.tightest(size) if size <= capacity else None
        if room is not None:
            shard = gaps.shards[room][0]
        elif len(used) != most:
            shard = len(used)
            used.append(0)
            gaps.add(capacity, shard)
        else:
            shard = min(range(most), key=used.__getitem__)
        if used[shard] <= capacity:
            gaps.remove(capacity - used[shard], shard)
        used[shard] += size
        if used[shard] <= capacity:
            gaps.add(capacity - used[shard], shard)
        where.append(shard)
    return where


def even_fit(sizes: Sequence[int], shards: int) -> list[int]:
    """The shard of each size, with nearly equal sums; ``sizes`` must fall.

    A piece above the average of what is left gets a shard of its own.
    """
    rest, alone = sum(sizes), 0
    while alone < min(shards - 1, len(sizes)) and sizes[alone] * (shards - alone) > rest:
        rest -= sizes[alone]
        alone += 1
    capacity = -(-rest // (shards - alone))
    return [*range(alone), *(alone + s for s in best_fit(sizes[alone:], capacity, shards - alone))]


def _placed(pieces: DataFrame, capacity: int | None, shards: int | None) -> DataFrame:
    """Adds the shard of each piece. The pieces of each part are packed by themselves."""
    def pack(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["size", "group", "bundle"], ascending=[False, True, True])
        sizes = part["size"].tolist()
        where = even_fit(sizes, shards) if shards else best_fit(sizes, capacity)
        return part[["group", "bundle"]].assign(shard=[(int(part["part"].iloc[0]) << 32) + s for s in where])

    return pieces.groupBy("part").applyInPandas(pack, "group binary, bundle long, shard long")


def shard(docs: DataFrame, shards: int | None = None, capacity: int | None = None) -> DataFrame:
    """Deals documents out to shards; equal texts stay together. Returns doc_id, size, text_crc32, shard and slot.

    Given ``shards``, so many are filled nearly evenly and numbered from 0. Given
    ``capacity`` instead, as few shards as best fit finds hold that many bytes each, under
    ids with gaps; only a group that is larger by itself exceeds it. A document's size is
    its UTF-8 bytes plus one for its end. A null text counts as an empty one. The slots of
    a shard have no gaps. Repeated rows and null ids keep a row each.

    Large groups are packed one by one. Smaller ones are dealt by a hash into bundles, so
    that what is packed together is bounded and the corpus is only counted.
    """
    text = F.coalesce("text", F.lit(""))
    docs = staged(docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
                              F.unhex(F.substring(F.sha2(text, 256), 1, 32)).alias("group")), "sizes")
    count, total = docs.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    piece = max(1, round((capacity or total / shards) * SHARE))
    parts = 1 if shards else 1 + total // (capacity * TOGETHER)

    groups = staged(docs.groupBy("group").agg(F.sum("size").alias("size")), "groups")
    bundle = F.pmod(F.xxhash64("group"), F.lit(1 + total // piece))
    pieces = (groups.where(F.col("size") >= piece).select("group", F.lit(None).cast("long").alias("bundle"), "size")
              .union(groups.where(F.col("size") < piece).groupBy(bundle.alias("bundle")).agg(F.sum("size").alias("size"))
                     .select(F.lit(None).cast("binary"), "bundle", "size")))
    places = staged(_placed(pieces.withColumn("part", F.pmod(F.xxhash64("group", "bundle"), F.lit(parts)).cast("int")), capacity, shards), "places")
    large = places.where("group IS NOT NULL").select("group", F.col("shard").alias("own"))
    small = places.where("bundle IS NOT NULL").select("bundle", "shard")
    if shards:
        # A few hundred pieces for each shard at most.
        large, small = F.broadcast(large), F.broadcast(small)
    docs = (docs.join(large, "group", "left").withColumn("bundle", F.when(F.col("own").isNull(), bundle)).join(small, "bundle", "left")
            .select("doc_id", "size", "text_crc32", F.coalesce("own", "shard").alias("shard")))

    # Slots are numbered in runs; each run starts where the runs before it end.
    run = F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(1 + count // NUMBERED))
    docs = staged(docs.withColumn("run", run), "sharded")
    before = F.sum("rows").over(Window.partitionBy("shard").orderBy("run")) - F.col("rows")
    starts = docs.groupBy("shard", "run").agg(F.count("*").alias("rows")).select("shard", "run", before.alias("start"))
    slot = F.row_number().over(Window.partitionBy("shard", "run").orderBy("doc_id", "text_crc32", "size")) - 1
    return (docs.withColumn("at", slot).join(starts, ["shard", "run"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("at")).alias("slot")))
