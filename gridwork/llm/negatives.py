"""Hard negatives: for an anchor and its positives, the best rows of other labels just below them.

Inner products are searched exactly, without computing them all. Rows lie in buckets of
similar length, longest first. In a bucket, a required score is a required angle to the
anchor, which leaves each coordinate of a row's direction only a range of values. Sorted
lists give the rows in that range for the anchor's largest coordinates; what stands in
all of them is scored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridwork.llm.staging import staged
from gridwork.llm.vectors import matrix

# Rows and anchors that meet in one group, and rows whose lists are sorted together.
ROWS = 8192
ANCHORS = 2048
BUCKET = 2048
FOCUS = 3
# Slack for rounding, so that no row at the limit is lost.
SLACK = 1e-9


class Bucket:
    """Rows of similar length, with a sorted list of directions for each coordinate."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, x: np.ndarray):
        self.ids, self.labels, self.x = ids, labels, x
        length = np.sqrt((x.astype(float) ** 2).sum(axis=1))
        self.longest = length.max(initial=0)
        self.unit = x / np.maximum(length, 1e-300)[:, None]
        self.order = np.argsort(self.unit, axis=0)
        self.sorted = np.take_along_axis(self.unit, self.order, axis=0)

    def reaching(self, anchor: np.ndarray, least: float) -> np.ndarray:
        """Rows among which are all that score ``least`` or more with the anchor."""
        size = np.sqrt((anchor.astype(float) ** 2).sum())
        if least <= 0:
            return np.arange(len(self.ids))
        if least > size * self.longest * (1 + SLACK):
            return np.empty(0, np.int64)
        unit = anchor / size
        focus = np.argsort(-np.abs(unit), kind="stable")[:FOCUS]
        own = np.arccos(np.clip(unit[focus], -1, 1))
        apart = np.arccos(min(1.0, least / (size * self.longest))) + SLACK
        low = np.cos(np.minimum(np.pi, own + apart)) - SLACK
        high = np.cos(np.maximum(0, own - apart)) + SLACK
        spans = [(np.searchsorted(self.sorted[:, f], a), np.searchsorted(self.sorted[:, f], b, "right"))
                 for f, a, b in zip(focus, low, high, strict=True)]
        k = min(range(len(focus)), key=lambda i: spans[i][1] - spans[i][0])
        found = self.order[slice(*spans[k]), focus[k]]
        for i, f in enumerate(focus):
            if i != k:
                found = found[(self.unit[found, f] >= low[i]) & (self.unit[found, f] <= high[i])]
        return found


def best_in(buckets: list[Bucket], anchor_id: int, label: int, anchor: np.ndarray, ranges: list[tuple[int, int]],
            same: bool, best: int) -> list[np.ndarray]:
    """For each range of scores the best rows in it: arrays of (score, id), highest first, then smallest id.

    Only rows of the anchor's label count if ``same``, else only those of others. Once a
    range has enough rows, the last of them is the least that later rows must reach.
    """
    found = [np.empty((0, 2), np.int64) for _ in ranges]
    least = [low for low, _ in ranges]
    for bucket in buckets:
        rows = bucket.reaching(anchor, min(least))
        rows = rows[((bucket.labels[rows] == label) == same) & (bucket.ids[rows] != anchor_id)]
        scored = np.column_stack([bucket.x[rows] @ anchor, bucket.ids[rows]])
        for i, (_, high) in enumerate(ranges):
            mine = scored[(scored[:, 0] >= least[i]) & (scored[:, 0] <= high)]
            if len(mine):
                mine = np.concatenate([found[i], mine])
                found[i] = mine[np.lexsort((mine[:, 1], -mine[:, 0]))[:best]]
                if len(found[i]) == best:
                    least[i] = found[i][-1, 0]
    return found


def _search(rows: DataFrame, anchors: DataFrame, ranges: Column, same: bool, best: int) -> DataFrame:
    """The best rows for each anchor and range of scores: anchor_id, range (its index), id, score and rank.

    ``rows`` are dealt into parts by length. Every part meets every group of anchors in a
    task of its own.
    """
    last = rows.agg(F.max("part")).first()[0]
    groups = 1 + anchors.count() // ANCHORS
    anchors = (anchors.select("anchor_id", "label", "x", ranges.alias("ranges")).where(F.size("ranges") > 0)
               .withColumn("group", F.pmod(F.xxhash64("anchor_id"), F.lit(groups)).cast("int"))
               .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(last or 0)))))
    rows = rows.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))

    def meet(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        x, ids, labels = matrix(rows["x"]), rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        order = np.argsort(-(x.astype(float) ** 2).sum(axis=1), kind="stable") if len(x) else np.empty(0, np.int64)
        buckets = [Bucket(ids[part], labels[part], x[part]) for part in (order[i:i + BUCKET] for i in range(0, len(x), BUCKET))]
        out = [np.empty((0, 4), np.int64)]
        if buckets:
            for anchor_id, label, anchor, wanted in zip(anchors["anchor_id"].to_pylist(), anchors["label"].to_pylist(),
                                                        matrix(anchors["x"]), anchors["ranges"].to_pylist(), strict=True):
                wanted = [(r["low"], r["high"]) for r in wanted]
                for i, found in enumerate(best_in(buckets, anchor_id, label, anchor, wanted, same, best)):
                    out.append(np.column_stack([np.full(len(found), anchor_id), np.full(len(found), i), found]))
        return pa.table(dict(zip(("anchor_id", "range", "score", "id"), np.concatenate(out).T, strict=True)))

    met = (anchors.groupBy("group", "part").cogroup(rows.groupBy("group", "part"))
           .applyInArrow(meet, "anchor_id long, range long, score long, id long"))
    rank = F.row_number().over(Window.partitionBy("anchor_id", "range").orderBy(F.desc("score"), "id"))
    return met.withColumn("rank", rank).where(F.col("rank") <= best)


def hard_negatives(rows: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, percent: int = 80) -> DataFrame:
    """Rows of another label that an anchor resembles nearly as much as its own.

    ``rows`` has vec_id, label and x, a vector of whole numbers; ``anchors`` tells which
    rows are anchors. A score is the inner product with the anchor. An anchor's positives
    are its best other rows of the same label. Returned for each positive are the best
    rows of other labels that score no more than it, and at least ``percent`` of it:
    anchor_id, positive_id, rank, negative_id, positive_score, negative_score. Of equal
    scores the smaller id comes first.

    Rows without id or label take no part. Rows repeated whole count once. Where an id
    has several vectors, all take part, but only the first of them, by label and vector,
    can be an anchor. Positives of negative score have no negatives.
    """
    rows = staged(rows.select("vec_id", "label", "x").dropna().distinct(), "vectors")
    first = (rows.where(anchors).groupBy(F.col("vec_id").alias("anchor_id"))
             .agg(F.min(F.struct("label", "x")).alias("first")).select("anchor_id", "first.*"))
    first = staged(first, "anchors")
    length = F.aggregate("x", F.lit(0.0), lambda a, c: a + c * c)
    parts = 1 + rows.count() // ROWS
    rows = staged(rows.repartitionByRange(parts, length.desc(), "vec_id").withColumn("part", F.spark_partition_id()), "by-length")

    whole = F.array(F.struct(F.lit(-2**63).cast("long").alias("low"), F.lit(2**63 - 1).alias("high")))
    own = staged(_search(rows, first, whole, True, positives), "positives")
    own = own.select("anchor_id", F.struct("rank", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")).alias("own"))
    # A handful for each anchor.
    wanted = (own.where("own.positive_score >= 0").groupBy("anchor_id").agg(F.array_sort(F.collect_list("own")).alias("own"))
              .join(first, "anchor_id"))
    wanted = staged(wanted, "wanted")
    ranges = F.transform("own", lambda p: F.struct(
        F.ceil(p["positive_score"] * percent / 100).alias("low"), p["positive_score"].alias("high")))
    found = _search(rows, wanted, ranges, False, negatives)
    return (found.join(wanted.select("anchor_id", F.posexplode("own").alias("range", "own")), ["anchor_id", "range"])
            .select("anchor_id", "own.positive_id", "rank", F.col("id").alias("negative_id"), "own.positive_score",
                    F.col("score").alias("negative_score")))
