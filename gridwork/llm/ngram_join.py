"""Near-duplicate documents by a Jaccard join of their word n-grams.

Two documents link when ``100 * shared >= percent * united`` over their sets of
distinct n-grams. Every set is put in one global order, rarest n-gram first; two
sets that link must then share an n-gram within a short prefix. Prefix n-grams are
joined, and length, positions and counts by hash range rule out most pairs before
the texts of the rest are compared once.

Equal sets take part once. Within an n-gram's group, all members are first compared
with its hub, the member that holds the n-gram earliest. Only members that the hub
leaves in another component are then compared with the rest of the group, so a large
group of near copies costs about one comparison per member, and no link between
components is lost.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridwork.llm.arrays import mix, shingles, text_bytes
from gridwork.llm.components import connected_components
from gridwork.llm.staging import staged

# N-gram frequencies are kept in this many shared counters, whatever the input's size.
COUNTERS = 1 << 18
SLICE = 1 << 13
RANGES = 16


def shared_at_least(size_a, size_b, percent: int):
    """The fewest shared n-grams with which two sets of these sizes link (columns or numbers)."""
    need = percent * (size_a + size_b)
    return F.ceil(need / (100 + percent)) if isinstance(need, Column) else -(-need // (100 + percent))


def _sets(docs: DataFrame, words: int) -> DataFrame:
    """Per document: set size, a hash of the whole set, and its counts by hash range."""
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = len(batch)
            size, key, spread = np.zeros(n, np.int64), np.zeros(n, np.uint64), np.zeros((n, RANGES), np.int32)
            for k, grams in shingles(*text_bytes(batch["text"]), words):
                size[k] = len(grams)
                key[k] = mix(np.add.reduce(mix(grams ^ np.uint64(0x5BD1E995)), keepdims=True) + np.uint64(len(grams)))[0]
                spread[k] = np.bincount(grams >> np.uint64(60), minlength=RANGES)
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], pa.array(size), pa.array(key.view(np.int64), mask=size == 0),
                pa.ListArray.from_arrays(np.arange(0, n * RANGES + 1, RANGES, dtype=np.int32), spread.ravel())],
                ["doc_id", "n_shingles", "set_key", "spread"])

    return docs.mapInArrow(rows, "doc_id long, n_shingles long, set_key long, spread array<int>")


def _frequencies(docs: DataFrame, words: int) -> np.ndarray:
    """In how many documents the n-grams of each counter occur (a table of fixed size)."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for _, grams in shingles(*text_bytes(batch["text"]), words):
                np.add.at(total, grams >> np.uint64(46), 1)
        parts = np.minimum(total, 2**31 - 1).astype(np.int32).reshape(-1, SLICE)
        yield pa.RecordBatch.from_arrays([pa.array(range(len(parts)), pa.int32()), pa.array([p.tobytes() for p in parts])],
                                         ["slice", "counts"])

    def add(table: pa.Table) -> pa.Table:
        total = np.zeros(SLICE, np.int64)
        for part in table["counts"]:
            total += np.frombuffer(part.as_buffer(), np.int32)
        return pa.table({"slice": table["slice"][:1], "counts": [np.minimum(total, 2**31 - 1).astype(np.int32).tobytes()]})

    kind = "slice int, counts binary"
    found = docs.select("text").mapInArrow(count, kind).groupBy("slice").applyInArrow(add, kind).collect()
    out = np.zeros((COUNTERS // SLICE, SLICE), np.int32)
    for row in found:
        out[row["slice"]] = np.frombuffer(row["counts"], np.int32)
    return out.ravel()


def _prefixes(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The rarest n-grams of each set, as many as any linked set must meet."""
    known = docs.sparkSession.sparkContext.broadcast(_frequencies(docs, words))

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = known.value
        for batch in batches:
            out = []
            for k, grams in shingles(*text_bytes(batch["text"]), words):
                n = len(grams)
                length = n + (-percent * n // 100) + 1
                order = np.argsort(counts[grams >> np.uint64(46)], kind="stable")[:length]
                key = mix(np.add.reduce(mix(grams ^ np.uint64(0x5BD1E995)), keepdims=True) + np.uint64(n))
                out.append((grams[order], np.repeat(key, length), np.full(length, n), np.arange(length)))
            if out:
                gram, key, size, at = map(np.concatenate, zip(*out, strict=True))
                yield pa.RecordBatch.from_arrays([pa.array(gram.view(np.int64)), pa.array(key.view(np.int64)),
                                                  pa.array(size.astype(np.int32)), pa.array(at.astype(np.int32))],
                                                 ["gram", "set_key", "size", "at"])

    return docs.select("text").mapInArrow(rows, "gram long, set_key long, size int, at int")


def _may_link(a: str, b: str, percent: int) -> Column:
    """Length and positional filter, for the first n-gram that two ordered sets share."""
    size_a, size_b, at_a, at_b = (F.col(x) for x in (f"{a}.size", f"{b}.size", f"{a}.at", f"{b}.at"))
    return ((100 * F.least(size_a, size_b) >= percent * F.greatest(size_a, size_b))
            & (1 + F.least(size_a - at_a - 1, size_b - at_b - 1) >= shared_at_least(size_a, size_b, percent)))


def _links(pairs: DataFrame, sets: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (of set keys a, b) whose sets link, as pairs of document ids.

    Counts by hash range bound what the sets can share (the suffix filter); the texts
    of the pairs that pass are compared.
    """
    def side(name: str) -> DataFrame:
        return sets.select(F.col("set_key").alias(name), F.col("doc_id").alias(f"{name}_id"),
                           F.col("n_shingles").alias(f"{name}_size"), F.col("spread").alias(f"{name}_spread"))

    def text(name: str) -> DataFrame:
        return texts.select(F.col("doc_id").alias(f"{name}_id"), F.col("text").alias(f"{name}_text"))

    apart = F.aggregate(F.zip_with("a_spread", "b_spread", lambda x, y: F.abs(x - y)), F.lit(0), lambda s, x: s + x)
    total = F.col("a_size") + F.col("b_size")
    near = (pairs.distinct().join(side("a"), "a").join(side("b"), "b")
            .where(total - apart >= 2 * shared_at_least(F.col("a_size"), F.col("b_size"), percent))
            .select("a_id", "b_id").join(text("a"), "a_id").join(text("b"), "b_id"))

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (dict(shingles(*text_bytes(batch[f"{x}_text"]), words)) for x in "ab")
            keep = []
            for k in range(len(batch)):
                both = len(np.intersect1d(left[k], right[k], assume_unique=True))
                keep.append(both >= shared_at_least(len(left[k]), len(right[k]), percent))
            yield batch.select(["a_id", "b_id"]).filter(pa.array(keep, pa.bool_())).rename_columns(["a", "b"])

    return near.mapInArrow(compare, "a long, b long")


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_shingles, component_id.

    ``component_id`` is the smallest doc_id that links reach, the document itself
    included. Words are what stands between ASCII white space, A-Z in lower case. A
    text of fewer words than ``words`` has one n-gram, all of its words. A null text,
    or one without words, has none and links with nothing. Other columns are ignored.
    A row that is repeated is returned as often; rows without a doc_id are left out.
    """
    docs = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    sets = staged(_sets(docs, words), "sets")
    distinct = sets.where("n_shingles > 0").groupBy("set_key").agg(
        F.min_by(F.struct("doc_id", "n_shingles", "spread"), "doc_id").alias("x")).select("set_key", "x.*")
    distinct = staged(distinct, "distinct-sets")

    prefixes = staged(_prefixes(docs, words, percent), "prefixes")
    shared = (prefixes.groupBy("gram").agg(F.min("set_key").alias("x"), F.max("set_key").alias("y"))
              .where("x <> y").select("gram"))
    groups = prefixes.join(shared, "gram").distinct()
    groups = staged(groups, "groups")
    hubs = groups.groupBy("gram").agg(F.min(F.struct("at", "size", "set_key")).alias("hub"))
    members = groups.join(hubs, "gram").select("gram", F.struct("at", "size", "set_key").alias("own"), "hub")
    ids = groups.select("set_key").distinct().join(distinct, "set_key").select("doc_id")
    texts = staged(docs.join(ids, "doc_id", "left_semi").dropDuplicates(["doc_id"]), "texts")

    def pairs(rows: DataFrame, a: str, b: str) -> DataFrame:
        return (rows.where(_may_link(a, b, percent))
                .select(F.least(f"{a}.set_key", f"{b}.set_key").alias("a"),
                        F.greatest(f"{a}.set_key", f"{b}.set_key").alias("b")).where("a <> b"))

    links = staged(_links(pairs(members, "own", "hub"), distinct, texts, words, percent), "hub-links")
    of = distinct.select("set_key", "doc_id").join(
        connected_components(links).withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "set_key", F.coalesce("component", "doc_id").alias("component"))
    placed = (members.join(of.toDF("own_key", "own_part"), F.col("own.set_key") == F.col("own_key"))
              .join(of.toDF("hub_key", "hub_part"), F.col("hub.set_key") == F.col("hub_key"))
              .select("gram", "own", "hub", "own_part", "hub_part"))
    placed = staged(placed, "placed")
    apart = placed.where("own_part <> hub_part").select("gram", F.col("own").alias("one"), F.col("own_part").alias("one_part"))
    rest = apart.join(placed.where("own.set_key <> hub.set_key"),
                      (apart["gram"] == placed["gram"]) & (F.col("one_part") != F.col("own_part"))
                      & _may_link("one", "own", percent))
    more = _links(pairs(rest, "one", "own"), distinct, texts, words, percent)
    parts = connected_components(links.union(more)).withColumnRenamed("node", "first_id")
    first = distinct.select("set_key", F.col("doc_id").alias("first_id")).join(parts, "first_id", "left").select(
        "set_key", F.coalesce("component", "first_id").alias("component_id"))
    return sets.join(first, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
