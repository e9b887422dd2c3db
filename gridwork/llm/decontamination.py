"""Documents that hold items of a benchmark, also edited or paraphrased ones.

Each item's rarest word n-grams are its seeds. Where a document has a seed, the words
around it are aligned with the item (Smith-Waterman), and the score says how much of
the item the passage holds.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridwork.llm.arrays import LOWER, prefix_sums, runs, sequence_hashes, span_hashes, text_bytes, words

# N-grams are counted, and seeds looked up, in tables of fixed size.
COUNTERS, SLOTS = 1 << 18, 1 << 24
SIGNS = np.zeros(256, bool)
SIGNS[[*range(0, 48), *range(58, 65), *range(91, 97), *range(123, 128)]] = True
PAIRS = 128


def plain_words(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """First text number, then hash, text number and place of each word, without ASCII signs or case."""
    for at, data, bounds in runs(*text_bytes(pc.utf8_lower(texts))):
        clean = np.where(SIGNS[data], np.uint8(32), LOWER[data])
        starts, ends, text = words(clean, bounds)
        yield at, span_hashes(prefix_sums(clean), starts, ends), text, starts - bounds[text]


def _grams(hashes: np.ndarray, text: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """N-gram hashes that don't cross texts, and the place of their first words."""
    grams = sequence_hashes(hashes, n)
    at = np.flatnonzero(text[:len(grams)] == text[n - 1:]) if len(grams) else np.empty(0, np.int64)
    return grams[at], at


def _common(docs: DataFrame, n: int) -> np.ndarray:
    """How often the n-grams of each counter occur in the whole corpus."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for _, hashes, text, _ in plain_words(batch["text"]):
                total += np.bincount(_grams(hashes, text, n)[0] >> np.uint64(46), minlength=COUNTERS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(total[used])], ["slot", "n"])

    rows = docs.select("text").mapInArrow(count, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(COUNTERS, np.int64)
    out[rows["slot"].to_numpy()] = rows["n"].to_numpy()
    return out


def _item_grams(items: DataFrame, n: int, common: np.ndarray) -> DataFrame:
    """(gram, item_id, seen) for the n-grams of all items; an item of fewer words has none."""
    known = items.sparkSession.sparkContext.broadcast(common)

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = np.asarray(batch["item_id"])
            for at, hashes, text, _ in plain_words(batch["text"]):
                grams, first = _grams(hashes, text, n)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(grams.view(np.int64)), pa.array(ids[at + text[first]]), pa.array(known.value[grams >> np.uint64(46)])],
                    ["gram", "item_id", "seen"])

    return items.mapInArrow(rows, "gram long, item_id long, seen long").distinct()


def align(item: np.ndarray, passage: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Best local alignment scores of many pairs at once: words +1 if equal, else -1; gaps -1.

    Rows are hashes of words; 0 pads items and 1 pads passages. ``sizes`` are the
    items' word counts, by which the scores are divided.
    """
    column = np.arange(passage.shape[1] + 1)
    row = np.zeros((len(item), len(column)), np.int32)
    best = np.zeros(len(item), np.int32)
    for k in range(item.shape[1]):
        new = np.zeros_like(row)
        new[:, 1:] = np.maximum(row[:, :-1] + np.where(passage == item[:, k:k + 1], 1, -1), row[:, 1:] - 1)
        # A gap in the item costs one a word: the best start to the left, less the distance.
        row = np.maximum(np.maximum.accumulate(np.maximum(new, 0) + column, axis=1) - column, 0)
        best = np.maximum(best, row.max(axis=1))
    return best / np.maximum(sizes, 1)


def find_leaks(docs: DataFrame, items: DataFrame, threshold: float = 0.5, words_each: int = 3) -> DataFrame:
    """(doc_id, item_id, score) for each document that holds at least ``threshold`` of an item.

    ``docs`` has doc_id and text, ``items`` item_id and text; other columns are ignored.
    Case and ASCII signs don't count. The rarer half of an item's n-grams are its seeds,
    rarity being relative, so that a widely leaked item keeps its seeds. Null texts, and
    items of fewer than ``words_each`` words, match nothing. Rows without an id are left out.
    """
    docs = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    items = items.where("item_id IS NOT NULL AND text IS NOT NULL").select(F.col("item_id").cast("long").alias("item_id"), "text").distinct()
    rare = Window.partitionBy("item_id").orderBy("seen", "gram")
    seeds = (_item_grams(items, words_each, _common(docs, words_each))
             .withColumn("rank", F.percent_rank().over(rare)).where("rank <= 0.5").select("gram", "item_id"))
    slots = (seeds.select(F.shiftrightunsigned("gram", 40).cast("int").alias("slot"))
             .groupBy((F.col("slot") / 64).cast("int").alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, slot % 64)")).alias("bits")).toArrow())
    bitmap = np.zeros(SLOTS // 64, np.int64)
    bitmap[slots["word"].to_numpy()] = slots["bits"].to_numpy()
    longest = items.agg(F.max(F.size(F.split("text", r"[\s\p{Punct}]+")))).first()[0] or 0
    known = docs.sparkSession.sparkContext.broadcast(np.unpackbits(bitmap.view(np.uint8), bitorder="little").astype(bool))

    def near_seeds(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The words within an item's length of each seed, in passages of at most four lengths."""
        for batch in batches:
            ids, grams_out, doc_out, passages = np.asarray(batch["doc_id"]), [], [], []
            for at, hashes, text, _ in plain_words(batch["text"]):
                grams, first = _grams(hashes, text, words_each)
                hit = np.flatnonzero(known.value[grams >> np.uint64(40)])
                grams, first = grams[hit], first[hit]
                edges = np.searchsorted(text, [text[first], text[first] + 1])
                cell = first // (2 * longest + 1)
                for k in np.flatnonzero(np.append(True, (cell[1:] != cell[:-1]) | (text[first[1:]] != text[first[:-1]]))) if len(hit) else ():
                    same = np.flatnonzero((cell == cell[k]) & (text[first] == text[first[k]]))
                    a = max(edges[0, k], first[same[0]] - longest)
                    b = min(edges[1, k], first[same[-1]] + longest + words_each)
                    passage = hashes[a:b].tobytes()
                    grams_out.extend(np.unique(grams[same]).view(np.int64).tolist())
                    more = len(grams_out) - len(passages)
                    doc_out.extend([int(ids[at + text[first[k]]])] * more)
                    passages.extend([passage] * more)
            yield pa.RecordBatch.from_arrays([pa.array(grams_out, pa.int64()), pa.array(doc_out, pa.int64()), pa.array(passages, pa.binary())],
                                             ["gram", "doc_id", "passage"])

    def item_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = [b""] * len(batch)
            for at, found, text, _ in plain_words(batch["text"]):
                for k in np.unique(text):
                    hashes[at + k] = found[text == k].tobytes()
            yield pa.RecordBatch.from_arrays([batch["item_id"], pa.array(hashes, pa.binary())], ["item_id", "item"])

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), PAIRS):
                part = batch.slice(at, PAIRS)
                sides = []
                for name, pad in (("item", 0), ("passage", 1)):
                    rows = [np.frombuffer(x.as_buffer(), np.uint64) for x in part[name]]
                    out = np.full((len(rows), max(map(len, rows))), pad, np.uint64)
                    for row, values in zip(out, rows, strict=True):
                        row[:len(values)] = values
                    sides.append(out)
                size = np.array([len(x.as_buffer()) // 8 for x in part["item"]])
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["item_id"], pa.array(align(*sides, size))],
                                                 ["doc_id", "item_id", "score"])

    pairs = (docs.mapInArrow(near_seeds, "gram long, doc_id long, passage binary").join(seeds, "gram")
             .select("doc_id", "item_id", "passage").distinct()
             .join(items.mapInArrow(item_words, "item_id long, item binary"), "item_id"))
    return (pairs.mapInArrow(scored, "doc_id long, item_id long, score double").where(F.col("score") >= threshold)
            .groupBy("doc_id", "item_id").agg(F.max("score").alias("score")))
