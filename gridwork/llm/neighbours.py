"""Each document beside the one that follows it."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Text that one task holds at a time.
RANGE_BYTES = 1 << 22


def with_next(docs: DataFrame) -> DataFrame:
    """doc_id, text, and as next the text of the following document by id; after the last comes the first.

    Null texts count as empty. Rows that repeat an id follow each other in any order.
    Documents are dealt by ranges of ids of about RANGE_BYTES, however many there are; the
    first of each range also goes to the range before.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    n = 1 + (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // RANGE_BYTES
    cuts = np.unique(docs.approxQuantile("doc_id", [k / n for k in range(1, n)], 0.1 / n)) if n > 1 else np.empty(0)

    @F.arrow_udf("int")
    def part(ids: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(cuts, ids.to_numpy(zero_copy_only=False), "right").astype(np.int32))

    ids = docs.select("doc_id", part("doc_id").alias("part"))
    heads = [(r["part"], r["head"]) for r in ids.groupBy("part").agg(F.min("doc_id").alias("head")).orderBy("part").collect()]
    before = list(zip([h for _, h in heads], [p for p, _ in heads[-1:] + heads[:-1]], strict=True))
    own = docs.select(part("doc_id").alias("part"), "doc_id", "text", F.lit(False).alias("guest"))
    if before:
        # One row for each range. Of a repeated id, one row is the guest.
        guests = docs.join(F.broadcast(docs.sparkSession.createDataFrame(before, "doc_id long, part int")), "doc_id")
        own = own.union(guests.groupBy("part", "doc_id").agg(F.min("text").alias("text")).select("part", "doc_id", "text", F.lit(True)))

    def pairs(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("guest", "ascending"), ("doc_id", "ascending"), ("text", "ascending")])
        return pa.table({"doc_id": rows["doc_id"][:-1], "text": rows["text"][:-1], "next": rows["text"][1:]})

    return own.groupBy("part").applyInArrow(pairs, "doc_id long, text string, next string")
