"""Corpus jobs over a folder of Parquet tables: ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridwork.jobs import table
from gridwork.llm import decontamination, html, packing, tokens, toxicity
from gridwork.llm.ngram_join import similar_documents
from gridwork.llm.passages import shared_passages
from gridwork.llm.repeats import remove_repeats
from gridwork.llm.sharding import shard
from gridwork.llm.vectors import gridded
from gridwork.llm.whitening import whiten

# A document counts as toxic from this score on.
TOXIC = 0.3


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Sequences of 2,048 to 16,384 bytes for a byte-level model, filled with all documents."""
    docs = table(spark, folder, "documents")
    return packing.pack(docs.select("doc_id", F.octet_length("text").alias("length")))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold at least half of a benchmark item, edited copies included."""
    return decontamination.find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of each web page, without what surrounds it."""
    return html.extract_text(table(spark, folder, "pages"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near copies: three-word shingles, 90 % alike."""
    return similar_documents(table(spark, folder, "documents"), words=3, percent=90)


def fuzzy_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 30 words or more that a document shares with an earlier one, at least 80 % alike."""
    return shared_passages(table(spark, folder, "documents"), min_words=30, likeness=0.8)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages that an earlier one holds."""
    return remove_repeats(table(spark, folder, "documents"), length=50, digest_only=True)


def token_counts(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Tokens per document, by a vocabulary file (byte_bpe_50k.json in TOKENIZER_DIR if not given)."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return tokens.count_tokens(table(spark, folder, "documents"), vocabulary, limit=512)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's toxicity. A quarter of the ids is held out of training, to measure accuracy."""
    docs = table(spark, folder, "documents")
    model = toxicity.fit(docs, training_labels(spark, folder))
    return (docs.select("doc_id", held_out("doc_id").alias("held_out"), toxicity.toxicity("text", model).alias("score"))
            .withColumn("predicted", (F.col("score") >= TOXIC).cast("int")))


def held_out(doc_id: str):
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "labels").where(~held_out("doc_id"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The documents in 16 shards of nearly equal size, with equal texts together."""
    placed = shard(table(spark, folder, "documents"), shards=16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), F.col("shard").cast("int").alias("shard"),
                         "slot", F.lit(None).cast("int").alias("grown_shard"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first four whitened components of every embedding, one row each."""
    found = whiten(gridded(table(spark, folder, "embeddings")), components=4)
    parts = found.select("vec_id", "n", "deviation", "identity_error", F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "part"))
    return parts.select("vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "part.whitened", "part.explained", "identity_error")
