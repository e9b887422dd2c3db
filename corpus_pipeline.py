"""From raw documents to packed training sequences, one stage after the other.

Every stage takes (spark, docs, folder) and returns a DataFrame that is stored and
becomes the next stage's ``docs``. All but the last return the columns of documents.
``folder`` holds the tables that a stage needs besides (labels, benchmark).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridwork.jobs import table
from gridwork.llm import decontamination, packing, toxicity
from gridwork.llm.jobs import TOXIC, training_labels
from gridwork.llm.ngram_join import similar_documents
from gridwork.llm.repeats import remove_repeats
from gridwork.llm.staging import staged

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the documents that the toxicity classifier does not reject."""
    model = toxicity.fit(docs, training_labels(spark, folder))
    return docs.select(*COLUMNS).where(toxicity.toxicity("text", model) < TOXIC)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies."""
    later = similar_documents(docs, words=5, percent=80).where("doc_id <> component_id").select("doc_id")
    return docs.select(*COLUMNS).join(later, "doc_id", "left_anti")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cuts passages out of every document but the first that holds them."""
    kept = remove_repeats(docs, length=50, carried=("lang", "source"))
    return kept.withColumnRenamed("kept", "text").withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold half or more of a benchmark item."""
    leaks = decontamination.find_leaks(docs, table(spark, folder, "benchmark")).select("doc_id")
    return docs.select(*COLUMNS).join(leaks, "doc_id", "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packs the documents' bytes into sequences of a byte-level model."""
    return packing.pack(docs.select("doc_id", F.octet_length("text").alias("length")))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents of ``folder``, each stored before the next begins."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name)
    return docs
