"""Relational building blocks shared by the pipelines.

Each is a plain DataFrame transformation so that it composes with
``DataFrame.transform`` and leaves planning to Catalyst.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# Projections and filters ---------------------------------------------------

def partition_column_last(df: DataFrame, partition_cols: Sequence[str] | str) -> DataFrame:
    """Moves the partition columns to the end, the order a positional insert expects."""
    parts = [partition_cols] if isinstance(partition_cols, str) else list(partition_cols)
    return df.select(*[c for c in df.columns if c not in parts], *parts)


def filter_delivery(df: DataFrame, file_date: str) -> DataFrame:
    return df.where(F.col("file_date") == F.lit(file_date))


def filter_range(df: DataFrame, col: str, lo=None, hi=None) -> DataFrame:
    """Inclusive range, or one bound; NULL never qualifies."""
    cond = F.col(col).isNotNull()
    if lo is not None:
        cond = cond & (F.col(col) >= F.lit(lo))
    if hi is not None:
        cond = cond & (F.col(col) <= F.lit(hi))
    return df.where(cond)


# Joins --------------------------------------------------------------------

def join_dimensions(fact: DataFrame, dims: Sequence[tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """Inner-joins ``fact`` with each dimension on its key columns, in the given order.

    Rows without a match in a dimension drop out. Small dimensions are broadcast by
    adaptive execution from their measured size; large ones join by shuffle.
    """
    out = fact
    for dim, keys in dims:
        out = out.join(dim, list(keys))
    return out


def semi_join_leaders(df: DataFrame, ranked: DataFrame, key: str, rank_col: str, n: int) -> DataFrame:
    """Rows of ``df`` whose ``key`` is among the entities ranked ``n`` or better (ties kept)."""
    leaders = ranked.where(F.col(rank_col) <= n).select(key).where(F.col(key).isNotNull())
    return df.join(leaders, key, "left_semi")


# Aggregations -------------------------------------------------------------

def count_by_key(df: DataFrame, key: str, name: str = "count", descending: bool = True) -> DataFrame:
    counted = df.groupBy(key).agg(F.count(F.lit(1)).alias(name))
    return counted.orderBy(F.col(key).desc() if descending else F.col(key).asc())


def profile_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count, mean, sample stddev, min and max of each column, one row per column.

    All statistics are computed in one aggregation pass and unpivoted afterwards.
    """
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"{c}__n"), F.avg(x).alias(f"{c}__mean"),
                 F.stddev_samp(x).alias(f"{c}__stddev"), F.min(x).alias(f"{c}__min"),
                 F.max(x).alias(f"{c}__max")]
    wide = df.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__n").alias("n"),
                     F.col(f"{c}__mean").alias("mean"), F.col(f"{c}__stddev").alias("stddev"),
                     F.col(f"{c}__min").alias("min"), F.col(f"{c}__max").alias("max"))
            for c in cols]
    return wide.select(F.inline(F.array(*rows)))


def points_and_wins(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Total points and wins (``position = 1``; a NULL position is no win) per group."""
    return df.groupBy(*keys).agg(
        F.sum("points").cast("double").alias("total_points"),
        F.count_if(F.coalesce(F.col("position") == 1, F.lit(False))).cast("long").alias("wins"))


def score_summary(df: DataFrame, keys: Sequence[str], score: str = "calculated_points") -> DataFrame:
    """Rows, total and mean score per group."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_races"),
        F.sum(score).cast("long").alias("total_points"),
        F.avg(score).alias("avg_points"))


def having_min_count(summary: DataFrame, n: int, col: str = "total_races") -> DataFrame:
    """Keeps groups with strictly more than ``n`` rows."""
    return summary.where(F.col(col) > n)


# Windows and sorts --------------------------------------------------------

def rank_within(df: DataFrame, by: Sequence[str], order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Rank inside each ``by`` group; ties share a rank and leave a gap."""
    return df.withColumn(name, F.rank().over(Window.partitionBy(*by).orderBy(*order)))


def rank_overall(summary: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """Global rank over an aggregated input (one row per entity, so a single sorted partition is small)."""
    return summary.withColumn(name, F.rank().over(Window.orderBy(*order)))


def latest_per_key(df: DataFrame, key: str | Sequence[str], version: str = "file_date") -> DataFrame:
    """Rows whose ``version`` is the greatest of their key: the state after replaying versions in order.

    Keys and versions are first reduced to one row per pair. Rows of overtaken versions are
    then left out by an anti join, so only keys with several versions reach it. It is
    broadcast while these are few, and otherwise adaptive execution splits a key that
    holds a large share of the rows across tasks. Keys match NULL-safely, so a NULL key is
    a key of its own. Rows without a version are left out.
    """
    keys = [key] if isinstance(key, str) else list(key)
    # Spark sorts for the maximum of a text column, so rows are first reduced to the few versions per key by
    # hashing. The filter on their count keeps the optimizer from merging both aggregates into one that sorts all rows.
    versions = (df.where(F.col(version).isNotNull()).groupBy(*[F.col(k).alias(f"__{k}") for k in keys], F.col(version).alias("__version"))
                .agg(F.count("*").alias("__rows")).where("__rows > 0"))
    latest = versions.groupBy(*[f"__{k}" for k in keys]).agg(F.max("__version").alias("__latest"), F.count("*").alias("__held")).where("__held > 1")
    cond = [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in keys] + [F.col(version) < F.col("__latest")]
    return df.where(F.col(version).isNotNull()).join(latest, cond, "left_anti")


def spread(df: DataFrame, rows: int, *keys: str, per_task: int = 1_000_000) -> DataFrame:
    """Shuffles by ``keys`` into as many tasks as ``rows`` need, so that a task's memory doesn't grow with the table.

    Small tables keep the session's number of shuffle partitions, which adaptive execution may lower.
    """
    tasks = -(-rows // per_task)
    few = tasks <= int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(*keys) if few else df.repartition(tasks, *keys)
