"""Runnable jobs: each takes a session and a folder of Parquet tables and returns a DataFrame.

The folder holds one ``<name>.parquet`` per table (racing deliveries with their
``file_date``, decoded workbooks and decoded text reports).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
