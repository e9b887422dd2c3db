"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gridwork.session import work_folder


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as compressed Parquet and read back.

    This cuts the lineage: a lost executor costs a re-read, and several readers
    share one computation.
    """
    path = work_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
