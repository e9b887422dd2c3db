"""Layered catalog namespaces and table management.

The racing data lives in three namespaces: raw (external tables over the
delivered files), processed (typed, renamed tables) and presentation (marts).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from gridwork.session import bound_listing
from gridwork.sources.deliveries import DATASETS, Delivery


@dataclass(frozen=True)
class Layers:
    """Names and storage roots of the three namespaces."""
    root: str
    raw: str = "raw"
    processed: str = "processed"
    presentation: str = "presentation"

    def table(self, layer: str, name: str) -> str:
        return f"{getattr(self, layer)}.{name}"

    def location(self, layer: str) -> str:
        return f"{self.root.rstrip('/')}/{getattr(self, layer)}"


def ensure_layer(spark: SparkSession, layers: Layers, layer: str) -> None:
    """Creates a namespace if it is absent."""
    bound_listing(spark)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {getattr(layers, layer)} "
              f"LOCATION '{layers.location(layer)}'")


def reset_layers(spark: SparkSession, layers: Layers, names=("processed", "presentation")) -> None:
    """Drops the named namespaces with their tables and creates them empty."""
    for layer in names:
        spark.sql(f"DROP DATABASE IF EXISTS {getattr(layers, layer)} CASCADE")
        ensure_layer(spark, layers, layer)


def register_raw_tables(spark: SparkSession, layers: Layers, delivery: Delivery) -> list[str]:
    """Drops and declares one external table per dataset over a delivery's files.

    The declared types are the ingestion schemas, so raw and processed reads agree.
    """
    ensure_layer(spark, layers, "raw")
    names = []
    for name, spec in DATASETS.items():
        table = layers.table("raw", name)
        options = {"path": delivery.path(name)}
        if spec.fmt.startswith("csv"):
            provider = "csv"
            options["header"] = "true" if spec.fmt == "csv_header" else "false"
        else:
            provider = "json"
            if spec.fmt == "json_multiline":
                options["multiLine"] = "true"
        opts = ", ".join(f"{k} '{v}'" for k, v in options.items())
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        spark.sql(f"CREATE TABLE {table} ({spec.schema}) USING {provider} OPTIONS ({opts})")
        names.append(table)
    return names


CATALOG_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("ordinal", T.IntegerType()),
    T.StructField("data_type", T.StringType()),
    T.StructField("is_partition", T.BooleanType()),
])


def describe_layer(spark: SparkSession, database: str, tables=None) -> DataFrame:
    """One row per column of each table of a namespace, in stored order.

    This is catalog metadata (a few rows per table), read through the catalog API.
    """
    rows = []
    names = tables or sorted(t.name for t in spark.catalog.listTables(database) if not t.isTemporary)
    for name in names:
        for i, col in enumerate(spark.catalog.listColumns(name, database), start=1):
            rows.append((name, col.name, i, col.dataType.lower(), bool(col.isPartition)))
    return spark.createDataFrame(rows, CATALOG_SCHEMA)


