"""Sinks: whole-table replace, partition replace, idempotent append and export."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridwork.operators.relational import partition_column_last
from gridwork.session import checkpoint_root

OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"
# The partition column of tables that are filled batch by batch.
BATCH = "batch"
MIN_PARTITION_SIZE = "spark.sql.adaptive.coalescePartitions.minPartitionSize"

# The smallest write task adaptive execution may form for a partitioned write. Rows of
# one partition value share one shuffle partition, so more tasks never mean more files;
# a small floor lets a write of many small folders run on every core instead of one.
PARTITIONED_WRITE_MIN_TASK = "16KB"
# A new table's partitions are registered without measuring their files, which would list every folder once more.
FAST_STATS = "spark.sql.hive.gatherFastStats"
# On a local disk Hadoop keeps a checksum file beside each file, which costs a folder of few rows a quarter of its time.
# Parquet pages carry checksums of their own. Other file systems do not read these settings.
NO_CHECKSUM_FILES = {"fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem", "fs.file.impl.disable.cache": "true"}

# CSV options under which a written value reads back unchanged: RFC 4180 quoting,
# NULL as an empty field, and no trimming of leading or trailing spaces.
CSV_ROUND_TRIP = {
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def overwrite_table(df: DataFrame, table: str) -> None:
    """Replaces a managed Parquet table whole."""
    df.write.mode("overwrite").format("parquet").saveAsTable(table)


def _as_list(cols: Sequence[str] | str) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def _balanced(df: DataFrame, parts: list[str]) -> DataFrame:
    # Rows of one partition value go to few tasks (few files per folder); adaptive
    # execution splits a value that holds too many rows across several tasks.
    return df.hint("rebalance", *parts)


@contextmanager
def session_conf(spark: SparkSession, **settings: str) -> Iterator[None]:
    """Sets session settings for the statements inside the block, restoring them after."""
    previous = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def _partitioned_write(spark: SparkSession, **settings: str):
    return session_conf(spark, **{MIN_PARTITION_SIZE: PARTITIONED_WRITE_MIN_TASK, FAST_STATS: "false"}, **NO_CHECKSUM_FILES, **settings)


def overwrite_partitions(spark: SparkSession, df: DataFrame, table: str, by: Sequence[str] | str) -> None:
    """Creates the table partitioned by ``by`` if absent; otherwise replaces only the partitions in ``df``.

    The session's overwrite mode is switched to dynamic for the insert and restored after,
    because the write option alone is ignored by ``insertInto``.
    """
    parts = _as_list(by)
    if not spark.catalog.tableExists(table):
        with _partitioned_write(spark):
            (_balanced(partition_column_last(df, parts), parts)
             .write.format("parquet").partitionBy(*parts).saveAsTable(table))
        return
    ordered = df.select(*spark.table(table).columns)     # insertInto is positional
    with _partitioned_write(spark, **{OVERWRITE_MODE: "dynamic"}):
        _balanced(ordered, parts).write.insertInto(table, overwrite=True)


def _partition_spec(by: str, value) -> str:
    literal = f"'{value}'" if isinstance(value, str) else str(value)
    return f"PARTITION ({by} = {literal})"


def drop_partitions(spark: SparkSession, values: DataFrame, table: str, by: str, batch: int = 500) -> None:
    """Drops the ``by`` partitions that the one column of ``values`` lists, if they exist.

    Dropping is DDL, so the driver needs the values. It holds ``batch`` of them at a time,
    and the partitions they come from may be among those dropped.
    """
    checkpoint_root(spark)
    listed = values.distinct().checkpoint(eager=True).toLocalIterator()
    while some := [r[0] for r in islice(listed, batch)]:
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {', '.join(_partition_spec(by, v) for v in some)}")


def drop_and_append_partitions(spark: SparkSession, df: DataFrame, table: str, by: str) -> None:
    """Drops the ``by`` partitions present in ``df`` if they exist, then appends ``df``."""
    if not spark.catalog.tableExists(table):
        overwrite_partitions(spark, df, table, by)
        return
    # Partitions that do not exist are skipped by name; looking for them in the table would open every stored file.
    drop_partitions(spark, df.select(by).where(F.col(by).isNotNull()), table, by)
    ordered = df.select(*spark.table(table).columns)
    with _partitioned_write(spark):
        _balanced(ordered, [by]).write.insertInto(table, overwrite=False)


def create_table_as(spark: SparkSession, df: DataFrame, table: str) -> None:
    """Drops a table and rebuilds it from a query (``CREATE TABLE ... AS SELECT``)."""
    view = "__ctas_" + table.replace(".", "_")
    df.createOrReplaceTempView(view)
    try:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        spark.sql(f"CREATE TABLE {table} USING parquet AS SELECT * FROM {view}")
    finally:
        spark.catalog.dropTempView(view)


def without_known(rows: DataFrame, known: DataFrame, key: str = "doc_id") -> DataFrame:
    """Rows whose ``key`` is not in ``known``.

    ``known`` is first reduced to the keys of ``rows``. For a small batch that is a
    broadcast of the batch, so a long history is scanned but not shuffled.
    """
    met = known.select(key).join(rows.select(key).distinct(), key, "left_semi")
    return rows.join(met, key, "left_anti")


def append_master(spark: SparkSession, rows: DataFrame, table: str, key: str = "doc_id",
                  known: DataFrame | None = None) -> DataFrame:
    """Appends the rows whose ``key`` the master (and ``known``) does not hold yet.

    Idempotent: replaying the same documents adds nothing. Returns the rows that were new.
    """
    new = rows
    if spark.catalog.tableExists(table):
        # Another session (a streaming micro-batch) may have appended since this one listed the files.
        spark.catalog.refreshTable(table)
        new = without_known(new, spark.table(table), key)
    if known is not None:
        new = without_known(new, known, key)
    if spark.catalog.tableExists(table):
        new.select(*spark.table(table).columns).write.insertInto(table, overwrite=False)
    else:
        new.write.format("parquet").saveAsTable(table)
    return new


def store_batch(spark: SparkSession, rows: DataFrame, table: str, batch: int) -> None:
    """Stores a numbered batch in a partition of its own, in place of what an earlier attempt left there.

    Nothing that is stored already is read or listed, so a batch costs the same however
    long the table is.
    """
    if not spark.catalog.tableExists(table):
        (rows.limit(0).withColumn(BATCH, F.lit(batch).cast("long"))
         .write.format("parquet").partitionBy(BATCH).saveAsTable(table))
    columns = [c for c in spark.table(table).columns if c != BATCH]
    spark.sql(f"INSERT OVERWRITE {table} PARTITION ({BATCH} = {batch}) SELECT * FROM {{rows}}", rows=rows.select(*columns))


def export_master(df: DataFrame, path: str) -> None:
    """Publishes a table as a CSV folder with a header row that spreadsheets open."""
    (df.select(*[F.col(c).cast("string") for c in df.columns])
     .write.mode("overwrite").options(**CSV_ROUND_TRIP).csv(path, header=True))


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Reads an exported CSV folder back, every value as text.

    A field without quotes is NULL and a quoted empty one is empty text. The reader
    tells them apart only if NULL has a marker that no text holds.
    """
    options = CSV_ROUND_TRIP | {"nullValue": "\uffff", "emptyValue": ""}
    return spark.read.options(**options).csv(path, header=True, multiLine=True)
