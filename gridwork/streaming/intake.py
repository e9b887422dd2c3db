"""Document intake: route uploaded workbooks and text reports to masters or rejects, once per document.

The same plans serve two ways of taking documents:

* A batch run first leaves out what the routes table lists. Its appends to the masters,
  the rejects and, last, the routes each skip the documents that the table holds, so a
  run that was cut off is simply repeated.
* A stream remembers taken documents in its state store, so a micro-batch never reads
  what earlier ones stored. Each micro-batch has a partition of its own in every table.
  One that was cut off is repeated by Spark under the same number and replaces it.

The tables live in one catalog namespace whose files sit under the shared checkpoint
folder, so the driver and every executor see the same storage.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridwork.plans import inspections as ins
from gridwork.plans import workbooks as wb
from gridwork.plans.documents import REPORT_SUFFIX, WORKBOOK_SUFFIX, candidates
from gridwork.session import checkpoint_root, run_tag, work_folder
from gridwork.sources.files import stream_documents
from gridwork.sources.workbooks import decoded_documents, split_decoded
from gridwork.tables import writes

ROUTE_COLUMNS = ["doc_id", "report_name", "destination", "master_rows"]


@dataclass(frozen=True)
class Intake:
    """The namespace holding masters, rejects and routes of one intake."""
    database: str
    location: str

    def table(self, name: str) -> str:
        return f"{self.database}.{name}"


def open_intake(spark: SparkSession, database: str | None = None, location: str | None = None) -> Intake:
    """Creates the namespace if absent; a fresh one under the checkpoint folder by default."""
    database = database or f"intake_{run_tag()}"
    location = location or work_folder(spark, "intake")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    return Intake(database, location)


def _known(spark: SparkSession, table: str) -> DataFrame | None:
    if not spark.catalog.tableExists(table):
        return None
    spark.catalog.refreshTable(table)
    return spark.table(table).select("doc_id")


def _store(spark: SparkSession, intake: Intake, name: str, rows: DataFrame, batch: int | None) -> None:
    """Stores rows of a batch run, or those of a stream's numbered micro-batch."""
    if batch is None:
        writes.append_master(spark, rows, intake.table(name))
    else:
        writes.store_batch(spark, rows, intake.table(name), batch)


def _new_files(spark: SparkSession, files: DataFrame, suffix: str, routes: str, batch: int | None) -> DataFrame:
    """Candidates not yet taken, fixed by a reliable checkpoint. A stream has left the others out already."""
    checkpoint_root(spark)
    fresh = candidates(files, suffix)
    known = _known(spark, routes) if batch is None else None
    if known is not None:
        fresh = writes.without_known(fresh, known)
    return fresh.checkpoint(eager=True)


def take_workbooks(spark: SparkSession, intake: Intake, files: DataFrame, cells: DataFrame, batch: int | None = None) -> None:
    """Routes new workbooks to the ABB and Barton masters or the rejects. ``batch`` numbers a stream's micro-batch."""
    new = _new_files(spark, files, WORKBOOK_SUFFIX, intake.table("workbook_routes"), batch)
    if new.isEmpty():
        return
    their_cells = cells.join(new.select("doc_id"), "doc_id", "left_semi")
    corpus = wb.Corpus(spark, new, their_cells).fixed()
    _store(spark, intake, "abb_master", corpus.abb_master(), batch)
    _store(spark, intake, "barton_master", corpus.barton_master(), batch)
    _store(spark, intake, "workbook_rejects", corpus.rejects(), batch)
    _store(spark, intake, "workbook_routes", corpus.routes().select(*ROUTE_COLUMNS), batch)


def take_reports(spark: SparkSession, intake: Intake, texts: DataFrame, batch: int | None = None) -> None:
    """Routes new text reports to the inspection master or the rejects. ``batch`` numbers a stream's micro-batch."""
    new = _new_files(spark, texts, REPORT_SUFFIX, intake.table("inspection_routes"), batch)
    if new.isEmpty():
        return
    reports = ins.Reports(new).fixed()
    _store(spark, intake, "inspection_master", reports.master(), batch)
    _store(spark, intake, "inspection_rejects", reports.rejects(), batch)
    _store(spark, intake, "inspection_routes", reports.routes().select(*ROUTE_COLUMNS), batch)


def routes(spark: SparkSession, intake: Intake, kind: str) -> DataFrame:
    """The stored routes of ``kind`` ('workbook' or 'inspection')."""
    name = intake.table(f"{kind}_routes")
    spark.catalog.refreshTable(name)
    return spark.table(name).select(*ROUTE_COLUMNS)


# Streaming ---------------------------------------------------------------------------

# Ids of taken documents lie on the executors' disks, not in memory; a micro-batch saves its own ids only.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def _stream(spark: SparkSession, landing: str, schema, max_files: int) -> DataFrame:
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files)
            .parquet(landing))


def _start(spark: SparkSession, intake: Intake, documents: DataFrame, suffix: str, routes: str, take: Callable[[DataFrame, int], None],
           checkpoint: str, available_now: bool) -> StreamingQuery:
    """Hands each document to ``take`` once, in numbered micro-batches.

    The state store under ``checkpoint`` remembers the ids. It knows nothing of batch
    runs, so a stream needs an intake that none has filled.
    """
    if spark.catalog.tableExists(intake.table(routes)) and writes.BATCH not in spark.table(intake.table(routes)).columns:
        raise ValueError(f"{intake.database} was filled by batch runs; a stream needs an intake of its own")
    once = documents.where(F.col("path").endswith(suffix)).dropDuplicates(["doc_id"])
    writer = once.writeStream.foreachBatch(take).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    with writes.session_conf(spark, **STATE_STORE):
        return writer.start()


def start_workbook_stream(spark: SparkSession, intake: Intake, landing: str, schema, checkpoint: str,
                          max_files: int = 64, available_now: bool = True) -> StreamingQuery:
    """Takes decoded workbooks as Parquet files arrive in ``landing``.

    Each row is a workbook with its ``cells``, an array of (address, text, num), so a
    micro-batch reads no cells but its own. A stream that was stopped, even inside a
    micro-batch, resumes from ``checkpoint`` without loss or copies.
    """
    def take(df: DataFrame, batch: int) -> None:
        cells = df.select("doc_id", F.inline("cells"))
        take_workbooks(df.sparkSession, intake, df.drop("cells"), cells, batch)

    return _start(spark, intake, _stream(spark, landing, schema, max_files), WORKBOOK_SUFFIX, "workbook_routes", take, checkpoint, available_now)


def start_report_stream(spark: SparkSession, intake: Intake, landing: str, schema, checkpoint: str,
                        max_files: int = 64, available_now: bool = True) -> StreamingQuery:
    """Takes decoded text reports as Parquet files arrive in ``landing``, resuming like the workbook stream."""
    def take(df: DataFrame, batch: int) -> None:
        take_reports(df.sparkSession, intake, df, batch)

    return _start(spark, intake, _stream(spark, landing, schema, max_files), REPORT_SUFFIX, "inspection_routes", take, checkpoint, available_now)


def start_upload_stream(spark: SparkSession, intake: Intake, uploads: str, checkpoint: str,
                        max_files: int = 64, available_now: bool = True) -> StreamingQuery:
    """Takes ``.xlsx`` files as they are uploaded under ``uploads``, decoding each micro-batch's files.

    The cells of a micro-batch come from its own files, so no cell table is scanned.
    """
    def take(df: DataFrame, batch: int) -> None:
        files, cells = split_decoded(decoded_documents(df).checkpoint(eager=True))
        take_workbooks(df.sparkSession, intake, files, cells, batch)

    return _start(spark, intake, stream_documents(spark, uploads, WORKBOOK_SUFFIX, max_files), WORKBOOK_SUFFIX, "workbook_routes", take,
                  checkpoint, available_now)
