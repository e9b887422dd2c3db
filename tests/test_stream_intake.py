"""Streams that stop inside a micro-batch end with the same tables as a batch run, and never read what is stored."""

import pytest
from pyspark.sql import functions as F

from gridwork.jobs import table
from gridwork.session import work_folder
from gridwork.streaming import intake
from gridwork.tables import writes
from tests.helpers import assert_same_rows, spark_rows

TABLES = {"workbook": ["abb_master", "barton_master", "workbook_rejects", "workbook_routes"],
          "inspection": ["inspection_master", "inspection_rejects", "inspection_routes"]}


def arriving(spark, folder, kind):
    """The given documents as files that arrive one by one. The first file comes again under another name at the end."""
    rows = table(spark, folder, "workbook_files" if kind == "workbook" else "inspection_texts")
    if kind == "workbook":
        cells = table(spark, folder, "workbook_cells").groupBy("doc_id").agg(F.collect_list(F.struct("address", "text", "num")).alias("cells"))
        rows = rows.join(cells, "doc_id", "left")
    landing = work_folder(spark, "landing")
    parts = rows.randomSplit([0.4, 0.3, 0.3], seed=1)
    for part in [*parts, parts[0]]:
        part.coalesce(1).write.mode("append").parquet(landing)
    return rows.schema, landing


@pytest.mark.parametrize("kind,cut_at", [("workbook", "barton_master"), ("inspection", "inspection_rejects")])
def test_a_stream_cut_off_inside_a_batch_ends_like_a_batch_run(spark, odd, monkeypatch, kind, cut_at):
    batch, stream = intake.open_intake(spark), intake.open_intake(spark)
    if kind == "workbook":
        intake.take_workbooks(spark, batch, table(spark, odd, "workbook_files"), table(spark, odd, "workbook_cells"))
        start = intake.start_workbook_stream
    else:
        intake.take_reports(spark, batch, table(spark, odd, "inspection_texts"))
        start = intake.start_report_stream

    store = intake._store

    def cut_off(session, into, name, rows, number):
        store(session, into, name, rows, number)
        if number == 1 and name == cut_at:
            raise RuntimeError("cut off")

    def unread(*_):
        raise AssertionError("a micro-batch read what earlier ones stored")

    monkeypatch.setattr(writes, "without_known", unread)
    monkeypatch.setattr(intake, "_store", cut_off)
    schema, landing = arriving(spark, odd, kind)
    checkpoint = work_folder(spark, "stream-checkpoint")
    with pytest.raises(Exception, match="cut off"):
        start(spark, stream, landing, schema, checkpoint, max_files=1).awaitTermination()
    monkeypatch.setattr(intake, "_store", store)
    start(spark, stream, landing, schema, checkpoint, max_files=1).awaitTermination()

    for name in TABLES[kind]:
        for held in (batch, stream):
            spark.catalog.refreshTable(held.table(name))
        got = spark.table(stream.table(name))
        assert got.select(writes.BATCH).distinct().count() > 1
        assert_same_rows(got.drop(writes.BATCH), spark_rows(spark.table(batch.table(name))))


def test_a_stream_refuses_an_intake_of_batch_runs(spark, odd):
    held = intake.open_intake(spark)
    intake.take_reports(spark, held, table(spark, odd, "inspection_texts"))
    schema, landing = arriving(spark, odd, "inspection")
    with pytest.raises(ValueError, match="intake of its own"):
        intake.start_report_stream(spark, held, landing, schema, work_folder(spark, "stream-checkpoint"))
