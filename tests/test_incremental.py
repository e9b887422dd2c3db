"""Deliveries taken one by one, and small helpers with expected values written out."""

import re
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import unquote, urlparse

import pytest
from pyspark.sql import functions as F

from gridwork.functions.columns import address_col, column_letters
from gridwork.jobs import racing as jobs
from gridwork.jobs import table
from gridwork.operators import relational as rel
from gridwork.plans import racing
from gridwork.session import work_folder
from gridwork.tables import catalog, writes


def rows(df):
    return sorted(map(tuple, df.select(sorted(df.columns)).collect()), key=repr)


def test_standings_after_each_delivery(spark, sf0001):
    dates = [r[0] for r in table(spark, sf0001, "results").select("file_date").distinct().orderBy("file_date").collect()]
    layers = jobs.fresh_layers(spark, "in-turn")
    jobs.store_state(spark, layers, sf0001, dates[-2])
    past = None
    for d in dates[-2:]:
        out = {r.table_name: r for r in jobs.process_delivery(spark, sf0001, d, layers=layers).collect()}
        history = {n: df.where(F.col("file_date") <= d) for n, df in jobs.shaped(spark, sf0001).items()}
        rr = racing.history_race_results(history)
        drivers = spark.table(layers.table("presentation", "driver_standings"))
        assert rows(drivers) == rows(racing.driver_standings(rr))
        assert rows(spark.table(layers.table("presentation", "constructor_standings"))) == rows(racing.constructor_standings(rr))
        assert out["results"].rows_written == rel.filter_delivery(table(spark, sf0001, "results"), d).count() > 0
        assert out["race_results"].row_count == rr.count()
        assert 0 < out["driver_standings"].rows_written < out["driver_standings"].row_count
        past = out
    again = jobs.process_delivery(spark, sf0001, dates[-1], layers=layers).collect()
    assert {r.table_name: r for r in again} == past


def test_race_folders_hold_no_checksum_files(spark):
    layers = jobs.fresh_layers(spark, "folders")
    catalog.ensure_layer(spark, layers, "processed")
    name, races = layers.table("processed", "races_run"), spark.range(20).selectExpr("id AS x", "id % 4 AS race_id")
    for df in (races, races.where("race_id < 2").withColumn("x", F.col("x") + 100)):
        writes.overwrite_partitions(spark, df, name, "race_id")
        folders = {Path(unquote(urlparse(f).path)).parent for f in spark.table(name).inputFiles()}
        assert len(folders) == 4 and not [f for folder in folders for f in folder.glob(".*.crc")]
    assert rows(spark.table(name)) == sorted(((r, x + 100 * (r < 2)) for x in range(20) for r in [x % 4]), key=repr)
    assert spark.conf.get("fs.file.impl", None) is None


def test_drop_and_append_opens_no_stored_race(spark):
    layers = jobs.fresh_layers(spark, "dropped")
    catalog.ensure_layer(spark, layers, "processed")
    name, given = layers.table("processed", "races_run"), spark.range(20).selectExpr("id AS x", "id % 4 AS race_id")
    writes.drop_and_append_partitions(spark, given, name, "race_id")
    files = {f: Path(unquote(urlparse(f).path)) for f in spark.table(name).inputFiles()}
    untouched = next(p for f, p in files.items() if "race_id=3" in f)
    kept = untouched.read_bytes()
    untouched.write_bytes(b"damaged for this test")     # made up, so that any read of this race fails
    again = spark.createDataFrame([(100, 1), (101, 1), (102, 9)], "x long, race_id long")
    writes.drop_and_append_partitions(spark, again, name, "race_id")
    untouched.write_bytes(kept)
    spark.catalog.refreshTable(name)
    assert rows(spark.table(name)) == sorted([(x % 4, x) for x in range(20) if x % 4 != 1] + [(1, 100), (1, 101), (9, 102)], key=repr)


def test_a_withdrawn_delivery_leaves_no_trace(spark, sf0001):
    d, rest = jobs.latest_delivery(spark, sf0001), work_folder(spark, "other-deliveries")
    for name in jobs.LOAD_ORDER:
        table(spark, sf0001, name).where(F.col("file_date") != d).write.parquet(f"{rest}/{name}.parquet")
    layers, without = jobs.fresh_layers(spark, "with"), jobs.fresh_layers(spark, "without")
    jobs.store_state(spark, without, rest, None)
    jobs.store_state(spark, layers, sf0001, None)
    tables = [("processed", n) for n in jobs.LOAD_ORDER] + [("presentation", n) for n in ("race_results", "driver_standings", "constructor_standings")]

    def stored(where):
        found = {}
        for t in tables:
            spark.catalog.refreshTable(where.table(*t))
            df = spark.table(where.table(*t))
            found[t[1]] = rows(df.drop("ingestion_date", "create_date"))
        return found

    full = stored(layers)
    out = {r.table_name: (r.rows_before, r.rows_after) for r in jobs.withdraw_delivery(spark, sf0001, d, layers=layers).collect()}
    want = stored(without)
    assert stored(layers) == want
    assert out == {name: (len(full[name]), len(want[name])) for _, name in tables} and out["results"][0] > out["results"][1]
    jobs.process_delivery(spark, sf0001, d, layers=layers)
    again = stored(layers)
    # Later deliveries brought snapshots but no results, so only these are as before.
    assert all(again[name] == full[name] for name in full if name not in ("circuits", "races", "constructors", "drivers"))


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_one_delivery_opens_its_race_folders_only(spark, sf0001):
    d = jobs.latest_delivery(spark, sf0001)
    layers = jobs.fresh_layers(spark, "pruned")
    jobs.race_results(spark, sf0001, d).count()
    for name, df in jobs.shaped(spark, sf0001).items():
        racing.store_dataset(spark, layers, name, rel.filter_delivery(df, d))
    found = racing.race_results_for_delivery(spark, layers, d)
    assert "dynamicpruningexpression(race_id" in physical_plan(found)
    assert found.count() == rel.filter_delivery(jobs.race_results(spark, sf0001, d), d).count() > 0


def test_standings_do_not_read_stored_races_one_table_at_a_time(spark, sf0001, monkeypatch):
    d, read = jobs.latest_delivery(spark, sf0001), []
    for name in ("driver_standings", "constructor_standings"):
        standings = getattr(racing, name)
        monkeypatch.setattr(racing, name, lambda df, own=standings: read.append(df.inputFiles()) or own(df))
    layers = jobs.fresh_layers(spark, "read-once")
    jobs.store_state(spark, layers, sf0001, None)
    assert len(read) == 2
    racing.refresh_standings(spark, layers, d)
    assert len(read) == 4
    jobs.withdraw_delivery(spark, sf0001, d, layers=layers)
    assert len(read) == 6 and not [f for files in read for f in files if layers.presentation in f]


def test_one_delivery_of_race_results_opens_its_race_folders_only(spark, sf0001):
    found = jobs.race_results(spark, sf0001)
    assert "dynamicpruningexpression(race_id" in physical_plan(found) and found.count() > 0


def test_a_delivery_sent_again_in_part_keeps_its_other_races(spark):
    layers = jobs.fresh_layers(spark, "again")
    table_name = layers.table("processed", "results")
    catalog.ensure_layer(spark, layers, "processed")
    kind = "points double, file_date string, race_id long"
    racing.store_races(spark, spark.createDataFrame([(1.0, "2026-01-01", 1), (2.0, "2026-01-01", 2)], kind), table_name)
    racing.store_races(spark, spark.createDataFrame([(3.0, "2026-01-01", 2)], kind), table_name)
    racing.store_races(spark, spark.createDataFrame([(4.0, "2026-02-01", 3)], kind), table_name)
    assert rows(racing.delivered_rows(spark, table_name, "2026-01-01").select("race_id", "points")) == [(1.0, 1), (3.0, 2)]


def test_lap_pace_shuffles_laps_once_and_does_not_sort_them(spark, sf0001):
    plan = physical_plan(jobs.lap_time_pace(spark, sf0001))
    assert len(re.findall(r"Exchange hashpartitioning\(race_id#\w+, driver_id", plan)) == 1
    # What is sorted to find the latest delivery has been reduced to one row per race and delivery.
    assert plan.count("Sort [") == 2 and plan.rindex("Sort [") < plan.index("Filter (__rows")


def test_tables_of_many_folders_are_listed_in_few_tasks(spark):
    layers = jobs.fresh_layers(spark, "folders")
    catalog.ensure_layer(spark, layers, "processed")
    name, sc = layers.table("processed", "folders"), spark.sparkContext
    writes.overwrite_partitions(spark, spark.range(80).select(F.lit(1).alias("n"), F.col("id").alias("race_id")), name, "race_id")
    sc.setJobGroup("listing", "reads a table of 80 folders")
    assert spark.table(name).count() == 80
    status = sc.statusTracker()
    stages = [status.getStageInfo(s) for j in status.getJobIdsForGroup("listing") for s in status.getJobInfo(j).stageIds]
    assert 0 < max(s.numTasks for s in stages if s) < 80


def test_latest_versions_and_their_tasks(spark):
    given = spark.createDataFrame([(1, "a", 1), (1, "b", 2), (1, "b", 2), (None, "a", 3), (None, "c", 4), (2, "a", 5), (3, None, 6), (1, "a", 7)],
                                  "k long, file_date string, n long")
    assert rows(rel.latest_per_key(given, "k").select("n")) == [(2,), (2,), (4,), (5,)]
    # Tasks grow in number with the rows, beyond the session's shuffle partitions.
    assert rel.spread(given, 5_000, "k", per_task=100).rdd.getNumPartitions() == 50
    assert rel.spread(given, 500, "k", per_task=100).rdd.getNumPartitions() <= 8


def test_column_letters_and_back(spark):
    known = {1: "A", 26: "Z", 27: "AA", 702: "ZZ", 703: "AAA", 16384: "XFD"}
    df = spark.createDataFrame([(n,) for n in known], "n int").select("n", column_letters("n").alias("letters"))
    assert {r.n: r.letters for r in df.collect()} == known
    assert df.where(address_col(F.concat("letters", F.lit("7"))) != F.col("n")).count() == 0


def test_export_keeps_empty_text_apart_from_null(spark):
    given = spark.createDataFrame([("a", "", None), ("b", 'x, "y"\nz', " "), ("", None, "")], "k string, x string, y string")
    path = work_folder(spark, "export-test")
    writes.export_master(given, path)
    assert rows(writes.read_export(spark, path)) == rows(given)


def test_a_cluster_needs_a_shared_folder():
    def session(master):
        set_ = []
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: set_[-1] if set_ else None, setCheckpointDir=set_.append)
        return SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda *_: None))

    local = session("local[4]")
    assert work_folder(local, "x").rsplit("/gridwork/", 1)[0] == work_folder(local, "y").rsplit("/gridwork/", 1)[0]
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        work_folder(session("spark://host:7077"), "x")
