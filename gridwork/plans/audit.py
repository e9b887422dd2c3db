"""Checks of deliveries for rows that later steps would lose, blank or count twice."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridwork.functions.columns import combine_date_time
from gridwork.operators.relational import spread
from gridwork.session import checkpoint_root

FACTS = ("results", "pit_stops", "lap_times", "qualifying")
# What facts refer to, and the delivered table that must hold it.
REFERENCES = {"race": ("raceId", "races"), "driver": ("driverId", "drivers"), "constructor": ("constructorId", "constructors")}


def _problems(rows: DataFrame, dataset: str, found: dict) -> DataFrame:
    """Sums the affected rows of each problem per delivery and race. ``found`` gives their number in each row."""
    listed = F.filter(F.array(*[F.struct(F.lit(p).alias("problem"), n.cast("long").alias("affected")) for p, n in found.items()]),
                      lambda p: p["affected"] > 0)
    return (rows.select("file_date", F.col("raceId").alias("race_id"), F.inline(listed)).groupBy("file_date", "race_id", "problem")
            .agg(F.sum("affected").alias("row_count")).select("file_date", F.lit(dataset).alias("dataset"), "race_id", "problem", "row_count"))


def _known(snapshot: DataFrame, key: str, name: str) -> DataFrame:
    return snapshot.select("file_date", key).distinct().withColumn(name, F.lit(True))


def _laps_driven(lap_times: DataFrame) -> DataFrame:
    """Per delivery, race and driver: rows (copies), rows beyond the first of equal ones (repeated) and distinct laps (timed).

    Laps are shuffled once, as they came; all three figures are counted within that grouping.
    The outcome is far smaller and stored, as two checks use it.
    """
    checkpoint_root(lap_times.sparkSession)
    driver = ["file_date", "raceId", "driverId"]
    rows = spread(lap_times, lap_times.count(), *driver).groupBy(*lap_times.columns).agg(F.count("*").alias("copies"))
    laps = rows.groupBy(*driver, "lap").agg(F.sum("copies").alias("copies"), F.sum(F.col("copies") - 1).alias("repeated"))
    return laps.groupBy(*driver).agg(F.sum("copies").alias("copies"), F.sum("repeated").alias("repeated"), F.count("lap").alias("timed")).checkpoint(eager=True)


def delivery_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Per delivery, dataset, race and problem: how many rows are affected.

    ``tables`` are the eight datasets as delivered. Each delivery is held against its own
    snapshots. Problems are unknown_race, unknown_driver, unknown_constructor, repeated
    (copies beyond the first), lap_count (a result's laps differ from the lap times of that
    race, if it has any), and for races unknown_circuit and bad_time.

    Equal rows are counted together first, so each table is shuffled once and only its
    distinct rows meet the snapshots. Of lap times, only a row per race and driver does.
    """
    out = []
    driven = _laps_driven(tables["lap_times"])
    laps = driven.select("file_date", "raceId", "driverId", "timed")
    for dataset in FACTS:
        given = tables[dataset]
        if dataset == "lap_times":
            rows, found = driven, {"repeated": F.col("repeated")}
        else:
            rows, found = given.groupBy(*given.columns).agg(F.count("*").alias("copies")), {"repeated": F.col("copies") - 1}
        for what, (key, snapshot) in REFERENCES.items():
            if key in given.columns:
                rows = rows.join(_known(tables[snapshot], key, f"{what}_known"), ["file_date", key], "left")
                found[f"unknown_{what}"] = F.when(F.col(f"{what}_known").isNull(), F.col("copies"))
        if dataset == "results":
            rows = (rows.join(laps, ["file_date", "raceId", "driverId"], "left")
                    .join(_known(laps, "raceId", "has_laps"), ["file_date", "raceId"], "left"))
            found["lap_count"] = F.when(F.col("has_laps") & (F.col("laps") != F.coalesce("timed", F.lit(0))), F.col("copies"))
        out.append(_problems(rows, dataset, found))
    races = tables["races"].join(_known(tables["circuits"], "circuitId", "circuit_known"), ["file_date", "circuitId"], "left")
    bad_time = (F.col("time") != r"\N") & combine_date_time("date", "time").isNull()
    out.append(_problems(races, "races", {"unknown_circuit": F.col("circuit_known").isNull(), "bad_time": F.coalesce(bad_time, F.lit(False))}))
    return reduce(DataFrame.unionByName, out)
