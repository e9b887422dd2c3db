"""Racing analyses: driver ratings, title races, stints, and what later deliveries changed.

Inputs are the delivered rows of all deliveries, shaped into processed columns. Where
deliveries repeat a race, its latest delivery counts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridwork.operators.relational import spread
from gridwork.operators.versions import version_changes
from gridwork.plans.racing import distinct_dimension, final_distinct, final_facts

MAX_STEPS = 1000
ACCURACY = 1e-9
# So that the many short steps have few tasks.
CELLS_PER_TASK = 200_000
RUNS_AT_ONCE = 2000


# Driver ratings -----------------------------------------------------------------------

def race_scores(results: DataFrame, races: DataFrame) -> DataFrame:
    """Each result's score: the share of the race's other results that finished behind it.

    Races with a single result say nothing about their driver and are left out, as are
    results without a race.
    """
    entries = final_distinct(results, ["result_id"]).select("race_id", "driver_id", "constructor_id", "position_order")
    # Results are counted by place first, so a race of any size reaches the window as one row per place.
    places = entries.groupBy("race_id", "position_order").agg(F.count("*").alias("entered"))
    race = Window.partitionBy("race_id")
    behind = F.sum("entered").over(race) - F.sum("entered").over(race.orderBy("position_order"))
    others = F.sum("entered").over(race) - 1
    places = places.select("race_id", "position_order", behind.alias("behind"), others.alias("others")).where("others > 0")
    return (entries.join(places, ["race_id", "position_order"])
            .join(distinct_dimension(races, "race_id").select("race_id", "race_year"), "race_id")
            .select("driver_id", "constructor_id", "race_year", (F.col("behind") / F.col("others")).alias("score")))


def _numbered(rows: DataFrame, *key: str) -> DataFrame:
    """The distinct keys, numbered from 0. They are few: drivers, or the cars of all seasons."""
    return rows.select(*key).distinct().withColumn("no", F.row_number().over(Window.orderBy(*key)) - 1)


def solve(times: Callable[[np.ndarray], np.ndarray], right: np.ndarray, diagonal: np.ndarray) -> np.ndarray:
    """The x with ``times(x) = right``, by conjugate gradients.

    ``times`` multiplies by a symmetric positive definite matrix with that ``diagonal``. It
    stops once the error has fallen to ACCURACY of ``right``, and fails after MAX_STEPS.
    """
    x, error = np.zeros_like(right), right.copy()
    step, last = np.zeros_like(right), 1.0
    for _ in range(MAX_STEPS):
        if np.linalg.norm(error) <= ACCURACY * np.linalg.norm(right):
            return x
        scaled = error / diagonal
        now = error @ scaled
        step = scaled + now / last * step
        product = times(step)
        x += now / (step @ product) * step
        error -= now / (step @ product) * product
        last = now
    raise RuntimeError(f"no solution within {MAX_STEPS} steps")


def driver_ratings(results: DataFrame, races: DataFrame, penalty: float = 10.0) -> DataFrame:
    """Rates drivers apart from their cars: the score to expect of each in an average car.

    A score is taken as a base plus an effect of the driver plus one of the team's car of
    that season. The effects minimise the squared errors plus ``penalty`` times their own
    squares, so a driver with few races stays near the base. Returns driver_id, entries
    (scored results) and rating (base plus driver effect).

    Results are first summed by driver and car. Each step of the solution is a grouped sum
    over these rows; only vectors with a number per driver and car are gathered.
    """
    spark = results.sparkSession
    sums = race_scores(results, races).groupBy("driver_id", "constructor_id", "race_year").agg(
        F.count("*").cast("double").alias("entries"), F.sum("score").alias("score")).persist()
    drivers, cars = _numbered(sums, "driver_id").persist(), _numbered(sums, "constructor_id", "race_year").persist()
    first_car = 1 + drivers.count()
    size = first_car + cars.count()
    cells = (sums.join(drivers, "driver_id").withColumnRenamed("no", "driver").join(cars, ["constructor_id", "race_year"])
             .select((1 + F.col("driver")).alias("driver"), (first_car + F.col("no")).alias("car"), "entries", "score")
             .repartition(1 + sums.count() // CELLS_PER_TASK).persist())

    def gathered(values: Callable[[dict[str, np.ndarray]], np.ndarray]) -> np.ndarray:
        """The sum of a value per cell: over all cells, then by driver and by car."""
        def partial(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(size)
            for batch in batches:
                cell = {name: batch[name].to_numpy() for name in batch.schema.names}
                value = values(cell)
                total[0] += value.sum()
                total += np.bincount(cell["driver"], value, size) + np.bincount(cell["car"], value, size)
            at = np.flatnonzero(total)
            yield pa.record_batch({"at": at, "value": total[at]})

        found = cells.mapInArrow(partial, "at long, value double").groupBy("at").agg(F.sum("value").alias("value")).toPandas()
        out = np.zeros(size)
        out[found["at"]] = found["value"]
        return out

    try:
        if size == 1:
            return spark.createDataFrame([], "driver_id long, entries long, rating double")
        # The base has no penalty.
        own = np.full(size, penalty)
        own[0] = 0
        entries = gathered(lambda cell: cell["entries"])
        effects = solve(lambda x: own * x + gathered(lambda cell: cell["entries"] * (x[0] + x[cell["driver"]] + x[cell["car"]])),
                        gathered(lambda cell: cell["score"]), entries + own)
        rated = [(r["driver_id"], int(entries[1 + r["no"]]), float(effects[0] + effects[1 + r["no"]])) for r in drivers.collect()]
    finally:
        for df in (cells, cars, drivers, sums):
            df.unpersist()
    return spark.createDataFrame(rated, "driver_id long, entries long, rating double")


# Title races --------------------------------------------------------------------------

def championship_progress(results: DataFrame, races: DataFrame, drivers: DataFrame) -> DataFrame:
    """Every driver's points, wins and rank after each race of a season.

    A driver is listed from their first race of the season on, and keeps the total over
    races they miss. Races of one round share what stands after that round. Repeated
    result rows count each time, as in the standings. Results whose race or driver is
    unknown drop out.
    """
    races = distinct_dimension(races, "race_id").select("race_id", "race_year", "round")
    names = distinct_dimension(drivers, "driver_id").select("driver_id", F.col("name").alias("driver_name"))
    scored = final_facts(results).join(races, "race_id").join(names, "driver_id", "left_semi")
    rounds = (scored.groupBy("race_year", "round", "driver_id")
              .agg(F.sum("points").alias("points"), F.count_if(F.coalesce(F.col("position") == 1, F.lit(False))).alias("won")))
    held = scored.groupBy("race_year", "round").agg(F.collect_set("race_id").alias("races"))
    seasons = rounds.groupBy("race_year", "driver_id").agg(F.min("round").alias("first_round"))

    grid = seasons.join(held, "race_year").where("round >= first_round").join(rounds, ["race_year", "round", "driver_id"], "left")
    so_far = Window.partitionBy("race_year", "driver_id").orderBy("round")
    totals = (grid.withColumn("total_points", F.coalesce(F.sum("points").over(so_far), F.lit(0)).cast("double"))
              .withColumn("wins", F.sum("won").over(so_far))
              .select("race_year", "round", "driver_id", "total_points", "wins", F.explode("races").alias("race_id")))
    race = Window.partitionBy("race_id")
    return (totals.withColumn("rank", F.rank().over(race.orderBy(F.desc("total_points"), F.desc("wins"))))
            .withColumn("points_behind", F.max("total_points").over(race) - F.col("total_points"))
            .join(names, "driver_id")
            .select("race_id", "race_year", "round", "driver_id", "driver_name", "total_points", "wins", "rank", "points_behind"))


# Stints and overtakes -----------------------------------------------------------------

def laps_with_stops(lap_times: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """One row per race, driver and lap that was driven or had a stop: position, ms, driven and stopped.

    Races without any recorded stop are left out. Rows are shuffled by race and driver
    once, which also serves what callers do per race and driver.
    """
    none = F.lit(None).cast("int")
    stops = final_facts(pit_stops).select("race_id", "driver_id", "lap", none.alias("position"), none.alias("ms"), F.lit(False).alias("driven"))
    laps = (final_facts(lap_times).join(stops.select("race_id").distinct(), "race_id", "left_semi")
            .select("race_id", "driver_id", "lap", "position", F.col("milliseconds").alias("ms"), F.lit(True).alias("driven")))
    return (spread(laps.unionByName(stops), lap_times.count(), "race_id", "driver_id").groupBy("race_id", "driver_id", "lap")
            .agg(F.max("position").alias("position"), F.max("ms").alias("ms"), F.bool_or("driven").alias("driven"),
                 F.bool_or(~F.col("driven")).alias("stopped")))


def stint_pace(lap_times: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """Per race, driver and stint: its laps, their mean time and how it changes from lap to lap.

    A stint ends with the lap of a stop, however many stops are recorded for that lap. Laps
    with a stop and laps without a time count as laps but are left out of both figures.
    Races without any recorded stop are left out.

    Laps and stops are merged into one sequence per race and driver, so counting the
    stops before a lap needs no join of laps with ranges.
    """
    before = Window.partitionBy("race_id", "driver_id").orderBy("lap").rowsBetween(Window.unboundedPreceding, -1)
    stints = (laps_with_stops(lap_times, pit_stops)
              .withColumn("stint_no", (1 + F.coalesce(F.sum(F.col("stopped").cast("int")).over(before), F.lit(0))).cast("int"))
              .where("driven").withColumn("timed", F.when(~F.col("stopped"), F.col("ms"))))
    return stints.groupBy("race_id", "driver_id", "stint_no").agg(
        F.min("lap").alias("first_lap"), F.max("lap").alias("last_lap"), F.count("*").alias("laps"),
        F.avg("timed").alias("mean_ms"), F.regr_slope("timed", "lap").alias("slope_ms"))


def overtakes(lap_times: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """Per race and driver: how often they overtook another on the track, and were overtaken.

    Two drivers change places if the one behind after a lap is ahead after the next. Laps
    with a stop of either, and laps before them, don't count, nor does the start. Races
    without any recorded stop are left out.

    The drivers of a lap are compared within one small array, so no pairs are made.
    """
    order = Window.partitionBy("race_id", "driver_id").orderBy("lap")
    driven = laps_with_stops(lap_times, pit_stops).where("driven").withColumn("last", F.lag(F.struct("lap", "position", "stopped")).over(order))
    moved = F.when((F.col("last.lap") == F.col("lap") - 1) & ~F.col("last.stopped") & ~F.col("stopped"),
                   F.struct(F.col("last.position").alias("was"), F.col("position").alias("now")))
    field = spread(driven.select("race_id", "driver_id", "lap", moved.alias("moved")), lap_times.count(), "race_id", "lap").groupBy("race_id", "lap").agg(
        F.collect_list(F.struct("driver_id", "moved")).alias("field"))

    def overtook(one: Column, other: Column) -> Column:
        return (one["moved"]["was"] > other["moved"]["was"]) & (one["moved"]["now"] < other["moved"]["now"])

    counted = F.transform("field", lambda own: F.struct(
        own["driver_id"].alias("driver_id"),
        F.size(F.filter("field", lambda other: overtook(own, other))).alias("won"),
        F.size(F.filter("field", lambda other: overtook(other, own))).alias("lost")))
    return (field.select("race_id", F.inline(counted)).groupBy("race_id", "driver_id")
            .agg(F.sum("won").alias("overtakes"), F.sum("lost").alias("overtaken")))


# Title odds ---------------------------------------------------------------------------

def title_odds(results: DataFrame, races: DataFrame, drivers: DataFrame, runs: int = 200_000, season: int | None = None) -> DataFrame:
    """Each driver's chance of the title, given the races left in the season (the last with results, if not given).

    Every race to come is taken to end like one of those held, all equally likely. The
    season is played to its end ``runs`` times, spread over tasks, always with the same
    draws; the standard error of a chance is at most 0.5 / sqrt(runs). Most points win,
    then most wins, and drivers equal in both share the title. Results whose race or
    driver is unknown drop out.
    """
    spark = results.sparkSession
    races = distinct_dimension(races, "race_id").select("race_id", "race_year")
    names = distinct_dimension(drivers, "driver_id").select("driver_id", F.col("name").alias("driver_name"))
    scored = final_facts(results).join(races, "race_id").join(names, "driver_id", "left_semi")
    season = season if season is not None else scored.agg(F.max("race_year")).first()[0]
    # One season's points: a row per race held and driver.
    won = F.count_if(F.coalesce(F.col("position") == 1, F.lit(False)))
    held = (scored.where(F.col("race_year") == season).groupBy("race_id", "driver_id")
            .agg(F.coalesce(F.sum("points"), F.lit(0.0)).cast("double").alias("points"), won.cast("double").alias("won")).toPandas())
    schema = "driver_id long, total_points double, wins long, title_probability double"
    points, wins = (held.pivot(index="race_id", columns="driver_id", values=v).fillna(0) for v in ("points", "won"))
    ids, points, wins = points.columns.to_numpy(), points.to_numpy(), wins.to_numpy()
    left = races.where(F.col("race_year") == season).count() - len(points)

    def play(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for seed in batch["id"].to_pylist():
                ends = np.random.default_rng(seed).multinomial(left, np.full(len(points), 1 / len(points)), RUNS_AT_ONCE) + 1
                total, won = ends @ points, ends @ wins
                best = total == total.max(axis=1, keepdims=True)
                best &= won == np.where(best, won, -1).max(axis=1, keepdims=True)
                yield pa.record_batch({"driver_id": ids, "share": (best / best.sum(axis=1, keepdims=True)).mean(axis=0)})

    if not len(ids):
        return spark.createDataFrame([], schema).join(names, "driver_id").select("driver_id", "driver_name", "total_points", "wins", "title_probability")
    chances = (spark.range(-(-runs // RUNS_AT_ONCE)).mapInArrow(play, "driver_id long, share double")
               .groupBy("driver_id").agg(F.avg("share").alias("title_probability")))
    totals = spark.createDataFrame(list(zip(ids.tolist(), points.sum(axis=0).tolist(), wins.sum(axis=0).astype(int).tolist(), strict=True)),
                                   "driver_id long, total_points double, wins long")
    return totals.join(chances, "driver_id").join(names, "driver_id").select("driver_id", "driver_name", "total_points", "wins", "title_probability")


# What later deliveries changed --------------------------------------------------------

def snapshot_changes(snapshots: DataFrame, dataset: str, key: str) -> DataFrame:
    """What each delivery added to, removed from or changed in a table that is delivered whole.

    ``snapshots`` are the delivered rows as they came. Returns dataset, id, file_date,
    change and changed_columns: the names of the columns that differ, in alphabetical order.
    """
    found = version_changes(snapshots.dropDuplicates([key, "file_date"]), [key], "file_date")
    names = sorted(c for c in snapshots.columns if c not in (key, "file_date"))
    differing = F.array_compact(F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), c) for c in names]))
    return found.select(F.lit(dataset).alias("dataset"), F.col(key).alias("id"), "file_date", "change",
                        F.when(F.col("change") == "changed", differing).alias("changed_columns"))


def result_corrections(results: DataFrame) -> DataFrame:
    """What later deliveries corrected in races already loaded: old and new position and points.

    Each race has versions of its own, the deliveries that held it. A driver with several
    rows in a version is represented by the best placed.
    """
    entries = (results.groupBy("race_id", "driver_id", "file_date")
               .agg(F.min_by(F.struct("position", "points"), F.struct("position_order", "result_id")).alias("entry"))
               .select("race_id", "driver_id", "file_date", "entry.*"))
    return version_changes(entries, ["race_id", "driver_id"], "file_date", chain=["race_id"]).select(
        "race_id", "driver_id", "file_date", F.col("previous").alias("previous_file_date"), "change",
        F.col("old.position").alias("old_position"), F.col("new.position").alias("new_position"),
        F.col("old.points").alias("old_points"), F.col("new.points").alias("new_points"))
