"""Racing pipelines: delivery loads, race results, standings and dominance rankings.

Two ways to reach the same tables:

* Incremental (``load_delivery``, ``store_race_results``, ``refresh_standings``): one
  delivery at a time, replacing whole dimension tables and only the race (or season)
  partitions the delivery touched.
* History (``race_results`` over all deliveries + ``latest_per_key``): the state that
  replaying every delivery in date order would leave, computed in one plan by joining
  each delivery's rows with the same delivery's snapshots and keeping, per race, the
  latest delivery. This is what a full rebuild computes without a replay loop.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gridwork.functions.columns import clock_millis, combine_date_time, full_name, position_points
from gridwork.operators import relational as rel
from gridwork.session import checkpoint_root
from gridwork.sources.deliveries import DATASETS, LOAD_ORDER, Delivery, read_dataset
from gridwork.tables import catalog, writes

FACT_PARTITION = "race_id"
STANDINGS_PARTITION = "race_year"


def _lineage(file_date: str | None) -> Column:
    return F.col("file_date") if file_date is None else F.lit(file_date)


def _stamp(at) -> Column:
    return F.current_timestamp() if at is None else F.lit(at).cast("timestamp")


# Shaping of delivered rows ------------------------------------------------------------
#
# Each takes the rows as read (with a ``file_date`` column when several deliveries are
# shaped at once, or a ``file_date`` argument for one delivery) and returns the
# processed columns in stored order.

def shape_circuits(raw: DataFrame, source: str, file_date: str | None = None, at=None) -> DataFrame:
    return raw.select(
        F.col("circuitId").alias("circuit_id"), F.col("circuitRef").alias("circuit_ref"),
        "name", "location", "country",
        F.col("lat").alias("latitude"), F.col("lng").alias("longitude"), F.col("alt").alias("altitude"),
        F.lit(source).alias("data_source"), _lineage(file_date).alias("file_date"),
        F.lit("Production").alias("env"), _stamp(at).alias("ingestion_date"))


def shape_races(raw: DataFrame, source: str, file_date: str | None = None, at=None) -> DataFrame:
    return raw.select(
        F.col("raceId").alias("race_id"), F.col("year").alias("race_year"), "round",
        F.col("circuitId").alias("circuit_id"), "name",
        combine_date_time("date", "time").alias("race_timestamp"),
        _stamp(at).alias("ingestion_date"), F.lit(source).alias("data_source"),
        _lineage(file_date).alias("file_date"))


def shape_constructors(raw: DataFrame, source: str, file_date: str | None = None, at=None) -> DataFrame:
    return raw.select(
        F.col("constructorId").alias("constructor_id"), F.col("constructorRef").alias("constructor_ref"),
        "name", "nationality", _stamp(at).alias("ingestion_date"),
        F.lit(source).alias("data_source"), _lineage(file_date).alias("file_date"))


def shape_drivers(raw: DataFrame, source: str, file_date: str | None = None, at=None) -> DataFrame:
    return raw.select(
        F.col("driverId").alias("driver_id"), F.col("driverRef").alias("driver_ref"), "number", "code",
        full_name("name").alias("name"), "dob", "nationality", _stamp(at).alias("ingestion_date"),
        F.lit(source).alias("data_source"), _lineage(file_date).alias("file_date"))


def shape_results(raw: DataFrame, source: str, file_date: str | None = None, at=None) -> DataFrame:
    return raw.select(
        F.col("resultId").alias("result_id"), F.col("driverId").alias("driver_id"),
        F.col("constructorId").alias("constructor_id"), "number", "grid", "position",
        F.col("positionText").alias("position_text"), F.col("positionOrder").alias("position_order"),
        "points", "laps", "time", "milliseconds", F.col("fastestLap").alias("fastest_lap"), "rank",
        F.col("fastestLapTime").alias("fastest_lap_time"), F.col("fastestLapSpeed").alias("fastest_lap_speed"),
        _stamp(at).alias("ingestion_date"), F.lit(source).alias("data_source"),
        _lineage(file_date).alias("file_date"), F.col("raceId").alias("race_id"))


def shape_pit_stops(raw: DataFrame, source: str, file_date: str | None = None, at=None) -> DataFrame:
    return raw.select(
        F.col("driverId").alias("driver_id"), "stop", "lap", "time", "duration", "milliseconds",
        _stamp(at).alias("ingestion_date"), F.lit(source).alias("data_source"),
        _lineage(file_date).alias("file_date"), F.col("raceId").alias("race_id"))


def shape_lap_times(raw: DataFrame, source: str, file_date: str | None = None, at=None) -> DataFrame:
    return raw.select(
        F.col("driverId").alias("driver_id"), "lap", "position", "time", "milliseconds",
        _stamp(at).alias("ingestion_date"), F.lit(source).alias("data_source"),
        _lineage(file_date).alias("file_date"), F.col("raceId").alias("race_id"))


def shape_qualifying(raw: DataFrame, source: str, file_date: str | None = None, at=None) -> DataFrame:
    return raw.select(
        F.col("qualifyId").alias("qualify_id"), F.col("driverId").alias("driver_id"),
        F.col("constructorId").alias("constructor_id"), "number", "position", "q1", "q2", "q3",
        _stamp(at).alias("ingestion_date"), F.lit(source).alias("data_source"),
        _lineage(file_date).alias("file_date"), F.col("raceId").alias("race_id"))


SHAPERS = {
    "circuits": shape_circuits, "races": shape_races, "constructors": shape_constructors,
    "drivers": shape_drivers, "results": shape_results, "pit_stops": shape_pit_stops,
    "lap_times": shape_lap_times, "qualifying": shape_qualifying,
}


def ingest(spark: SparkSession, delivery: Delivery, dataset: str, source: str, at=None) -> DataFrame:
    """Reads one dataset of a delivery and shapes it into processed columns."""
    raw = read_dataset(spark, delivery, dataset)
    return SHAPERS[dataset](raw, source, delivery.file_date, at)


# Incremental loads --------------------------------------------------------------------

def load_dataset(spark: SparkSession, layers: catalog.Layers, delivery: Delivery, dataset: str,
                 source: str, at=None) -> None:
    """Loads one dataset of a delivery's files."""
    store_dataset(spark, layers, dataset, ingest(spark, delivery, dataset, source, at))


def store_dataset(spark: SparkSession, layers: catalog.Layers, dataset: str, df: DataFrame) -> None:
    """Stores shaped rows: dimensions replace their table, facts replace the races in ``df``."""
    catalog.ensure_layer(spark, layers, "processed")
    table = layers.table("processed", dataset)
    if DATASETS[dataset].kind == "dimension":
        writes.overwrite_table(df, table)
    elif dataset == "results":
        store_races(spark, df, table)
    else:
        writes.overwrite_partitions(spark, df, table, FACT_PARTITION)


def store_races(spark: SparkSession, df: DataFrame, table: str) -> None:
    """Replaces the races in ``df``, and lists in a small table beside it which delivery held which race.

    The list is written first and only grows, so it never lacks a stored race.
    """
    listed = f"{table}_delivered"
    races = df.select("race_id", *[c for c in df.columns if c == "race_year"], "file_date").distinct()
    if spark.catalog.tableExists(listed):
        known = spark.table(listed)
        races = races.join(known, known.columns, "left_anti").select(known.columns)
        races.write.insertInto(listed)
    else:
        races.write.format("parquet").partitionBy("file_date").saveAsTable(listed)
    writes.overwrite_partitions(spark, df, table, FACT_PARTITION)


def delivered_rows(spark: SparkSession, table: str, file_date: str) -> DataFrame:
    """One delivery's rows of a table written by ``store_races``.

    The join with the list of its races lets Spark open their folders only.
    """
    races = rel.filter_delivery(spark.table(f"{table}_delivered"), file_date).select("race_id")
    return rel.filter_delivery(spark.table(table), file_date).join(races, "race_id", "left_semi")


def load_delivery(spark: SparkSession, layers: catalog.Layers, delivery: Delivery, source: str,
                  at=None) -> DataFrame:
    """Loads all eight datasets of a delivery in order, then returns stored result rows per race.

    A failing dataset raises and stops the run with the dataset named.
    """
    for dataset in LOAD_ORDER:
        try:
            load_dataset(spark, layers, delivery, dataset, source, at)
        except Exception as exc:
            raise RuntimeError(f"loading {dataset} of {delivery.file_date} failed: {exc}") from exc
    stored = spark.table(layers.table("processed", "results"))
    return rel.count_by_key(stored, FACT_PARTITION, "result_rows")


# Race results -------------------------------------------------------------------------

RACE_RESULTS_COLUMNS = ["race_year", "race_name", "race_date", "circuit_location", "driver_name",
                        "driver_number", "driver_nationality", "team_name", "grid", "fastest_lap",
                        "race_time", "points", "position", "file_date", "create_date", "race_id"]


def race_results(results: DataFrame, races: DataFrame, circuits: DataFrame, drivers: DataFrame,
                 constructors: DataFrame, at=None) -> DataFrame:
    """Denormalises results with their race, circuit, driver and team.

    Every join matches on the id and on ``file_date``, so each delivery's results meet
    that delivery's snapshots; for one delivery this is the plain id join. Unmatched
    rows vanish (inner joins). Dimension snapshots are small and fixed in size per
    delivery, so adaptive execution broadcasts them; races grow with the data and are
    joined by shuffle when large.
    """
    r = results.select("race_id", "driver_id", "constructor_id", "grid", "fastest_lap",
                       F.col("time").alias("race_time"), "points", "position", "file_date")
    ra = races.select("race_id", "file_date", "race_year", F.col("name").alias("race_name"),
                      F.col("race_timestamp").alias("race_date"), "circuit_id")
    ci = circuits.select("circuit_id", "file_date", F.col("location").alias("circuit_location"))
    dr = drivers.select("driver_id", "file_date", F.col("name").alias("driver_name"),
                        F.col("number").alias("driver_number"),
                        F.col("nationality").alias("driver_nationality"))
    co = constructors.select("constructor_id", "file_date", F.col("name").alias("team_name"))
    joined = rel.join_dimensions(r, [(ra, ["race_id", "file_date"]), (ci, ["circuit_id", "file_date"]),
                                     (dr, ["driver_id", "file_date"]), (co, ["constructor_id", "file_date"])])
    return joined.withColumn("create_date", _stamp(at)).select(*RACE_RESULTS_COLUMNS)


def race_results_for_delivery(spark: SparkSession, layers: catalog.Layers, file_date: str,
                              at=None) -> DataFrame:
    """One delivery's race results from the processed tables, filtered before the joins."""
    def t(name: str) -> DataFrame:
        return spark.table(layers.table("processed", name))

    results = delivered_rows(spark, layers.table("processed", "results"), file_date)
    return race_results(results, t("races"), t("circuits"), t("drivers"), t("constructors"), at)


def store_race_results(spark: SparkSession, layers: catalog.Layers, file_date: str, at=None) -> None:
    """Replaces the delivery's race partitions of presentation.race_results."""
    catalog.ensure_layer(spark, layers, "presentation")
    df = race_results_for_delivery(spark, layers, file_date, at)
    store_races(spark, df, layers.table("presentation", "race_results"))


def presentation_race_results(race_results_all: DataFrame) -> DataFrame:
    """Per race, the race results of the latest delivery that produced rows for it."""
    return rel.latest_per_key(race_results_all, FACT_PARTITION)


# Standings ----------------------------------------------------------------------------

DRIVER_KEYS = ["race_year", "driver_name", "driver_nationality", "team_name"]


def driver_standings(rr: DataFrame) -> DataFrame:
    """Points and wins per season, driver and team, ranked by points then wins within the season."""
    agg = rel.points_and_wins(rr, DRIVER_KEYS)
    return rel.rank_within(agg, ["race_year"], [F.desc("total_points"), F.desc("wins")], "rank")


def constructor_standings(rr: DataFrame, order: str = "wins") -> DataFrame:
    """Points and wins per season and team.

    ``order="wins"`` ranks by wins alone, as the source's ranking does; ``order="points"``
    ranks by points, then wins.
    """
    agg = rel.points_and_wins(rr, ["race_year", "team_name"])
    keys = [F.desc("wins")] if order == "wins" else [F.desc("total_points"), F.desc("wins")]
    return rel.rank_within(agg, ["race_year"], keys, "constructor_rank")


def seasons_touched(race_results_of_delivery: DataFrame) -> DataFrame:
    """The seasons a delivery's race results fall in."""
    return race_results_of_delivery.select("race_year").distinct()


def _scored(race_results_in_scope: DataFrame) -> DataFrame:
    """What both standings need of stored race results, read once: each race is a file of its own."""
    return race_results_in_scope.select(*DRIVER_KEYS, "points", "position").checkpoint(eager=True)


def refresh_standings(spark: SparkSession, layers: catalog.Layers, file_date: str) -> DataFrame:
    """Recomputes and stores driver and team standings for the seasons a delivery touched.

    The touched seasons select the stored race results through semi joins, so no list
    of seasons is collected and only their races' folders are read; untouched seasons
    keep their stored partitions.
    Returns the refreshed driver standings.
    """
    catalog.ensure_layer(spark, layers, "presentation")
    stored = layers.table("presentation", "race_results")
    touched = seasons_touched(delivered_rows(spark, stored, file_date))
    races = spark.table(f"{stored}_delivered").join(touched, "race_year", "left_semi").select("race_id")
    checkpoint_root(spark)
    in_scope = _scored(spark.table(stored).join(races, "race_id", "left_semi").join(touched, "race_year", "left_semi"))
    drivers = driver_standings(in_scope)
    teams = constructor_standings(in_scope)
    writes.overwrite_partitions(spark, drivers, layers.table("presentation", "driver_standings"),
                                STANDINGS_PARTITION)
    writes.overwrite_partitions(spark, teams, layers.table("presentation", "constructor_standings"),
                                STANDINGS_PARTITION)
    return spark.table(layers.table("presentation", "driver_standings")).join(touched, "race_year",
                                                                               "left_semi")


# Withdrawal of a delivery ---------------------------------------------------------------

def _races_of(spark: SparkSession, table: str, file_date: str) -> DataFrame:
    """The races whose stored rows came with a delivery, fixed before the table changes."""
    return rel.filter_delivery(spark.table(table), file_date).select(FACT_PARTITION).distinct().checkpoint(eager=True)


def _replace_races(spark: SparkSession, races: DataFrame, earlier: DataFrame, table: str) -> DataFrame:
    """Gives ``races`` their earlier rows again, which it returns; those without any are dropped."""
    earlier = earlier.join(races, FACT_PARTITION, "left_semi").checkpoint(eager=True)
    writes.drop_partitions(spark, races.join(earlier.select(FACT_PARTITION), FACT_PARTITION, "left_anti"), table, FACT_PARTITION)
    if spark.catalog.tableExists(f"{table}_delivered"):
        store_races(spark, earlier, table)
    else:
        writes.overwrite_partitions(spark, earlier, table, FACT_PARTITION)
    return earlier


def withdraw_delivery(spark: SparkSession, layers: catalog.Layers, history: dict[str, DataFrame], file_date: str) -> None:
    """Brings every stored table to the state it would have if a delivery had never arrived.

    ``history`` are the shaped rows of all deliveries. Only what came with the delivery is
    touched: its snapshots, its races, and the standings of the seasons these were or are
    in. Withdrawing it again changes nothing.
    """
    checkpoint_root(spark)
    rest = {name: df.where(F.col("file_date") != file_date) for name, df in history.items()}
    for name, df in rest.items():
        table = layers.table("processed", name)
        if DATASETS[name].kind == "dimension":
            if not rel.filter_delivery(spark.table(table), file_date).isEmpty():
                writes.overwrite_table(last_snapshot(df), table)
        else:
            _replace_races(spark, _races_of(spark, table, file_date), final_facts(df), table)

    stored = layers.table("presentation", "race_results")
    withdrawn = (rel.filter_delivery(spark.table(stored), file_date).select(FACT_PARTITION, STANDINGS_PARTITION).distinct()
                 .checkpoint(eager=True))
    races = withdrawn.select(FACT_PARTITION).distinct()
    of_races = rest | {"results": rest["results"].join(races, FACT_PARTITION, "left_semi")}
    restored = _replace_races(spark, races, history_race_results(of_races), stored)
    for name in ("processed.results", "presentation.race_results"):
        spark.sql(f"ALTER TABLE {layers.table(*name.split('.'))}_delivered DROP IF EXISTS PARTITION (file_date = '{file_date}')")

    touched = withdrawn.select(STANDINGS_PARTITION).union(restored.select(STANDINGS_PARTITION)).distinct()
    in_scope = _scored(spark.table(stored).join(touched, STANDINGS_PARTITION, "left_semi"))
    gone = touched.join(in_scope.select(STANDINGS_PARTITION), STANDINGS_PARTITION, "left_anti").checkpoint(eager=True)
    for name, standings in (("driver_standings", driver_standings), ("constructor_standings", constructor_standings)):
        writes.drop_partitions(spark, gone, layers.table("presentation", name), STANDINGS_PARTITION)
        writes.overwrite_partitions(spark, standings(in_scope), layers.table("presentation", name), STANDINGS_PARTITION)


# Scoring and dominance ----------------------------------------------------------------

def calculated_race_results(results: DataFrame, races: DataFrame, circuits: DataFrame,
                            drivers: DataFrame, constructors: DataFrame) -> DataFrame:
    """Every top-ten finish scored ``11 - position``.

    Inputs are processed tables (one snapshot of each dimension). The circuits join
    adds no column but still drops races whose circuit is unknown.
    """
    r = results.where(F.col("position") <= 10).select("race_id", "driver_id", "constructor_id",
                                                       "position", "points")
    ra = races.select("race_id", "race_year", "circuit_id")
    ci = circuits.select("circuit_id").distinct()
    dr = drivers.select("driver_id", F.col("name").alias("driver_name"))
    co = constructors.select("constructor_id", F.col("name").alias("team_name"))
    joined = (r.join(co, "constructor_id").join(ra, "race_id").join(ci, "circuit_id")
              .join(dr, "driver_id"))
    return joined.select("race_year", "team_name", "driver_name", "position", "points",
                         position_points("position").alias("calculated_points"))


def dominance(calc: DataFrame, by: str, years: tuple[int, int] | None = None, over: int = 10) -> DataFrame:
    """Count, total and mean score per driver or team with more than ``over`` top-ten finishes."""
    df = calc if years is None else rel.filter_range(calc, "race_year", years[0], years[1])
    summary = rel.having_min_count(rel.score_summary(df, [by]), over)
    return summary.orderBy(F.desc("avg_points"), F.col(by).asc_nulls_last())


def ranked(calc: DataFrame, by: str, over: int, rank_name: str) -> DataFrame:
    """Groups with more than ``over`` finishes, ranked among themselves by mean score."""
    summary = rel.having_min_count(rel.score_summary(calc, [by]), over)
    return rel.rank_overall(summary, [F.desc("avg_points")], rank_name)


def trend(calc: DataFrame, ranked_df: DataFrame, by: str, rank_name: str, top: int = 10) -> DataFrame:
    """Yearly count, total and mean score of the leaders (rank ``top`` or better, ties kept)."""
    leaders_rows = rel.semi_join_leaders(calc, ranked_df, by, rank_name, top)
    summary = rel.score_summary(leaders_rows, ["race_year", by])
    return summary.orderBy(F.asc("race_year"), F.desc("avg_points"), F.col(by).asc())


# History: the final state of the processed layer ------------------------------------

def shape_history(raw_by_dataset: dict[str, DataFrame], source: str, at=None) -> dict[str, DataFrame]:
    """Shapes every delivered row of each dataset, keeping the delivery's ``file_date``."""
    return {name: SHAPERS[name](df, source, None, at) for name, df in raw_by_dataset.items()}


def last_snapshot(dim: DataFrame) -> DataFrame:
    """The rows of a dimension's latest delivery (dimensions are replaced whole)."""
    latest = dim.agg(F.max("file_date").alias("file_date"))
    return dim.join(latest, "file_date", "left_semi")


def final_facts(fact: DataFrame) -> DataFrame:
    """Per race, the rows of the latest delivery holding that race."""
    return rel.latest_per_key(fact, FACT_PARTITION)


def history_race_results(shaped: dict[str, DataFrame], at=None) -> DataFrame:
    """The presentation race results after every delivery was processed in order."""
    rr = race_results(shaped["results"], shaped["races"], shaped["circuits"], shaped["drivers"],
                      shaped["constructors"], at)
    return presentation_race_results(rr)


def history_calculated(shaped: dict[str, DataFrame]) -> DataFrame:
    """Scored finishes over the final processed tables."""
    return calculated_race_results(final_facts(shaped["results"]), last_snapshot(shaped["races"]),
                                   last_snapshot(shaped["circuits"]), last_snapshot(shaped["drivers"]),
                                   last_snapshot(shaped["constructors"]))


def rebuild_from_deliveries(spark: SparkSession, layers: catalog.Layers, root: str, dates: Sequence[str],
                            source: str, layout: str | None = None, resume: bool = False) -> DataFrame:
    """Empties both layers and replays every delivery in date order, loading and transforming each.

    With ``resume=True`` the layers are kept and deliveries already recorded in
    ``processed.load_log`` are skipped, so a stopped run continues where it stopped;
    replaying a delivery is idempotent, so a delivery cut off mid-way is simply redone.
    """
    kwargs = {} if layout is None else {"layout": layout}
    log = layers.table("processed", "load_log")
    if not resume:
        catalog.reset_layers(spark, layers)
    else:
        catalog.ensure_layer(spark, layers, "processed")
        catalog.ensure_layer(spark, layers, "presentation")
    done = set()
    if resume and spark.catalog.tableExists(log):
        done = {r[0] for r in spark.table(log).collect()}
    for d in sorted(dates):
        if d in done:
            continue
        delivery = Delivery(root, d, **kwargs)
        load_delivery(spark, layers, delivery, source)
        store_race_results(spark, layers, d)
        refresh_standings(spark, layers, d)
        spark.createDataFrame([(d,)], "file_date string").write.mode("append").saveAsTable(log)
    tables = [("processed", n) for n in LOAD_ORDER] + [
        ("presentation", "race_results"), ("presentation", "driver_standings"),
        ("presentation", "constructor_standings")]
    counts = None
    for layer, name in tables:
        c = spark.table(layers.table(layer, name)).agg(F.count(F.lit(1)).alias("row_count")) \
            .select(F.lit(name).alias("table_name"), "row_count")
        counts = c if counts is None else counts.unionByName(c)
    return counts


# Race pace: laps, pit stops and qualifying -------------------------------------------
#
# Each input is a processed fact history: per race, the rows of the latest delivery
# holding it, with copied rows removed. Groups are one race, or one driver in one
# race, however many rows a single driver holds across races; aggregates combine
# map-side before they shuffle.

def final_distinct(fact: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The final delivery of every race, one row per ``keys`` (copies removed)."""
    return final_facts(fact).dropDuplicates(list(keys))


def lap_time_pace(lap_times: DataFrame) -> DataFrame:
    """Per race and driver: laps completed, timed laps, and best, median and mean lap time.

    Laps without a time still count as completed. The median is exact (interpolated
    between the two middle laps when their number is even); its aggregation buffer
    holds the distinct lap times of one driver in one race. Rows are shuffled once, by
    race and driver, for both the removal of copies and the summary.
    """
    laps = final_facts(lap_times).select("race_id", "driver_id", "lap", "milliseconds")
    laps = rel.spread(laps, lap_times.count(), "race_id", "driver_id").dropDuplicates(["race_id", "driver_id", "lap"])
    return (laps.groupBy("race_id", "driver_id")
            .agg(F.count(F.lit(1)).alias("laps_completed"),
                 F.count("milliseconds").alias("timed_laps"),
                 F.min("milliseconds").alias("best_lap_ms"),
                 F.median("milliseconds").alias("median_lap_ms"),
                 F.avg("milliseconds").alias("mean_lap_ms")))


def race_teams(results: DataFrame) -> DataFrame:
    """The team each driver raced for in each race (the lowest team id should a driver hold two)."""
    return (final_facts(results).groupBy("race_id", "driver_id")
            .agg(F.min("constructor_id").alias("constructor_id")))


def distinct_dimension(dim: DataFrame, key: str) -> DataFrame:
    """The latest snapshot of a dimension with copied rows of a key removed."""
    return last_snapshot(dim).dropDuplicates([key])


def pit_stop_summary(pit_stops: DataFrame, results: DataFrame, constructors: DataFrame) -> DataFrame:
    """Per race and team: stop count and total and mean stop duration in milliseconds.

    Durations are read from their text (``s.mmm``, or ``m:ss.mmm`` for a stop that spans
    a suspension). A stop whose driver has no result in the race is kept under a NULL team.
    """
    stops = final_distinct(pit_stops, ["race_id", "driver_id", "stop"])
    teams = race_teams(results)
    names = distinct_dimension(constructors, "constructor_id").select(
        "constructor_id", F.col("name").alias("team_name"))
    timed = (stops.join(teams, ["race_id", "driver_id"], "left")
             .withColumn("duration_ms", clock_millis("duration")))
    summary = (timed.groupBy("race_id", "constructor_id")
               .agg(F.count(F.lit(1)).alias("stop_count"),
                    F.sum("duration_ms").alias("total_duration_ms"),
                    F.avg("duration_ms").alias("mean_duration_ms")))
    return summary.join(names, "constructor_id", "left").select(
        "race_id", "constructor_id", "team_name", "stop_count", "total_duration_ms", "mean_duration_ms")


def qualifying_gaps(qualifying: DataFrame) -> DataFrame:
    """Per race and qualifier: best session time and gap to the pole sitter's best time.

    The best time is the fastest of q1, q2 and q3; empty strings and ``\\N`` are both a
    missing time. The pole time is the best time of position 1 (NULL when it set none).
    Copies cannot change a minimum, so the per-race window runs first and the removal of
    copies, keyed by race too, reuses its clustering: one shuffle in all.
    """
    q = final_facts(qualifying)
    best = q.select("race_id", "qualify_id", "driver_id", "constructor_id", "position",
                    F.least(clock_millis("q1"), clock_millis("q2"), clock_millis("q3")).alias("best_ms"))
    pole = F.min(F.when(F.col("position") == 1, F.col("best_ms"))).over(Window.partitionBy("race_id"))
    return (best.withColumn("gap_to_pole_ms", F.col("best_ms") - pole)
            .dropDuplicates(["race_id", "qualify_id"]).drop("qualify_id"))
