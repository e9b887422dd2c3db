"""Racing jobs over a folder of delivered datasets (every delivery's rows, tagged by ``file_date``).

Delivery-parameterised jobs default to the most recent delivery, the one an
incremental run has just loaded. Jobs that store tables write them into fresh
namespaces under the session's checkpoint folder and return the stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridwork.jobs import table
from gridwork.operators import relational as rel
from gridwork.plans import racing
from gridwork.session import run_tag, work_folder
from gridwork.sources.deliveries import DATASETS, LOAD_ORDER
from gridwork.tables import catalog, writes

SOURCE = "delivery"


def raw(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {name: table(spark, folder, name) for name in LOAD_ORDER}


def shaped(spark: SparkSession, folder: str, names=("results", "races", "circuits", "drivers",
                                                  "constructors")) -> dict[str, DataFrame]:
    return racing.shape_history({n: table(spark, folder, n) for n in names}, SOURCE)


def latest_delivery(spark: SparkSession, folder: str) -> str:
    """The most recent delivery date (one scalar)."""
    return table(spark, folder, "results").agg(F.max("file_date")).first()[0]


def fresh_layers(spark: SparkSession, purpose: str) -> catalog.Layers:
    tag = run_tag()
    return catalog.Layers(root=work_folder(spark, purpose), raw=f"raw_{tag}",
                          processed=f"processed_{tag}", presentation=f"presentation_{tag}")


# Load checks ------------------------------------------------------------------------

def results_per_race_in_delivery(spark: SparkSession, folder: str, file_date: str | None = None) -> DataFrame:
    """Result rows per race in one delivery, highest race id first."""
    d = file_date or latest_delivery(spark, folder)
    rows = rel.filter_delivery(table(spark, folder, "results"), d).withColumnRenamed("raceId", "race_id")
    return rel.count_by_key(rows, "race_id", "result_rows")


RESULTS_PER_RACE_IN_DELIVERY_SQL = """
SELECT raceId AS race_id, count(*) AS result_rows
FROM results
WHERE file_date = (SELECT max(file_date) FROM results)
GROUP BY raceId
ORDER BY race_id DESC
"""


def delivery_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per dataset and delivery."""
    parts = [table(spark, folder, name).groupBy("file_date").agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("dataset"), "file_date", "row_count") for name in LOAD_ORDER]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


DELIVERY_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS dataset, file_date, count(*) AS row_count FROM {n} GROUP BY file_date"
    for n in LOAD_ORDER)


def circuits_profile(spark: SparkSession, folder: str, file_date: str | None = None) -> DataFrame:
    """Count, mean, sample stddev, min and max of each numeric circuits column in one delivery."""
    circuits = table(spark, folder, "circuits")
    d = file_date or circuits.agg(F.max("file_date")).first()[0]
    return rel.profile_columns(rel.filter_delivery(circuits, d), ["circuitId", "lat", "lng", "alt"])


CIRCUITS_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count({c}) AS n, avg({c}::DOUBLE) AS mean,
           stddev_samp({c}::DOUBLE) AS stddev, min({c})::DOUBLE AS min, max({c})::DOUBLE AS max
        FROM circuits WHERE file_date = (SELECT max(file_date) FROM circuits)"""
    for c in ["circuitId", "lat", "lng", "alt"])


# Race results and standings -----------------------------------------------------------

# The race results every delivery would leave, in DuckDB SQL; shared by several references.
_RR_SQL = """
WITH rr_all AS (
  SELECT ra.year AS race_year, ra.name AS race_name,
         CASE WHEN regexp_matches(ra.time, '^[0-9]{2}:[0-9]{2}:[0-9]{2}$')
              THEN try_strptime(strftime(ra.date, '%Y-%m-%d') || ' ' || ra.time, '%Y-%m-%d %H:%M:%S')
         END AS race_date,
         ci.location AS circuit_location,
         d.name.forename || ' ' || d.name.surname AS driver_name,
         d.number AS driver_number, d.nationality AS driver_nationality, co.name AS team_name,
         r.grid, r.fastestLap AS fastest_lap, r.time AS race_time, r.points, r.position,
         r.file_date, r.raceId AS race_id
  FROM results r
  JOIN races ra ON ra.raceId = r.raceId AND ra.file_date = r.file_date
  JOIN circuits ci ON ci.circuitId = ra.circuitId AND ci.file_date = r.file_date
  JOIN drivers d ON d.driverId = r.driverId AND d.file_date = r.file_date
  JOIN constructors co ON co.constructorId = r.constructorId AND co.file_date = r.file_date
),
rr AS (SELECT * FROM rr_all QUALIFY file_date = max(file_date) OVER (PARTITION BY race_id))
"""


def store_presentation(spark: SparkSession, layers: catalog.Layers, race_results: DataFrame, standings: bool = True) -> None:
    """Stores race results, and the standings over them, as new tables of the presentation layer."""
    catalog.ensure_layer(spark, layers, "presentation")
    name = layers.table("presentation", "race_results")
    if not standings:
        writes.overwrite_partitions(spark, race_results, name, racing.FACT_PARTITION)
    else:
        racing.store_races(spark, race_results, name)
        # The given rows are what the table now holds; reading it back would open a file per race, once for each table.
        writes.overwrite_partitions(spark, racing.driver_standings(race_results), layers.table("presentation", "driver_standings"),
                                    racing.STANDINGS_PARTITION)
        writes.overwrite_partitions(spark, racing.constructor_standings(race_results),
                                    layers.table("presentation", "constructor_standings"), racing.STANDINGS_PARTITION)


def store_state(spark: SparkSession, layers: catalog.Layers, folder: str, before: str | None, source: str = SOURCE,
                datasets=LOAD_ORDER) -> None:
    """Fills empty layers with what all deliveries, or those before a date, leave, in one pass instead of a replay."""
    past = {n: df.where(F.col("file_date") < before) if before else df for n, df in racing.shape_history(
        {n: table(spark, folder, n) for n in datasets}, source).items()}
    for name, df in past.items():
        if DATASETS[name].kind == "dimension":
            last = df.agg(F.max("file_date")).first()[0]
            racing.store_dataset(spark, layers, name, df.where(F.col("file_date") == last))
        else:
            racing.store_dataset(spark, layers, name, rel.latest_per_key(df, racing.FACT_PARTITION))
    store_presentation(spark, layers, racing.history_race_results(past))


def process_delivery(spark: SparkSession, folder: str, file_date: str | None = None, source: str = SOURCE,
                     layers: catalog.Layers | None = None) -> DataFrame:
    """Takes one delivery into the layers: the eight datasets, race results, and standings of its seasons.

    Without ``layers``, new ones are made and filled with all earlier deliveries. Returns
    per stored table the rows that this run wrote and the rows it now has. A repeated run
    changes nothing. A dataset that fails stops the run and is named.
    """
    d = file_date or latest_delivery(spark, folder)
    if layers is None:
        layers = fresh_layers(spark, "process")
        store_state(spark, layers, folder, d, source)
    for name in LOAD_ORDER:
        try:
            rows = rel.filter_delivery(racing.shape_history({name: table(spark, folder, name)}, source)[name], d)
            racing.store_dataset(spark, layers, name, rows)
        except Exception as exc:
            raise RuntimeError(f"loading {name} of {d} failed: {exc}") from exc
    racing.store_race_results(spark, layers, d)
    racing.refresh_standings(spark, layers, d)

    def counts(layer: str, name: str, written) -> DataFrame:
        return spark.table(layers.table(layer, name)).agg(F.count_if(written).alias("rows_written"), F.count("*").alias("row_count")).select(
            F.lit(name).alias("table_name"), "rows_written", "row_count")

    delivered = F.col("file_date") == d
    out = counts("presentation", "race_results", delivered)
    for name in LOAD_ORDER:
        out = out.union(counts("processed", name, delivered))
    seasons = racing.seasons_touched(racing.delivered_rows(spark, layers.table("presentation", "race_results"), d))
    for name in ("driver_standings", "constructor_standings"):
        rows = spark.table(layers.table("presentation", name)).join(seasons.withColumn("touched", F.lit(True)), "race_year", "left")
        out = out.union(rows.agg(F.count_if(F.coalesce("touched", F.lit(False))).alias("rows_written"), F.count("*").alias("row_count"))
                        .select(F.lit(name), "rows_written", "row_count"))
    return out


def withdraw_delivery(spark: SparkSession, folder: str, file_date: str | None = None, source: str = SOURCE,
                      layers: catalog.Layers | None = None) -> DataFrame:
    """Takes a wrong delivery out of the layers, as if it had never arrived.

    Without ``layers``, new ones are made and filled with all deliveries. Returns each
    stored table's rows before and after.
    """
    d = file_date or latest_delivery(spark, folder)
    if layers is None:
        layers = fresh_layers(spark, "withdraw")
        store_state(spark, layers, folder, None, source)
    tables = [("processed", n) for n in LOAD_ORDER] + [("presentation", n) for n in ("race_results", "driver_standings", "constructor_standings")]

    def sizes() -> list[int]:
        return [spark.table(layers.table(*t)).count() for t in tables]

    before = sizes()
    racing.withdraw_delivery(spark, layers, racing.shape_history(raw(spark, folder), source), d)
    return spark.createDataFrame([(name, a, b) for (_, name), a, b in zip(tables, before, sizes(), strict=True)],
                                 "table_name string, rows_before long, rows_after long")


def presentation_race_results(spark: SparkSession, folder: str) -> DataFrame:
    """The stored race_results table after every delivery, partitioned by race."""
    layers = fresh_layers(spark, "race-results")
    store_presentation(spark, layers, _history_rr(spark, folder), standings=False)
    return spark.table(layers.table("presentation", "race_results"))


PRESENTATION_RACE_RESULTS_SQL = _RR_SQL + """
SELECT race_year, race_name, race_date, circuit_location, driver_name, driver_number,
       driver_nationality, team_name, grid, fastest_lap, race_time, points, position, file_date, race_id
FROM rr
"""


DENORMALISED = ("results", "races", "circuits", "drivers", "constructors")


def race_results(spark: SparkSession, folder: str, file_date: str | None = None,
                 layers: catalog.Layers | None = None) -> DataFrame:
    """One delivery's race results, which replace its races in the stored table.

    ``layers`` hold the delivery's processed datasets. Without them, new ones are filled
    with all earlier deliveries and then with this one.
    """
    d = file_date or latest_delivery(spark, folder)
    if layers is None:
        layers = fresh_layers(spark, "race-results")
        store_state(spark, layers, folder, d, datasets=DENORMALISED)
        for name, df in shaped(spark, folder).items():
            racing.store_dataset(spark, layers, name, rel.filter_delivery(df, d))
    racing.store_race_results(spark, layers, d)
    return racing.delivered_rows(spark, layers.table("presentation", "race_results"), d)


RACE_RESULTS_SQL = _RR_SQL.replace(
    "rr AS (SELECT * FROM rr_all QUALIFY file_date = max(file_date) OVER (PARTITION BY race_id))",
    "rr AS (SELECT * FROM rr_all WHERE file_date = (SELECT max(file_date) FROM results))") + """
SELECT race_year, race_name, race_date, circuit_location, driver_name, driver_number,
       driver_nationality, team_name, grid, fastest_lap, race_time, points, position, file_date, race_id
FROM rr
"""


def _history_rr(spark: SparkSession, folder: str) -> DataFrame:
    return racing.history_race_results(shaped(spark, folder))


def driver_standings(spark: SparkSession, folder: str) -> DataFrame:
    """Season standings per driver and team, stored partitioned by season."""
    layers = fresh_layers(spark, "standings")
    catalog.ensure_layer(spark, layers, "presentation")
    name = layers.table("presentation", "driver_standings")
    writes.overwrite_partitions(spark, racing.driver_standings(_history_rr(spark, folder)), name,
                                racing.STANDINGS_PARTITION)
    return spark.table(name).select("race_year", *[c for c in spark.table(name).columns if c != "race_year"])


DRIVER_STANDINGS_SQL = _RR_SQL + """
SELECT race_year, driver_name, driver_nationality, team_name, total_points, wins,
       CAST(rank() OVER (PARTITION BY race_year ORDER BY total_points DESC, wins DESC) AS INTEGER) AS "rank"
FROM (SELECT race_year, driver_name, driver_nationality, team_name,
             CAST(sum(points) AS DOUBLE) AS total_points,
             CAST(count(*) FILTER (WHERE position = 1) AS BIGINT) AS wins
      FROM rr GROUP BY race_year, driver_name, driver_nationality, team_name)
"""


def constructor_standings(spark: SparkSession, folder: str) -> DataFrame:
    """Season standings per team ranked by wins alone, stored partitioned by season."""
    layers = fresh_layers(spark, "standings")
    catalog.ensure_layer(spark, layers, "presentation")
    name = layers.table("presentation", "constructor_standings")
    writes.overwrite_partitions(spark, racing.constructor_standings(_history_rr(spark, folder)), name,
                                racing.STANDINGS_PARTITION)
    return spark.table(name).select("race_year", "team_name", "total_points", "wins", "constructor_rank")


_TEAM_TOTALS_SQL = """
FROM (SELECT race_year, team_name, CAST(sum(points) AS DOUBLE) AS total_points,
             CAST(count(*) FILTER (WHERE position = 1) AS BIGINT) AS wins
      FROM rr GROUP BY race_year, team_name)
"""

CONSTRUCTOR_STANDINGS_SQL = _RR_SQL + """
SELECT race_year, team_name, total_points, wins,
       CAST(rank() OVER (PARTITION BY race_year ORDER BY wins DESC) AS INTEGER) AS constructor_rank
""" + _TEAM_TOTALS_SQL


def constructor_standings_by_points(spark: SparkSession, folder: str) -> DataFrame:
    """Season team standings ranked by points, then wins."""
    return racing.constructor_standings(_history_rr(spark, folder), order="points")


CONSTRUCTOR_STANDINGS_BY_POINTS_SQL = _RR_SQL + """
SELECT race_year, team_name, total_points, wins,
       CAST(rank() OVER (PARTITION BY race_year ORDER BY total_points DESC, wins DESC) AS INTEGER)
         AS constructor_rank
""" + _TEAM_TOTALS_SQL


def seasons_touched(spark: SparkSession, folder: str, file_date: str | None = None) -> DataFrame:
    """Seasons of one delivery's race results."""
    d = file_date or latest_delivery(spark, folder)
    s = {k: rel.filter_delivery(v, d) for k, v in shaped(spark, folder).items()}
    rr = racing.race_results(s["results"], s["races"], s["circuits"], s["drivers"], s["constructors"])
    return racing.seasons_touched(rr)


SEASONS_TOUCHED_SQL = _RR_SQL + """
SELECT DISTINCT race_year FROM rr_all WHERE file_date = (SELECT max(file_date) FROM results)
"""


def refresh_standings(spark: SparkSession, folder: str, file_date: str | None = None,
                      layers: catalog.Layers | None = None) -> DataFrame:
    """Standings of the seasons a delivery touched, refreshed in stored tables.

    ``layers`` hold the race results up to the delivery. Without them, new ones are filled
    with those and with the standings as all earlier deliveries leave them.
    """
    d = file_date or latest_delivery(spark, folder)
    if layers is None:
        layers = fresh_layers(spark, "refresh")
        history = shaped(spark, folder)
        store_presentation(spark, layers, racing.history_race_results(
            {n: df.where(F.col("file_date") < d) for n, df in history.items()}))
        new = racing.history_race_results({n: rel.filter_delivery(df, d) for n, df in history.items()})
        racing.store_races(spark, new, layers.table("presentation", "race_results"))
    return racing.refresh_standings(spark, layers, d).select(
        "race_year", "driver_name", "driver_nationality", "team_name", "total_points", "wins", "rank")


REFRESH_STANDINGS_SQL = DRIVER_STANDINGS_SQL.replace(
    "FROM rr GROUP BY race_year, driver_name",
    "FROM rr WHERE race_year IN (SELECT race_year FROM rr_all "
    "WHERE file_date = (SELECT max(file_date) FROM results)) GROUP BY race_year, driver_name")


# Scores and dominance -----------------------------------------------------------------

def _calc(spark: SparkSession, folder: str) -> DataFrame:
    return racing.history_calculated(shaped(spark, folder))


def calculated_race_results(spark: SparkSession, folder: str) -> DataFrame:
    """Scored top-ten finishes, rebuilt as a presentation table."""
    layers = fresh_layers(spark, "calculated")
    catalog.ensure_layer(spark, layers, "presentation")
    name = layers.table("presentation", "calculated_race_results")
    writes.create_table_as(spark, _calc(spark, folder), name)
    return spark.table(name)


_CALC_SQL = """
WITH res AS (SELECT * FROM results QUALIFY file_date = max(file_date) OVER (PARTITION BY raceId)),
ra AS (SELECT * FROM races WHERE file_date = (SELECT max(file_date) FROM races)),
ci AS (SELECT DISTINCT circuitId FROM circuits WHERE file_date = (SELECT max(file_date) FROM circuits)),
dr AS (SELECT * FROM drivers WHERE file_date = (SELECT max(file_date) FROM drivers)),
co AS (SELECT * FROM constructors WHERE file_date = (SELECT max(file_date) FROM constructors)),
calc AS (
  SELECT ra.year AS race_year, co.name AS team_name,
         dr.name.forename || ' ' || dr.name.surname AS driver_name,
         r.position, r.points, CAST(11 - r.position AS INTEGER) AS calculated_points
  FROM res r
  JOIN co ON co.constructorId = r.constructorId
  JOIN ra ON ra.raceId = r.raceId
  JOIN ci ON ci.circuitId = ra.circuitId
  JOIN dr ON dr.driverId = r.driverId
  WHERE r.position <= 10
)
"""

CALCULATED_RACE_RESULTS_SQL = _CALC_SQL + "SELECT * FROM calc"


def _summary_sql(by: str, where: str = "", having: int = 10) -> str:
    return f"""SELECT {by}, count(*) AS total_races, CAST(sum(calculated_points) AS BIGINT) AS total_points,
       avg(calculated_points) AS avg_points
FROM calc {where} GROUP BY {by} HAVING count(*) > {having}"""


def dominant_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """All-time dominant drivers: more than ten top-ten finishes, best mean first."""
    return racing.dominance(_calc(spark, folder), "driver_name")


def dominant_drivers_2011_2020(spark: SparkSession, folder: str) -> DataFrame:
    """Dominant drivers of seasons 2011 to 2020."""
    return racing.dominance(_calc(spark, folder), "driver_name", years=(2011, 2020))


def dominant_teams(spark: SparkSession, folder: str) -> DataFrame:
    """All-time dominant teams: more than ten top-ten finishes, best mean first."""
    return racing.dominance(_calc(spark, folder), "team_name")


def dominant_teams_2011_2020(spark: SparkSession, folder: str) -> DataFrame:
    """Dominant teams of seasons 2011 to 2020."""
    return racing.dominance(_calc(spark, folder), "team_name", years=(2011, 2020))


DOMINANT_DRIVERS_SQL = _CALC_SQL + _summary_sql("driver_name") + " ORDER BY avg_points DESC"
DOMINANT_DRIVERS_2011_2020_SQL = (_CALC_SQL + _summary_sql("driver_name", "WHERE race_year BETWEEN 2011 AND 2020")
                                  + " ORDER BY avg_points DESC")
DOMINANT_TEAMS_SQL = _CALC_SQL + _summary_sql("team_name") + " ORDER BY avg_points DESC"
DOMINANT_TEAMS_2011_2020_SQL = (_CALC_SQL + _summary_sql("team_name", "WHERE race_year BETWEEN 2011 AND 2020")
                                + " ORDER BY avg_points DESC")


def ranked_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Drivers with more than fifty top-ten finishes, ranked by mean score."""
    return racing.ranked(_calc(spark, folder), "driver_name", 50, "driver_rank")


def ranked_teams(spark: SparkSession, folder: str) -> DataFrame:
    """Teams with more than one hundred top-ten finishes, ranked by mean score."""
    return racing.ranked(_calc(spark, folder), "team_name", 100, "team_rank")


def _ranked_sql(by: str, over: int, rank_name: str) -> str:
    return (f"SELECT *, CAST(rank() OVER (ORDER BY avg_points DESC) AS INTEGER) AS {rank_name} FROM ("
            + _summary_sql(by, having=over) + ")")


RANKED_DRIVERS_SQL = _CALC_SQL + _ranked_sql("driver_name", 50, "driver_rank")
RANKED_TEAMS_SQL = _CALC_SQL + _ranked_sql("team_name", 100, "team_rank")


def driver_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly scores of the all-time top-ten ranked drivers."""
    calc = _calc(spark, folder)
    return racing.trend(calc, racing.ranked(calc, "driver_name", 50, "driver_rank"), "driver_name",
                        "driver_rank")


def team_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly scores of the all-time top-ten ranked teams."""
    calc = _calc(spark, folder)
    return racing.trend(calc, racing.ranked(calc, "team_name", 100, "team_rank"), "team_name",
                        "team_rank")


def _trend_sql(by: str, over: int, rank_name: str) -> str:
    return (_CALC_SQL + ", ranked AS (" + _ranked_sql(by, over, rank_name) + ")\n"
            + f"""SELECT race_year, {by}, count(*) AS total_races,
       CAST(sum(calculated_points) AS BIGINT) AS total_points, avg(calculated_points) AS avg_points
FROM calc WHERE {by} IN (SELECT {by} FROM ranked WHERE {rank_name} <= 10 AND {by} IS NOT NULL)
GROUP BY race_year, {by} ORDER BY race_year, avg_points DESC""")


DRIVER_TREND_SQL = _trend_sql("driver_name", 50, "driver_rank")
TEAM_TREND_SQL = _trend_sql("team_name", 100, "team_rank")


# Processed layer after every delivery ----------------------------------------------------

def publish_processed_layer(spark: SparkSession, layers: catalog.Layers, folder: str) -> None:
    """Writes the processed tables as every delivery would leave them, in one pass per table."""
    catalog.ensure_layer(spark, layers, "processed")
    history = racing.shape_history(raw(spark, folder), SOURCE)
    for name in LOAD_ORDER:
        df = history[name]
        target = layers.table("processed", name)
        if name in ("circuits", "races", "constructors", "drivers"):
            writes.overwrite_table(racing.last_snapshot(df), target)
        else:
            writes.overwrite_partitions(spark, racing.final_facts(df), target, racing.FACT_PARTITION)


def processed_layer_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Tables, columns, types and partition flags of the processed layer after every delivery."""
    layers = fresh_layers(spark, "processed")
    publish_processed_layer(spark, layers, folder)
    return catalog.describe_layer(spark, layers.processed, LOAD_ORDER)


# Race pace: laps, pit stops and qualifying -----------------------------------------------

def lap_time_pace(spark: SparkSession, folder: str) -> DataFrame:
    """Per race and driver: laps completed, timed laps, best, median and mean lap time (ms)."""
    return racing.lap_time_pace(shaped(spark, folder, ("lap_times",))["lap_times"])


def pit_stop_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per race and team: stop count and total and mean stop duration (ms)."""
    s = shaped(spark, folder, ("pit_stops", "results", "constructors"))
    return racing.pit_stop_summary(s["pit_stops"], s["results"], s["constructors"])


def qualifying_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Per race and qualifier: best session time and gap to the pole sitter (ms)."""
    return racing.qualifying_gaps(shaped(spark, folder, ("qualifying",))["qualifying"])


def _clock_sql(col: str) -> str:
    """DuckDB text of the ``m:ss.mmm`` / ``s.mmm`` reading in milliseconds."""
    t = f"trim({col})"
    has_minutes = f"strpos({t}, ':') > 0"
    return (f"CASE WHEN regexp_full_match({t}, '([0-9]+:)?[0-9]+(\\.[0-9]+)?') THEN CAST("
            f"(CASE WHEN {has_minutes} THEN CAST(split_part({t}, ':', 1) AS BIGINT) ELSE 0 END) * 60000 + "
            f"CAST(CASE WHEN {has_minutes} THEN split_part({t}, ':', 2) ELSE {t} END AS DECIMAL(18,3)) * 1000"
            f" AS BIGINT) END")


def _final_sql(name: str) -> str:
    return f"(SELECT * FROM {name} QUALIFY file_date = max(file_date) OVER (PARTITION BY raceId))"


LAP_TIME_PACE_SQL = f"""
WITH laps AS (
  SELECT DISTINCT ON (raceId, driverId, lap) raceId, driverId, lap, milliseconds FROM {_final_sql('lap_times')}
)
SELECT raceId AS race_id, driverId AS driver_id, count(*) AS laps_completed,
       count(milliseconds) AS timed_laps, min(milliseconds) AS best_lap_ms,
       quantile_cont(milliseconds, 0.5) AS median_lap_ms, avg(milliseconds) AS mean_lap_ms
FROM laps GROUP BY raceId, driverId
"""

PIT_STOP_SUMMARY_SQL = f"""
WITH stops AS (
  SELECT DISTINCT ON (raceId, driverId, stop) raceId, driverId, stop, duration FROM {_final_sql('pit_stops')}
), teams AS (
  SELECT raceId, driverId, min(constructorId) AS constructorId FROM {_final_sql('results')}
  GROUP BY raceId, driverId
), names AS (
  SELECT DISTINCT ON (constructorId) constructorId, name FROM constructors
  WHERE file_date = (SELECT max(file_date) FROM constructors)
), summary AS (
  SELECT s.raceId, t.constructorId, count(*) AS stop_count,
         sum({_clock_sql('s.duration')}) AS total_duration_ms,
         avg({_clock_sql('s.duration')}) AS mean_duration_ms
  FROM stops s LEFT JOIN teams t ON s.raceId = t.raceId AND s.driverId = t.driverId
  GROUP BY s.raceId, t.constructorId
)
SELECT summary.raceId AS race_id, summary.constructorId AS constructor_id, names.name AS team_name,
       stop_count, total_duration_ms, mean_duration_ms
FROM summary LEFT JOIN names ON summary.constructorId = names.constructorId
"""

QUALIFYING_GAPS_SQL = f"""
WITH q AS (
  SELECT DISTINCT ON (qualifyId) * FROM {_final_sql('qualifying')}
), best AS (
  SELECT raceId, driverId, constructorId, position,
         least({_clock_sql('q1')}, {_clock_sql('q2')}, {_clock_sql('q3')}) AS best_ms
  FROM q
)
SELECT raceId AS race_id, driverId AS driver_id, constructorId AS constructor_id, position, best_ms,
       best_ms - min(CASE WHEN position = 1 THEN best_ms END) OVER (PARTITION BY raceId) AS gap_to_pole_ms
FROM best
"""
