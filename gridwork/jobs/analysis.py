"""Racing analyses over a folder of delivered datasets."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from gridwork.jobs import table
from gridwork.jobs.racing import raw, shaped
from gridwork.plans import analysis, audit

SNAPSHOTS = {"circuits": "circuitId", "constructors": "constructorId", "drivers": "driverId", "races": "raceId"}


def driver_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Every driver's rating apart from their cars."""
    s = shaped(spark, folder, ("results", "races"))
    return analysis.driver_ratings(s["results"], s["races"])


def championship_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Every driver's points, wins and rank after each race."""
    s = shaped(spark, folder, ("results", "races", "drivers"))
    return analysis.championship_progress(s["results"], s["races"], s["drivers"])


def stint_pace(spark: SparkSession, folder: str) -> DataFrame:
    """Pace between pit stops, per race, driver and stint."""
    s = shaped(spark, folder, ("lap_times", "pit_stops"))
    return analysis.stint_pace(s["lap_times"], s["pit_stops"])


def overtakes(spark: SparkSession, folder: str) -> DataFrame:
    """How often each driver overtook others on the track, and was overtaken."""
    s = shaped(spark, folder, ("lap_times", "pit_stops"))
    return analysis.overtakes(s["lap_times"], s["pit_stops"])


def title_odds(spark: SparkSession, folder: str) -> DataFrame:
    """Each driver's chance of the running season's title."""
    s = shaped(spark, folder, ("results", "races", "drivers"))
    return analysis.title_odds(s["results"], s["races"], s["drivers"])


def delivery_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of each delivery that later steps would lose, blank or count twice."""
    return audit.delivery_audit(raw(spark, folder))


def snapshot_changes(spark: SparkSession, folder: str) -> DataFrame:
    """What each delivery added, removed or changed among circuits, constructors, drivers and races."""
    return reduce(DataFrame.unionByName, [analysis.snapshot_changes(table(spark, folder, n), n, key) for n, key in SNAPSHOTS.items()])


def result_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """What later deliveries corrected in races already loaded."""
    return analysis.result_corrections(shaped(spark, folder, ("results",))["results"])


# Reference SQL (DuckDB) over the same tables --------------------------------------------

_FINAL_SQL = "(SELECT * FROM {t} QUALIFY file_date = max(file_date) OVER (PARTITION BY raceId))"

CHAMPIONSHIP_PROGRESS_SQL = f"""
WITH ra AS (SELECT DISTINCT ON (raceId) raceId, year, round FROM races WHERE file_date = (SELECT max(file_date) FROM races)),
dr AS (SELECT DISTINCT ON (driverId) driverId, name.forename || ' ' || name.surname AS driver_name
       FROM drivers WHERE file_date = (SELECT max(file_date) FROM drivers)),
r AS (SELECT raceId, driverId, points, position, year, round FROM {_FINAL_SQL.format(t='results')} JOIN ra USING (raceId) JOIN dr USING (driverId)),
held AS (SELECT DISTINCT raceId, year, round FROM r),
t AS (SELECT h.raceId, h.year, h.round, r.driverId, CAST(sum(r.points) AS DOUBLE) AS total_points, count(*) FILTER (WHERE r.position = 1) AS wins
      FROM held h JOIN r ON r.year = h.year AND r.round <= h.round GROUP BY ALL)
SELECT raceId AS race_id, year AS race_year, round, driverId AS driver_id, driver_name, total_points, wins,
       CAST(rank() OVER (PARTITION BY raceId ORDER BY total_points DESC, wins DESC) AS INTEGER) AS "rank",
       max(total_points) OVER (PARTITION BY raceId) - total_points AS points_behind
FROM t JOIN dr USING (driverId)
"""

STINT_PACE_SQL = f"""
WITH stops AS (SELECT DISTINCT raceId, driverId, lap FROM {_FINAL_SQL.format(t='pit_stops')}),
laps AS (SELECT DISTINCT ON (raceId, driverId, lap) raceId, driverId, lap, milliseconds FROM {_FINAL_SQL.format(t='lap_times')}
         WHERE raceId IN (SELECT raceId FROM pit_stops)),
numbered AS (
  SELECT l.raceId, l.driverId, l.lap, CASE WHEN NOT coalesce(bool_or(s.lap = l.lap), false) THEN l.milliseconds END AS ms,
         CAST(1 + count(s.lap) FILTER (WHERE s.lap < l.lap) AS INTEGER) AS stint_no
  FROM laps l LEFT JOIN stops s ON s.raceId = l.raceId AND s.driverId = l.driverId AND s.lap <= l.lap
  GROUP BY l.raceId, l.driverId, l.lap, l.milliseconds)
SELECT raceId AS race_id, driverId AS driver_id, stint_no, min(lap) AS first_lap, max(lap) AS last_lap, count(*) AS laps,
       avg(ms) AS mean_ms, CASE WHEN count(ms) > 1 THEN regr_slope(ms, lap) END AS slope_ms
FROM numbered GROUP BY ALL
"""


OVERTAKES_SQL = f"""
WITH laps AS (SELECT DISTINCT ON (raceId, driverId, lap) raceId, driverId, lap, position FROM {_FINAL_SQL.format(t='lap_times')}
              WHERE raceId IN (SELECT raceId FROM pit_stops)),
stops AS (SELECT DISTINCT raceId, driverId, lap FROM {_FINAL_SQL.format(t='pit_stops')}),
moved AS (SELECT b.raceId, b.driverId, b.lap, a.position AS was, b.position AS now
          FROM laps a JOIN laps b ON b.raceId = a.raceId AND b.driverId = a.driverId AND b.lap = a.lap + 1
          WHERE NOT EXISTS (SELECT 1 FROM stops s WHERE s.raceId = b.raceId AND s.driverId = b.driverId AND s.lap IN (a.lap, b.lap))),
passed AS (SELECT a.raceId, a.driverId AS winner, b.driverId AS loser FROM moved a JOIN moved b ON b.raceId = a.raceId AND b.lap = a.lap
           WHERE a.was > b.was AND a.now < b.now),
won AS (SELECT raceId, winner AS driverId, count(*) AS n FROM passed GROUP BY ALL),
lost AS (SELECT raceId, loser AS driverId, count(*) AS n FROM passed GROUP BY ALL)
SELECT d.raceId AS race_id, d.driverId AS driver_id, coalesce(won.n, 0) AS overtakes, coalesce(lost.n, 0) AS overtaken
FROM (SELECT DISTINCT raceId, driverId FROM laps) d LEFT JOIN won USING (raceId, driverId) LEFT JOIN lost USING (raceId, driverId)
"""


def _unknown_sql(dataset: str, what: str, key: str, snapshot: str) -> str:
    return f"""
SELECT file_date, '{dataset}' AS dataset, raceId AS race_id, 'unknown_{what}' AS problem, count(*) AS row_count FROM {dataset} f
WHERE NOT EXISTS (SELECT 1 FROM {snapshot} s WHERE s.file_date = f.file_date AND s.{key} = f.{key}) GROUP BY ALL"""


DELIVERY_AUDIT_SQL = " UNION ALL ".join([
    *[_unknown_sql(d, what, key, snapshot) for d in audit.FACTS for what, (key, snapshot) in audit.REFERENCES.items()
      if what != "constructor" or d in ("results", "qualifying")],
    _unknown_sql("races", "circuit", "circuitId", "circuits"),
    *[f"""
SELECT file_date, '{d}', raceId, 'repeated', CAST(sum(n - 1) AS BIGINT)
FROM (SELECT file_date, raceId, count(*) AS n FROM {d} t GROUP BY file_date, raceId, t HAVING count(*) > 1) GROUP BY ALL""" for d in audit.FACTS],
    """
SELECT file_date, 'results', raceId, 'lap_count', count(*) FROM results r
WHERE EXISTS (SELECT 1 FROM lap_times l WHERE l.file_date = r.file_date AND l.raceId = r.raceId)
  AND laps <> (SELECT count(DISTINCT lap) FROM lap_times l WHERE l.file_date = r.file_date AND l.raceId = r.raceId AND l.driverId = r.driverId)
GROUP BY ALL""",
    r"""
SELECT file_date, 'races', raceId, 'bad_time', count(*) FROM races
WHERE time <> '\N' AND (NOT regexp_full_match(time, '[0-9]{2}:[0-9]{2}:[0-9]{2}') OR try_cast(time AS TIME) IS NULL) GROUP BY ALL"""])


def _snapshot_sql(name: str, key: str, columns: list[str]) -> str:
    differing = ", ".join(f"CASE WHEN a.r.{c} IS DISTINCT FROM b.r.{c} THEN '{c}' END" for c in sorted(columns))
    return f"""
SELECT '{name}' AS dataset, id, file_date,
       CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change,
       CASE WHEN old IS NOT NULL AND new IS NOT NULL THEN differing END AS changed_columns
FROM (
  SELECT k.id, v.file_date, a.r AS new, b.r AS old, list_filter([{differing}], lambda x: x IS NOT NULL) AS differing
  FROM (SELECT file_date, lag(file_date) OVER (ORDER BY file_date) AS before FROM (SELECT DISTINCT file_date FROM {name})) v
  CROSS JOIN (SELECT DISTINCT {key} AS id FROM {name}) k
  LEFT JOIN (SELECT DISTINCT ON ({key}, file_date) {key} AS id, file_date, t AS r FROM {name} t) a ON a.id = k.id AND a.file_date = v.file_date
  LEFT JOIN (SELECT DISTINCT ON ({key}, file_date) {key} AS id, file_date, t AS r FROM {name} t) b ON b.id = k.id AND b.file_date = v.before
  WHERE v.before IS NOT NULL)
WHERE (old IS NULL) <> (new IS NULL) OR (old IS NOT NULL AND len(differing) > 0)"""


SNAPSHOT_CHANGES_SQL = " UNION ALL ".join([
    _snapshot_sql("circuits", "circuitId", ["circuitRef", "name", "location", "country", "lat", "lng", "alt", "url"]),
    _snapshot_sql("constructors", "constructorId", ["constructorRef", "name", "nationality", "url"]),
    _snapshot_sql("drivers", "driverId", ["driverRef", "number", "code", "name", "dob", "nationality", "url"]),
    _snapshot_sql("races", "raceId", ["year", "round", "circuitId", "name", "date", "time", "url"])])

RESULT_CORRECTIONS_SQL = """
WITH entries AS (SELECT * FROM results QUALIFY row_number() OVER (PARTITION BY raceId, driverId, file_date ORDER BY positionOrder, resultId) = 1),
versions AS (SELECT raceId, file_date, lag(file_date) OVER (PARTITION BY raceId ORDER BY file_date) AS before
             FROM (SELECT DISTINCT raceId, file_date FROM results)),
pairs AS (SELECT DISTINCT v.raceId, v.file_date, v.before, e.driverId FROM versions v
          JOIN entries e ON e.raceId = v.raceId AND e.file_date IN (v.file_date, v.before) WHERE v.before IS NOT NULL)
SELECT p.raceId AS race_id, p.driverId AS driver_id, p.file_date, p.before AS previous_file_date,
       CASE WHEN b.raceId IS NULL THEN 'added' WHEN a.raceId IS NULL THEN 'removed' ELSE 'changed' END AS change,
       b.position AS old_position, a.position AS new_position, b.points AS old_points, a.points AS new_points
FROM pairs p
LEFT JOIN entries a ON a.raceId = p.raceId AND a.driverId = p.driverId AND a.file_date = p.file_date
LEFT JOIN entries b ON b.raceId = p.raceId AND b.driverId = p.driverId AND b.file_date = p.before
WHERE a.raceId IS NULL OR b.raceId IS NULL OR a.position IS DISTINCT FROM b.position OR a.points IS DISTINCT FROM b.points
"""
