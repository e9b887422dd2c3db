"""Racing analyses: expected values on built rows, a dense least-squares solution, and DuckDB SQL over the tables."""

import re
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridwork.jobs import analysis as ja
from gridwork.operators.versions import version_changes
from gridwork.plans import analysis
from tests.helpers import assert_same_rows, duck

CASES = [
    ("championship_progress", ja.CHAMPIONSHIP_PROGRESS_SQL),
    ("snapshot_changes", ja.SNAPSHOT_CHANGES_SQL),
    ("result_corrections", ja.RESULT_CORRECTIONS_SQL),
    ("overtakes", ja.OVERTAKES_SQL),
    ("delivery_audit", ja.DELIVERY_AUDIT_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, folder_name, name, sql):
    folder = f"{data_root}/{folder_name}"
    assert_same_rows(getattr(ja, name)(spark, folder), duck(folder, sql))


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_stint_pace_matches_reference_sql(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    got = ja.stint_pace(spark, folder).withColumn("slope_ms", F.round("slope_ms", 6))
    assert_same_rows(got, duck(folder, f"SELECT * REPLACE (round(slope_ms, 6) AS slope_ms) FROM ({ja.STINT_PACE_SQL})"))


def made_results(spark, rows):
    """Results from (result, race, driver, team, place, points, delivery)."""
    kind = ("result_id long, race_id long, driver_id long, constructor_id long, position int, position_order int, points float, file_date string")
    return spark.createDataFrame([(i, race, d, team, place, place or 99, float(points), at) for i, race, d, team, place, points, at in rows], kind)


def made_races(spark, rows):
    return spark.createDataFrame([(*r, "d1") for r in rows], "race_id long, race_year int, round int, file_date string")


# Driver ratings -------------------------------------------------------------------------

def dense_ratings(entries, penalty=10.0):
    """Ratings from the normal equations of (driver, car, score), written out as a matrix."""
    drivers, cars = sorted({e[0] for e in entries}), sorted({e[1] for e in entries})
    a = np.zeros((len(entries), 1 + len(drivers) + len(cars)))
    for row, (driver, car, _) in zip(a, entries, strict=True):
        row[[0, 1 + drivers.index(driver), 1 + len(drivers) + cars.index(car)]] = 1
    ridge = np.diag([0.0] + [penalty] * (a.shape[1] - 1))
    x = np.linalg.solve(a.T @ a + ridge, a.T @ np.array([e[2] for e in entries]))
    return {d: x[0] + x[1 + i] for i, d in enumerate(drivers)}


def test_ratings_equal_a_dense_solution(spark):
    draw = np.random.default_rng(2)
    rows, entries, races = [], [], [(r, 2000 + r // 20, r % 20) for r in range(60)]
    for race, year, _ in races:
        field = draw.choice(25, size=int(draw.integers(2, 12)), replace=False)
        finish = sorted(field, key=lambda d: d + draw.normal() * 6)
        for place, d in enumerate(finish, 1):
            rows.append((len(rows), race, int(d), int(d) // 2 % 5, place, 0, "d1"))
            entries.append((int(d), (int(d) // 2 % 5, year), (len(finish) - place) / (len(finish) - 1)))
    rows += rows[:30]                                     # copies count once
    rows += [(9000, 900, 77, 1, 1, 0, "d1"), (9001, 901, 78, 1, 1, 0, "d1"), (9002, 901, 79, 1, 2, 0, "d1")]
    races.append((900, 2001, 21))                         # a race of one, and one that no calendar knows
    got = {r.driver_id: r for r in analysis.driver_ratings(made_results(spark, rows), made_races(spark, races)).collect()}
    want = dense_ratings(entries)
    assert got.keys() == want.keys()
    assert all(got[d].rating == pytest.approx(want[d], rel=1e-4) for d in want)
    assert all(got[d].entries == sum(e[0] == d for e in entries) for d in want)


def test_ratings_equal_a_dense_solution_on_delivered_results(spark, sf0001):
    races = {r[0]: r[1] for r in duck(sf0001, "SELECT DISTINCT raceId, year FROM races WHERE file_date = (SELECT max(file_date) FROM races)").itertuples(index=False)}
    field = defaultdict(list)
    for race, driver, team, order in duck(sf0001, """SELECT DISTINCT ON (resultId) raceId, driverId, constructorId, positionOrder FROM
            (SELECT * FROM results QUALIFY file_date = max(file_date) OVER (PARTITION BY raceId))""").itertuples(index=False):
        field[race].append((driver, team, order))
    entries = [(d, (team, races[race]), sum(o > order for *_, o in rows) / (len(rows) - 1))
               for race, rows in field.items() if race in races and len(rows) > 1 for d, team, order in rows]
    want = dense_ratings(entries)
    got = {r.driver_id: r.rating for r in ja.driver_ratings(spark, sf0001).collect()}
    assert got.keys() == want.keys()
    assert all(got[d] == pytest.approx(want[d], rel=1e-3) for d in want)


def test_no_results_give_no_ratings(spark):
    assert analysis.driver_ratings(made_results(spark, []), made_races(spark, [])).collect() == []


def test_scores_share_ties(spark):
    rows = [(1, 1, 1, 1, 1, 0, "d1"), (2, 1, 2, 1, 2, 0, "d1"), (3, 1, 3, 1, 2, 0, "d1"), (4, 1, 4, 1, 4, 0, "d1"), (5, 1, 5, 1, 5, 0, "d1")]
    scores = analysis.race_scores(made_results(spark, rows), made_races(spark, [(1, 2000, 1)]))
    assert {r.driver_id: r.score for r in scores.collect()} == {1: 1.0, 2: 0.5, 3: 0.5, 4: 0.25, 5: 0.0}


# Title races ----------------------------------------------------------------------------

def test_totals_carry_over_missed_races(spark):
    rows = [
        (1, 10, 1, 1, 1, 25, "d1"), (2, 10, 2, 1, 2, 18, "d1"),
        (3, 20, 2, 1, 1, 25, "d1"), (4, 20, 3, 2, 2, 18, "d1"), (4, 20, 3, 2, 2, 18, "d1"),   # a repeated row counts twice
        (5, 30, 1, 2, 1, 18, "d1"), (6, 31, 3, 2, None, 7, "d1"),                            # two races in one round
        (7, 40, 9, 1, 1, 25, "d1"), (8, 99, 1, 1, 1, 25, "d1"),                              # an unknown driver and an unknown race
    ]
    races = made_races(spark, [(10, 2000, 1), (20, 2000, 2), (30, 2000, 3), (31, 2000, 3), (40, 2000, 4)])
    drivers = spark.createDataFrame([(1, "A B", "d1"), (2, None, "d1"), (3, "C D", "d1"), (3, "C D", "d1")], "driver_id long, name string, file_date string")
    got = {(r.race_id, r.driver_id): (r.total_points, r.wins, r.rank, r.points_behind)
           for r in analysis.championship_progress(made_results(spark, rows), races, drivers).collect()}
    after_three = {1: (43.0, 2, 1, 0.0), 2: (43.0, 1, 2, 0.0), 3: (43.0, 0, 3, 0.0)}
    assert got == {(10, 1): (25.0, 1, 1, 0.0), (10, 2): (18.0, 0, 2, 7.0),
                   (20, 1): (25.0, 1, 3, 18.0), (20, 2): (43.0, 1, 1, 0.0), (20, 3): (36.0, 0, 2, 7.0),
                   **{(race, d): v for race in (30, 31) for d, v in after_three.items()}}


# Title odds -----------------------------------------------------------------------------

def test_title_odds_equal_all_ways_the_season_can_end(spark):
    rows = [(1, 10, 1, 1, 1, 25, "d1"), (2, 10, 2, 1, 2, 18, "d1"), (3, 11, 2, 1, 1, 25, "d1"), (4, 11, 1, 1, 3, 15, "d1"),
            (5, 12, 3, 1, 1, 25, "d1"), (6, 12, 1, 1, 2, 18, "d1"), (7, 5, 4, 1, 1, 25, "d1")]
    races = made_races(spark, [(5, 1999, 1), (10, 2000, 1), (11, 2000, 2), (12, 2000, 3), (13, 2000, 4), (14, 2000, 5), (15, 2000, 6)])
    drivers = spark.createDataFrame([(d, f"D {d}", "d1") for d in (1, 2, 3, 4)], "driver_id long, name string, file_date string")
    held = [{1: (25, 1), 2: (18, 0)}, {2: (25, 1), 1: (15, 0)}, {3: (25, 1), 1: (18, 0)}]
    want = Counter()
    for ends in product(held, repeat=3):
        totals = {d: tuple(map(sum, zip(*(race.get(d, (0, 0)) for race in [*held, *ends]), strict=True))) for d in (1, 2, 3)}
        best = [d for d in totals if totals[d] == max(totals.values())]
        want.update({d: 1 / len(best) / 27 for d in best})
    got = {r.driver_id: r for r in analysis.title_odds(made_results(spark, rows), races, drivers).collect()}
    assert {d: (r.total_points, r.wins) for d, r in got.items()} == {1: (58.0, 1), 2: (43.0, 1), 3: (25.0, 1)}
    assert all(r.title_probability == pytest.approx(want[d], abs=0.005) for d, r in got.items())
    assert sum(r.title_probability for r in got.values()) == pytest.approx(1)


def test_a_season_without_races_left_is_decided(spark):
    rows = [(1, 10, 1, 1, 1, 25, "d1"), (2, 10, 2, 1, 2, 25, "d1"), (3, 10, 3, 1, None, 25, "d1")]
    drivers = spark.createDataFrame([(d, None, "d1") for d in (1, 2, 3)], "driver_id long, name string, file_date string")
    found = analysis.title_odds(made_results(spark, rows), made_races(spark, [(10, 2000, 1)]), drivers).collect()
    assert {r.driver_id: r.title_probability for r in found} == {1: 1.0, 2: 0.0, 3: 0.0}


# Stints ---------------------------------------------------------------------------------

def test_stints_end_with_the_lap_of_a_stop(spark):
    def facts(rows, kind):
        return spark.createDataFrame(rows, kind + ", file_date string")

    # Race 1: two stops on lap 3 and one on lap 5, which has no lap row. Race 2 has no stops at all.
    times = {1: 90_000, 2: 90_100, 3: 110_000, 4: 91_000, 6: None, 7: 89_000, 8: 89_050, 9: 89_100}
    laps = [(1, 7, lap, 1, ms, "d2") for lap, ms in times.items()] + [(1, 7, 2, 1, 90_100, "d2"), (1, 7, 1, 1, 1, "d1"), (2, 7, 1, 1, 90_000, "d1")]
    stops = [(1, 7, "1", 3, "d2"), (1, 7, "2", 3, "d2"), (1, 7, "3", 5, "d2"), (1, 7, "1", 1, "d1"), (1, 8, "1", 2, "d2")]
    got = analysis.stint_pace(facts(laps, "race_id long, driver_id long, lap int, position int, milliseconds int"),
                              facts(stops, "race_id long, driver_id long, stop string, lap int")).orderBy("stint_no").collect()
    assert [tuple(r)[:7] for r in got] == [(1, 7, 1, 1, 3, 3, 90_050.0), (1, 7, 2, 4, 4, 1, 91_000.0), (1, 7, 3, 6, 9, 4, 89_050.0)]
    assert [r.slope_ms for r in got] == [pytest.approx(100), None, pytest.approx(50)]


def test_overtakes_need_two_laps_in_a_row_without_stops(spark):
    places = {7: {1: 2, 2: 1, 3: 2, 5: 1, 6: 1}, 8: {1: 1, 2: 2, 3: 1, 5: 2, 6: 2}, 9: {1: 3, 2: 3, 3: 3, 4: 3, 5: 3, 6: 3}}
    laps = spark.createDataFrame([(1, d, lap, place, 90_000, "d1") for d, found in places.items() for lap, place in found.items()],
                                 "race_id long, driver_id long, lap int, position int, milliseconds int, file_date string")
    for stop, want in ((6, {7: (1, 1), 8: (1, 1), 9: (0, 0)}), (3, {7: (1, 0), 8: (0, 1), 9: (0, 0)})):
        stops = spark.createDataFrame([(1, 8, "1", stop, "d1")], "race_id long, driver_id long, stop string, lap int, file_date string")
        assert {r.driver_id: (r.overtakes, r.overtaken) for r in analysis.overtakes(laps, stops).collect()} == want


def test_stints_shuffle_laps_once_after_their_race_is_settled(spark, sf0001):
    plan = ja.stint_pace(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"Exchange hashpartitioning\(race_id#\w+, driver_id", plan)) == 1
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan


def test_the_audit_reads_laps_once(spark, sf0001):
    found = ja.delivery_audit(spark, sf0001)
    plan = found._jdf.queryExecution().executedPlan().toString()
    # What is counted from laps is stored before the checks that use it.
    assert "/results.parquet" in plan and "/lap_times.parquet" not in plan


# Changes between deliveries ---------------------------------------------------------------

def test_each_chain_has_versions_of_its_own(spark):
    rows = [
        ("a", 1, "v1", 5), ("a", 2, "v1", 6), ("a", 3, "v1", None),
        ("a", 1, "v3", 5), ("a", 3, "v3", None), ("a", 4, "v3", 8),       # chain a has no v2: 2 left, 4 came
        ("a", 1, "v4", 7), ("a", 2, "v4", 6), ("a", 4, "v4", None),       # 1 and 4 changed, 2 came back, 3 left
        ("b", 1, "v2", 1), ("c", 1, "v1", 1), ("c", 1, "v2", 1),
    ]
    df = spark.createDataFrame(rows, "chain string, id int, version string, value int")
    got = {(r.chain, r.id, r.version, r.previous, r.change, r.old and r.old.value, r.new and r.new.value)
           for r in version_changes(df, ["chain", "id"], "version", chain=["chain"]).collect()}
    assert got == {("a", 2, "v3", "v1", "removed", 6, None), ("a", 4, "v3", "v1", "added", None, 8),
                   ("a", 1, "v4", "v3", "changed", 5, 7), ("a", 2, "v4", "v3", "added", None, 6),
                   ("a", 3, "v4", "v3", "removed", None, None), ("a", 4, "v4", "v3", "changed", 8, None)}


def test_snapshot_changes_name_the_differing_columns(spark):
    kind = "driverId long, code string, name struct<forename: string, surname: string>, number int, file_date string"
    rows = [(1, None, ("A", "B"), 4, "d1"), (1, "X", ("A", None), 4, "d2"), (2, "Y", ("C", "D"), None, "d1"), (2, "Y", ("C", "D"), None, "d2")]
    got = analysis.snapshot_changes(spark.createDataFrame(rows, kind), "drivers", "driverId").collect()
    assert [tuple(r) for r in got] == [("drivers", 1, "d2", "changed", ["code", "name"])]


def test_corrections_follow_the_best_placed_entry(spark):
    rows = [(1, 1, 7, 1, 3, 15, "d1"), (2, 1, 7, 1, 9, 2, "d1"), (3, 1, 8, 1, 2, 18, "d1"),
            (11, 1, 7, 1, 3, 15, "d5"), (12, 1, 8, 1, None, 0, "d5"), (13, 2, 7, 1, 1, 25, "d5")]
    got = analysis.result_corrections(made_results(spark, rows)).collect()
    assert [tuple(r) for r in got] == [(1, 8, "d5", "d1", "changed", 2, None, 18.0, 0.0)]
