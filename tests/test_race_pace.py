"""Lap pace, pit-stop and qualifying summaries against DuckDB, and clock-reading parsing."""

import pytest

from gridwork.functions.columns import clock_millis
from gridwork.jobs import racing as jr
from tests.helpers import assert_same_rows, duck

CASES = [
    ("lap_time_pace", jr.LAP_TIME_PACE_SQL),
    ("pit_stop_summary", jr.PIT_STOP_SUMMARY_SQL),
    ("qualifying_gaps", jr.QUALIFYING_GAPS_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, folder_name, name, sql):
    folder = f"{data_root}/{folder_name}"
    assert_same_rows(getattr(jr, name)(spark, folder), duck(folder, sql))


def test_clock_millis_reads_both_layouts_and_missing_spellings(spark):
    readings = [("1:33.895", 93895), ("20.572", 20572), ("12:01.004", 721004), (" 0.5 ", 500),
                ("", None), ("\\N", None), (None, None), ("1:2:3", None), ("abc", None), ("59", 59000)]
    df = spark.createDataFrame([(t,) for t, _ in readings], "t string")
    got = [r[0] for r in df.select(clock_millis("t")).collect()]
    assert got == [ms for _, ms in readings]


def test_lap_pace_median_and_copies_on_built_rows(spark):
    # Race 1 is delivered twice; only the later delivery counts. Driver 7 has a copied
    # lap, an untimed lap and an even count of timed laps, so the median interpolates.
    rows = [
        (1, 7, 1, 1, "1:30.000", 90000, "2026-01-01"),
        (1, 7, 1, 1, "1:31.000", 91000, "2026-02-01"),
        (1, 7, 1, 1, "1:31.000", 91000, "2026-02-01"),
        (1, 7, 2, 1, "1:33.000", 93000, "2026-02-01"),
        (1, 7, 3, 1, "\\N", None, "2026-02-01"),
        (2, 7, 1, 2, "1:40.000", 100000, "2026-01-01"),
        (2, 8, 1, 1, "1:39.000", 99000, "2026-01-01"),
        (2, 8, 2, 1, "1:41.000", 101000, "2026-01-01"),
        (2, 8, 3, 1, "1:45.000", 105000, "2026-01-01"),
    ]
    raw = spark.createDataFrame(rows, "raceId bigint, driverId bigint, lap int, position int, time string, "
                                      "milliseconds int, file_date string")
    from gridwork.plans import racing
    shaped = racing.shape_history({"lap_times": raw}, "test")["lap_times"]
    got = {(r.race_id, r.driver_id): (r.laps_completed, r.timed_laps, r.best_lap_ms, r.median_lap_ms)
           for r in racing.lap_time_pace(shaped).collect()}
    assert got == {(1, 7): (3, 2, 91000, 92000.0), (2, 7): (1, 1, 100000, 100000.0),
                   (2, 8): (3, 3, 99000, 101000.0)}
