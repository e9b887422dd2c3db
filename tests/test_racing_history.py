"""Racing jobs over every delivery against DuckDB references on the same tables."""

import pytest

from gridwork.jobs import racing as jr
from tests.helpers import assert_same_rows, duck

CASES = [
    ("results_per_race_in_delivery", jr.RESULTS_PER_RACE_IN_DELIVERY_SQL, ()),
    ("delivery_row_counts", jr.DELIVERY_ROW_COUNTS_SQL, ()),
    ("circuits_profile", jr.CIRCUITS_PROFILE_SQL, ()),
    ("presentation_race_results", jr.PRESENTATION_RACE_RESULTS_SQL, ("create_date",)),
    ("race_results", jr.RACE_RESULTS_SQL, ("create_date",)),
    ("driver_standings", jr.DRIVER_STANDINGS_SQL, ()),
    ("constructor_standings", jr.CONSTRUCTOR_STANDINGS_SQL, ()),
    ("constructor_standings_by_points", jr.CONSTRUCTOR_STANDINGS_BY_POINTS_SQL, ()),
    ("seasons_touched", jr.SEASONS_TOUCHED_SQL, ()),
    ("refresh_standings", jr.REFRESH_STANDINGS_SQL, ()),
    ("calculated_race_results", jr.CALCULATED_RACE_RESULTS_SQL, ()),
    ("dominant_drivers", jr.DOMINANT_DRIVERS_SQL, ()),
    ("dominant_drivers_2011_2020", jr.DOMINANT_DRIVERS_2011_2020_SQL, ()),
    ("dominant_teams", jr.DOMINANT_TEAMS_SQL, ()),
    ("dominant_teams_2011_2020", jr.DOMINANT_TEAMS_2011_2020_SQL, ()),
    ("ranked_drivers", jr.RANKED_DRIVERS_SQL, ()),
    ("ranked_teams", jr.RANKED_TEAMS_SQL, ()),
    ("driver_trend", jr.DRIVER_TREND_SQL, ()),
    ("team_trend", jr.TEAM_TREND_SQL, ()),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,ignore", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, folder_name, name, sql, ignore):
    folder = f"{data_root}/{folder_name}"
    got = getattr(jr, name)(spark, folder)
    expected = duck(folder, sql)
    if ignore:
        expected = expected.assign(**{c: None for c in ignore})[list(got.columns)]
    assert_same_rows(got, expected, ignore=ignore)


def test_processed_layer_catalog(spark, sf0001):
    found = jr.processed_layer_catalog(spark, sf0001).collect()
    assert {(r.table_name, r.column_name) for r in found if r.is_partition} == {
        (name, "race_id") for name in ("results", "pit_stops", "lap_times", "qualifying")}
    pit_stops = sorted((r.ordinal, r.column_name, r.data_type) for r in found if r.table_name == "pit_stops")
    assert pit_stops == [(1, "driver_id", "bigint"), (2, "stop", "string"), (3, "lap", "int"), (4, "time", "string"),
                         (5, "duration", "string"), (6, "milliseconds", "int"), (7, "ingestion_date", "timestamp"),
                         (8, "data_source", "string"), (9, "file_date", "string"), (10, "race_id", "bigint")]
