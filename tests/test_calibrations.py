"""Repeated uploads and calibration histories: built documents, and DuckDB SQL over the tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gridwork.jobs import calibrations as jc
from gridwork.plans import calibrations, verdicts
from tests.helpers import assert_same_rows, duck

CASES = [
    ("duplicate_uploads", jc.DUPLICATE_UPLOADS_SQL),
    ("calibration_history", jc.CALIBRATION_HISTORY_SQL),
    ("calibration_dashboard", jc.CALIBRATION_DASHBOARD_SQL),
    ("verdict_audit", jc.VERDICT_AUDIT_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, folder_name, name, sql):
    folder = f"{data_root}/{folder_name}"
    assert_same_rows(getattr(jc, name)(spark, folder), duck(folder, sql))


def day(n):
    return dt.datetime(2026, 1, n)


def test_repeated_cells_order_and_merged_ranges_do_not_matter(spark):
    merged = "array<struct<top: int, left: int, bottom: int, right: int>>"
    files = [("b", "b.xlsx", day(1), None, None), ("a", "a.xlsx", day(1), None, None), ("c", "c.xlsx", day(2), None, [(1, 1, 2, 2)]),
             ("c", "c.xlsx", day(2), None, [(1, 1, 2, 2)]), ("d", "d.xlsx", day(3), None, None), ("e", "e.xlsx", day(3), None, None),
             ("f", "f.xlsx", day(4), None, None), ("g", "g.xlsx", day(4), None, None), ("h", "h.xls", day(5), None, None),
             ("i", "i.xlsx", day(5), "damaged", None)]
    sheet = [("A1", "x", None), ("B1", "1", 1.0), ("A2", "", None)]
    cells = {"a": sheet, "b": sheet[::-1], "c": sheet + sheet[:2], "d": [*sheet[:2], ("A2", " ", None)], "e": [sheet[0], ("B1", "1", None), sheet[2]],
             "h": sheet, "i": sheet}                       # f and g have no cells
    found = calibrations.same_workbooks(
        spark.createDataFrame(files, f"doc_id string, path string, modified_at timestamp, decode_error string, merged {merged}"),
        spark.createDataFrame([(d, *c) for d, rows in cells.items() for c in rows], "doc_id string, address string, text string, num double"))
    assert sorted(map(tuple, found.collect())) == [("b", "b.xlsx", "a"), ("c", "c.xlsx", "a")]


def test_reports_are_the_same_if_their_joined_pages_are(spark):
    texts = [("a", "a.pdf", day(2), ["one", "two"], None), ("b", "b.pdf", day(1), ["onetwo"], None), ("c", "c.pdf", day(3), ["One", "two"], None),
             ("d", "d.pdf", day(3), [], None), ("e", "e.pdf", day(3), [""], None), ("f", "f.pdf", day(3), None, "damaged")]
    found = calibrations.same_reports(spark.createDataFrame(
        texts, "doc_id string, path string, modified_at timestamp, pages array<string>, decode_error string"))
    assert [tuple(r) for r in found.collect()] == [("a", "a.pdf", "b")]


def test_failures_in_a_row_across_kinds(spark):
    rows = [
        ("abb", "1", "S", "R", "2026-01-01", True), ("barton", "2", "S", "R", "2026-01-05", True), ("inspection", "2", "S", "R", "2026-01-05", False),
        ("inspection", "3", "S", "R", "2026-02-01", True), ("abb", "0", "S", "R", "2026-02-01", True), ("abb", "4", "S", "R", "2026-02-02", True),
        ("abb", "5", "S", "R ", "2026-01-01", True), ("abb", "6", "S", "R", "2026-02-30", False), ("abb", "7", "S", "R", "2026-1-9", False),
        ("abb", "8", None, "R", "2026-01-09", False), ("abb", "9", "S", "R", "2026-01-20", False), ("inspection", "9", "S", "R", "2026-01-21", True),
    ]
    documents = spark.createDataFrame(rows, "kind string, doc_id string, station_number string, run_number string, date string, failed boolean")
    again = spark.createDataFrame([("workbook", "9", "", "1")], "kind string, doc_id string, path string, first_doc_id string")
    got = {(r.kind, r.doc_id): (r.days_since_previous, r.failures_in_row) for r in calibrations.calibration_history(documents, again).collect()}
    assert got == {("abb", "1"): (None, 1), ("barton", "2"): (4, 2), ("inspection", "2"): (0, 0), ("inspection", "9"): (16, 1),
                   ("abb", "0"): (11, 2), ("inspection", "3"): (0, 3), ("abb", "4"): (1, 4), ("abb", "5"): (None, 1)}


def test_stated_results_are_held_against_their_figures(spark):
    rows = [("Pass", 1.0, 0.5), (" fail ", 1.0, 0.5), ("PASS", 1.0, -1.5), ("Fail", 1.0, 1.5), ("n/a", 1.0, 0.5), ("Pass", None, 0.5), ("Pass", 1.0, None), (None, 1.0, 0.5)]
    contradicted, unchecked = verdicts._judged(F.col("result"), F.col("allowed"), F.col("figure"))
    found = spark.createDataFrame(rows, "result string, allowed double, figure double").select(contradicted, unchecked).collect()
    assert [tuple(r) for r in found] == [(False, False), (True, False), (True, False), (False, False), *[(False, True)] * 4]


def test_every_candidate_is_in_one_month(spark, sf0001):
    found = jc.calibration_dashboard(spark, sf0001)
    assert found.groupBy().sum("documents").first()[0] == jc.workbooks.list_documents(spark, sf0001).count()
