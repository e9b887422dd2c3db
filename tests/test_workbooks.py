"""Workbook jobs against DuckDB references on the same decoded tables."""

import pytest

from gridwork.jobs import workbooks as jw
from gridwork.plans import workbooks as plans
from tests.helpers import assert_same_rows, duck

CASES = [
    ("list_documents", jw.LIST_DOCUMENTS_SQL),
    ("classify_forms", jw.CLASSIFY_FORMS_SQL),
    ("abb_headers", jw.ABB_HEADERS_SQL),
    ("abb_point_checks", jw.ABB_POINT_CHECKS_SQL),
    ("abb_failures", jw.ABB_FAILURES_SQL),
    ("abb_verdicts", jw.ABB_VERDICTS_SQL),
    ("abb_master", jw.ABB_MASTER_SQL),
    ("workbook_rejects", jw.WORKBOOK_REJECTS_SQL),
    ("barton_headers", jw.BARTON_HEADERS_SQL),
    ("merged_cell_values", jw.MERGED_CELL_VALUES_SQL),
    ("barton_points", jw.BARTON_POINTS_SQL),
    ("barton_failed_points", jw.BARTON_FAILED_POINTS_SQL),
    ("barton_master", jw.BARTON_MASTER_SQL),
    ("sheet_nonempty_rows", jw.SHEET_NONEMPTY_ROWS_SQL),
    ("cell_coordinates", jw.CELL_COORDINATES_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, folder_name, name, sql):
    folder = f"{data_root}/{folder_name}"
    assert_same_rows(getattr(jw, name)(spark, folder), duck(folder, sql))


def test_each_fixed_cell_has_its_own_place(spark):
    # Made-up sheets: one with a few cells, not in order, and one without any.
    files = spark.createDataFrame([("a", "up/a.xlsx"), ("b", "up/b.xlsx")], "doc_id string, path string").selectExpr(
        "*", "CAST(NULL AS string) AS decode_error", "CAST(NULL AS array<struct<top int, left int, bottom int, right int>>) AS merged")
    cells = [("a", "J45", "0.5", 0.5), ("a", "B3", "ABB form", None), ("a", "Z99", "elsewhere", None), ("a", "D8", "2026-05-01", None)]
    got = {r.doc_id: r for r in plans.sheets(files, spark.createDataFrame(cells, "doc_id string, address string, text string, num double")).collect()}
    expected = {address: (address, text, num) for _, address, text, num in cells}
    assert [c and tuple(c) for c in got["a"].fixed] == [expected.get(a) for a in plans.FIXED_CELLS]
    assert got["b"].fixed == [None] * len(plans.FIXED_CELLS)
    assert (got["a"].form, got["b"].form) == ("abb", "unknown")
