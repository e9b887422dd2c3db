"""Workbook jobs over decoded workbooks (``workbook_files`` and ``workbook_cells``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridwork.jobs import table
from gridwork.plans import workbooks as wb
from gridwork.plans.documents import list_documents as list_docs
from gridwork.session import work_folder
from gridwork.streaming.intake import open_intake, routes, take_workbooks
from gridwork.tables import writes


def corpus(spark: SparkSession, folder: str) -> wb.Corpus:
    return wb.Corpus(spark, table(spark, folder, "workbook_files"), table(spark, folder, "workbook_cells"))


def list_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Uploaded workbooks and text reports with accepted suffixes."""
    return list_docs(table(spark, folder, "workbook_files"), table(spark, folder, "inspection_texts"))


def classify_forms(spark: SparkSession, folder: str) -> DataFrame:
    return wb.classify(table(spark, folder, "workbook_files"), table(spark, folder, "workbook_cells"))


def abb_headers(spark: SparkSession, folder: str) -> DataFrame:
    return wb.abb_headers(corpus(spark, folder).abb)


def merged_cell_values(spark: SparkSession, folder: str) -> DataFrame:
    return wb.merged_cell_values(corpus(spark, folder).reads)


def barton_headers(spark: SparkSession, folder: str) -> DataFrame:
    return wb.barton_headers(corpus(spark, folder).reads)


POINT_COLUMNS = ["doc_id", "fail_type", "point_no", *wb.POINT_FIELDS]


def barton_points(spark: SparkSession, folder: str) -> DataFrame:
    return wb.barton_points(corpus(spark, folder).reads).select(*POINT_COLUMNS)


def barton_failed_points(spark: SparkSession, folder: str) -> DataFrame:
    return wb.failed_points(wb.barton_points(corpus(spark, folder).reads)).select(*POINT_COLUMNS)


def abb_point_checks(spark: SparkSession, folder: str) -> DataFrame:
    return wb.point_checks(corpus(spark, folder).abb)


def abb_failures(spark: SparkSession, folder: str) -> DataFrame:
    return wb.number_failures(corpus(spark, folder).abb)


def abb_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    return wb.verdicts(corpus(spark, folder).abb)


def abb_master(spark: SparkSession, folder: str) -> DataFrame:
    return corpus(spark, folder).abb_master()


def barton_master(spark: SparkSession, folder: str) -> DataFrame:
    return corpus(spark, folder).barton_master()


def workbook_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected workbooks with reasons, appended to a rejects table."""
    target = open_intake(spark).table("workbook_rejects")
    writes.append_master(spark, corpus(spark, folder).rejects(), target)
    return spark.table(target)


def sheet_nonempty_rows(spark: SparkSession, folder: str) -> DataFrame:
    c = corpus(spark, folder)
    return wb.nonempty_rows(c.forms, c.cells)


def cell_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    return wb.coordinates(table(spark, folder, "workbook_cells"))


def export_abb_master(spark: SparkSession, folder: str) -> DataFrame:
    """The ABB master written as a CSV folder with a header, read back as text."""
    path = work_folder(spark, "export") + "/abb_master"
    writes.export_master(corpus(spark, folder).abb_master(), path)
    return writes.read_export(spark, path)


# Reference SQL (DuckDB) over the same tables ----------------------------------------

_DOCS_SQL = """
WITH cand AS (SELECT * FROM workbook_files WHERE ends_with(path, '.xlsx')
              QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY path) = 1),
docs AS (SELECT * FROM cand WHERE decode_error IS NULL),
cells AS (SELECT doc_id, address, any_value(text) AS text, any_value(num) AS num
          FROM workbook_cells GROUP BY doc_id, address),
titles AS (
  SELECT d.doc_id,
         max(c.text) FILTER (WHERE c.address = 'B3') AS b3,
         max(c.text) FILTER (WHERE c.address = 'A2') AS a2,
         max(c.text) FILTER (WHERE c.address = 'A1') AS a1
  FROM docs d LEFT JOIN cells c ON c.doc_id = d.doc_id AND c.address IN ('B3', 'A2', 'A1')
  GROUP BY d.doc_id),
forms AS (
  SELECT doc_id, CASE WHEN contains(b3, 'ABB') THEN 'abb'
                      WHEN contains(b3, 'Barton') THEN 'barton_v1'
                      WHEN contains(a2, 'Barton') THEN 'barton_v2'
                      WHEN contains(a1, 'Barton') THEN 'barton_v3'
                      ELSE 'unknown' END AS form
  FROM titles),
names AS (SELECT doc_id, regexp_extract(path, '([^/]*?)(\\.[^./]*)?$', 1) AS report_name FROM cand)
"""

CLASSIFY_FORMS_SQL = _DOCS_SQL + "SELECT doc_id, form FROM forms"

_ABB_SQL = _DOCS_SQL + """,
abb AS (SELECT doc_id FROM forms WHERE form = 'abb'),
hdr AS (
  SELECT a.doc_id,
    max(c.text) FILTER (WHERE c.address = 'D8') AS date,
    max(c.text) FILTER (WHERE c.address = 'D11') AS station_name,
    max(c.text) FILTER (WHERE c.address = 'D12') AS station_number,
    max(c.text) FILTER (WHERE c.address = 'D10') AS technician,
    max(c.text) FILTER (WHERE c.address = 'D13') AS run_number,
    max(c.text) FILTER (WHERE c.address = 'D14') AS xfc_make_model,
    max(c.text) FILTER (WHERE c.address = 'D15') AS xfc_serial,
    max(c.text) FILTER (WHERE c.address = 'D16') AS rtd_make_model,
    max(c.text) FILTER (WHERE c.address = 'D17') AS rtd_serial,
    max(c.text) FILTER (WHERE c.address = 'F19') AS static_span,
    max(c.text) FILTER (WHERE c.address = 'F20') AS differential_span
  FROM abb a LEFT JOIN cells c USING (doc_id) GROUP BY a.doc_id),
params AS (
  SELECT a.doc_id,
    max(c.text) FILTER (WHERE c.address = 'P19') AS unit,
    max(c.num) FILTER (WHERE c.address = 'D23') AS sspan,
    max(c.num) FILTER (WHERE c.address = 'D32') AS dspan,
    max(c.text) FILTER (WHERE c.address = 'F41') AS tunit
  FROM abb a LEFT JOIN cells c USING (doc_id) GROUP BY a.doc_id),
rows_ AS (
  SELECT 'Static' AS section, r - 24 AS point_no, r FROM range(25, 30) t(r)
  UNION ALL SELECT 'Differential', r - 33, r FROM range(34, 39) t(r)
  UNION ALL SELECT 'Temperature', r - 42, r FROM range(43, 46) t(r)),
pts AS (
  SELECT a.doc_id, w.section, CAST(w.point_no AS INTEGER) AS point_no,
         e.text AS entry, g.text AS reading, j.text AS error, e.num AS entry_num, j.num AS error_num,
         p.unit, p.tunit, CASE w.section WHEN 'Static' THEN p.sspan WHEN 'Differential' THEN p.dspan END AS span
  FROM abb a CROSS JOIN rows_ w
  JOIN params p ON p.doc_id = a.doc_id
  LEFT JOIN cells e ON e.doc_id = a.doc_id AND e.address = 'D' || w.r
  LEFT JOIN cells g ON g.doc_id = a.doc_id AND g.address = 'G' || w.r
  LEFT JOIN cells j ON j.doc_id = a.doc_id AND j.address = 'J' || w.r),
abb_rej AS (
  SELECT doc_id, CASE WHEN bool_or(section <> 'Temperature' AND unit IN ('Metric', 'US Customary')
                                   AND entry_num IS NOT NULL AND error_num IS NOT NULL AND span IS NULL)
                      THEN 'missing_span'
                      WHEN bool_or(section = 'Temperature' AND tunit = 'ºC' AND error_num IS NULL)
                      THEN 'bad_temperature_error' END AS reason
  FROM pts GROUP BY doc_id),
checks AS (
  SELECT p.doc_id, section, point_no, entry, reading, error,
    coalesce(CASE WHEN section = 'Temperature'
                  THEN tunit = 'ºC' AND error_num IS NOT NULL AND NOT isnan(error_num) AND abs(error_num) > 1
                  ELSE entry_num IS NOT NULL AND NOT isnan(entry_num) AND error_num IS NOT NULL
                       AND NOT isnan(error_num) AND span IS NOT NULL AND NOT isnan(span)
                       AND abs(error_num) > CASE
                         WHEN section = 'Static' AND unit = 'Metric' THEN (CASE WHEN entry_num > span * 0.1 THEN 10 ELSE 2 END)
                         WHEN section = 'Static' AND unit = 'US Customary' THEN (CASE WHEN entry_num > span * 0.1 THEN 1.45038 ELSE 0.290075001 END)
                         WHEN section = 'Differential' AND unit = 'Metric' THEN (CASE WHEN entry_num > span * 0.1 THEN 0.4 ELSE 0.2 END)
                         WHEN section = 'Differential' AND unit = 'US Customary' THEN (CASE WHEN entry_num > span * 0.1 THEN 1.61 ELSE 0.8 END)
                       END
             END, false) AS failed
  FROM pts p WHERE p.doc_id NOT IN (SELECT doc_id FROM abb_rej WHERE reason IS NOT NULL)),
failures AS (
  SELECT doc_id, section, CAST(row_number() OVER (PARTITION BY doc_id, section ORDER BY point_no) AS INTEGER) AS failure_no,
         entry, reading, error
  FROM checks WHERE failed),
verdicts AS (
  SELECT doc_id,
    CAST(count(*) FILTER (WHERE failed AND section = 'Static') AS INTEGER) AS static_failures,
    CAST(count(*) FILTER (WHERE failed AND section = 'Differential') AS INTEGER) AS differential_failures,
    CAST(count(*) FILTER (WHERE failed AND section = 'Temperature') AS INTEGER) AS temperature_failures
  FROM checks GROUP BY doc_id),
verdicts2 AS (
  SELECT *, greatest(static_failures, differential_failures, temperature_failures) AS max_failures,
         CASE WHEN greatest(static_failures, differential_failures, temperature_failures) > 0 THEN 'Fail' ELSE 'Pass' END AS verdict
  FROM verdicts),
master AS (
  SELECT v.doc_id, n.report_name, CAST(k.row_no AS INTEGER) AS row_no,
    h.date, h.station_name, h.station_number, h.technician, h.run_number, h.xfc_make_model, h.xfc_serial,
    h.rtd_make_model, h.rtd_serial, h.static_span, h.differential_span, v.verdict,
    s.entry AS static_entry, s.reading AS static_reading, s.error AS static_error,
    d.entry AS differential_entry, d.reading AS differential_reading, d.error AS differential_error,
    t.entry AS temperature_entry, t.reading AS temperature_reading, t.error AS temperature_error
  FROM verdicts2 v
  CROSS JOIN LATERAL (SELECT unnest(range(1, greatest(1, v.max_failures) + 1)) AS row_no) k
  JOIN hdr h ON h.doc_id = v.doc_id
  JOIN names n ON n.doc_id = v.doc_id
  LEFT JOIN failures s ON s.doc_id = v.doc_id AND s.section = 'Static' AND s.failure_no = k.row_no
  LEFT JOIN failures d ON d.doc_id = v.doc_id AND d.section = 'Differential' AND d.failure_no = k.row_no
  LEFT JOIN failures t ON t.doc_id = v.doc_id AND t.section = 'Temperature' AND t.failure_no = k.row_no)
"""

ABB_HEADERS_SQL = _ABB_SQL + "SELECT * FROM hdr"
ABB_POINT_CHECKS_SQL = _ABB_SQL + "SELECT * FROM checks"
ABB_FAILURES_SQL = _ABB_SQL + "SELECT * FROM failures"
ABB_VERDICTS_SQL = _ABB_SQL + """SELECT doc_id, static_failures, differential_failures, temperature_failures,
  max_failures, verdict FROM verdicts2"""
ABB_MASTER_SQL = _ABB_SQL + "SELECT * FROM master"

WORKBOOK_REJECTS_SQL = _ABB_SQL + """
SELECT c.doc_id, c.path,
       CASE WHEN c.decode_error IS NOT NULL THEN 'decode_error'
            WHEN f.form = 'unknown' THEN 'unknown_form'
            ELSE r.reason END AS reason,
       CASE WHEN c.decode_error IS NOT NULL THEN c.decode_error END AS detail
FROM cand c LEFT JOIN forms f USING (doc_id) LEFT JOIN abb_rej r USING (doc_id)
WHERE c.decode_error IS NOT NULL OR f.form = 'unknown' OR r.reason IS NOT NULL
"""

# Column letters to number and back, for addresses of at most two letters.
_ROW = "CAST(regexp_extract({a}, '[0-9]+$') AS INTEGER)"
_COL = ("(CASE WHEN length(regexp_extract({a}, '^[A-Z]+')) = 2 "
        "THEN (ascii(regexp_extract({a}, '^[A-Z]+')[1]) - 64) * 26 + ascii(regexp_extract({a}, '^[A-Z]+')[2]) - 64 "
        "ELSE ascii(regexp_extract({a}, '^[A-Z]+')) - 64 END)")
_LETTERS = "(CASE WHEN {c} > 26 THEN chr(CAST(64 + ({c} - 1) // 26 AS INTEGER)) ELSE '' END || chr(CAST(65 + ({c} - 1) % 26 AS INTEGER)))"


def _anchor_sql(addr: str, merged: str) -> str:
    r, c = _ROW.format(a=addr), _COL.format(a=addr)
    hit = f"list_filter({merged}, lambda m: m.top <= {r} AND {r} <= m.bottom AND m.\"left\" <= {c} AND {c} <= m.\"right\")[1]"
    return (f"CASE WHEN {hit} IS NOT NULL THEN {_LETTERS.format(c=hit + '.\"left\"')} || CAST({hit}.top AS VARCHAR) "
            f"ELSE {addr} END")


_BARTON_SQL = _DOCS_SQL + """,
bdocs AS (SELECT d.doc_id, d.merged, CAST(right(f.form, 1) AS INTEGER) AS version
          FROM docs d JOIN forms f USING (doc_id) WHERE f.form LIKE 'barton_v%'),
hdr_layout(field, ord, v1, v2, v3, mflag) AS (VALUES
  ('date', 1, 'D7', 'C6', 'C7', true), ('station_name', 2, 'D9', 'C8', 'C9', true),
  ('station_number', 3, 'D10', 'C9', 'C10', true), ('fc_make_model', 4, 'D11', NULL, NULL, true),
  ('fc_board_serial', 5, 'D12', NULL, NULL, true), ('run_number', 6, 'D13', 'C10', 'C11', true),
  ('static_make', 7, 'D14', NULL, NULL, true), ('static_serial', 8, 'D15', 'C11', 'C12', true),
  ('diff_make', 9, 'D16', NULL, NULL, true), ('diff_serial', 10, 'D17', 'C12', 'C13', true),
  ('temp_make', 11, 'D18', NULL, NULL, true), ('temp_serial', 12, 'D19', 'C13', NULL, true),
  ('completed_by', 13, 'L17', 'K12', NULL, true), ('static_span', 14, 'E22', 'D16', 'C16', false),
  ('voltage_allowance', 15, 'E23', 'D17', 'C19', false), ('dp_span', 16, 'E31', 'D25', 'C27', false),
  ('temp_span', 17, 'E47', 'D41', NULL, false), ('temp_allowance', 18, 'E49', 'D43', NULL, false),
  ('temp_low_range', 19, 'H47', 'G41', NULL, false), ('temp_upper_range', 20, 'H48', 'G42', NULL, false)),
hreq AS (
  SELECT b.doc_id, b.version, h.field, h.mflag, b.merged,
         CASE b.version WHEN 1 THEN h.v1 WHEN 2 THEN h.v2 ELSE h.v3 END AS address
  FROM bdocs b CROSS JOIN hdr_layout h),
hres AS (SELECT *, CASE WHEN mflag AND address IS NOT NULL THEN """ + _anchor_sql("address", "merged") + """ ELSE address END AS read_address
         FROM hreq),
hvals AS (SELECT h.*, c.text FROM hres h LEFT JOIN cells c ON c.doc_id = h.doc_id AND c.address = h.read_address),
bhdr AS (
  SELECT doc_id, version,
    max(text) FILTER (WHERE field = 'date') AS date, max(text) FILTER (WHERE field = 'station_name') AS station_name,
    max(text) FILTER (WHERE field = 'station_number') AS station_number,
    max(text) FILTER (WHERE field = 'fc_make_model') AS fc_make_model,
    max(text) FILTER (WHERE field = 'fc_board_serial') AS fc_board_serial,
    max(text) FILTER (WHERE field = 'run_number') AS run_number,
    max(text) FILTER (WHERE field = 'static_make') AS static_make,
    max(text) FILTER (WHERE field = 'static_serial') AS static_serial,
    max(text) FILTER (WHERE field = 'diff_make') AS diff_make,
    max(text) FILTER (WHERE field = 'diff_serial') AS diff_serial,
    max(text) FILTER (WHERE field = 'temp_make') AS temp_make,
    max(text) FILTER (WHERE field = 'temp_serial') AS temp_serial,
    max(text) FILTER (WHERE field = 'completed_by') AS completed_by,
    max(text) FILTER (WHERE field = 'static_span') AS static_span,
    max(text) FILTER (WHERE field = 'voltage_allowance') AS voltage_allowance,
    max(text) FILTER (WHERE field = 'dp_span') AS dp_span,
    max(text) FILTER (WHERE field = 'temp_span') AS temp_span,
    max(text) FILTER (WHERE field = 'temp_allowance') AS temp_allowance,
    max(text) FILTER (WHERE field = 'temp_low_range') AS temp_low_range,
    max(text) FILTER (WHERE field = 'temp_upper_range') AS temp_upper_range
  FROM hvals GROUP BY doc_id, version),
blocks(version, fail_type, first_row, last_row) AS (VALUES
  (1, 'Static', 26, 28), (1, 'Differential', 35, 44), (1, 'Temp', 52, 54),
  (2, 'Static', 20, 22), (2, 'Differential', 29, 38), (2, 'Temp', 46, 48),
  (3, 'Static', 22, 24), (3, 'Differential', 30, 39)),
cols(version, kind, field, col, mflag) AS (VALUES
  (1, 'P', 'test_pressure', 'C', false), (1, 'P', 'scanner_pressure', 'D', false), (1, 'P', 'voltage_calc', 'E', false),
  (1, 'P', 'voltage_raw', 'F', false), (1, 'P', 'error', 'G', false), (1, 'P', 'result', 'H', false),
  (2, 'P', 'test_pressure', 'B', false), (2, 'P', 'scanner_pressure', 'C', false), (2, 'P', 'voltage_calc', 'D', false),
  (2, 'P', 'voltage_raw', 'E', false), (2, 'P', 'error', 'F', false), (2, 'P', 'result', 'G', false),
  (3, 'P', 'test_pressure', 'C', false), (3, 'P', 'voltage_calc', 'D', false),
  (3, 'P', 'voltage_raw', 'E', false), (3, 'P', 'error', 'G', false), (3, 'P', 'result', 'H', false),
  (1, 'T', 'temp_target', 'C', false), (1, 'T', 'temp_reading', 'D', false), (1, 'T', 'temp_difference', 'E', true),
  (1, 'T', 'result', 'G', true),
  (2, 'T', 'temp_target', 'B', false), (2, 'T', 'temp_reading', 'C', false), (2, 'T', 'temp_difference', 'D', true),
  (2, 'T', 'result', 'F', true),
  (1, 'P', 'req1', 'C', false), (1, 'P', 'req2', 'D', false), (1, 'T', 'req1', 'C', false), (1, 'T', 'req2', 'D', false),
  (2, 'P', 'req1', 'B', false), (2, 'P', 'req2', 'C', false), (2, 'T', 'req1', 'B', false), (2, 'T', 'req2', 'C', false),
  (3, 'P', 'req1', 'C', false), (3, 'P', 'req2', 'E', false)),
prow AS (
  SELECT b.doc_id, b.version, b.merged, k.fail_type, k.first_row,
         unnest(range(k.first_row, k.last_row + 1)) AS sheet_row
  FROM bdocs b JOIN blocks k USING (version)),
preq AS (
  SELECT p.doc_id, p.version, p.fail_type, CAST(p.sheet_row - p.first_row + 1 AS INTEGER) AS point_no,
         c.field, c.mflag, p.merged, c.col || CAST(p.sheet_row AS VARCHAR) AS address
  FROM prow p JOIN cols c ON c.version = p.version AND c.kind = CASE WHEN p.fail_type = 'Temp' THEN 'T' ELSE 'P' END),
pres AS (SELECT *, CASE WHEN mflag THEN """ + _anchor_sql("address", "merged") + """ ELSE address END AS read_address
         FROM preq),
pvals AS (SELECT p.*, c.text FROM pres p LEFT JOIN cells c ON c.doc_id = p.doc_id AND c.address = p.read_address),
bpts AS (
  SELECT doc_id, fail_type, point_no,
    CASE WHEN fail_type <> 'Differential' THEN ['low', 'mid', 'high'][point_no] END AS fail_point,
    max(text) FILTER (WHERE field = 'test_pressure') AS test_pressure,
    max(text) FILTER (WHERE field = 'scanner_pressure') AS scanner_pressure,
    max(text) FILTER (WHERE field = 'voltage_calc') AS voltage_calc,
    max(text) FILTER (WHERE field = 'voltage_raw') AS voltage_raw,
    max(text) FILTER (WHERE field = 'error') AS error,
    max(text) FILTER (WHERE field = 'temp_target') AS temp_target,
    max(text) FILTER (WHERE field = 'temp_reading') AS temp_reading,
    max(text) FILTER (WHERE field = 'temp_difference') AS temp_difference,
    max(text) FILTER (WHERE field = 'result') AS result,
    count(text) FILTER (WHERE field IN ('req1', 'req2')) = 2 AS inputs_present
  FROM pvals GROUP BY doc_id, fail_type, point_no)
"""

BARTON_HEADERS_SQL = _BARTON_SQL + "SELECT * FROM bhdr"
MERGED_CELL_VALUES_SQL = _BARTON_SQL + """
SELECT doc_id, field, address, text AS value FROM hvals WHERE mflag AND address IS NOT NULL"""
BARTON_POINTS_SQL = _BARTON_SQL + "SELECT * EXCLUDE (inputs_present) FROM bpts"
BARTON_FAILED_POINTS_SQL = _BARTON_SQL + "SELECT * EXCLUDE (inputs_present) FROM bpts WHERE result = 'Fail' AND inputs_present"
BARTON_MASTER_SQL = _BARTON_SQL + """
SELECT h.doc_id, n.report_name, h.version, h.* EXCLUDE (doc_id, version), p.* EXCLUDE (doc_id, inputs_present)
FROM bpts p JOIN bhdr h USING (doc_id) JOIN names n USING (doc_id)"""

SHEET_NONEMPTY_ROWS_SQL = _DOCS_SQL + """
SELECT d.doc_id, count(DISTINCT CAST(regexp_extract(c.address, '[0-9]+$') AS INTEGER)) FILTER (WHERE c.text <> '')
       AS nonempty_rows
FROM docs d LEFT JOIN workbook_cells c USING (doc_id) GROUP BY d.doc_id"""

CELL_COORDINATES_SQL = ("SELECT DISTINCT doc_id, address, " + _ROW.format(a="address") + " AS row_no, "
                        + _COL.format(a="address") + " AS col_no FROM workbook_cells")

LIST_DOCUMENTS_SQL = """
SELECT doc_id, 'workbook' AS kind, path, regexp_extract(path, '([^/]*?)(\\.[^./]*)?$', 1) AS report_name, size, modified_at
FROM (SELECT * FROM workbook_files WHERE ends_with(path, '.xlsx') QUALIFY row_number() OVER (PARTITION BY doc_id) = 1)
UNION ALL
SELECT doc_id, 'report', path, regexp_extract(path, '([^/]*?)(\\.[^./]*)?$', 1), size, modified_at
FROM (SELECT * FROM inspection_texts WHERE ends_with(path, '.pdf') QUALIFY row_number() OVER (PARTITION BY doc_id) = 1)
"""


def ingest_workbooks(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """Batch intake: every uploaded workbook to the ABB master, the Barton master or the rejects.

    With ``database`` naming an existing intake, documents it already routed are skipped.
    """
    intake = open_intake(spark, database)
    take_workbooks(spark, intake, table(spark, folder, "workbook_files"), table(spark, folder, "workbook_cells"))
    return routes(spark, intake, "workbook")
