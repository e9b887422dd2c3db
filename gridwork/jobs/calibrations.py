"""Calibration jobs over workbooks and text reports together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridwork.jobs import inspections, table, workbooks
from gridwork.plans import calibrations, verdicts


def duplicate_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that were uploaded again under another name, which the masters count twice."""
    return calibrations.duplicate_uploads(*(table(spark, folder, n) for n in ("workbook_files", "workbook_cells", "inspection_texts")))


def outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return calibrations.outcomes(workbooks.corpus(spark, folder), inspections.reports(spark, folder))


def calibration_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each meter run's reports in order, with the days between them and failures in a row."""
    return calibrations.calibration_history(outcomes(spark, folder), duplicate_uploads(spark, folder))


def calibration_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Documents per month, kind and destination, and how many failed."""
    return calibrations.monthly_outcomes(workbooks.list_documents(spark, folder), outcomes(spark, folder))


def verdict_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Documents whose results their own figures contradict or leave unchecked."""
    return verdicts.verdict_audit(workbooks.corpus(spark, folder), inspections.reports(spark, folder))


# Reference SQL (DuckDB) over the same tables --------------------------------------------

DUPLICATE_UPLOADS_SQL = """
WITH books AS (
  SELECT doc_id, any_value(path) AS path, any_value(modified_at) AS modified_at FROM workbook_files
  WHERE ends_with(path, '.xlsx') AND decode_error IS NULL GROUP BY doc_id),
sheets AS (SELECT doc_id, list_sort(list(DISTINCT (address, text, num))) AS content FROM workbook_cells GROUP BY doc_id),
reports AS (
  SELECT doc_id, any_value(path) AS path, any_value(modified_at) AS modified_at, array_to_string(any_value(pages), '') AS content FROM inspection_texts
  WHERE ends_with(path, '.pdf') AND decode_error IS NULL GROUP BY doc_id)
SELECT * FROM (SELECT 'workbook' AS kind, doc_id, path, first_value(doc_id) OVER (PARTITION BY content ORDER BY modified_at, doc_id) AS first_doc_id
               FROM books JOIN sheets USING (doc_id)
               UNION ALL
               SELECT 'report', doc_id, path, first_value(doc_id) OVER (PARTITION BY content ORDER BY modified_at, doc_id)
               FROM reports WHERE content <> '')
WHERE doc_id <> first_doc_id
"""

_OUTCOMES_SQL = f"""
WITH duplicates AS ({DUPLICATE_UPLOADS_SQL}),
barton_failed AS ({workbooks.BARTON_FAILED_POINTS_SQL}),
outcomes AS (
  SELECT DISTINCT 'abb' AS kind, doc_id, station_number, run_number, date, verdict = 'Fail' AS failed FROM ({workbooks.ABB_MASTER_SQL})
  UNION ALL
  SELECT DISTINCT 'barton', doc_id, station_number, run_number, date, doc_id IN (SELECT doc_id FROM barton_failed) FROM ({workbooks.BARTON_MASTER_SQL})
  UNION ALL
  SELECT 'inspection', doc_id, station_number, run_number, date,
         coalesce(as_found_verdict = 'Fail', false) OR coalesce(as_left_verdict = 'Fail', false) FROM ({inspections.INSPECTION_MASTER_SQL}))
"""

CALIBRATION_HISTORY_SQL = _OUTCOMES_SQL + """,
dated AS (
  SELECT kind, doc_id, station_number, run_number, try_cast(date AS DATE) AS date, failed FROM outcomes o
  WHERE station_number IS NOT NULL AND run_number IS NOT NULL AND regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND try_cast(date AS DATE) IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM duplicates d WHERE d.doc_id = o.doc_id AND (d.kind = 'report') = (o.kind = 'inspection'))),
runs AS (SELECT *, count(*) FILTER (WHERE NOT failed) OVER w AS run,
                lag(date) OVER w AS before FROM dated WINDOW w AS (PARTITION BY station_number, run_number ORDER BY date, doc_id, kind))
SELECT kind, doc_id, station_number, run_number, date, failed, CAST(date_diff('day', before, date) AS INTEGER) AS days_since_previous,
       CAST(count(*) FILTER (WHERE failed) OVER (PARTITION BY station_number, run_number, run ORDER BY date, doc_id, kind) AS INTEGER) AS failures_in_row
FROM runs
"""

CALIBRATION_DASHBOARD_SQL = _OUTCOMES_SQL + f""",
uploads AS ({workbooks.LIST_DOCUMENTS_SQL})
SELECT month, kind, destination, count(*) AS documents, count(*) FILTER (WHERE fails) AS failed,
       CASE WHEN destination <> 'rejected' THEN count(*) FILTER (WHERE fails) / count(*) END AS failed_share
FROM (SELECT CAST(date_trunc('month', u.modified_at) AS DATE) AS month, u.kind, coalesce(o.kind, 'rejected') AS destination, o.failed AS fails
      FROM uploads u LEFT JOIN outcomes o ON o.doc_id = u.doc_id AND (u.kind = 'report') = (o.kind = 'inspection'))
GROUP BY month, kind, destination
"""

# In the Barton reference SQL, the numbers of cells stand beside their texts.
_BARTON_NUMBERS_SQL = (workbooks.BARTON_POINTS_SQL.rsplit("SELECT * EXCLUDE", 1)[0] + """,
nums AS (SELECT doc_id, address, any_value(num) AS num FROM workbook_cells WHERE NOT isnan(num) GROUP BY ALL),
limits AS (SELECT h.doc_id, max(n.num) FILTER (WHERE field = 'voltage_allowance') AS voltage, max(n.num) FILTER (WHERE field = 'temp_allowance') AS temp
           FROM hvals h LEFT JOIN nums n ON n.doc_id = h.doc_id AND n.address = h.read_address GROUP BY h.doc_id),
judged AS (SELECT p.doc_id, fail_type, point_no, max(text) FILTER (WHERE field = 'result') AS result,
                  max(n.num) FILTER (WHERE field = CASE fail_type WHEN 'Temp' THEN 'temp_difference' ELSE 'error' END) AS figure
           FROM pvals p LEFT JOIN nums n ON n.doc_id = p.doc_id AND n.address = p.read_address GROUP BY ALL)
SELECT doc_id, upper(trim(result)) AS says, abs(figure) AS figure, CASE fail_type WHEN 'Temp' THEN temp ELSE voltage END AS allowed, result IS NOT NULL AS stated
FROM judged JOIN limits USING (doc_id)""")

VERDICT_AUDIT_SQL = f"""
WITH barton AS ({_BARTON_NUMBERS_SQL}),
abb AS ({workbooks.ABB_POINT_CHECKS_SQL.rsplit("SELECT * FROM", 1)[0]}
  SELECT p.doc_id, coalesce(p.entry, p.error) IS NOT NULL AS stated,
         coalesce(CASE WHEN section = 'Temperature' THEN tunit = 'ºC' ELSE unit IN ('Metric', 'US Customary') AND NOT isnan(entry_num) END
                  AND NOT isnan(error_num), false) AS checked
  FROM pts p JOIN verdicts USING (doc_id)),
blocks AS (SELECT doc_id, upper(trim(verdict)) AS says, verdict IS NOT NULL AS stated,
                  CASE WHEN regexp_full_match(volume, '[+-]?[0-9]+([.][0-9]*)?') THEN abs(CAST(volume AS DOUBLE)) END AS v,
                  CASE WHEN regexp_full_match(energy, '[+-]?[0-9]+([.][0-9]*)?') THEN abs(CAST(energy AS DOUBLE)) END AS e,
                  CASE WHEN regexp_full_match(tolerance, '[+-]?[0-9]+([.][0-9]*)?') THEN CAST(tolerance AS DOUBLE) END AS t
           FROM ({inspections.INSPECTION_RESULT_BLOCKS_SQL}) WHERE doc_id IN (SELECT doc_id FROM ({inspections.INSPECTION_MASTER_SQL})))
SELECT 'abb' AS kind, doc_id, count(*) FILTER (WHERE stated) AS results, 0 AS contradicted, count(*) FILTER (WHERE stated AND NOT checked) AS unchecked
FROM abb GROUP BY doc_id
UNION ALL
SELECT 'barton', doc_id, count(*) FILTER (WHERE stated), count(*) FILTER (WHERE says IN ('PASS', 'FAIL') AND (says = 'FAIL') <> (figure > allowed)),
       count(*) FILTER (WHERE stated AND (says NOT IN ('PASS', 'FAIL') OR figure IS NULL OR allowed IS NULL))
FROM barton GROUP BY doc_id
UNION ALL
SELECT 'inspection', doc_id, count(*) FILTER (WHERE stated), count(*) FILTER (WHERE says IN ('PASS', 'FAIL') AND v + e IS NOT NULL AND (says = 'FAIL') <> (greatest(v, e) > t)),
       count(*) FILTER (WHERE stated AND (says NOT IN ('PASS', 'FAIL') OR v + e + t IS NULL))
FROM blocks GROUP BY doc_id
"""
