"""Inspection report jobs over decoded page texts (``inspection_texts``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridwork.jobs import table
from gridwork.plans import inspections as ins
from gridwork.streaming.intake import open_intake, routes, take_reports
from gridwork.tables import writes


def reports(spark: SparkSession, folder: str) -> ins.Reports:
    return ins.Reports(table(spark, folder, "inspection_texts"))


def inspection_token_grid(spark: SparkSession, folder: str) -> DataFrame:
    return ins.grid_rows(reports(spark, folder).grids)


def inspection_documents(spark: SparkSession, folder: str) -> DataFrame:
    return reports(spark, folder).documents.select("doc_id", "path")


def inspection_headers(spark: SparkSession, folder: str) -> DataFrame:
    h = reports(spark, folder).header
    return h.where("ok").select("doc_id", *ins.HEADER_FIELDS)


def test_phases(spark: SparkSession, folder: str) -> DataFrame:
    r = reports(spark, folder)
    return ins.phases(ins.grid_rows(r.documents))


def inspection_result_blocks(spark: SparkSession, folder: str) -> DataFrame:
    return ins.block_rows(reports(spark, folder).blocks)


def inspection_master(spark: SparkSession, folder: str) -> DataFrame:
    return reports(spark, folder).master()


def inspection_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected reports with reasons, appended to a rejects table."""
    target = open_intake(spark).table("inspection_rejects")
    writes.append_master(spark, reports(spark, folder).rejects(), target)
    return spark.table(target)


# Reference SQL (DuckDB): the grid as a long table of tokens ------------------------------

_TOKENS_SQL = """
WITH intake AS (SELECT * FROM inspection_texts WHERE ends_with(path, '.pdf') AND decode_error IS NULL
                QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY path) = 1),
grid AS (SELECT doc_id, string_split(array_to_string(pages, ''), chr(10)) AS lines FROM intake),
line_rows AS (SELECT doc_id, CAST(generate_subscripts(lines, 1) AS INTEGER) AS row_no, unnest(lines) AS line
              FROM grid),
split_rows AS (SELECT doc_id, row_no, string_split(line, ' ') AS tokens FROM line_rows),
toks AS (SELECT doc_id, row_no, CAST(generate_subscripts(tokens, 1) - 1 AS INTEGER) AS col,
                unnest(tokens) AS tok FROM split_rows),
docs AS (SELECT i.doc_id, i.path FROM intake i JOIN toks t ON t.doc_id = i.doc_id
         WHERE t.row_no = 1 AND t.col = 0 AND t.tok = 'Inspection'),
dt AS (SELECT t.* FROM toks t JOIN docs d USING (doc_id)),
heads AS (SELECT a.doc_id, a.row_no, min(a.col) AS col FROM dt a JOIN dt b
            ON b.doc_id = a.doc_id AND b.row_no = a.row_no AND b.col = a.col + 1
          WHERE a.tok = 'Test' AND b.tok = 'Results' AND a.col < 20 GROUP BY a.doc_id, a.row_no),
vols AS (SELECT a.doc_id, a.row_no, min(a.col) AS col FROM dt a JOIN dt b
           ON b.doc_id = a.doc_id AND b.row_no = a.row_no AND b.col = a.col + 1
         WHERE a.tok = 'Difference,' AND b.tok = 'Volume:' AND a.col < 20 GROUP BY a.doc_id, a.row_no),
head_last AS (
  SELECT h.doc_id, h.row_no,
         (SELECT t.tok FROM dt t WHERE t.doc_id = h.doc_id AND t.row_no = h.row_no AND t.col >= h.col
            AND t.col < coalesce((SELECT min(u.col) FROM dt u WHERE u.doc_id = h.doc_id AND u.row_no = h.row_no
                                    AND u.col > h.col AND u.tok = ''), 1000000)
          ORDER BY t.col DESC LIMIT 1) AS last_token
  FROM heads h),
phases AS (SELECT doc_id, row_no, last_token,
                  CASE WHEN regexp_matches(last_token, '[fF]') AND NOT regexp_matches(last_token, '[lL]')
                       THEN 'as_found' ELSE 'as_left' END AS phase FROM head_last)
"""

INSPECTION_TOKEN_GRID_SQL = _TOKENS_SQL + """
SELECT s.doc_id, s.row_no, s.tokens FROM split_rows s"""

INSPECTION_DOCUMENTS_SQL = _TOKENS_SQL + "SELECT doc_id, path FROM docs"

TEST_PHASES_SQL = _TOKENS_SQL + "SELECT doc_id, row_no, last_token, phase FROM phases"

_HEADER_SQL = _TOKENS_SQL + """,
run_at AS (SELECT doc_id, min(col) AS c FROM dt WHERE row_no = 3 AND col >= 2 AND tok = 'Run' GROUP BY doc_id),
stn_at AS (SELECT doc_id, min(col) AS c FROM dt WHERE row_no = 4 AND col >= 3 AND tok = 'Stn.' GROUP BY doc_id),
loc AS (SELECT t.doc_id, string_agg(t.tok, '' ORDER BY t.col) AS location, bool_or(t.tok = '') AS has_blank
        FROM dt t JOIN run_at r USING (doc_id) WHERE t.row_no = 3 AND t.col >= 1 AND t.col < r.c GROUP BY t.doc_id),
run_end AS (SELECT r.doc_id, r.c + 2 AS s,
                   coalesce((SELECT min(u.col) FROM dt u WHERE u.doc_id = r.doc_id AND u.row_no = 3
                               AND u.col >= r.c + 2 AND u.tok = ''), 1000000) AS e
            FROM run_at r),
run_no AS (SELECT e.doc_id, nullif(string_agg(t.tok, '' ORDER BY t.col), '') AS run_number
           FROM run_end e LEFT JOIN dt t ON t.doc_id = e.doc_id AND t.row_no = 3 AND t.col >= e.s AND t.col < e.e
           GROUP BY e.doc_id),
stn AS (SELECT t.doc_id, string_agg(t.tok, '' ORDER BY t.col) AS station_name, bool_or(t.tok = '') AS has_blank
        FROM dt t JOIN stn_at s USING (doc_id) WHERE t.row_no = 4 AND t.col >= 2 AND t.col < s.c GROUP BY t.doc_id),
cells AS (SELECT doc_id, row_no, col, nullif(tok, '') AS v FROM dt),
header AS (
  SELECT d.doc_id,
         (SELECT v FROM cells c WHERE c.doc_id = d.doc_id AND c.row_no = 1 AND c.col = 4) AS date,
         l.location, rn.run_number, s.station_name,
         (SELECT v FROM cells c WHERE c.doc_id = d.doc_id AND c.row_no = 4 AND c.col = sa.c + 2) AS station_number,
         t1.v || ' ' || t2.v AS technician
  FROM docs d
  JOIN loc l ON l.doc_id = d.doc_id AND NOT l.has_blank
  JOIN run_no rn ON rn.doc_id = d.doc_id
  JOIN stn s ON s.doc_id = d.doc_id AND NOT s.has_blank
  JOIN stn_at sa ON sa.doc_id = d.doc_id
  JOIN cells t1 ON t1.doc_id = d.doc_id AND t1.row_no = 5 AND t1.col = 1 AND t1.v IS NOT NULL
  JOIN cells t2 ON t2.doc_id = d.doc_id AND t2.row_no = 5 AND t2.col = 2 AND t2.v IS NOT NULL)
"""

INSPECTION_HEADERS_SQL = _HEADER_SQL + "SELECT * FROM header"

_BLOCKS_SQL = _HEADER_SQL + """,
nonempty AS (SELECT doc_id, count(DISTINCT row_no) FILTER (WHERE tok <> '') AS n FROM dt GROUP BY doc_id),
h1 AS (SELECT d.doc_id, (SELECT min(row_no) FROM heads h WHERE h.doc_id = d.doc_id AND h.row_no >= 65) AS h
       FROM docs d),
r1 AS (SELECT h1.doc_id, h1.h, (SELECT min(row_no) FROM vols v WHERE v.doc_id = h1.doc_id AND v.row_no >= h1.h) AS r
       FROM h1),
b1 AS (SELECT r1.*, coalesce(n.n >= r1.r + 20, false) AS second FROM r1 JOIN nonempty n USING (doc_id)),
b2 AS (SELECT b1.*, CASE WHEN second THEN (SELECT min(row_no) FROM heads h WHERE h.doc_id = b1.doc_id
                                            AND h.row_no >= b1.h + 35) END AS h2 FROM b1),
b3 AS (SELECT b2.*, CASE WHEN second THEN (SELECT min(row_no) FROM vols v WHERE v.doc_id = b2.doc_id
                                            AND v.row_no >= b2.h2) END AS r2 FROM b2),
okdocs AS (SELECT * FROM b3 WHERE h IS NOT NULL AND r IS NOT NULL
                              AND (NOT second OR (h2 IS NOT NULL AND r2 IS NOT NULL))),
blk AS (SELECT doc_id, 1 AS block_no, h AS hrow, r AS vrow FROM okdocs
        UNION ALL SELECT doc_id, 2, h2, r2 FROM okdocs WHERE second),
blocks AS (
  SELECT b.doc_id, CAST(b.block_no AS INTEGER) AS block_no, p.phase,
         (SELECT v FROM cells c WHERE c.doc_id = b.doc_id AND c.row_no = b.vrow AND c.col = vc.col + 2) AS volume,
         (SELECT v FROM cells c WHERE c.doc_id = b.doc_id AND c.row_no = b.vrow + 1 AND c.col = vc.col + 2) AS energy,
         (SELECT v FROM cells c WHERE c.doc_id = b.doc_id AND c.row_no = b.vrow + 2 AND c.col = vc.col + 1) AS tolerance,
         (SELECT v FROM cells c WHERE c.doc_id = b.doc_id AND c.row_no = b.vrow + 3 AND c.col = vc.col) AS verdict
  FROM blk b JOIN phases p ON p.doc_id = b.doc_id AND p.row_no = b.hrow
  JOIN vols vc ON vc.doc_id = b.doc_id AND vc.row_no = b.vrow),
names AS (SELECT doc_id, regexp_extract(path, '([^/]*?)(\\.[^./]*)?$', 1) AS report_name FROM intake),
pick AS (SELECT * FROM blocks QUALIFY row_number() OVER (PARTITION BY doc_id, phase ORDER BY block_no DESC) = 1),
master AS (
  SELECT h.doc_id, n.report_name, h.date, h.location, h.run_number, h.station_name, h.station_number, h.technician,
         f.volume AS as_found_volume, f.energy AS as_found_energy, f.tolerance AS as_found_tolerance,
         f.verdict AS as_found_verdict, l.volume AS as_left_volume, l.energy AS as_left_energy,
         l.tolerance AS as_left_tolerance, l.verdict AS as_left_verdict
  FROM header h JOIN names n USING (doc_id) JOIN okdocs o ON o.doc_id = h.doc_id
  LEFT JOIN pick f ON f.doc_id = h.doc_id AND f.phase = 'as_found'
  LEFT JOIN pick l ON l.doc_id = h.doc_id AND l.phase = 'as_left')
"""

INSPECTION_RESULT_BLOCKS_SQL = _BLOCKS_SQL + "SELECT * FROM blocks"
INSPECTION_MASTER_SQL = _BLOCKS_SQL + "SELECT * FROM master"

INSPECTION_REJECTS_SQL = _BLOCKS_SQL + """
SELECT c.doc_id, c.path,
       CASE WHEN c.decode_error IS NOT NULL THEN 'decode_error'
            WHEN c.doc_id NOT IN (SELECT doc_id FROM docs) THEN 'not_inspection'
            WHEN c.doc_id NOT IN (SELECT doc_id FROM header) THEN 'missing_stop_word'
            ELSE 'missing_anchor' END AS reason,
       CASE WHEN c.decode_error IS NOT NULL THEN c.decode_error END AS detail
FROM (SELECT * FROM inspection_texts WHERE ends_with(path, '.pdf')
      QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY path) = 1) c
WHERE c.doc_id NOT IN (SELECT doc_id FROM master)
"""


def ingest_inspections(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """Batch intake: every uploaded text report to the inspection master or the rejects.

    With ``database`` naming an existing intake, documents it already routed are skipped.
    """
    intake = open_intake(spark, database)
    take_reports(spark, intake, table(spark, folder, "inspection_texts"))
    return routes(spark, intake, "inspection")
