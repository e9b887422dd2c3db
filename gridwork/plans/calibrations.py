"""What the calibration masters tell together: repeated uploads, and each meter run's history.

Documents of three kinds are looked at side by side: ABB and Barton workbooks and
inspection reports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridwork.plans import workbooks as wb
from gridwork.plans.documents import REPORT_SUFFIX, WORKBOOK_SUFFIX, decoded
from gridwork.plans.inspections import Reports, join_pages


# Repeated uploads ---------------------------------------------------------------------

def _first_of(documents: DataFrame, *content: str) -> DataFrame:
    """Documents whose content an earlier one has, with the earliest, as first_doc_id."""
    first = documents.groupBy(*content).agg(F.min(F.struct("modified_at", "doc_id")).alias("first"), F.count("*").alias("copies"))
    return (documents.join(first.where("copies > 1"), list(content)).where(F.col("first.doc_id") != F.col("doc_id"))
            .withColumn("first_doc_id", F.col("first.doc_id")).drop("first", "copies"))


def same_workbooks(files: DataFrame, cells: DataFrame) -> DataFrame:
    """Workbooks that hold the same set of cells as an earlier one: doc_id, path, first_doc_id.

    Two sums of cell hashes stand for a workbook's set, so the order of its cells does not
    matter and no sheet is gathered. Workbooks of equal sums are then compared cell by cell.
    """
    cells = cells.select("doc_id", "address", "text", "num").distinct()
    cell = [F.col("address"), F.col("text"), F.col("num").isNull(), F.coalesce("num", F.lit(0.0))]
    wide = "decimal(38,0)"
    digests = cells.groupBy("doc_id").agg(
        F.count("*").alias("cells"), F.sum(F.xxhash64(*cell).cast(wide)).alias("digest"),
        F.sum(F.xxhash64(F.lit("again"), *cell).cast(wide)).alias("second_digest"))
    documents = decoded(files, WORKBOOK_SUFFIX).select("doc_id", "path", "modified_at").join(digests, "doc_id")
    alike = _first_of(documents, "cells", "digest", "second_digest").select("doc_id", "path", "first_doc_id", "cells")

    first = cells.select(F.col("doc_id").alias("first_doc_id"), "address", F.struct("text", "num").alias("first"))
    shared = (alike.join(cells, "doc_id").withColumn("own", F.struct("text", "num")).join(first, ["first_doc_id", "address"])
              .where(F.col("own").eqNullSafe(F.col("first"))).groupBy("doc_id", "path", "first_doc_id", "cells").count())
    return shared.where("count = cells").select("doc_id", "path", "first_doc_id")


def same_reports(texts: DataFrame) -> DataFrame:
    """Reports with the same text as an earlier one: doc_id, path, first_doc_id. Reports without text are left out."""
    reports = decoded(texts, REPORT_SUFFIX).select("doc_id", "path", "modified_at", join_pages(F.col("pages")).alias("text")).where("text <> ''")
    return _first_of(reports.withColumn("digest", F.sha2("text", 256)).drop("text"), "digest").select("doc_id", "path", "first_doc_id")


def duplicate_uploads(files: DataFrame, cells: DataFrame, texts: DataFrame) -> DataFrame:
    """Workbooks and reports that were uploaded again under another name, with their first upload."""
    def one(found: DataFrame, kind: str) -> DataFrame:
        return found.select(F.lit(kind).alias("kind"), "doc_id", "path", "first_doc_id")
    return one(same_workbooks(files, cells), "workbook").unionByName(one(same_reports(texts), "report"))


# Outcomes -----------------------------------------------------------------------------

def outcomes(corpus: wb.Corpus, reports: Reports) -> DataFrame:
    """Every document in a master, once: kind, doc_id, station_number, run_number, date (text) and failed.

    An ABB report fails by its verdict, a Barton report by any failed point, an inspection
    by either of its verdicts.
    """
    keys = ["station_number", "run_number", "date"]
    abb = (corpus.abb.where("reason IS NULL").join(wb.verdicts(corpus.abb), "doc_id")
           .select("doc_id", *[F.col(f"header.{k}").alias(k) for k in keys], (F.col("verdict") == "Fail").alias("failed")))
    failed = wb.failed_points(wb.barton_points(corpus.reads)).select("doc_id", F.lit(True).alias("failed")).distinct()
    barton = (wb.barton_headers(corpus.reads).select("doc_id", *keys).join(failed, "doc_id", "left")
              .withColumn("failed", F.coalesce("failed", F.lit(False))))
    fails = [F.coalesce(F.col(f"{phase}_verdict") == "Fail", F.lit(False)) for phase in ("as_found", "as_left")]
    inspections = reports.master().select("doc_id", *keys, (fails[0] | fails[1]).alias("failed"))
    parts = [df.select(F.lit(kind).alias("kind"), "doc_id", *keys, "failed") for kind, df in
             (("abb", abb), ("barton", barton), ("inspection", inspections))]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def calendar_date(text: Column) -> Column:
    """The date that a text writes as yyyy-MM-dd; NULL for another form or a day that no calendar has."""
    return F.when(text.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), text.try_cast("date"))


def calibration_history(documents: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Each meter run's reports in order: days since the one before, and failures in a row so far.

    ``documents`` is what ``outcomes`` returns and ``duplicates`` what ``duplicate_uploads``
    does; repeated uploads are left out, as are documents without a station, a run or a
    calendar date. Reports of one station and run form one series whatever their kind, in
    the order of date, doc_id and kind.
    """
    again = duplicates.select(F.col("kind").alias("uploaded"), "doc_id")
    dated = (documents.withColumn("date", calendar_date(F.col("date"))).dropna(subset=["station_number", "run_number", "date"])
             .withColumn("uploaded", F.when(F.col("kind") == "inspection", "report").otherwise("workbook"))
             .join(again, ["uploaded", "doc_id"], "left_anti"))
    series = Window.partitionBy("station_number", "run_number").orderBy("date", "doc_id", "kind")
    place = F.row_number().over(series)
    passed = F.max(F.when(~F.col("failed"), F.col("place"))).over(series)
    return dated.withColumn("place", place).select(
        "kind", "doc_id", "station_number", "run_number", "date", "failed",
        F.date_diff("date", F.lag("date").over(series)).alias("days_since_previous"),
        (F.col("place") - F.coalesce(passed, F.lit(0))).alias("failures_in_row"))


def monthly_outcomes(candidates: DataFrame, documents: DataFrame) -> DataFrame:
    """Per month of upload, kind and destination: documents taken and how many failed.

    ``candidates`` has kind ('workbook' or 'report'), doc_id and modified_at, once per
    document; those that ``documents`` (see ``outcomes``) lacks were rejected.
    """
    taken = documents.select(F.when(F.col("kind") == "inspection", "report").otherwise("workbook").alias("kind"), "doc_id",
                             F.col("kind").alias("destination"), "failed")
    joined = candidates.join(taken, ["kind", "doc_id"], "left").withColumn("destination", F.coalesce("destination", F.lit("rejected")))
    month = F.trunc(F.col("modified_at").cast("date"), "month")
    counted = joined.groupBy(month.alias("month"), "kind", "destination").agg(
        F.count("*").alias("documents"), F.count_if(F.coalesce("failed", F.lit(False))).alias("failed"))
    return counted.withColumn("failed_share", F.when(F.col("destination") != "rejected", F.col("failed") / F.col("documents")))
