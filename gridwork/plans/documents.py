"""Document intake shared by the workbook and text-report pipelines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridwork.functions.columns import report_name

WORKBOOK_SUFFIX = ".xlsx"
REPORT_SUFFIX = ".pdf"


def candidates(files: DataFrame, suffix: str) -> DataFrame:
    """Uploaded files whose path ends with ``suffix`` (case-sensitive), once per document.

    Rows listed twice under one ``doc_id`` are copies, so any one of them stands for all.
    """
    return files.where(F.col("path").endswith(suffix)).dropDuplicates(["doc_id"])


def decoded(files: DataFrame, suffix: str) -> DataFrame:
    """Candidates that decoded without error."""
    return candidates(files, suffix).where(F.col("decode_error").isNull())


def list_documents(workbooks: DataFrame, reports: DataFrame) -> DataFrame:
    """Workbooks and text reports with their kind, size and report name."""
    def one(files: DataFrame, suffix: str, kind: str) -> DataFrame:
        return candidates(files, suffix).select(
            "doc_id", F.lit(kind).alias("kind"), "path", report_name("path").alias("report_name"),
            "size", "modified_at")
    return one(workbooks, WORKBOOK_SUFFIX, "workbook").unionByName(one(reports, REPORT_SUFFIX, "report"))


def with_report_name(df: DataFrame, files: DataFrame, suffix: str) -> DataFrame:
    """Adds ``report_name`` after ``doc_id`` from the document's path."""
    names = candidates(files, suffix).select("doc_id", report_name("path").alias("report_name"))
    rest = [c for c in df.columns if c != "doc_id"]
    return df.join(names, "doc_id").select("doc_id", "report_name", *rest)
