"""Calibration results that their own figures contradict or leave unchecked."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridwork.plans import workbooks as wb
from gridwork.plans.inspections import Reports

DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"


def _judged(result: Column, limit: Column, *figures: Column) -> tuple[Column, Column]:
    """Whether a stated result is contradicted, and whether it can't be checked.

    It should be Fail if any figure is beyond the limit, else Pass.
    """
    should = F.greatest(*[F.abs(f) for f in figures]) > limit if len(figures) > 1 else F.abs(figures[0]) > limit
    says = F.upper(F.regexp_replace(result, r"^\s+|\s+$", ""))
    known = says.isin("PASS", "FAIL") & limit.isNotNull()
    for figure in figures:
        known &= figure.isNotNull()
    return F.coalesce(known & ((says == "FAIL") != should), F.lit(False)), ~F.coalesce(known, F.lit(False))


def _barton(corpus: wb.Corpus) -> DataFrame:
    reads = corpus.reads.where(F.col("form").startswith("barton")).withColumn("num", F.when(~F.isnan("num"), F.col("num")))

    def num(field: str) -> Column:
        return F.max(F.when(F.col("field") == field, F.col("num"))).alias(field)

    limits = reads.where("part = 'header'").groupBy("doc_id").agg(num("voltage_allowance"), num("temp_allowance"))
    points = (reads.where("part = 'point'").groupBy("doc_id", "section", "point_no")
              .agg(num("error"), num("temp_difference"), F.max(F.when(F.col("field") == "result", F.col("text"))).alias("result")))
    hot = F.col("section") == "Temp"
    contradicted, unchecked = _judged(F.col("result"), F.when(hot, F.col("temp_allowance")).otherwise(F.col("voltage_allowance")),
                                      F.when(hot, F.col("temp_difference")).otherwise(F.col("error")))
    return points.join(limits, "doc_id").select("doc_id", F.col("result").isNotNull().alias("stated"), contradicted.alias("contradicted"),
                                                unchecked.alias("unchecked"))


def _inspections(reports: Reports) -> DataFrame:
    def number(field: str) -> Column:
        return F.when(F.col(field).rlike(DECIMAL), F.col(field).try_cast("double"))

    contradicted, unchecked = _judged(F.col("verdict"), number("tolerance"), number("volume"), number("energy"))
    blocks = reports.documents.where("header.ok AND result.ok").select("doc_id", F.inline("result.blocks"))
    return blocks.select("doc_id", F.col("verdict").isNotNull().alias("stated"), contradicted.alias("contradicted"), unchecked.alias("unchecked"))


def verdict_audit(corpus: wb.Corpus, reports: Reports) -> DataFrame:
    """Per document in a master: its results, and how many are contradicted or unchecked.

    ABB points get their results from this library, so their figures never contradict
    them; those with a unit or figures that the tolerance rule can't use are unchecked.
    Barton points and inspections state results of their own, which are held against
    their figures and the stated allowance. Case and outer white space don't matter.
    """
    abb = (corpus.abb.where("reason IS NULL").select("doc_id", F.inline("points"))
           .select("doc_id", (F.col("entry").isNotNull() | F.col("error").isNotNull()).alias("stated"), F.lit(False).alias("contradicted"),
                   (~F.col("checkable")).alias("unchecked")))
    parts = [rows.select(F.lit(kind).alias("kind"), "doc_id", "stated", "contradicted", "unchecked")
             for kind, rows in (("abb", abb), ("barton", _barton(corpus)), ("inspection", _inspections(reports)))]
    return parts[0].union(parts[1]).union(parts[2]).groupBy("kind", "doc_id").agg(
        F.count_if("stated").alias("results"), F.count_if(F.col("stated") & F.col("contradicted")).alias("contradicted"),
        F.count_if(F.col("stated") & F.col("unchecked")).alias("unchecked"))
