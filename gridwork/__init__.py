"""gridwork: Spark-native pipelines for two kinds of data work.

* Racing: dated CSV/JSON deliveries are loaded into layered, partitioned tables,
  and race results, season standings and long-run dominance rankings are derived
  from them, recomputing only what a delivery changed.
* Calibration documents: decoded spreadsheet and text inspection reports are
  turned into master tables, with every calibration point checked against its
  tolerance, in batch or as files arrive.

Everything runs as DataFrame / Spark SQL / Structured Streaming plans.
"""

__all__ = ["session", "sources", "tables", "operators", "functions", "plans", "streaming"]
