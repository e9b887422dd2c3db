"""Calibration workbook extraction: form classification, headers, points, checks and masters.

Inputs are decoded workbooks in long form: ``files`` (one row per uploaded file,
with its merged ranges) and ``cells`` (one row per non-empty cell of the first
sheet: ``doc_id, address, text, num``; ``num`` is set only for numeric cells).

The cells at fixed addresses are gathered once per document, a few dozen at most.
Forms are classified from them, and every ABB output is an expression on that row.
Barton forms have three layouts and merged cells, so a small layout table gives the
cells to read; merged ranges redirect a read to the range's top-left cell. Those reads
are one equi-join against the cell table on (document, address).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridwork.functions.columns import address_col, address_row, cell_address, max_failures, report_name
from gridwork.plans.documents import WORKBOOK_SUFFIX, candidates, decoded, with_report_name

# Layouts ---------------------------------------------------------------------------

# ABB form: header fields and their cells, in output order.
ABB_HEADER = [("date", "D8"), ("station_name", "D11"), ("station_number", "D12"), ("technician", "D10"),
              ("run_number", "D13"), ("xfc_make_model", "D14"), ("xfc_serial", "D15"),
              ("rtd_make_model", "D16"), ("rtd_serial", "D17"), ("static_span", "F19"),
              ("differential_span", "F20")]
# ABB form: unit system, the spans used by the tolerance rule, and the temperature unit.
ABB_PARAMS = [("unit", "P19"), ("static_span", "D23"), ("differential_span", "D32"),
              ("temperature_unit", "F41")]
# ABB form: point sections and their sheet rows (inclusive); entry, reading and error columns.
ABB_SECTIONS = [("Static", 25, 29), ("Differential", 34, 38), ("Temperature", 43, 45)]
ABB_POINT_COLUMNS = [("entry", "D"), ("reading", "G"), ("error", "J")]

# ABB tolerance limits: (section, unit) -> (limit when entry > 0.1 x span, limit otherwise).
ABB_LIMITS = {
    ("Static", "US Customary"): (1.45038, 0.290075001),
    ("Static", "Metric"): (10.0, 2.0),
    ("Differential", "US Customary"): (1.61, 0.8),
    ("Differential", "Metric"): (0.4, 0.2),
}
# The only temperature unit under which temperature points are checked (U+00BA, not U+00B0).
CELSIUS = ["ºC"]
TEMPERATURE_LIMIT = 1.0

# Barton forms: header fields and their cells in layouts v1, v2, v3 (None: not in the layout).
BARTON_HEADER = [
    ("date", "D7", "C6", "C7"), ("station_name", "D9", "C8", "C9"), ("station_number", "D10", "C9", "C10"),
    ("fc_make_model", "D11", None, None), ("fc_board_serial", "D12", None, None),
    ("run_number", "D13", "C10", "C11"), ("static_make", "D14", None, None),
    ("static_serial", "D15", "C11", "C12"), ("diff_make", "D16", None, None),
    ("diff_serial", "D17", "C12", "C13"), ("temp_make", "D18", None, None),
    ("temp_serial", "D19", "C13", None), ("completed_by", "L17", "K12", None),
    ("static_span", "E22", "D16", "C16"), ("voltage_allowance", "E23", "D17", "C19"),
    ("dp_span", "E31", "D25", "C27"), ("temp_span", "E47", "D41", None),
    ("temp_allowance", "E49", "D43", None), ("temp_low_range", "H47", "G41", None),
    ("temp_upper_range", "H48", "G42", None),
]
# Barton header fields read through merged ranges (date through completed_by).
BARTON_MERGED_HEADER = [f for f, *_ in BARTON_HEADER[:13]]
# Barton point blocks: sheet rows (inclusive) per layout version; v3 has no temperature block.
BARTON_BLOCKS = {
    1: [("Static", 26, 28), ("Differential", 35, 44), ("Temp", 52, 54)],
    2: [("Static", 20, 22), ("Differential", 29, 38), ("Temp", 46, 48)],
    3: [("Static", 22, 24), ("Differential", 30, 39)],
}
PRESSURE_FIELDS = ["test_pressure", "scanner_pressure", "voltage_calc", "voltage_raw", "error", "result"]
TEMPERATURE_FIELDS = ["temp_target", "temp_reading", "temp_difference", "result"]
# Columns of the pressure and temperature fields per version ("-": not in the layout).
BARTON_PRESSURE_COLUMNS = {1: "C D E F G H", 2: "B C D E F G", 3: "C - D E G H"}
BARTON_TEMPERATURE_COLUMNS = {1: "C D E G", 2: "B C D F"}
# Temperature point fields read through merged ranges.
BARTON_MERGED_TEMPERATURE = ["temp_difference", "result"]
# The two input columns a failed Barton point must have filled, per version.
BARTON_REQUIRED = {1: ("C", "D"), 2: ("B", "C"), 3: ("C", "E")}
FAIL_POINTS = ["low", "mid", "high"]

FORMS = {"abb": 0, "barton_v1": 1, "barton_v2": 2, "barton_v3": 3}
POINT_FIELDS = ["fail_point", *PRESSURE_FIELDS[:-1], "temp_target", "temp_reading", "temp_difference",
                "result"]

LAYOUT_SCHEMA = T.StructType([
    T.StructField("form", T.StringType()), T.StructField("part", T.StringType()),
    T.StructField("section", T.StringType()), T.StructField("point_no", T.IntegerType()),
    T.StructField("field", T.StringType()), T.StructField("address", T.StringType()),
    T.StructField("merged_read", T.BooleanType()),
])


def _layout_rows() -> list[tuple]:
    rows = []
    for v in (1, 2, 3):
        form = f"barton_v{v}"
        for field, *addrs in BARTON_HEADER:
            if addrs[v - 1]:
                rows.append((form, "header", None, None, field, addrs[v - 1], field in BARTON_MERGED_HEADER))
        req = BARTON_REQUIRED[v]
        for section, first, last in BARTON_BLOCKS[v]:
            temp = section == "Temp"
            names = TEMPERATURE_FIELDS if temp else PRESSURE_FIELDS
            cols = (BARTON_TEMPERATURE_COLUMNS if temp else BARTON_PRESSURE_COLUMNS)[v].split()
            for i, r in enumerate(range(first, last + 1), start=1):
                for field, col in zip(names, cols):
                    if col != "-":
                        merged = temp and field in BARTON_MERGED_TEMPERATURE
                        rows.append((form, "point", section, i, field, f"{col}{r}", merged))
                rows.append((form, "point", section, i, "required_1", f"{req[0]}{r}", False))
                rows.append((form, "point", section, i, "required_2", f"{req[1]}{r}", False))
    return rows


def layout(spark: SparkSession) -> DataFrame:
    """Every cell that each Barton form reads: a fixed table of a few hundred rows."""
    return spark.createDataFrame(_layout_rows(), LAYOUT_SCHEMA)


# Cells ----------------------------------------------------------------------------

TITLES = ["B3", "A2", "A1"]
# All cells that classification and the ABB form read.
FIXED_CELLS = [*TITLES, *(a for _, a in ABB_HEADER), *(a for _, a in ABB_PARAMS),
               *(f"{col}{r}" for _, first, last in ABB_SECTIONS for r in range(first, last + 1) for _, col in ABB_POINT_COLUMNS)]


def cell(address: str) -> Column:
    """The cell at a fixed address of a sheet: a struct of text and num, NULL if empty."""
    return F.get("fixed", F.lit(FIXED_CELLS.index(address)))


def form(b3: Column, a2: Column, a1: Column) -> Column:
    """The form that a sheet's titles name: that of the first title that names one, else ``unknown``."""
    return (F.when(b3.contains("ABB"), "abb").when(b3.contains("Barton"), "barton_v1")
            .when(a2.contains("Barton"), "barton_v2").when(a1.contains("Barton"), "barton_v3").otherwise("unknown"))


def classify(files: DataFrame, cells: DataFrame) -> DataFrame:
    """The form of each decoded workbook. Only the title cells are read."""
    titles = cells.where(F.col("address").isin(TITLES)).groupBy("doc_id").agg(
        *[F.max(F.when(F.col("address") == a, F.col("text"))).alias(a) for a in TITLES])
    return decoded(files, WORKBOOK_SUFFIX).select("doc_id").join(titles, "doc_id", "left").select("doc_id", form(*map(F.col, TITLES)).alias("form"))


def sheets(files: DataFrame, cells: DataFrame) -> DataFrame:
    """One row per decoded workbook: its form and the cells at fixed addresses, in the order of ``FIXED_CELLS``.

    The address filter reaches the scan, so one pass over the cell table serves
    classification and every ABB output. Each cell is looked up once here; its many
    readers then take it by its place.
    """
    found = (cells.where(F.col("address").isin(FIXED_CELLS)).groupBy("doc_id")
             .agg(F.collect_set(F.struct("address", "text", "num")).alias("found")))
    docs = decoded(files, WORKBOOK_SUFFIX).select("doc_id", report_name("path").alias("report_name"), "merged")
    placed = [F.get("found", F.array_position("found.address", a).cast("int") - 1) for a in FIXED_CELLS]
    return (docs.join(found, "doc_id", "left").withColumn("fixed", F.array(*placed)).drop("found")
            .withColumn("form", form(*[cell(a)["text"] for a in TITLES])))


def merged_anchor(merged: Column, address: Column) -> Column:
    """Top-left address of the first merged range holding ``address``; the address itself if none."""
    r, c = address_row(address), address_col(address)
    hits = F.filter(F.coalesce(merged, F.array()),
                    lambda m: (m["top"] <= r) & (r <= m["bottom"]) & (m["left"] <= c) & (c <= m["right"]))
    first = F.get(hits, 0)
    return F.when(first.isNotNull(), cell_address(first["top"], first["left"])).otherwise(address)


def read_layout(spark: SparkSession, sheet: DataFrame, cells: DataFrame) -> DataFrame:
    """Every layout cell of every Barton form with its text.

    One row per (document, layout entry), or more where a file's cells are listed twice;
    an absent cell gives NULL text.
    """
    requests = (sheet.where(F.col("form").startswith("barton")).select("doc_id", "merged", "form")
                .join(F.broadcast(layout(spark)), "form"))
    requests = requests.withColumn(
        "read_address", F.when(F.col("merged_read"), merged_anchor(F.col("merged"), F.col("address")))
        .otherwise(F.col("address"))).drop("merged")
    values = cells.select("doc_id", F.col("address").alias("read_address"), "text", "num")
    return requests.join(values, ["doc_id", "read_address"], "left")


def _pivot(fields: list[str]) -> list[Column]:
    return [F.max(F.when(F.col("field") == f, F.col("text"))).alias(f) for f in fields]


# ABB ------------------------------------------------------------------------------

def _finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c)


def _limit(section: Column, unit: Column, entry: Column, span: Column) -> Column:
    expr = None
    for (sec, u), (above, below) in ABB_LIMITS.items():
        chosen = F.when(entry > span * 0.1, F.lit(above)).otherwise(F.lit(below))
        cond = (section == sec) & (unit == u)
        expr = F.when(cond, chosen) if expr is None else expr.when(cond, chosen)
    return expr


def _span(section: Column) -> Column:
    return (F.when(section == "Static", F.col("params.static_span"))
            .when(section == "Differential", F.col("params.differential_span")))


def failed(p: Column) -> Column:
    """Whether a point is out of tolerance.

    A pressure point fails when entry, error and span are finite numbers, the unit is
    one of the known systems and ``|error|`` is above the limit for its section, unit
    and share of span. A temperature point fails when the unit is Celsius (U+00BA) and
    ``|error| > 1``. Text, blanks, NaN and other units never fail.
    """
    section, entry, error = p["section"], p["entry"]["num"], p["error"]["num"]
    span = _span(section)
    pressure = (_finite(entry) & _finite(error) & _finite(span)
                & (F.abs(error) > _limit(section, F.col("params.unit"), entry, span)))
    temperature = F.col("params.temperature_unit").isin(CELSIUS) & _finite(error) & (F.abs(error) > TEMPERATURE_LIMIT)
    return F.coalesce(F.when(section == "Temperature", temperature).otherwise(pressure), F.lit(False))


def checkable(p: Column) -> Column:
    """Whether a point's unit and figures are such that it could fail."""
    known = F.coalesce(F.col("params.unit").isin([u for _, u in ABB_LIMITS]), F.lit(False)) & _finite(p["entry"]["num"])
    celsius = F.coalesce(F.col("params.temperature_unit").isin(CELSIUS), F.lit(False))
    return F.when(p["section"] == "Temperature", celsius).otherwise(known) & _finite(p["error"]["num"])


def reject_reason(points: str) -> Column:
    """Why the tolerance check cannot evaluate a form, the first reason that applies; else NULL."""
    def lacks_span(p: Column) -> Column:
        return (p["section"].isin("Static", "Differential") & F.col("params.unit").isin([u for _, u in ABB_LIMITS])
                & p["entry"]["num"].isNotNull() & p["error"]["num"].isNotNull() & _span(p["section"]).isNull())

    def lacks_error(p: Column) -> Column:
        return (p["section"] == "Temperature") & F.col("params.temperature_unit").isin(CELSIUS) & p["error"]["num"].isNull()

    return F.when(F.exists(points, lacks_span), "missing_span").when(F.exists(points, lacks_error), "bad_temperature_error")


def abb_forms(sheet: DataFrame) -> DataFrame:
    """One row per ABB form: its header fields, its points with ``failed``, and a reject reason or NULL.

    Everything is an expression on the row that ``sheets`` gathered, without joins.
    """
    params = [cell(a)["num" if name.endswith("span") else "text"].alias(name) for name, a in ABB_PARAMS]
    points = [F.struct(F.lit(section).alias("section"), F.lit(i).alias("point_no"), *[cell(f"{col}{r}").alias(f) for f, col in ABB_POINT_COLUMNS])
              for section, first, last in ABB_SECTIONS for i, r in enumerate(range(first, last + 1), start=1)]
    return (sheet.where("form = 'abb'")
            .select("doc_id", "report_name", F.struct(*[cell(a)["text"].alias(f) for f, a in ABB_HEADER]).alias("header"),
                    F.struct(*params).alias("params"), F.array(*points).alias("points"))
            .select("doc_id", "report_name", "header", reject_reason("points").alias("reason"),
                    F.transform("points", lambda p: F.struct(
                        p["section"].alias("section"), p["point_no"].alias("point_no"),
                        *[p[f]["text"].alias(f) for f, _ in ABB_POINT_COLUMNS], failed(p).alias("failed"), checkable(p).alias("checkable"))).alias("points")))


def abb_headers(abb: DataFrame) -> DataFrame:
    """The eleven header fields of each ABB form, as cell text."""
    return abb.select("doc_id", "header.*")


def point_checks(abb: DataFrame) -> DataFrame:
    """Every point of the forms that can be checked, and whether it failed."""
    return abb.where("reason IS NULL").select("doc_id", F.inline("points")).drop("checkable")


def _failures(section: str) -> Column:
    return F.filter("points", lambda p: p["failed"] & (p["section"] == section))


def number_failures(abb: DataFrame) -> DataFrame:
    """Failed points numbered 1..n per document and section, in sheet order."""
    numbered = [F.transform(_failures(section), lambda p, i: F.struct(
        p["section"].alias("section"), (i + 1).alias("failure_no"), *[p[f].alias(f) for f, _ in ABB_POINT_COLUMNS]))
        for section, *_ in ABB_SECTIONS]
    return abb.where("reason IS NULL").select("doc_id", F.inline(F.concat(*numbered)))


def verdicts(abb: DataFrame) -> DataFrame:
    """Failure counts per section, the largest, and ``Pass`` or ``Fail`` per document."""
    names = [f"{section.lower()}_failures" for section, *_ in ABB_SECTIONS]
    counts = [F.size(_failures(section)).alias(name) for (section, *_), name in zip(ABB_SECTIONS, names)]
    return (abb.where("reason IS NULL").select("doc_id", *counts).withColumn("max_failures", max_failures(*names))
            .withColumn("verdict", F.when(F.col("max_failures") > 0, "Fail").otherwise("Pass")))


def abb_master(abb: DataFrame) -> DataFrame:
    """Header and verdict on rows 1..max(1, largest count), the i-th failure of each section on row i."""
    sections = [section for section, *_ in ABB_SECTIONS]
    most = F.greatest(*[F.size(_failures(s)) for s in sections])
    rows = abb.where("reason IS NULL").select("doc_id", "report_name", "header", *[_failures(s).alias(s) for s in sections],
                                               most.alias("most"))
    rows = rows.withColumn("row_no", F.explode(F.sequence(F.lit(1), F.greatest(F.lit(1), "most"))))
    side = [F.get(F.col(s), F.col("row_no") - 1)[f].alias(f"{s.lower()}_{f}") for s in sections for f, _ in ABB_POINT_COLUMNS]
    return rows.select("doc_id", "report_name", "row_no", "header.*",
                       F.when(F.col("most") > 0, "Fail").otherwise("Pass").alias("verdict"), *side)


# Barton ---------------------------------------------------------------------------

def barton_headers(reads: DataFrame) -> DataFrame:
    """One twenty-field header per Barton document, aligned across the three layouts."""
    fields = [f for f, *_ in BARTON_HEADER]
    h = reads.where(F.col("form").startswith("barton") & (F.col("part") == "header"))
    version = F.regexp_extract(F.col("form"), r"v([0-9])$", 1).cast("int")
    return (h.groupBy("doc_id", version.alias("version")).agg(*_pivot(fields))
            .select("doc_id", "version", *fields))


def merged_cell_values(reads: DataFrame) -> DataFrame:
    """Barton header fields read through merged ranges, one row per document and field."""
    return (reads.where(F.col("form").startswith("barton") & (F.col("part") == "header")
                        & F.col("merged_read"))
            .select("doc_id", "field", "address", F.col("text").alias("value")).distinct())


def barton_points(reads: DataFrame) -> DataFrame:
    """Every Barton block row as a point, blank rows included; the sheet's result is copied."""
    return _points(reads.where(F.col("form").startswith("barton") & (F.col("part") == "point")))


def _points(p: DataFrame, *also: Column) -> DataFrame:
    """Layout reads as one row per block row, with the columns ``also`` besides."""
    fields = [f for f in POINT_FIELDS if f != "fail_point"]
    agg = p.groupBy("doc_id", F.col("section").alias("fail_type"), "point_no").agg(
        *_pivot(fields),
        F.max(F.when(F.col("field") == "required_1", F.col("text").isNotNull())).alias("required_1"),
        F.max(F.when(F.col("field") == "required_2", F.col("text").isNotNull())).alias("required_2"), *also)
    fail_point = F.when(F.col("fail_type") != "Differential",
                        F.element_at(F.array(*[F.lit(x) for x in FAIL_POINTS]), F.col("point_no")))
    return agg.select("doc_id", "fail_type", "point_no", fail_point.alias("fail_point"), *fields,
                      F.coalesce(F.col("required_1") & F.col("required_2"), F.lit(False)).alias("inputs_present"),
                      *agg.columns[len(fields) + 5:])


def failed_points(points: DataFrame) -> DataFrame:
    """Points the sheet marks ``Fail`` whose two required inputs are present."""
    return points.where((F.col("result") == "Fail") & F.col("inputs_present"))


def barton_master(reads: DataFrame, files: DataFrame) -> DataFrame:
    """The header repeated on every point of the report.

    The layout reads are used once: a document's header fields form a group beside its
    points, from which a window hands them on.
    """
    fields = [f for f, *_ in BARTON_HEADER]
    version = F.regexp_extract(F.first("form"), r"v([0-9])$", 1).cast("int").alias("version")
    rows = _points(reads.where(F.col("form").startswith("barton")).repartition("doc_id"), version, F.struct(*_pivot(fields)).alias("header"))
    header = F.max(F.when(F.col("fail_type").isNull(), F.col("header"))).over(Window.partitionBy("doc_id"))
    m = (rows.withColumn("header", header).where("fail_type IS NOT NULL")
         .select("doc_id", "version", "header.*", "fail_type", "point_no", *POINT_FIELDS))
    return with_report_name(m, files, WORKBOOK_SUFFIX)


# Whole-corpus runs ------------------------------------------------------------------

def nonempty_rows(docs: DataFrame, cells: DataFrame) -> DataFrame:
    """Distinct sheet rows holding a non-empty value, per document (0 when none)."""
    rows = (cells.where(F.col("text") != "").select("doc_id", address_row("address").alias("row"))
            .groupBy("doc_id").agg(F.count_distinct("row").alias("nonempty_rows")))
    return (docs.select("doc_id").join(rows, "doc_id", "left")
            .select("doc_id", F.coalesce(F.col("nonempty_rows"), F.lit(0)).cast("long").alias("nonempty_rows")))


def coordinates(cells: DataFrame) -> DataFrame:
    """Row and column numbers of every distinct cell address."""
    return (cells.select("doc_id", "address").distinct()
            .select("doc_id", "address", address_row("address").alias("row_no"),
                    address_col("address").alias("col_no")))


class Corpus:
    """The stages of one workbook run, built lazily from the same inputs."""

    def __init__(self, spark: SparkSession, files: DataFrame, cells: DataFrame):
        self.spark, self.files, self.cells = spark, files, cells
        self.candidates = candidates(files, WORKBOOK_SUFFIX)
        self._outputs_of(sheets(files, cells))

    def _outputs_of(self, sheet: DataFrame) -> None:
        self.sheets, self.forms, self.abb = sheet, sheet.select("doc_id", "form"), abb_forms(sheet)
        self.reads = read_layout(self.spark, sheet, self.cells)

    def fixed(self) -> "Corpus":
        """Checkpoints the sheets and layout reads, so several outputs reuse them."""
        self._outputs_of(self.sheets.checkpoint(eager=True))
        self.reads = self.reads.checkpoint(eager=True)
        return self

    def abb_master(self) -> DataFrame:
        return abb_master(self.abb)

    def barton_master(self) -> DataFrame:
        return barton_master(self.reads, self.files)

    def rejects(self) -> DataFrame:
        """Candidates that reach no master, with the first reason that applies."""
        abb_rejected = self.abb.where("reason IS NOT NULL").select("doc_id", F.col("reason").alias("abb_reason"))
        c = self.candidates.select("doc_id", "path", "decode_error")
        reason = (F.when(F.col("decode_error").isNotNull(), "decode_error")
                  .when(F.col("form") == "unknown", "unknown_form")
                  .otherwise(F.col("abb_reason")))
        joined = (c.join(self.forms, "doc_id", "left")
                  .join(abb_rejected, "doc_id", "left"))
        return (joined.select("doc_id", "path", reason.alias("reason"),
                              F.when(F.col("decode_error").isNotNull(), F.col("decode_error")).alias("detail"))
                .where(F.col("reason").isNotNull()))

    def routes(self) -> DataFrame:
        """Destination and master row count of every candidate."""
        rej = self.rejects().select("doc_id", F.lit(True).alias("rejected"))
        abb_rows = self.abb_master().groupBy("doc_id").agg(F.count(F.lit(1)).alias("abb_rows"))
        barton_rows = barton_points(self.reads).groupBy("doc_id").agg(F.count(F.lit(1)).alias("barton_rows"))
        j = (self.candidates.select("doc_id").join(rej, "doc_id", "left").join(self.forms, "doc_id", "left")
             .join(abb_rows, "doc_id", "left").join(barton_rows, "doc_id", "left"))
        dest = (F.when(F.col("rejected"), "rejected").when(F.col("form") == "abb", "abb")
                .when(F.col("form").startswith("barton"), "barton").otherwise("rejected"))
        rows = (F.when(F.col("rejected"), 0).when(F.col("form") == "abb", F.col("abb_rows"))
                .otherwise(F.col("barton_rows")))
        out = j.select("doc_id", dest.alias("destination"), F.coalesce(rows, F.lit(0)).cast("int").alias("master_rows"))
        return with_report_name(out, self.files, WORKBOOK_SUFFIX)
