"""Inspection report extraction from decoded page texts.

A report's pages are joined into one text and split into a token grid: lines are
rows (numbered from 1) and single-space separated tokens are cells (numbered from
0); an empty token is a blank cell. Fields sit at fixed cells or next to anchor
words found by searching the grid. Each document is one row and every step is an
array expression on that row, so extraction runs inside the scan's tasks with no
Python; the only shuffle is the one per-document de-duplication after it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridwork.functions.columns import test_phase
from gridwork.plans.documents import REPORT_SUFFIX, candidates, with_report_name

# Anchor words of the report layout.
FIRST_WORD = "Inspection"
RUN_WORD = "Run"
STATION_WORD = "Stn."
HEADING = ("Test", "Results")
VOLUME_LABEL = ("Difference,", "Volume:")
# The first result heading is searched from this line; the second 35 lines after the first.
FIRST_HEADING_ROW = 65
SECOND_HEADING_OFFSET = 35
# A second block is read only when the report has this many non-empty lines past the first.
SECOND_BLOCK_MIN_LINES = 20
# Anchor pairs start in one of the first twenty columns.
SEARCH_COLUMNS = 20

BLOCK_FIELDS = ["volume", "energy", "tolerance", "verdict"]
HEADER_FIELDS = ["date", "location", "run_number", "station_name", "station_number", "technician"]


def join_pages(pages: Column, sep: str = "") -> Column:
    """The report text: pages concatenated in order."""
    return F.array_join(pages, sep)


def token_grid(text: Column) -> Column:
    """Lines split at every newline, each split at every single space; empty tokens keep their place."""
    return F.transform(F.split(text, "\n", -1), lambda line: F.split(line, " ", -1))


def _line(grid: Column, row: Column | int) -> Column:
    row = F.lit(row) if isinstance(row, int) else row
    return F.coalesce(F.get(grid, row - 1), F.array().cast("array<string>"))


def _blank_to_null(token: Column) -> Column:
    return F.when(token != "", token)


def cell(grid: Column, row: Column | int, col: Column | int) -> Column:
    """Token ``col`` of line ``row``; NULL when blank or beyond the line."""
    col = F.lit(col) if isinstance(col, int) else col
    return _blank_to_null(F.get(_line(grid, row), col))


def _pair_at(line: Column, c: Column, a: str, b: str) -> Column:
    return F.coalesce((F.get(line, c) == a) & (F.get(line, c + 1) == b), F.lit(False))


def pair_column(line: Column, a: str, b: str) -> Column:
    """First column 0-19 of ``line`` where tokens ``a``, ``b`` are adjacent; NULL if none."""
    cols = F.sequence(F.lit(0), F.lit(SEARCH_COLUMNS - 1))
    return F.get(F.filter(cols, lambda c: _pair_at(line, c, a, b)), 0)


def pair_flags(grid: Column, a: str, b: str) -> Column:
    """Per line of ``grid``: whether it holds the adjacent pair ``a``, ``b`` in its first columns."""
    cols = F.sequence(F.lit(0), F.lit(SEARCH_COLUMNS - 1))
    return F.transform(grid, lambda line: F.exists(cols, lambda c: _pair_at(line, c, a, b)))


def first_flag_from(flags: Column, from_row: Column) -> Column:
    """First 1-based row at or after ``from_row`` whose flag is set; NULL if none."""
    tail = F.slice(flags, F.greatest(from_row, F.lit(1)), F.greatest(F.size(flags), F.lit(1)))
    pos = F.array_position(tail, True)
    return F.when(from_row.isNotNull() & (from_row <= F.size(flags)) & (pos > 0),
                  pos + F.greatest(from_row, F.lit(1)) - 1)


def run_from(line: Column, start: Column) -> Column:
    """Tokens from 0-based ``start`` up to (not including) the first blank or the line end."""
    rest = F.slice(line, start + 1, F.greatest(F.size(line), F.lit(1)))
    blank = F.array_position(rest, "")
    return F.when(start >= F.size(line), F.array().cast("array<string>")) \
        .when(blank == 0, rest).otherwise(F.slice(rest, 1, blank - 1))


def last_token(line: Column, start: Column) -> Column:
    """Last token of the unbroken run of non-blank tokens starting at ``start``."""
    return F.try_element_at(run_from(line, start), F.lit(-1))


def tokens_until(line: Column, start: int, stop: str) -> tuple[Column, Column]:
    """Tokens from ``start`` up to the first ``stop`` after it, and that stop word's index.

    The index is NULL when the stop word is missing.
    """
    tail = F.slice(line, start + 2, F.greatest(F.size(line), F.lit(1)))
    pos = F.array_position(tail, stop)
    stop_at = F.when(pos > 0, pos + start)
    taken = F.slice(line, start + 1, F.coalesce(stop_at - start, F.lit(0)))
    return taken, stop_at


# Documents ----------------------------------------------------------------------

def accepted_grids(texts: DataFrame) -> DataFrame:
    """Decoded ``.pdf`` report rows with their token grid (a document listed twice appears twice)."""
    accepted = F.col("path").endswith(REPORT_SUFFIX) & F.col("decode_error").isNull()
    return texts.where(accepted).select("doc_id", "path", token_grid(join_pages(F.col("pages"))).alias("grid"))


def extract(texts: DataFrame) -> DataFrame:
    """Every decoded report once, with its grid, inspection flag, header and result blocks.

    All extraction runs as projections on each report row before the one
    per-document de-duplication. The de-duplicating aggregate then hands plain
    columns to every later filter and join, so the optimizer never pushes a
    filter down by copying the anchor searches into it.
    """
    grids = accepted_grids(texts)
    flagged = grids.select("*", F.coalesce(cell(F.col("grid"), 1, 0) == FIRST_WORD, F.lit(False))
                           .alias("is_inspection"))
    return with_blocks(with_header(flagged)).dropDuplicates(["doc_id"])


def grid_rows(grids: DataFrame) -> DataFrame:
    """One row per document line: ``row_no`` from 1 and its tokens."""
    return grids.select("doc_id", F.posexplode("grid").alias("pos", "tokens")).select(
        "doc_id", (F.col("pos") + 1).cast("int").alias("row_no"), "tokens")


def with_header(docs: DataFrame) -> DataFrame:
    """Adds ``header``: date, location, run number, station name and number, technician, and ``ok``.

    ``ok`` is false when a stop word is missing, a blank interrupts a name, or the
    technician's names are blank: such a report gets no header.
    """
    g = F.col("grid")
    line3, line4, line5 = _line(g, 3), _line(g, 4), _line(g, 5)
    loc_tokens, run_at = tokens_until(line3, 1, RUN_WORD)
    stn_tokens, stn_at = tokens_until(line4, 2, STATION_WORD)
    tech1, tech2 = cell(g, 5, 1), cell(g, 5, 2)
    staged = docs.select(
        "*",
        loc_tokens.alias("loc_tokens"), run_at.alias("run_at"),
        stn_tokens.alias("stn_tokens"), stn_at.alias("stn_at"),
        line3.alias("line3"), line4.alias("line4"), tech1.alias("tech1"), tech2.alias("tech2"))

    def no_blank(tokens: str) -> Column:
        return ~F.exists(F.col(tokens), lambda t: t == "")

    ok = (F.col("run_at").isNotNull() & F.col("stn_at").isNotNull() & no_blank("loc_tokens")
          & no_blank("stn_tokens") & F.col("tech1").isNotNull() & F.col("tech2").isNotNull())
    run_tokens = run_from(F.col("line3"), F.col("run_at") + 2)
    header = F.struct(
        ok.alias("ok"),
        cell(F.col("grid"), 1, 4).alias("date"),
        F.array_join("loc_tokens", "").alias("location"),
        F.nullif(F.array_join(run_tokens, ""), F.lit("")).alias("run_number"),
        F.array_join("stn_tokens", "").alias("station_name"),
        _blank_to_null(F.get(F.col("line4"), F.col("stn_at") + 2)).alias("station_number"),
        F.concat(F.col("tech1"), F.lit(" "), F.col("tech2")).alias("technician"))
    return staged.select(*docs.columns, header.alias("header"))


def with_blocks(docs: DataFrame) -> DataFrame:
    """Adds ``result``: the one or two result blocks of the report, with ``ok`` false when an anchor is missing.

    Each line is tested once for the heading and the volume label; the anchor rows
    are then first set flags at or after a row, found by slicing those flag arrays.
    """
    g = F.col("grid")
    nonempty = F.size(F.filter(g, lambda line: F.exists(line, lambda t: t != "")))
    s1 = docs.select("*", nonempty.alias("nonempty"),
                     pair_flags(g, *HEADING).alias("heading_at"), pair_flags(g, *VOLUME_LABEL).alias("volume_at"))
    heading_at, volume_at = F.col("heading_at"), F.col("volume_at")
    s2 = s1.withColumn("h1", first_flag_from(heading_at, F.lit(FIRST_HEADING_ROW)))
    s3 = s2.withColumn("r1", first_flag_from(volume_at, F.col("h1")))
    s4 = s3.withColumn("second", F.coalesce(F.col("nonempty") >= F.col("r1") + SECOND_BLOCK_MIN_LINES,
                                            F.lit(False)))
    s5 = (s4.withColumn("h2", F.when(F.col("second"),
                                     first_flag_from(heading_at, F.col("h1") + SECOND_HEADING_OFFSET)))
          .withColumn("r2", F.when(F.col("second"), first_flag_from(volume_at, F.col("h2")))))

    # Each line and anchor column is projected once; the fields below only index into them.
    s6 = s5.select("*", *[_line(g, F.col(f"h{n}")).alias(f"hl{n}") for n in (1, 2)],
                   *[_line(g, F.col(f"r{n}") + k).alias(f"rl{n}_{k}") for n in (1, 2) for k in range(4)])
    s7 = s6.select("*", *[pair_column(F.col(f"hl{n}"), *HEADING).alias(f"hc{n}") for n in (1, 2)],
                   *[(pair_column(F.col(f"rl{n}_0"), *VOLUME_LABEL) + 2).alias(f"c{n}") for n in (1, 2)])
    s8 = s7.select("*", *[last_token(F.col(f"hl{n}"), F.col(f"hc{n}")).alias(f"token{n}") for n in (1, 2)])

    def block(n: int) -> Column:
        c = F.col(f"c{n}")

        def at(k: int, shift: int) -> Column:
            return _blank_to_null(F.get(F.col(f"rl{n}_{k}"), c - shift))
        return F.struct(F.lit(n).alias("block_no"), test_phase(F.col(f"token{n}")).alias("phase"),
                        at(0, 0).alias("volume"), at(1, 0).alias("energy"),
                        at(2, 1).alias("tolerance"), at(3, 2).alias("verdict"))

    ok = (F.col("h1").isNotNull() & F.col("r1").isNotNull()
          & (~F.col("second") | (F.col("h2").isNotNull() & F.col("r2").isNotNull())))
    blocks = F.when(F.col("second"), F.array(block(1), block(2))).otherwise(F.array(block(1)))
    result = F.struct(ok.alias("ok"), F.when(ok, blocks).alias("blocks"))
    return s8.select(*docs.columns, result.alias("result"))


def phases(grid_lines: DataFrame) -> DataFrame:
    """Every line holding a result heading, with the heading's last word and its phase."""
    c = pair_column(F.col("tokens"), *HEADING)
    found = grid_lines.select("doc_id", "row_no", "tokens", c.alias("c")).where(F.col("c").isNotNull())
    token = last_token(F.col("tokens"), F.col("c"))
    return found.select("doc_id", "row_no", token.alias("last_token"), test_phase(token).alias("phase"))


def block_rows(blocks: DataFrame) -> DataFrame:
    return (blocks.where("ok").select("doc_id", F.inline("blocks"))
            .select("doc_id", F.col("block_no").cast("int").alias("block_no"), "phase", *BLOCK_FIELDS))


def _phase_values(phase: str) -> list[Column]:
    chosen = F.try_element_at(F.filter(F.col("blocks"), lambda b: b["phase"] == phase), F.lit(-1))
    return [chosen[f].alias(f"{phase}_{f}") for f in BLOCK_FIELDS]


def master_rows(header: DataFrame, blocks: DataFrame, texts: DataFrame) -> DataFrame:
    """One master row per report with a header and result blocks; the later block wins a phase."""
    joined = header.where("ok").join(blocks.where("ok"), "doc_id")
    m = joined.select("doc_id", *HEADER_FIELDS, *_phase_values("as_found"), *_phase_values("as_left"))
    return with_report_name(m, texts, REPORT_SUFFIX)


class Reports:
    """The stages of one report run, built lazily from the same input."""

    def __init__(self, texts: DataFrame):
        self.texts = texts
        self.candidates = candidates(texts, REPORT_SUFFIX)
        extracted = extract(texts)
        self.grids = extracted.select("doc_id", "path", "grid")
        self._derive(extracted)

    def _derive(self, extracted: DataFrame) -> None:
        self.extracted = extracted
        self.documents = extracted.where("is_inspection")
        self.header = self.documents.select("doc_id", "header.*")
        self.blocks = self.documents.select("doc_id", "result.*")

    def fixed(self) -> "Reports":
        """Checkpoints the extracted fields, so the master, rejects and routes reuse them.

        Token grids, which none of these reads, stay out of it.
        """
        self._derive(self.extracted.drop("grid").checkpoint(eager=True))
        return self

    def master(self) -> DataFrame:
        return master_rows(self.header, self.blocks, self.texts)

    def rejects(self) -> DataFrame:
        """Reports that reach no master row, with the first reason that applies."""
        checks = self.documents.select("doc_id", F.lit(True).alias("is_inspection"),
                                       F.col("header.ok").alias("header_ok"), F.col("result.ok").alias("blocks_ok"))
        j = self.candidates.select("doc_id", "path", "decode_error").join(checks, "doc_id", "left")
        reason = (F.when(F.col("decode_error").isNotNull(), "decode_error")
                  .when(F.col("is_inspection").isNull(), "not_inspection")
                  .when(~F.col("header_ok"), "missing_stop_word")
                  .when(~F.col("blocks_ok"), "missing_anchor"))
        return (j.select("doc_id", "path", reason.alias("reason"),
                         F.when(F.col("decode_error").isNotNull(), F.col("decode_error")).alias("detail"))
                .where(F.col("reason").isNotNull()))

    def routes(self) -> DataFrame:
        """Destination of every candidate: the inspection master or the rejects."""
        taken = self.master().select("doc_id", F.lit(True).alias("taken"))
        j = self.candidates.select("doc_id").join(taken, "doc_id", "left")
        out = j.select("doc_id", F.when(F.col("taken"), "inspection").otherwise("rejected").alias("destination"),
                       F.when(F.col("taken"), 1).otherwise(0).cast("int").alias("master_rows"))
        return with_report_name(out, self.texts, REPORT_SUFFIX)
