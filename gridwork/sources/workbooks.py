"""Decoding of uploaded ``.xlsx`` workbooks into the long cell table the extraction reads.

An ``.xlsx`` file is a zip of XML parts. Only the first sheet is read: every
non-empty cell becomes ``(address, text, num)``, where ``text`` is the displayed
value (shared and inline strings, booleans, numbers; date-formatted numbers as
``yyyy-MM-dd``) and ``num`` is set for numeric cells; merged ranges are listed as
1-based inclusive corners. Decoding runs file by file inside an Arrow-batched
Pandas UDF on the executors; a file that cannot be read gets ``decode_error``
instead of failing the batch.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile
import xml.etree.ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
      "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
      "p": "http://schemas.openxmlformats.org/package/2006/relationships"}

# Built-in number formats that display a date (ECMA-376 ids 14-22 and 45-47).
DATE_FORMAT_IDS = {14, 15, 16, 17, 18, 19, 20, 21, 22, 45, 46, 47}
# Day zero of the 1900 date system as spreadsheets count it.
EPOCH = dt.date(1899, 12, 30)

CELL = T.StructType([T.StructField("address", T.StringType()), T.StructField("text", T.StringType()),
                     T.StructField("num", T.DoubleType())])
RANGE = T.StructType([T.StructField(n, T.IntegerType()) for n in ("top", "left", "bottom", "right")])
DECODED = T.StructType([T.StructField("cells", T.ArrayType(CELL)), T.StructField("merged", T.ArrayType(RANGE)),
                        T.StructField("decode_error", T.StringType())])

_REF = re.compile(r"^([A-Z]+)([0-9]+)$")


def _rc(ref: str) -> tuple[int, int]:
    letters, row = _REF.match(ref).groups()
    col = 0
    for ch in letters:
        col = col * 26 + ord(ch) - 64
    return int(row), col


def _text_of(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{NS['m']}}}t"))


def _first_sheet(z: zipfile.ZipFile) -> str:
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    sheet = wb.find("m:sheets/m:sheet", NS)
    rid = sheet.get(f"{{{NS['r']}}}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall("p:Relationship", NS):
        if rel.get("Id") == rid:
            target = rel.get("Target").lstrip("/")
            return target if target.startswith("xl/") else f"xl/{target}"
    raise ValueError("first sheet not found")


def _date_styles(z: zipfile.ZipFile) -> set[int]:
    if "xl/styles.xml" not in z.namelist():
        return set()
    st = ET.fromstring(z.read("xl/styles.xml"))
    custom = {int(f.get("numFmtId")) for f in st.findall("m:numFmts/m:numFmt", NS)
              if re.search(r"[yd]", re.sub(r'"[^"]*"|\[[^]]*]', "", f.get("formatCode", "")), re.I)}
    xfs = st.findall("m:cellXfs/m:xf", NS)
    return {i for i, xf in enumerate(xfs) if int(xf.get("numFmtId", 0)) in DATE_FORMAT_IDS | custom}


def _number_text(v: float) -> str:
    return str(int(v)) if v.is_integer() and abs(v) < 1e15 else repr(v)


def decode_xlsx(content: bytes) -> tuple[list[tuple], list[tuple]]:
    """Cells ``(address, text, num)`` and merged ranges of the first sheet of one workbook."""
    z = zipfile.ZipFile(io.BytesIO(content))
    shared = []
    if "xl/sharedStrings.xml" in z.namelist():
        shared = [_text_of(si) for si in ET.fromstring(z.read("xl/sharedStrings.xml")).findall("m:si", NS)]
    dates = _date_styles(z)
    sheet = ET.fromstring(z.read(_first_sheet(z)))
    cells = []
    for c in sheet.iterfind("m:sheetData/m:row/m:c", NS):
        kind, v = c.get("t", "n"), c.find("m:v", NS)
        num = None
        if kind == "inlineStr":
            is_node = c.find("m:is", NS)
            text = _text_of(is_node) if is_node is not None else ""
        elif v is None or v.text is None:
            continue
        elif kind == "s":
            text = shared[int(v.text)]
        elif kind == "b":
            text = "TRUE" if v.text == "1" else "FALSE"
        elif kind in ("str", "e"):
            text = v.text
        else:
            num = float(v.text)
            text = (str(EPOCH + dt.timedelta(days=int(num))) if int(c.get("s", 0)) in dates
                    else _number_text(num))
        if text != "":
            cells.append((c.get("r"), text, num))
    merged = []
    for m in sheet.iterfind("m:mergeCells/m:mergeCell", NS):
        a, _, b = m.get("ref").partition(":")
        (top, left), (bottom, right) = _rc(a), _rc(b or a)
        merged.append((top, left, bottom, right))
    return cells, merged


def _decode_batch(content: pd.Series) -> pd.DataFrame:
    out = []
    for blob in content:
        try:
            cells, merged = decode_xlsx(bytes(blob))
            out.append({"cells": [dict(zip(("address", "text", "num"), c)) for c in cells],
                        "merged": [dict(zip(("top", "left", "bottom", "right"), m)) for m in merged],
                        "decode_error": None})
        except Exception as e:
            out.append({"cells": None, "merged": None, "decode_error": f"{type(e).__name__}: {e}"})
    return pd.DataFrame(out, columns=["cells", "merged", "decode_error"])


decode_udf = F.pandas_udf(_decode_batch, DECODED)


def decoded_documents(docs: DataFrame) -> DataFrame:
    """Scanned documents with their decoded first sheet as one struct column ``d``."""
    return docs.select("doc_id", "path", "size", "modified_at", decode_udf("content").alias("d"))


def split_decoded(decoded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The ``workbook_files`` and ``workbook_cells`` tables of decoded documents."""
    files = decoded.select("doc_id", "path", "size", "modified_at", F.col("d.decode_error").alias("decode_error"),
                           F.col("d.merged").alias("merged"))
    cells = decoded.select("doc_id", F.explode("d.cells").alias("c")).select("doc_id", "c.*")
    return files, cells


def decode_workbooks(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``workbook_files`` and ``workbook_cells`` from scanned documents (``doc_id, path, size, modified_at, content``).

    Both outputs project from the same decoded struct (checkpoint ``decoded_documents``
    first to decode each file once); the cell table is an explode of each file's own
    row, so no document is gathered with another into one task.
    """
    return split_decoded(decoded_documents(docs))
