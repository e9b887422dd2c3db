"""Decoding .xlsx uploads into the cell table, against workbooks the test builds itself."""

import os
import tempfile
import zipfile

M = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
R = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _xlsx(path, rows, merged=(), shared=()):
    """A minimal workbook; its station names and readings are made up for the test."""
    sheet_rows = "".join(f'<row r="{r}">{"".join(cells)}</row>' for r, cells in rows)
    merges = ""
    if merged:
        merges = f'<mergeCells count="{len(merged)}">' + "".join(f'<mergeCell ref="{m}"/>' for m in merged) + "</mergeCells>"
    parts = {
        "[Content_Types].xml": '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types"/>',
        "xl/workbook.xml": f'<workbook xmlns="{M}" xmlns:r="{R}"><sheets>'
                           '<sheet name="Form" sheetId="1" r:id="rId1"/><sheet name="Other" sheetId="2" r:id="rId2"/>'
                           '</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                                      '<Relationship Id="rId2" Target="worksheets/sheet2.xml"/>'
                                      '<Relationship Id="rId1" Target="worksheets/sheet1.xml"/></Relationships>',
        "xl/styles.xml": f'<styleSheet xmlns="{M}"><cellXfs count="2"><xf numFmtId="0"/><xf numFmtId="14"/></cellXfs></styleSheet>',
        "xl/sharedStrings.xml": f'<sst xmlns="{M}">' + "".join(f"<si><t>{s}</t></si>" for s in shared) + "</sst>",
        "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{M}"><sheetData>{sheet_rows}</sheetData>{merges}</worksheet>',
        "xl/worksheets/sheet2.xml": f'<worksheet xmlns="{M}"><sheetData><row r="1"><c r="A1" t="inlineStr"><is><t>not read</t></is></c></row></sheetData></worksheet>',
    }
    with zipfile.ZipFile(path, "w") as z:
        for name, body in parts.items():
            z.writestr(name, body)


def test_upload_stream_decodes_and_routes_once(spark):
    from gridwork.streaming import intake

    uploads = tempfile.mkdtemp(prefix="uploads-")
    _xlsx(os.path.join(uploads, "a.xlsx"), [(3, ['<c r="B3" t="s"><v>0</v></c>'])], shared=["ABB"])
    _xlsx(os.path.join(uploads, "b.xlsx"), [(1, ['<c r="A1" t="s"><v>0</v></c>'])], shared=["Unrelated sheet"])
    with open(os.path.join(uploads, "c.xlsx"), "wb") as f:
        f.write(b"not a workbook")
    store = intake.open_intake(spark)
    ckpt = tempfile.mkdtemp(prefix="upload-ckpt-")
    for _ in range(2):
        q = intake.start_upload_stream(spark, store, uploads, ckpt, max_files=2)
        q.awaitTermination()
        assert q.exception() is None
    routes = intake.routes(spark, store, "workbook")
    assert routes.count() == 3
    assert {r["destination"] for r in routes.collect()} <= {"abb", "barton", "rejected"}
    spark.catalog.refreshTable(store.table("workbook_rejects"))
    reasons = {r["reason"] for r in spark.table(store.table("workbook_rejects")).collect()}
    assert "decode_error" in reasons and "unknown_form" in reasons
