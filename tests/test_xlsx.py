"""Decoding uploaded .xlsx bytes into the upload tables."""

from __future__ import annotations

import zipfile

from tendero.sources.workbooks import read_workbooks
from tendero.sources.xlsx import decode_workbook, read_xlsx_uploads

M = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
R = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def make_xlsx(path, header, rows, sheet="datos"):
    """Write a minimal workbook (made up for the test): shared strings for
    text, style 1 = a date format, numbers as given."""
    strings: list[str] = []

    def cell(ref, v):
        if v is None:
            return ""
        if isinstance(v, tuple):  # (serial, "date")
            return f'<c r="{ref}" s="1"><v>{v[0]}</v></c>'
        if isinstance(v, (int, float)):
            return f'<c r="{ref}"><v>{v}</v></c>'
        if v.startswith("inline:"):
            return f'<c r="{ref}" t="inlineStr"><is><t>{v[7:]}</t></is></c>'
        strings.append(v)
        return f'<c r="{ref}" t="s"><v>{len(strings) - 1}</v></c>'

    xml_rows = []
    for i, r in enumerate([header, *rows], start=1):
        cells = "".join(cell(f"{chr(65 + j)}{i}", v) for j, v in enumerate(r))
        xml_rows.append(f'<row r="{i}">{cells}</row>')
    sheet_xml = f'<worksheet xmlns="{M}"><sheetData>{"".join(xml_rows)}</sheetData></worksheet>'
    sst = f'<sst xmlns="{M}">' + "".join(f"<si><t>{s}</t></si>" for s in strings) + "</sst>"
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{M}" xmlns:r="{R}"><sheets>'
                                      f'<sheet name="{sheet}" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", sheet_xml)
        z.writestr("xl/sharedStrings.xml", sst)
        z.writestr("xl/styles.xml", f'<styleSheet xmlns="{M}"><cellXfs count="2"><xf numFmtId="0"/>'
                                    f'<xf numFmtId="14"/></cellXfs></styleSheet>')


HEADER = ["ID_VENTA", "fecha", "SUCURSAL", "PRODUCTO", "CATEGORIA", "CANTIDAD", "PRECIO_UNITARIO",
          "TOTAL_VENTA", "STOCK_ACTUAL", "METODO_PAGO"]


def test_decode_cells(tmp_path):
    p = tmp_path / "a.xlsx"
    make_xlsx(p, HEADER, [["T1", (45678, "date"), "Nova Centro", "inline:leche", None, 4.0, 4.5, 18, 7,
                           "Efectivo"]])
    name, rows = decode_workbook(p.read_bytes())
    assert name == "datos"
    assert rows[0] == HEADER
    assert rows[1] == ["T1", "2025-01-21 00:00:00", "Nova Centro", "leche", None, "4", "4.5", "18", "7",
                       "Efectivo"]


def test_read_uploads_feeds_the_upload_tables(spark, tmp_path):
    make_xlsx(tmp_path / "ok.xlsx", HEADER, [["T1", "03/01/2025", "Nova Centro", "pan", "Panadería", 2, 1.5,
                                              3, 10, "Tarjeta"], ["T2", "04/01/2025", "Nova Lomas", "sal",
                                                                  "Abarrotes", 1, 2, 2, 5, "Efectivo"]])
    make_xlsx(tmp_path / "bad.xlsx", HEADER[:4], [["T9", "05/01/2025", "Nova Centro", "pan"]])
    files, rows = read_xlsx_uploads(spark, str(tmp_path))
    assert files.count() == 2 and rows.count() == 3
    wb = read_workbooks(files, rows)
    got = wb.rows.select("sale_id", "sale_ts", "quantity", "unit_price").orderBy("sale_id").collect()
    assert [tuple(r) for r in got] == [("T1", "03/01/2025", "2", "1.5"), ("T2", "04/01/2025", "1", "2")]
    assert [r["sale_id"] for r in rows.join(wb.rejects, ["file_id", "row_pos"]).collect()] == ["T9"]


def test_workbooks_to_star_to_report(spark, tmp_path):
    """Workbooks (made up for the test) -> clean -> empty warehouse -> star read -> report."""
    from tendero.operators import cleaning as cl
    from tendero.operators import warehouse as wo
    from tendero.operators.report import executive_report
    from tendero.sources.warehouse import Warehouse, read_star

    uploads = tmp_path / "uploads"
    uploads.mkdir()
    make_xlsx(uploads / "ene.xlsx", HEADER, [
        ["T1", (45660, "date"), "nova centro", "leche  400g", "lactios", 2, 4.5, 9, 10, "efectivo"],
        ["T1", (45660, "date"), "nova centro", "leche  400g", "lactios", 2, 4.5, 9, 10, "efectivo"],
        ["T2", "04/01/2025", "NOVA LOMAS", "pan", "Panadería", 3, None, 6, -2, "Tarjeta"],
        ["T3", "05/01/2025", "Nova Lomas", "pan", "panaderia", 1, 2, 2, 8, None]])
    files, raw = read_xlsx_uploads(spark, str(uploads))
    from .fixtures import aliases as fixture_aliases
    aliases = fixture_aliases(spark).unionByName(spark.createDataFrame(
        [(100, "branch", "nova centro", "Nova Centro"), (101, "branch", "nova lomas", "Nova Lomas"),
         (102, "category", "panaderia", "Panadería"), (103, "category", "panadería", "Panadería")],
        "alias_id long, field string, alias string, canonical string"))
    res = cl.clean_sales(read_workbooks(files, raw).rows, aliases)
    audit = res.audit.first()
    assert (audit["initial_rows"], audit["duplicates_removed"], audit["final_rows"]) == (4, 1, 3)
    wh = Warehouse(spark, str(tmp_path / "wh"))
    load = wo.star_initial_load(wh, res.rows)
    assert load.counts["input_rows"] == 3 and load.counts["branches"] == 2
    sales = {r["sale_id"]: r for r in read_star(wh).collect()}
    assert sales["T1"]["branch"] == "Nova Centro" and sales["T1"]["product"] == "Leche 400G"
    assert sales["T2"]["unit_price"] == 2.0 and sales["T2"]["stock"] == 0.0
    assert sales["T3"]["payment_method"] == "Efectivo"
    report = {(r["section"], r["metric"], r["position"]): r["amount"]
              for r in executive_report(read_star(wh), res.audit).collect()}
    assert report[("kpi", "transactions", 2)] == 3.0
    assert report[("kpi", "revenue", 1)] == 9.0 + 6.0 + 2.0
    assert report[("cleaning", "amount", 1)] == 1.0


def test_uploads_are_cleaned_alone_and_bad_ones_set_aside(spark, tmp_path):
    """Workbooks made up for the test: one in order, one with its columns
    turned round, one cut off half way and one without most columns."""
    from tendero.plans.cleaning import clean_excel_uploads

    from .fixtures import aliases

    row = ["T1", "03/01/2025", "Nova Centro", "pan", "Panadería", 2, 1.5, 3, 10, "Tarjeta"]
    priceless = ["T2", "04/01/2025", "Nova Centro", "pan", "Panadería", 4, None, 3, 10, "Tarjeta"]
    make_xlsx(tmp_path / "1.xlsx", HEADER, [row, row, priceless])
    make_xlsx(tmp_path / "2.xlsx", HEADER[::-1], [row[::-1], [*priceless[::-1][:3], 7, *priceless[::-1][4:]]])
    make_xlsx(tmp_path / "4.xlsx", HEADER[:4], [row[:4]])
    contents = {i: (tmp_path / f"{i}.xlsx").read_bytes() for i in (1, 2, 4)}
    contents[3] = contents[1][:len(contents[1]) // 2]
    spark.sql("SELECT TIMESTAMP '2025-02-01' AS uploaded_at").crossJoin(spark.createDataFrame(
        [(i, f"{i}.xlsx", bytearray(b)) for i, b in contents.items()], "file_id long, file_name string, content binary")
    ).write.parquet(str(tmp_path / "in" / "workbook_blobs.parquet"))
    aliases(spark).write.parquet(str(tmp_path / "in" / "value_aliases.parquet"))
    out = str(tmp_path / "out")
    got = clean_excel_uploads(spark, str(tmp_path / "in"), out).orderBy("file_id", "row_pos").collect()
    assert [(r.file_id, r.row_pos, r.sale_id, r.quantity, r.unit_price) for r in got] == [
        (1, 1, "T1", 2.0, 1.5), (1, 3, "T2", 4.0, 1.5), (2, 1, "T1", 2.0, 1.5), (2, 2, "T2", 4.0, 7.0)]
    assert {r.file_id: r.initial_rows for r in spark.read.parquet(f"{out}/audit").collect()} == {1: 3, 2: 2}
    rejects = {r.file_id: r for r in spark.read.parquet(f"{out}/rejects").collect()}
    assert (rejects[3].reason, rejects[3].missing) == ("damaged", None)
    assert rejects[4].reason == "missing columns" and "METODO_PAGO" in rejects[4].missing and len(rejects) == 2


def test_date_systems_formats_and_phonetic_hints(tmp_path):
    old, new = tmp_path / "a.xlsx", tmp_path / "b.xlsx"
    make_xlsx(old, ["FECHA"], [[(45678, "date")], ["Tokio"]])
    changes = {
        "xl/workbook.xml": ("<sheets>", '<workbookPr date1904="1"/><sheets>'),
        "xl/styles.xml": ("<cellXfs", '<numFmts><numFmt numFmtId="170" formatCode="mmm"/></numFmts><cellXfs'),
        "xl/sharedStrings.xml": ("<t>Tokio</t>", "<r><t>To</t></r><r><t>kio</t></r><rPh sb=\"0\" eb=\"1\"><t>hint</t></rPh>"),
    }
    with zipfile.ZipFile(old) as source, zipfile.ZipFile(new, "w") as target:
        for name in source.namelist():
            text = source.read(name).decode().replace(*changes.get(name, ("", "")))
            target.writestr(name, text.replace('numFmtId="14"', 'numFmtId="170"'))
    assert decode_workbook(old.read_bytes())[1][1:] == [["2025-01-21 00:00:00"], ["Tokio"]]
    assert decode_workbook(new.read_bytes())[1][1:] == [["2029-01-22 00:00:00"], ["Tokio"]]
