"""Uploaded ``.xlsx`` workbooks read straight from their bytes.

``decode_uploads`` takes a table of workbook bytes and ``read_xlsx_uploads`` a
folder of workbooks. Each workbook is decoded inside a task (``zipfile`` and
``xml.etree``): the first sheet's first row is the header, the other rows are
data. Both return the two tables the rest of the engine reads: one row per
workbook (id, name, upload time, sheet name, header cells) and one all-text row
per data row with its lineage, cells placed by header name (upper-cased,
untrimmed). Dates are emitted as ``yyyy-MM-dd HH:mm:ss`` text and numbers in
one canonical form (4 and 4.0 both as ``4``), so equal cells compare equal;
empty and error cells are null. A damaged workbook has neither sheet name nor
header. Each workbook is decoded once, by one task.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from datetime import datetime, timedelta
from decimal import Decimal
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schema import CELLS, HEADER_OF, WORKBOOK_FILES, WORKBOOK_ROWS
from ..session import materialize, ship_package

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "p": "http://schemas.openxmlformats.org/package/2006/relationships"}
# Built-in number formats that show dates or times.
_DATE_FORMATS = set(range(14, 23)) | {45, 46, 47}
# Day 0 of the two date systems a workbook can have.
_EPOCH, _EPOCH_1904 = datetime(1899, 12, 30), datetime(1904, 1, 1)
# Parts of a number format that stand for themselves: quoted text, colours and
# conditions, and signs after an escape, a gap or a fill.
_LITERAL = re.compile(r'"[^"]*"|\[(?![hms]+\])[^\]]*\]|[\\_*].', re.I)
_CELL_OF_HEADER = {v: k for k, v in HEADER_OF.items()}

# What decoding a damaged workbook raises.
UNREADABLE = (zipfile.BadZipFile, zlib.error, EOFError, NotImplementedError, RuntimeError, ET.ParseError, KeyError,
              IndexError, ValueError, AttributeError, TypeError, OverflowError, StopIteration)
# Rows of a workbook that leave the decoder together.
ROWS_AT_ONCE = 20_000

DECODED = T.StructType(
    [T.StructField("file_id", T.LongType()), T.StructField("file_name", T.StringType()),
     T.StructField("uploaded_at", T.TimestampNTZType()), T.StructField("sheet_name", T.StringType()), T.StructField("header", T.ArrayType(T.StringType())),
     T.StructField("row_pos", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in CELLS]
)


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(el) -> str:
    """Text of a string, whole or in formatted runs, without phonetic hints."""
    return "".join(t.text or "" for path in ("m:t", "m:r/m:t") for t in el.iterfind(path, _NS))


def _number_text(v: str) -> str:
    return format(Decimal(repr(float(v))).normalize(), "f")


def _date_styles(z: zipfile.ZipFile) -> set[int]:
    """Indexes of cell styles whose number format shows a date."""
    try:
        root = ET.fromstring(z.read("xl/styles.xml"))
    except KeyError:
        return set()
    custom = {int(n.get("numFmtId")): n.get("formatCode", "")
              for n in root.iterfind("m:numFmts/m:numFmt", _NS)}
    out = set()
    for i, xf in enumerate(root.iterfind("m:cellXfs/m:xf", _NS)):
        fid = int(xf.get("numFmtId", "0"))
        code = _LITERAL.sub("", custom.get(fid, "")).lower().replace("general", "")
        if fid in _DATE_FORMATS or re.search(r"[dmyhs]", code):
            out.add(i)
    return out


def decode_workbook(content: bytes) -> tuple[str, list[list[str | None]]]:
    """The first sheet's name and rows (lists of cell text, None for empty)."""
    z = zipfile.ZipFile(io.BytesIO(content))
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    sheet = wb.find("m:sheets/m:sheet", _NS)
    name = sheet.get("name")
    rid = sheet.get(f"{{{_NS['r']}}}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    target = next(r.get("Target") for r in rels.iterfind("p:Relationship", _NS) if r.get("Id") == rid)
    path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
    try:
        shared = [_text(si) for si in ET.fromstring(z.read("xl/sharedStrings.xml")).iterfind("m:si", _NS)]
    except KeyError:
        shared = []
    dates, settings = _date_styles(z), wb.find("m:workbookPr", _NS)
    epoch = _EPOCH_1904 if settings is not None and settings.get("date1904") in ("1", "true") else _EPOCH
    rows: list[list[str | None]] = []
    for row in ET.fromstring(z.read(path)).iterfind("m:sheetData/m:row", _NS):
        r = int(row.get("r", len(rows) + 1))
        while len(rows) < r - 1:
            rows.append([])
        cells: list[str | None] = []
        for c in row.iterfind("m:c", _NS):
            idx = _column_index(c.get("r")) if c.get("r") else len(cells)
            while len(cells) < idx:
                cells.append(None)
            t, v = c.get("t"), c.find("m:v", _NS)
            if t == "s":
                val = shared[int(v.text)] if v is not None else None
            elif t == "inlineStr":
                val = _text(c.find("m:is", _NS))
            elif t == "e":
                val = None
            elif t == "str":
                val = v.text if v is not None else None
            elif t == "b":
                val = "TRUE" if v is not None and v.text == "1" else "FALSE"
            elif v is None or v.text is None:
                val = None
            elif int(c.get("s", "0")) in dates:
                # A day's fraction is rarely exact: take the nearest second.
                val = (epoch + timedelta(seconds=round(float(v.text) * 86400))).strftime("%Y-%m-%d %H:%M:%S")
            else:
                val = _number_text(v.text)
            cells.append(val)
        rows.append(cells)
    return name, rows


def _decode_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = [f.name for f in DECODED.fields]
    for pdf in batches:
        for file_id, file_name, uploaded_at, content in pdf.itertuples(index=False, name=None):
            try:
                name, rows = decode_workbook(bytes(content))
            except UNREADABLE:
                # Without a header the file is set aside like any that lacks columns.
                name, rows = None, []
            header = [h if h is not None else "" for h in (rows[0] if rows else [])]
            where = {}
            for i, h in enumerate(header):
                cell = _CELL_OF_HEADER.get(h.upper())
                if cell and cell not in where:
                    where[cell] = i
            source = (file_id, file_name, uploaded_at, name)
            out = [(*source, header, 0, *[None] * len(CELLS))]
            places = [where.get(c) for c in CELLS]
            for pos, cells in enumerate(rows[1:], start=1):
                if any(x is not None for x in cells):
                    out.append((*source, None, pos, *[cells[i] if i is not None and i < len(cells) else None for i in places]))
                if len(out) == ROWS_AT_ONCE:
                    yield pd.DataFrame(out, columns=columns)
                    out = []
            yield pd.DataFrame(out, columns=columns)


def decode_uploads(blobs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(workbook_files, workbook_rows)`` of a table of workbooks with columns
    ``file_id``, ``file_name``, ``uploaded_at`` and ``content``, the bytes."""
    spark = blobs.sparkSession
    ship_package(spark)
    raw = blobs.select("file_id", "file_name", F.col("uploaded_at").cast("timestamp_ntz"), "content")
    decoded = materialize(raw.mapInPandas(_decode_batches, DECODED), "decoded-workbooks")
    files = decoded.where("row_pos = 0").select(*[F.col(f.name).cast(f.dataType) for f in WORKBOOK_FILES.fields])
    return files, decoded.where("row_pos > 0").select(*[f.name for f in WORKBOOK_ROWS.fields])


def read_xlsx_uploads(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """``(workbook_files, workbook_rows)`` of every ``.xlsx`` under ``path``.
    The file id is a 64-bit hash of the file's path."""
    found = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(path)
    return decode_uploads(found.select(
        F.xxhash64("path").alias("file_id"), F.regexp_extract("path", r"([^/]+)$", 1).alias("file_name"),
        F.col("modificationTime").alias("uploaded_at"), "content"))
