"""Uploaded workbooks: header checks and the raw, all-text sales rows.

A workbook arrives as one row of ``workbook_files`` (its name, upload time
and header cells) plus one row of ``workbook_rows`` per data row, every cell
kept as text with its lineage ``(file_id, row_pos)``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schema import CELLS, ID_HEADER, LINEAGE, REQUIRED_HEADERS, WORKBOOK_ROWS


def _upper_header() -> F.Column:
    # Upper-case without trimming, so 'CATEGORIA ' never equals CATEGORIA. An
    # empty header cell is empty text, which names no column.
    return F.transform(F.coalesce(F.col("header"), F.array().cast("array<string>")),
                       lambda h: F.upper(F.coalesce(h, F.lit(""))))


def conform_columns(files: DataFrame, require_id: bool = False) -> DataFrame:
    """Check each file's header against the required sales columns.

    Returns ``file_id, header_upper, missing, has_id, valid``: ``missing``
    lists the absent required names in their canonical order (ID_VENTA first
    when ``require_id``)."""
    required = ([ID_HEADER] if require_id else []) + REQUIRED_HEADERS
    req = F.array(*[F.lit(r) for r in required])
    return (
        files.select("file_id", _upper_header().alias("header_upper"))
        .withColumn("missing", F.filter(req, lambda r: ~F.array_contains(F.col("header_upper"), r)))
        .select(
            "file_id", "header_upper", "missing",
            F.array_contains("header_upper", ID_HEADER).alias("has_id"),
            (F.size("missing") == 0).alias("valid"),
        )
    )


@dataclass
class WorkbookRows:
    """Rows of accepted files, and the rows set aside with the reason."""

    rows: DataFrame
    rejects: DataFrame


def read_workbooks(files: DataFrame, rows: DataFrame) -> WorkbookRows:
    """All-text sales rows of every file whose header has the required
    columns, cells copied unchanged with lineage.

    Rows of files missing a required column, or of a ``file_id`` with no
    ``workbook_files`` row, go to ``rejects`` with the missing names. The file
    table is tiny next to the rows, so the planner broadcasts it and the rows
    are not shuffled."""
    checked = conform_columns(files).select("file_id", "valid", "missing")
    raw = rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in WORKBOOK_ROWS.fields])
    joined = raw.join(checked, "file_id", "left")
    accepted = joined.where(F.col("valid")).select(*LINEAGE, *CELLS)
    rejects = joined.where(~F.coalesce(F.col("valid"), F.lit(False))).select(
        *LINEAGE,
        F.coalesce(F.col("missing"), F.array().cast("array<string>")).alias("missing"),
        F.when(F.col("valid").isNull(), F.lit("unknown file"))
        .otherwise(F.concat(F.lit("missing columns: "), F.array_join("missing", ",")))
        .alias("reason"),
    )
    return WorkbookRows(rows=accepted, rejects=rejects)
