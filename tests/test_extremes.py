"""Quantities of any size, odd headers and repeated names."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from tendero.operators.analytics import branch_category_matrix, kpis, product_rotation
from tendero.operators.report import executive_report
from tendero.operators.warehouse import assign_sale_id, build_fact
from tendero.schema import CLEAN_SALES, REQUIRED_HEADERS
from tendero.sources.workbooks import conform_columns


def sales(spark, quantities, **fixed):
    """Clean sales made up for the test, one per quantity."""
    values = {"product": "Pan", "branch": "Centro", "category": "Snacks", "payment_method": "Efectivo"} | fixed
    rows = spark.createDataFrame([(n, q) for n, q in enumerate(quantities)], "row_pos long, quantity double")
    given = {"file_id": F.lit(1), "row_pos": F.col("row_pos"), "quantity": F.col("quantity"), "total": F.lit(1),
             "sale_ts": F.lit("2025-01-02").cast("timestamp_ntz")} | {k: F.lit(v) for k, v in values.items()}
    return rows.select(*[given.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in CLEAN_SALES.fields])


@pytest.mark.parametrize(("quantities", "total", "whole"), [
    ([1e-10], 1e-10, 0), ([1 / 3] * 3, 1.0, 1), ([0.1] * 10, 1.0, 1), ([1e20, 1.5], 1e20, None), ([], None, 0), ([2.5, None], 2.5, 2),
])
def test_sums_of_quantities(spark, quantities, total, whole):
    rows = sales(spark, quantities)
    assert kpis(rows).first()["units"] == whole
    assert [r["units"] for r in product_rotation(rows).collect()] == ([] if total is None else [total])
    report = executive_report(rows).where("section = 'kpi' and metric = 'units'").collect()
    assert [r["amount"] for r in report] == [whole]


@pytest.mark.parametrize(("quantity", "text"), [
    (2.0, "2.0"), (0.0001, "0.0001"), (12345678.5, "12345678.5"), (1e16, "10000000000000000.0"), (0.00125, "0.00125"), (1e7, "10000000.0"),
])
def test_sale_ids_use_plain_decimals(spark, quantity, text):
    want = hashlib.md5(f"2025-01-02|Centro|Pan|{text}|1".encode()).hexdigest()[:24]
    assert assign_sale_id(sales(spark, [quantity])).first()["sale_id"] == want


def test_null_header_cells_name_no_column(spark):
    files = spark.createDataFrame([(1, [None, *REQUIRED_HEADERS]), (2, [None, *REQUIRED_HEADERS[1:]])], "file_id long, header array<string>")
    found = {r["file_id"]: (r["missing"], r["has_id"], r["valid"]) for r in conform_columns(files).collect()}
    assert found == {1: ([], False, True), 2: ([REQUIRED_HEADERS[0]], False, False)}


def test_category_with_a_backtick(spark):
    assert branch_category_matrix(sales(spark, [1.0, 2.0], category="a`b")).first()["a`b"] == 2.0


def test_a_name_stored_twice_gives_one_fact(spark):
    def dim(key, name):
        return spark.createDataFrame([(2, name), (1, name)], f"{key} long, name string")

    facts = build_fact(sales(spark, [1.0]), dim("branch_id", "Centro"), dim("product_id", "Pan"), dim("payment_id", "Efectivo")).collect()
    assert [(r["branch_id"], r["product_id"], r["payment_id"]) for r in facts] == [(1, 1, 1)]
