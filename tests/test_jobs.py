"""Jobs without a SQL statement, checked by round trips, brute force and laws."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from tendero.operators import analytics as an
from tendero.operators import forecast as fo
from tendero.plans import analytics as A
from tendero.plans import cleaning as C
from tendero.plans import forecast as P
from tendero.plans import warehouse as W
from tendero.sources.warehouse import Warehouse, read_star_period


def rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_export_round_trip_and_no_overwrite(spark, sf0001, tmp_path, fmt):
    out = str(tmp_path / "export")
    back = C.export_clean(spark, sf0001, out=out, fmt=fmt)
    assert rows(back) == rows(C.clean(spark, sf0001).rows)
    assert back.schema["total"].dataType.simpleString() == "decimal(18,2)"
    with pytest.raises(Exception):
        C.export_clean(spark, sf0001, out=out, fmt=fmt)
    again = C.export_clean(spark, sf0001, out=out, fmt=fmt, overwrite=True,
                           branches=["Nova Centro"])
    assert {r["branch"] for r in again.collect()} == {"Nova Centro"}


def test_branch_category_matrix_cells(spark, sf001):
    sales = A.star_sales(spark, sf001)
    m = {r["branch"]: r.asDict() for r in an.branch_category_matrix(sales).collect()}
    brute = (sales.groupBy("branch", "category").agg(F.sum("total").alias("t")).collect())
    cats = {r["category"] for r in brute}
    for r in brute:
        assert m[r["branch"]][r["category"]] == round(float(r["t"]), 2)
    for b, cells in m.items():
        assert set(cells) - {"branch"} == cats


def test_round_trip_reads_back_the_period(spark, sf0001, tmp_path):
    root = str(tmp_path / "wh")
    got = W.star_round_trip(spark, sf0001, root=root)
    wh = Warehouse(spark, root, sf0001)
    h = wh.table("load_history").orderBy(F.col("load_id").desc()).first()
    assert rows(got) == rows(read_star_period(wh, h["period_start"], h["period_end"]))
    new_ids = {r["sale_id"] for r in wh.table("fact_sales").where(F.col("load_id") == h["load_id"]).collect()}
    got_ids = {r["sale_id"] for r in got.collect()}
    assert new_ids <= got_ids and len(got_ids) > len(new_ids)


def _check_laws(fc):
    for r in fc.collect():
        assert 0 <= r["yhat_lower"] <= r["yhat"] <= r["yhat_upper"]
        assert all(math.isfinite(r[c]) for c in ("yhat", "yhat_lower", "yhat_upper"))


def test_branch_product_forecast_rows(spark, sf001):
    fc = P.forecast_branch_product(spark, sf001, horizon=14)
    _check_laws(fc)
    series = fo.demand_series(A.star_sales(spark, sf001), "daily", ["branch", "product"])
    elig = fo.forecast_eligibility(series, ["branch", "product"]).where("eligible")
    expected = elig.agg(F.sum(F.col("points") + 14)).first()[0]
    assert fc.count() == expected


def test_total_demand_forecast_rows(spark, sf001):
    fc = P.forecast_total_demand(spark, sf001, horizon=30)
    _check_laws(fc)
    days = A.star_sales(spark, sf001).select(F.to_date("sale_ts")).distinct().count()
    assert fc.count() == days + 30


def test_monthly_grain_forecast(spark, sf001):
    fc = P.forecast_by_grain(spark, sf001, grain="monthly", horizon=60)
    _check_laws(fc)
    assert all(r["ds"].day == 1 for r in fc.select("ds").distinct().collect())


def test_all_products_summary(spark, sf001):
    out = P.forecast_all_products(spark, sf001).collect()
    products = A.star_sales(spark, sf001).where("product IS NOT NULL").select("product").distinct().count()
    assert len(out) == products
    for r in out:
        assert (r["status"] == "ok") == r["eligible"] or r["status"].startswith("failed")
        if r["status"] == "ok":
            assert r["days"] == 30 and r["fitted_points"] == r["points"]


def test_horizon_range(spark, sf0001):
    with pytest.raises(ValueError):
        P.forecast_demand(spark, sf0001, horizon=5)


def test_dashboard_holds_every_breakdown(spark, sf0001):
    clean = C.clean(spark, sf0001).rows.cache()
    got = {(r.analysis, r.member, r.metric): r.label or r.amount for r in C.upload_dashboard(spark, sf0001).collect()}
    total = clean.count()
    for analysis in ("sales_daily", "sales_monthly"):
        assert sum(v for (a, _, m), v in got.items() if (a, m) == (analysis, "transactions")) == total
    members = {a: {k[1] for k in got if k[0] == a} for a in {k[0] for k in got}}
    assert members["abc_classification"] == members["product_rotation"] and len(members) == 7
    for r in an.abc_classification(clean).collect():
        assert got["abc_classification", r.product, "abc_class"] == r.abc_class
        assert got["abc_classification", r.product, "revenue"] == r.revenue
    clean.unpersist()


def test_only_lasting_corrections_are_listed(spark):
    from datetime import date, datetime

    from tendero.operators.warehouse import ignored_corrections

    files = spark.createDataFrame([(1, datetime(2025, 3, 1)), (2, datetime(2025, 2, 1)), (3, datetime(2025, 4, 1))],
                                  "file_id long, uploaded_at timestamp_ntz")
    # File 2 came first, file 3 last. Sales made up for the test.
    seen = [("back", 2, 5.0), ("back", 1, 6.0), ("back", 3, 5.0), ("new", 2, 1.0), ("new", 1, 2.0), ("same", 1, 4.0),
            ("same", 3, 4.0), ("stored", 1, 7.0), (None, 1, 9.0)]
    clean = spark.createDataFrame([(f, i, s, datetime(2025, 1, 5, 9), "b", "p", "c", "m", q) for i, (s, f, q) in enumerate(seen)],
                                  "file_id long, row_pos long, sale_id string, sale_ts timestamp_ntz, branch string, "
                                  "product string, category string, payment_method string, quantity double")
    facts = spark.createDataFrame([("stored", 7.0, date(2025, 1, 4)), ("other", 1.0, date(2025, 1, 4))],
                                  "sale_id string, quantity double, sale_date date")
    got = sorted(tuple(r) for r in ignored_corrections(clean, files, facts).collect())
    day = date(2025, 1, 5)
    assert got == [("new", 1, 1.0, 2.0, day, day), ("stored", 1, 7.0, 7.0, date(2025, 1, 4), day)]
