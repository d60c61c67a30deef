"""Cleaning steps and the whole cleaning on the golden upload."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tendero.operators import analytics as an
from tendero.operators import cleaning as cl

from . import fixtures as fx


@pytest.fixture(scope="module")
def result(spark):
    return cl.clean_sales(fx.raw(spark), fx.aliases(spark))


def test_clean_rows(result):
    got = {r["sale_id"]: r.asDict() for r in result.rows.collect()}
    # V10 has a price in its cell but no product, so it has no price.
    expected = [
        ("V1", "2025-01-03", "Store North", "Leche 400G", "Lácteos", 10.0, 4.0, "40.00", 10.0, "Efectivo"),
        ("V2", "2025-01-05", "Store North", "Leche 400G", "Lácteos", 8.0, 4.25, "34.00", 20.0, "Tarjeta"),
        ("V3", "2025-01-06", "Store South", "Leche 400G", "Lácteos", 1.0, 4.125, "4.12", 20.0, "Efectivo"),
        ("V11", "2025-01-10", "Store South", "Sal", "Abarrotes", 2.0, None, None, 25.0, "Tarjeta"),
        ("V6", "2025-02-02", "Store South", "Coca-Cola", "Bebidas", 2.0, 4.0, "8.00", 0.0, "Yape"),
        ("V7", "2025-02-03", "Store North", "Coca-Cola", "Bebidas", 1.0, 5.0, "5.00", 40.0, "Tarjeta"),
        ("V9", "2025-02-12", "Store South", "Pan", "Panadería", 4.0, 2.22, "8.88", 5.0, "Efectivo"),
        ("V10", "2025-02-12", "Store North", None, "Snacks", 3.0, None, None, 15.0, "Yape"),
    ]
    assert set(got) == {e[0] for e in expected}
    for sid, day, br, prod, cat, q, p, tot, st, pay in expected:
        r = got[sid]
        assert r["sale_ts"] == datetime.fromisoformat(day)
        assert (r["branch"], r["product"], r["category"], r["payment_method"]) == (br, prod, cat, pay)
        assert (r["quantity"], r["unit_price"], r["stock"]) == (q, p, st)
        assert r["total"] == (Decimal(tot) if tot else None)


def test_audit(result):
    a = result.audit.first().asDict()
    assert a == {
        "duplicates_removed": 1, "invalid_dates_removed": 1, "categories_merged": 4,
        "branches_merged": 2, "payments_merged": 3, "prices_imputed": 3, "stock_imputed": 1,
        "payments_imputed": 1, "invalid_quantities_removed": 1, "negative_stock_fixed": 1,
        "initial_rows": 12, "final_rows": 8, "removed_rows": 4, "quality_pct": 66.7,
    }


def test_actions(result):
    rows = cl.cleaning_actions(result.audit).collect()
    assert [r["position"] for r in rows] == list(range(1, 11))
    assert rows[0]["action"] == "duplicates_removed" and rows[0]["amount"] == 1
    assert rows[9]["action"] == "negative_stock_fixed"


def test_analytics_on_golden(result):
    k = an.kpis(result.rows).first()
    assert k["revenue"] == pytest.approx(100.0)
    assert (k["products"], k["transactions"], k["units"], k["branches"], k["categories"], k["days"]) == \
        (4, 8, 31, 2, 5, 40)
    assert k["avg_ticket"] == pytest.approx(100.0 / 6)
    abc = {r["product"]: (r["revenue"], r["cumulative_pct"], r["abc_class"])
           for r in an.abc_classification(result.rows).collect()}
    assert abc == {"Leche 400G": (78.12, 78.12, "A"), "Coca-Cola": (13.0, 91.12, "B"),
                   "Pan": (8.88, 100.0, "C"), "Sal": (0.0, 100.0, "C")}
    rot = {r["product"]: (r["units"], r["avg_stock"], r["daily_rotation"])
           for r in an.product_rotation(result.rows).collect()}
    assert rot == {"Leche 400G": (19.0, 16.7, 0.48), "Pan": (4.0, 5.0, 0.1),
                   "Coca-Cola": (3.0, 20.0, 0.08), "Sal": (2.0, 25.0, 0.05)}
    weekly = {r["period"]: r["revenue"] for r in an.sales_weekly(result.rows).collect()}
    assert weekly == {"2024-12-30/2025-01-05": 74.0, "2025-01-06/2025-01-12": 4.12,
                      "2025-01-27/2025-02-02": 8.0, "2025-02-03/2025-02-09": 5.0,
                      "2025-02-10/2025-02-16": 8.88}
    monthly = {r["period"]: (r["revenue"], r["transactions"], r["units"])
               for r in an.sales_monthly(result.rows).collect()}
    assert monthly == {"2025-01": (78.12, 4, 21.0), "2025-02": (21.88, 4, 10.0)}
    branch = {r["branch"]: (r["revenue"], r["transactions"], r["avg_ticket"])
              for r in an.sales_by_branch(result.rows).collect()}
    assert branch == {"Store North": (79.0, 4, 26.33), "Store South": (21.0, 4, 7.0)}


def test_per_file_equals_single_file(spark):
    whole = cl.clean_sales(fx.raw(spark), fx.aliases(spark))
    per = cl.clean_sales(fx.raw(spark), fx.aliases(spark), by=["file_id"])
    assert sorted(map(tuple, whole.rows.collect())) == sorted(map(tuple, per.rows.collect()))
    assert per.audit.count() == 1


def test_per_file_medians_stay_within_a_file(spark):
    two = fx.raw(spark, file_id=1).unionByName(fx.raw(spark, file_id=2))
    per = cl.clean_sales(two, fx.aliases(spark), by=["file_id"])
    # Each file keeps its own copy of every clean row; none is a duplicate of the other file.
    assert per.rows.count() == 16
    assert per.audit.count() == 2


def test_executive_report(spark, result):
    from tendero.operators.report import executive_report
    rows = {(r["section"], r["position"], r["metric"]): (r["label"], r["amount"])
            for r in executive_report(result.rows, result.audit).collect()}
    assert rows[("period", 1, "first_sale")] == ("03/01/2025", None)
    assert rows[("period", 2, "last_sale")] == ("12/02/2025", None)
    assert rows[("kpi", 1, "revenue")] == (None, 100.0)
    assert rows[("kpi", 7, "days")] == (None, 40.0)
    assert rows[("top_products", 1, "revenue")] == ("Leche 400G", 78.12)
    assert rows[("abc", 2, "revenue")] == ("B", 13.0)
    assert rows[("branches", 1, "revenue")] == ("Store North", 79.0)
    assert rows[("cleaning", 1, "amount")] == ("duplicates_removed", 1.0)
    assert sum(1 for k in rows if k[0] == "kpi") == 7


def test_sorted_clean_rows(spark):
    rows = cl.clean_sales(fx.raw(spark), fx.aliases(spark), sort=True).rows.collect()
    keys = [(r["sale_ts"], r["file_id"], r["row_pos"]) for r in rows]
    assert keys == sorted(keys) and len(keys) == 8


def test_rows_are_dealt_before_copies_are_grouped(spark):
    plan = cl.drop_exact_duplicates(fx.raw(spark))._jdf.queryExecution().executedPlan().toString()
    # Plans list the first step last.
    assert plan.rindex("Exchange hashpartitioning") > plan.rindex("Aggregate"), plan


def test_more_rows_are_compared_by_more_tasks(spark, monkeypatch):
    rows = fx.raw(spark).unionByName(fx.raw(spark, file_id=2))
    first = sorted(map(tuple, cl.drop_exact_duplicates(rows).collect()), key=repr)
    monkeypatch.setattr(cl, "TASK_ROWS", 2, raising=False)
    fine = cl.drop_exact_duplicates(rows)
    assert fine.rdd.getNumPartitions() == rows.count() // 2
    assert sorted(map(tuple, fine.collect()), key=repr) == first


def test_rows_are_compared_by_codes_of_their_spellings(spark):
    rows, listed = fx.raw(spark), fx.aliases(spark)
    spellings = cl.spelling_table(rows, listed).withColumn("code", F.monotonically_increasing_id()).localCheckpoint()
    coded = cl.code_spellings(rows, spellings)
    assert {dict(coded.dtypes)[c] for c in cl.SPELLING_COLUMNS} == {"bigint"}
    for column in cl.SPELLING_COLUMNS:
        pairs = rows.select("row_pos", column).join(coded.select("row_pos", F.col(column).alias("code")), "row_pos")
        counts = pairs.agg(F.count_distinct(column), F.count_distinct("code"), F.count_distinct(column, "code"),
                           F.count_if(F.col(column).isNull() != F.col("code").isNull())).first()
        assert counts[0] == counts[1] == counts[2] and counts[3] == 0, column


def test_profile_from_cleaned_rows_equals_that_of_raw_rows(spark):
    rows = fx.raw(spark)
    typed = cl.clean_sales(rows, fx.aliases(spark)).typed
    assert cl.profile_dataset(rows, typed).collect() == cl.profile_dataset(rows).collect()


def test_few_rows_are_cleaned_alike_with_fewer_jobs(spark):
    # The same made-up upload twice, under two file ids.
    rows = fx.raw(spark).unionByName(fx.raw(spark, file_id=2))
    usual = cl.clean_sales(rows, fx.aliases(spark), by=["file_id"])
    few = cl.clean_sales(rows, fx.aliases(spark), by=["file_id"], few_rows=True)
    for name in ("rows", "audit"):
        a, b = getattr(usual, name), getattr(few, name)
        assert a.columns == b.columns
        assert sorted(map(repr, a.collect())) == sorted(map(repr, b.collect())), name
