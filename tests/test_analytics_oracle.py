"""Analytics over the stored warehouse, compared with DuckDB SQL."""

from __future__ import annotations

import pytest

from tendero.plans import analytics as A

from .compare import assert_rows_match, duck, duck_rows

CASES = [
    ("kpis", A.kpis, A.KPIS_SQL, None),
    ("abc_classification", A.abc_classification, A.ABC_CLASSIFICATION_SQL, ["product"]),
    ("abc_summary", A.abc_summary, A.ABC_SUMMARY_SQL, ["abc_class"]),
    ("product_rotation", A.product_rotation, A.PRODUCT_ROTATION_SQL, ["product"]),
    ("top_products", A.top_products, A.TOP_PRODUCTS_SQL, ["position"]),
    ("top_rotation", A.top_rotation, A.TOP_ROTATION_SQL, ["position"]),
    ("sales_by_branch", A.sales_by_branch, A.SALES_BY_BRANCH_SQL, ["branch"]),
    ("sales_by_category", A.sales_by_category, A.SALES_BY_CATEGORY_SQL, ["category"]),
    ("sales_by_payment", A.sales_by_payment, A.SALES_BY_PAYMENT_SQL, ["payment_method"]),
    ("share_of_total", A.share_of_total, A.SHARE_OF_TOTAL_SQL, ["dimension", "member"]),
    ("sales_daily", A.sales_daily, A.SALES_DAILY_SQL, ["period"]),
    ("sales_weekly", A.sales_weekly, A.SALES_WEEKLY_SQL, ["week_start"]),
    ("sales_monthly", A.sales_monthly, A.SALES_MONTHLY_SQL, ["period"]),
    ("filter_sales", A.filter_sales, A.FILTER_SALES_SQL, ["sale_id"]),
    ("filter_domains", A.filter_domains, A.FILTER_DOMAINS_SQL, ["field", "item"]),
]


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, con, name, job, sql, key):
    cols, rows = duck_rows(con, sql)
    assert_rows_match(job(spark, sf001), cols, rows, key)


def test_report_equals_single_operators(spark, sf001):
    from tendero.operators import analytics as an
    from tendero.operators.report import executive_report
    sales = A.star_sales(spark, sf001)
    rep = {(r["section"], r["position"], r["metric"]): (r["label"], r["amount"])
           for r in executive_report(sales).collect()}
    k = an.kpis(sales).first()
    for i, m in enumerate(["revenue", "transactions", "avg_ticket", "units", "products", "branches", "days"]):
        assert rep[("kpi", i + 1, m)][1] == pytest.approx(float(k[m]), rel=1e-12)
    for r in an.top_products(sales).collect():
        assert rep[("top_products", r["position"], "revenue")] == (r["product"], r["revenue"])
    for r in an.abc_summary(an.abc_classification(sales)).collect():
        pos = {"A": 1, "B": 2, "C": 3}[r["abc_class"]]
        assert rep[("abc", pos, "products")][1] == r["products"]
        assert rep[("abc", pos, "revenue")][1] == r["revenue"]
        assert rep[("abc", pos, "share_pct")][1] == r["share_pct"]
    for i, r in enumerate(an.sales_by_branch(sales).collect()):
        assert rep[("branches", i + 1, "revenue")] == (r["branch"], r["revenue"])
    assert rep[("period", 1, "first_sale")][0] == k["first_sale"].strftime("%d/%m/%Y")


def test_abc_is_the_same_over_one_range_and_many(spark, sf001, many_ranges):
    from tendero.operators import analytics as an
    sales = A.star_sales(spark, sf001)
    ranged = sorted(map(tuple, an.abc_classification(sales).collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    assert ranged == sorted(map(tuple, an.abc_classification(sales).collect()))
