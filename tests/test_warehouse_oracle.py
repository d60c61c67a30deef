"""Star reads and checks over the stored warehouse, compared with DuckDB SQL."""

from __future__ import annotations

import os

import pytest

from tendero.plans import forecast as P
from tendero.plans import warehouse as W

from .compare import assert_rows_match, duck, duck_rows

CASES = [
    ("read_star", W.read_star, W.READ_STAR_SQL, ["sale_id"]),
    ("read_star_period", W.read_star_period, W.READ_STAR_PERIOD_SQL, ["sale_id"]),
    ("reload_load", W.reload_load, W.RELOAD_LOAD_SQL, ["sale_id"]),
    ("load_history", W.load_history, W.LOAD_HISTORY_SQL, ["loaded_at", "file_name"]),
    ("star_consistency_check", W.star_consistency_check, W.STAR_CONSISTENCY_CHECK_SQL, ["reason"]),
    ("insert_if_absent", W.insert_if_absent, W.INSERT_IF_ABSENT_SQL, ["sale_id"]),
    ("demand_series", P.demand_series, P.DEMAND_SERIES_SQL, ["product", "ds"]),
    ("forecast_eligibility", P.forecast_eligibility, P.FORECAST_ELIGIBILITY_SQL, ["product"]),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, folder, name, job, sql, key):
    cols, rows = duck_rows(duck(folder), sql)
    assert_rows_match(job(spark, folder), cols, rows, key)


def test_read_star_is_ordered_by_date(spark, sf001):
    days = [r["sale_ts"] for r in W.read_star(spark, sf001).select("sale_ts").collect()]
    assert days == sorted(days)


BUILD_CASES = [
    ("load_rejects", W.load_rejects, W.LOAD_REJECTS_SQL, ["file_id", "row_pos"]),
    ("assign_sale_id", W.assign_sale_id, W.ASSIGN_SALE_ID_SQL, ["file_id", "row_pos"]),
    ("build_dim_branch", W.build_dim_branch, W.BUILD_DIM_BRANCH_SQL, ["name"]),
    ("build_dim_category", W.build_dim_category, W.BUILD_DIM_CATEGORY_SQL, ["name"]),
    ("build_dim_payment", W.build_dim_payment, W.BUILD_DIM_PAYMENT_SQL, ["name"]),
    ("build_dim_date", W.build_dim_date, W.BUILD_DIM_DATE_SQL, ["date_id"]),
    ("build_dim_product", W.build_dim_product, W.BUILD_DIM_PRODUCT_SQL, ["name"]),
    ("build_fact", W.build_fact, W.BUILD_FACT_SQL, ["file_id", "row_pos"]),
    ("ignored_corrections", W.ignored_corrections, W.IGNORED_CORRECTIONS_SQL, ["sale_id"]),
]


@pytest.mark.parametrize("name,job,sql,key", BUILD_CASES, ids=[c[0] for c in BUILD_CASES])
def test_builders_match_sql(spark, folder, name, job, sql, key):
    cols, rows = duck_rows(duck(folder), sql)
    assert_rows_match(job(spark, folder), cols, rows, key)
