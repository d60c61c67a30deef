"""Raw-row steps over the upload tables, compared with DuckDB SQL."""

from __future__ import annotations

import pytest

from tendero.plans import cleaning as C

from .compare import assert_rows_match, duck, duck_rows

KEY = ["file_id", "row_pos"]
CASES = [
    ("read_workbooks", C.read_workbooks, C.READ_WORKBOOKS_SQL, KEY),
    ("conform_columns", C.conform_columns, C.CONFORM_COLUMNS_SQL, ["file_id"]),
    ("profile_nulls", C.profile_nulls, C.PROFILE_NULLS_SQL, ["column_name"]),
    ("profile_dataset", C.profile_dataset, C.PROFILE_DATASET_SQL, None),
    ("drop_exact_duplicates", C.drop_exact_duplicates, C.DROP_EXACT_DUPLICATES_SQL, KEY),
    ("parse_dates", C.parse_dates, C.PARSE_DATES_SQL, KEY),
    ("canonicalize_category", C.canonicalize_category, C.CANONICALIZE_CATEGORY_SQL, KEY),
    ("canonicalize_branch", C.canonicalize_branch, C.CANONICALIZE_BRANCH_SQL, KEY),
    ("canonicalize_payment", C.canonicalize_payment, C.CANONICALIZE_PAYMENT_SQL, KEY),
    ("impute_payment", C.impute_payment, C.IMPUTE_PAYMENT_SQL, KEY),
    ("normalize_product", C.normalize_product, C.NORMALIZE_PRODUCT_SQL, KEY),
    ("coerce_numeric", C.coerce_numeric, C.COERCE_NUMERIC_SQL, KEY),
    ("impute_price", C.impute_price, C.IMPUTE_PRICE_SQL, KEY),
    ("impute_stock", C.impute_stock, C.IMPUTE_STOCK_SQL, KEY),
    ("drop_invalid_quantity", C.drop_invalid_quantity, C.DROP_INVALID_QUANTITY_SQL, KEY),
    ("clamp_stock", C.clamp_stock, C.CLAMP_STOCK_SQL, KEY),
    ("recompute_total", C.recompute_total, C.RECOMPUTE_TOTAL_SQL, KEY),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    import os
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, folder, name, job, sql, key):
    cols, rows = duck_rows(duck(folder), sql)
    assert_rows_match(job(spark, folder), cols, rows, key)


def test_approx_medians_within_rank_error(spark, sf001):
    got = {r["product"]: (r["prices"], r["price_median"]) for r in C.approx_price_medians(spark, sf001).collect()}
    _, rows = duck_rows(duck(sf001), C.APPROX_PRICE_MEDIANS_CHECK_SQL)
    assert len(got) == len(rows)
    for product, n, values in rows:
        count, med = got[product]
        assert count == n
        below = sum(v < med for v in values)
        above = sum(v > med for v in values)
        assert below <= 0.51 * n and above <= 0.51 * n, (product, n, below, above)


@pytest.mark.parametrize("name,job,sql,key", [
    ("clean_sales", C.clean_sales, C.CLEAN_SALES_SQL, KEY),
    ("cleaning_audit", C.cleaning_audit, C.CLEANING_AUDIT_SQL, None),
    ("clean_per_file", C.clean_per_file, C.CLEAN_PER_FILE_SQL, KEY),
    ("upload_analysis", C.upload_analysis, C.UPLOAD_ANALYSIS_SQL, None),
], ids=["clean_sales", "cleaning_audit", "clean_per_file", "upload_analysis"])
def test_whole_cleaning_matches_sql(spark, folder, name, job, sql, key):
    cols, rows = duck_rows(duck(folder), sql)
    assert_rows_match(job(spark, folder), cols, rows, key)
