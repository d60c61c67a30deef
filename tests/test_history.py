"""Versions of sales, categories over time, stock-outs, spellings and rare or
shifting demand, each against a plain computation of the same."""

from __future__ import annotations

import os
from datetime import date, datetime, timedelta
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tendero.operators import demand, history, inventory, spellings
from tendero.operators.warehouse import assign_sale_id, loadable
from tendero.plans import analytics as A
from tendero.plans import cleaning as C
from tendero.plans import forecast as P
from tendero.plans import warehouse as W

from .compare import assert_rows_match, duck, duck_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


# -- versions of sales ------------------------------------------------------------

def test_every_moment_equals_a_replay(spark, folder, workdir):
    out = f"{workdir}/versions"
    versions = W.sales_as_known(spark, folder, out)
    assert versions.columns == history.VERSION_COLUMNS
    rows = loadable(assign_sale_id(C.clean(spark, folder, by=["file_id"]).rows, ["file_id"]))
    con = duck(folder)
    uploads = con.execute("SELECT uploaded_at, file_id FROM workbook_files ORDER BY 1, 2").fetchall()
    known = {i: (q, d) for i, q, d in con.execute("SELECT sale_id, quantity, sale_date FROM fact_sales").fetchall()}
    stated: dict[int, list] = {}
    for r in rows.select("file_id", "row_pos", "sale_id", "quantity", F.to_date("sale_ts").alias("day")).collect():
        stated.setdefault(r["file_id"], []).append((r["row_pos"], r["sale_id"], r["quantity"], r["day"]))
    moments = [(None, dict(known))]
    for at, file_id in uploads:
        known |= {i: (q, d) for _, i, q, d in sorted(stated.get(file_id, []))}
        moments.append((at, dict(known)))
    for at, want in moments[:1] + moments[len(moments) // 2:len(moments) // 2 + 1] + moments[-1:]:
        seen = W.sales_known_at(spark, out, at).select("sale_id", "quantity", "sale_date").collect()
        assert len(seen) == len(want) and {r[0]: (r[1], r[2]) for r in seen} == want


def test_versions_open_only_on_changes(spark):
    clean = spark.createDataFrame(
        [(f, p, "S1", datetime(2025, 1, day, 9), "B", "P", "C", q, 1.0, None, None, "Cash", None)
         for f, p, day, q in [(1, 1, 2, 1.0), (1, 2, 2, 2.0), (2, 1, 2, 2.0), (3, 1, 3, 2.0), (4, 1, 3, 2.0)]], C.CLEAN_SALES)
    files = spark.createDataFrame([(f, datetime(2025, 2, 5 - f)) for f in (1, 2, 3, 4)], "file_id long, uploaded_at timestamp_ntz")
    none = spark.createDataFrame([], "sale_id string, sale_date date, quantity double, total decimal(18,2)")
    got = history.sale_versions(clean, files, none).orderBy("version").collect()
    # File 4 came first and file 1 last.
    assert [(r["version"], r["file_id"], r["row_pos"], r["sale_date"].day, r["valid_from"].day, r["valid_to"] and r["valid_to"].day)
            for r in got] == [(1, 4, 1, 3, 1, 3), (2, 2, 1, 2, 3, None)]


# -- categories over time -----------------------------------------------------------

def test_category_history_matches_sql(spark, folder, workdir):
    cols, rows = duck_rows(duck(folder), C.CATEGORY_HISTORY_SQL)
    out = f"{workdir}/categories"
    assert_rows_match(C.category_history(spark, folder, out), cols, rows, ["product", "valid_from"])
    sales = spark.read.parquet(f"{out}/sales")
    assert sales.count() == C.clean(spark, folder).rows.count()
    misfiled = sales.where("product IS NOT NULL AND category IS NOT NULL AND category != valid_category").count()
    assert misfiled == sum(r[cols.index("misfiled")] for r in rows)


# -- stock-outs ---------------------------------------------------------------------

def test_stock_outs_match_sql(spark, folder):
    cols, rows = duck_rows(duck(folder), A.STOCK_OUTS_SQL)
    assert_rows_match(A.stock_outs(spark, folder), cols, rows, ["branch", "product", "first_day"])


def test_stock_outs_of_one_pair(spark):
    stock = [5, 0, -1, None, 3, 0, 0]
    rows = [(datetime(2025, 1, 1 + 2 * n), "B", "P", None if s is None else float(s)) for n, s in enumerate(stock)]
    sales = spark.createDataFrame([*rows, (datetime(2025, 1, 1, 5), "B", "P", 0.0)], "sale_ts timestamp_ntz, branch string, product string, stock double")
    got = sorted(tuple(r)[2:] for r in inventory.stock_outs(sales).collect())
    day = lambda n: date(2025, 1, n)
    assert got == [(day(1), day(5), 3, day(9)), (day(11), day(13), 2, None)]
    assert inventory.stock_outs(sales.where("false")).count() == 0


# -- spellings ------------------------------------------------------------------------

def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_no_near_name_is_missed(spark):
    rng = np.random.default_rng(3)
    texts = {"".join(rng.choice(list("abé "), rng.integers(0, 9))) for _ in range(250)}
    known = [("x", t) for t in sorted(texts)[::3]] + [("y", "ab"), ("x", "n" * 3000)]
    asked = [("x", t) for t in texts] + [("y", "abé"), ("x", "n" * 2999 + "m")]
    plain = lambda t: " ".join(t.lower().split())
    want = {(f, s, k, edits(plain(s), plain(k))) for f, s in asked for g, k in known
            if f == g and abs(len(plain(s)) - len(plain(k))) < 3 and (len(s) < 99 or len(k) > 99) and edits(plain(s), plain(k)) < 3}
    got = spellings.near_names(spark.createDataFrame(asked, "field string, spelling string"), spark.createDataFrame(known, "field string, known string"))
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_spellings_of_uploads(spark, folder):
    got = C.spelling_matches(spark, folder).collect()
    assert got and len({tuple(r)[:3] for r in got}) == len(got)
    raw, aliases = C.raw_rows(spark, folder), C.aliases(spark, folder)
    rows = C.cl.canonicalize_branch(raw, aliases).groupBy("branch").count().collect()
    counts = {r["branch"]: r["count"] for r in rows if r["branch"] is not None}
    names = {r["canonical"] for r in aliases.where("field = 'branch'").collect() if r["canonical"]}
    stored = [r[0] for r in duck(folder).execute("SELECT name FROM dim_branch").fetchall()]
    plain = lambda t: " ".join(t.lower().split())
    want = {(s, k, edits(plain(s), plain(k)), counts.get(s, 0)) for s in {*counts, *stored} - names for k in names}
    assert {tuple(r)[1:] for r in got if r["field"] == "branch"} == {w for w in want if w[2] < 3}


# -- rare demand and shifts --------------------------------------------------------------

def test_sparse_demand_is_the_recursion(spark, folder):
    series: dict[tuple, list] = {}
    for r in P.fo.demand_series(P.star_sales(spark, folder), by=["branch", "product"]).collect():
        series.setdefault((r["branch"], r["product"]), []).append((r["ds"], r["y"]))
    before = P.star_sales(spark, folder).agg(F.min("sale_ts")).first()[0].date() - timedelta(1)
    got = {tuple(r)[:2]: tuple(r)[2:] for r in P.sparse_demand(spark, folder).collect()}
    assert set(got) == set(series)
    for pair, days in series.items():
        last, size, interval = before, None, None
        for day, y in sorted(days):
            gap = (day - last).days
            size, interval = (y, gap) if size is None else (size + 0.1 * (y - size), interval + 0.1 * (gap - interval))
            last = day
        assert got[pair] == pytest.approx((len(days), size, interval, size / interval), rel=1e-9)


def cost(y: np.ndarray, cuts: tuple[int, ...], penalty: float) -> float:
    edges = [0, *cuts, len(y)]
    return sum(((y[a:b] - y[a:b].mean()) ** 2).sum() for a, b in zip(edges, edges[1:])) + penalty * len(cuts)


def test_shifts_equal_an_exhaustive_search():
    rng = np.random.default_rng(4)
    for n in (4, 7, 10, 16, 19):
        for _ in range(12):
            y = np.round(rng.normal(0, 1, n) + 3 * (np.arange(n) > n // 2), rng.integers(0, 3))
            penalty = float(rng.choice([0, 0.5, 4]))
            ways = [c for k in range(5) for c in combinations(range(4, n - 3), k) if all(b - a > 3 for a, b in zip(c, c[1:]))]
            least = min(cost(y, c, penalty) for c in ways)
            want = min((len(c), c) for c in ways if cost(y, c, penalty) <= least + 1e-9)[1]
            assert tuple(demand.best_cuts(y, penalty)) == want


def test_shift_of_one_product(spark):
    sales = [(datetime(2025, 1, 1) + timedelta(n), "P", 2.0 + n % 2 + 10 * (n >= 75)) for n in range(150)]
    frame = spark.createDataFrame([*sales, (datetime(2025, 1, 1), None, 1.0)], "sale_ts timestamp_ntz, product string, quantity double")
    got = demand.demand_shifts(frame).collect()
    assert [(r["product"], r["week"]) for r in got] == [("P", date(2025, 3, 17))]
    assert got[0]["mean_before"] < 25 < 80 < got[0]["mean_after"]
    assert demand.demand_shifts(frame.where("sale_ts < '2025-02-01'")).count() == 0
    assert demand.demand_shifts(frame.where("false")).count() == 0


def test_shifts_of_stored_sales(spark, folder):
    assert P.demand_shifts(spark, folder).where("mean_before = mean_after OR week IS NULL").count() == 0
