"""Reconciled forecasts and restock plans, against plain computations on small
sales and by their own laws on stored ones."""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from tendero.operators import inventory, reconcile
from tendero.plans import forecast as P

SALES = "sale_ts timestamp_ntz, branch string, product string, quantity double, stock double"
START = datetime(2024, 1, 1)


def nearest(base: np.ndarray, rows: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Values of at least 0 nearest to ``base``, whose sums are nearest to ``targets``,
    by projected gradient descent."""
    design = np.vstack([np.eye(len(base)), rows])
    goal, x = np.append(base, targets), np.maximum(base, 0)
    rate, pace, ahead = 1 / np.linalg.norm(design, 2) ** 2, 1.0, x
    for _ in range(20_000):
        new = np.maximum(ahead - rate * design.T @ (design @ ahead - goal), 0)
        grown = (1 + math.sqrt(1 + 4 * pace * pace)) / 2
        ahead, x, pace = new + (pace - 1) / grown * (new - x), new, grown
    return x


def test_levels_are_nearest_to_their_forecasts(spark):
    rng = np.random.default_rng(2)
    # Demand that ends or jumps, so that many forecasts fall below 0; B3 sells few products.
    rows = [(START + timedelta(int(d)), f"B{b}", f"P{p}", float(rng.integers(1, 20)), None)
            for b in range(4) for p in range(9) if b != 3 or p < 3
            for d in rng.choice(np.arange(*((0, 60) if (b + p) % 3 else (70, 120))), 12)]
    rows += [(START, "B0", None, 5.0, None), (START + timedelta(300), None, "P1", 5.0, None)]
    got = reconcile.reconciled_forecast(spark.createDataFrame(rows, SALES).repartition(3), 7).toPandas()
    assert got.groupby("level").size().to_dict() == {"pair": 7 * 30, "branch": 7 * 4, "product": 7 * 9, "total": 7}
    assert (got["base"] == 0).any() and (got["yhat"] >= 0).all() and (got["base"] >= 0).all()
    for _, day in got.groupby("ds"):
        pairs = day[day["level"] == "pair"]
        sums = day[day["level"] != "pair"]
        member = np.array([[(s.level == "total") or (s.branch == p.branch) or (s.product == p.product)
                            for p in pairs.itertuples()] for s in sums.itertuples()], float)
        assert member @ pairs["yhat"].to_numpy() == pytest.approx(sums["yhat"].to_numpy(), abs=1e-6)
        want = nearest(pairs["base"].to_numpy(), member, sums["base"].to_numpy())
        assert pairs["yhat"].to_numpy() == pytest.approx(want, abs=1e-3)


def test_forecasts_that_add_up_stay(spark):
    rows = [(START + timedelta(d), b, p, q, None) for d in range(100) for b, p, q in [("A", "x", 3.0), ("A", "y", 5.0), ("B", "x", 2.0)]]
    got = reconcile.reconciled_forecast(spark.createDataFrame(rows, SALES), 10).toPandas()
    assert got["yhat"].to_numpy() == pytest.approx(got["base"].to_numpy(), abs=1e-5)
    assert got[got["level"] == "total"]["yhat"].to_numpy() == pytest.approx(10, rel=0.05)
    short = spark.createDataFrame([r for r in rows if r[0] < START + timedelta(9)], SALES)
    assert reconcile.reconciled_forecast(short).count() == 0
    assert reconcile.reconciled_forecast(short.where("false")).count() == 0


def test_stored_sales_add_up(spark, sf0001):
    got = P.reconciled_forecast(spark, sf0001, 14).toPandas()
    pairs = got[got["level"] == "pair"]
    for level, keys in (("branch", ["branch", "ds"]), ("product", ["product", "ds"]), ("total", ["ds"])):
        want = pairs.groupby(keys)["yhat"].sum()
        have = got[got["level"] == level].set_index(keys)["yhat"].sort_index()
        assert have.to_numpy() == pytest.approx(want.to_numpy(), abs=1e-6)


# -- restock plans ------------------------------------------------------------------

def test_restock_plan_of_known_demand(spark):
    days = [START + timedelta(d) for d in range(730)]
    rows = [(d, "A", "steady", 4.0, 50.0) for d in days]
    rows += [(days[-1], "A", "steady", 0.0, 30.5), (days[-1], "B", "steady", 1.0, None)]
    rows += [(days[n], "B", "rare", 6.0, 9.0 if n < 700 else None) for n in range(99, 730, 100)]
    rows += [(days[5], "B", "full", 1.0, 1e6), (days[5], None, "full", 1.0, 0.0)]
    plan = {(r["branch"], r["product"]): r for r in inventory.restock_plan(spark.createDataFrame(rows, SALES), 30).collect()}
    assert len(plan) == 4
    steady, rare, unknown, full = (plan[k] for k in (("A", "steady"), ("B", "rare"), ("B", "steady"), ("B", "full")))
    assert steady["demand"] == pytest.approx(120, rel=0.05) and steady["stock"] == 30.5 and steady["status"] == "ok"
    assert steady["order_units"] == math.ceil(steady["demand"] - 30.5)
    assert steady["run_out"] == date(2025, 12, 30) + timedelta(8)
    assert rare["demand"] == pytest.approx(30 * 6 / 100) and rare["stock"] == 9 and rare["order_units"] == 0
    assert rare["run_out"] is None and rare["status"].startswith("fewer than 10")
    assert unknown["stock"] is None and unknown["order_units"] is None and unknown["run_out"] is None
    assert full["order_units"] == 0 and full["run_out"] is None


def test_one_failed_fit_stops_no_other(spark):
    rows = [(START + timedelta(d), "A", p, q, 1.0) for d in range(40) for p, q in (("good", 2.0), ("bad", math.inf))]
    plan = {r["product"]: r for r in inventory.restock_plan(spark.createDataFrame(rows, SALES), 7).collect()}
    assert plan["good"]["status"] == "ok" and plan["bad"]["status"].startswith("failed")


def test_restock_plan_of_stored_sales(spark, sf0001):
    pairs = P.star_sales(spark, sf0001).where("branch IS NOT NULL AND product IS NOT NULL").select("branch", "product").distinct().count()
    plan = P.restock_plan(spark, sf0001).collect()
    assert len(plan) == pairs and all(r["demand"] >= 0 for r in plan)
    assert P.restock_plan(spark, sf0001).columns == ["branch", "product", "stock", "demand", "order_units", "run_out"]
    with pytest.raises(ValueError):
        P.restock_plan(spark, sf0001, 6)
