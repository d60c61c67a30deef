"""Demand series, forecasts and the tables derived from them."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
import pytest

from tendero.operators import forecast as fo


def series_df(spark, named):
    rows = [(name, d, float(v)) for name, pts in named.items() for d, v in pts]
    return spark.createDataFrame(rows, "product string, ds date, y double")


def daily(start: date, values):
    return [(start + timedelta(days=i), v) for i, v in enumerate(values)]


def known_signal(n=730, seed=7):
    t = np.arange(n)
    rng = np.random.default_rng(seed)
    return 100 + 0.05 * t + 10 * np.sin(2 * np.pi * t / 7) + 20 * np.sin(2 * np.pi * t / 365.25) \
        + rng.normal(0, 3, n)


def test_recovers_a_known_signal(spark):
    y = known_signal()
    start = date(2023, 1, 1)
    train = series_df(spark, {"sig": daily(start, y[:700])})
    res = fo.forecast_demand(train, ["product"], horizon=30, checkpoint=False)
    fc = {r["ds"]: r for r in res.forecast.collect()}
    held = [(start + timedelta(days=700 + i), y[700 + i]) for i in range(30)]
    inside = sum(fc[d]["yhat_lower"] <= v <= fc[d]["yhat_upper"] for d, v in held)
    mae = np.mean([abs(fc[d]["yhat"] - v) for d, v in held])
    assert inside / 30 >= 0.85
    assert mae < 6.0


def test_backtest_reports_coverage(spark):
    y = known_signal()
    s = series_df(spark, {"sig": daily(date(2023, 1, 1), y)})
    r = fo.forecast_backtest(s).collect()[0]
    assert r["held_out"] == 30
    assert r["covered"] >= 26
    assert r["mae"] < 6.0


def test_odd_series_and_interval_laws(spark):
    start = date(2024, 1, 1)
    named = {
        "constant": daily(start, [5.0] * 60),
        "gaps": [(start + timedelta(days=3 * i), 4.0 + i % 3) for i in range(40)],
        "ten": daily(start, [1, 2, 3, 2, 1, 2, 3, 2, 1, 2]),
        "falling": daily(start, [200 - 5 * i for i in range(40)]),
        "nine": daily(start, [1.0] * 9),
    }
    res = fo.forecast_demand(series_df(spark, named), ["product"], horizon=30, checkpoint=False)
    rows = res.forecast.collect()
    assert {r["product"] for r in rows} == {"constant", "gaps", "ten", "falling"}
    for r in rows:
        assert 0 <= r["yhat_lower"] <= r["yhat"] <= r["yhat_upper"]
    counts = {}
    for r in rows:
        counts[r["product"]] = counts.get(r["product"], 0) + 1
    assert counts == {"constant": 90, "gaps": 70, "ten": 40, "falling": 70}
    status = {r["product"]: r["status"] for r in res.status.collect()}
    assert status["nine"] == "fewer than 10 points"
    assert status["ten"] == "ok"
    falling_future = [r["yhat"] for r in rows if r["product"] == "falling" and r["ds"] > start + timedelta(days=39)]
    assert min(falling_future) == 0.0


def test_weekly_horizon_steps_by_week(spark):
    mondays = [(date(2024, 1, 1) + timedelta(weeks=i), 10.0 + i % 4) for i in range(20)]
    res = fo.forecast_demand(series_df(spark, {"w": mondays}), ["product"], horizon=30, grain="weekly",
                             checkpoint=False)
    future = sorted(r["ds"] for r in res.forecast.collect() if r["ds"] > mondays[-1][0])
    assert future == [mondays[-1][0] + timedelta(weeks=k) for k in range(1, 6)]
    assert all(d.weekday() == 0 for d in future)


def test_monthly_horizon_steps_by_month(spark):
    months = [(date(2023 + (i // 12), i % 12 + 1, 1), 50.0 + i) for i in range(14)]
    res = fo.forecast_demand(series_df(spark, {"m": months}), ["product"], horizon=45, grain="monthly",
                             checkpoint=False)
    future = sorted(r["ds"] for r in res.forecast.collect() if r["ds"] > months[-1][0])
    assert future == [date(2024, 3, 1), date(2024, 4, 1)]


def test_unknown_grain_is_an_error(spark):
    with pytest.raises(ValueError):
        fo.period_start("hourly")


def test_metrics_example(spark):
    s = series_df(spark, {"p": [(date(2024, 1, 1), 0.0), (date(2024, 1, 2), 10.0)]})
    f = spark.createDataFrame([("p", date(2024, 1, 1), 1.0, 0.0, 2.0), ("p", date(2024, 1, 2), 8.0, 4.0, 12.0)],
                              "product string, ds date, yhat double, yhat_lower double, yhat_upper double")
    r = fo.forecast_metrics(s, f).collect()[0]
    assert (r["mae"], r["rmse"], r["mape"], r["points"]) == (1.5, 1.58, 60.0, 2)


def test_future_rounds_and_summary_truncates(spark):
    last = date(2024, 1, 10)
    s = series_df(spark, {"p": [(last - timedelta(days=1), 2.0), (last, 4.0)]})
    f = spark.createDataFrame(
        [("p", last + timedelta(days=i + 1), v, v / 2, v * 2) for i, v in enumerate([1.5, 2.5, 3.9])],
        "product string, ds date, yhat double, yhat_lower double, yhat_upper double")
    fut = [r["prediction"] for r in fo.forecast_future(s, f).collect()]
    assert fut == [2, 2, 4]
    r = fo.forecast_summary(s, f, horizon=3).collect()[0]
    assert (r["total"], r["max_demand"], r["min_demand"], r["days"]) == (7, 3, 1, 3)
    assert r["mean_demand"] == 2.6 and r["hist_mean"] == 3.0
    assert r["change_pct"] == pytest.approx(round((7.9 / 3 - 3.0) / 3.0 * 100, 2))
    assert (r["first_date"], r["last_date"]) == (last + timedelta(days=1), last + timedelta(days=3))


def test_series_truncate_times_to_days(spark):
    from datetime import datetime
    sales = spark.createDataFrame(
        [("p", datetime(2024, 1, 1, 9), 1.0), ("p", datetime(2024, 1, 1, 18), 2.0)],
        "product string, sale_ts timestamp_ntz, quantity double")
    rows = fo.demand_series(sales).collect()
    assert [(r["ds"], r["y"]) for r in rows] == [(date(2024, 1, 1), 3.0)]
