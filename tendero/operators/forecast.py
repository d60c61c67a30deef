"""Demand series and forecasts for many series in one job.

A series is the summed quantity per day, week or month with sales, for each
value of the series keys ``by`` (``["product"]`` by default, ``[]`` for
total demand). Series are built with a grouped aggregation (partial
aggregates first, so a product holding a large share of the sales costs no
more than any other) and each is fitted alone in one Arrow-batched pandas
task: a series has one point per period, so a group is bounded by the number
of periods, never by the number of sales.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.exprs import day_of, exact_sum, month_start, rnd, week_start
from ..session import materialize, ship_package
from .additive_model import day_numbers, future_dates, model_for

GRAINS = ("daily", "weekly", "monthly")
MIN_POINTS = 10
SHORT_REASON = f"fewer than {MIN_POINTS} points"


def _check_grain(grain: str) -> None:
    if grain not in GRAINS:
        raise ValueError(f"unknown grain {grain!r}; expected one of {GRAINS}")


def period_start(grain: str) -> F.Column:
    _check_grain(grain)
    return {"daily": day_of, "weekly": week_start, "monthly": month_start}[grain]("sale_ts")


def demand_series(sales: DataFrame, grain: str = "daily", by: Sequence[str] = ("product",),
                  product: str | None = None) -> DataFrame:
    """``(*by, ds, y)``: summed quantity per series and period with sales.
    Periods without sales are absent. Rows with a null key are left out."""
    by = list(by)
    df = sales
    if product is not None:
        df = df.where(F.col("product") == product)
    for k in by:
        df = df.where(F.col(k).isNotNull())
    return (df.groupBy(*by, period_start(grain).alias("ds"))
            .agg(exact_sum("quantity").alias("y"))
            .where(F.col("ds").isNotNull()))


def forecast_eligibility(series: DataFrame, by: Sequence[str] = ("product",),
                         min_points: int = MIN_POINTS) -> DataFrame:
    """``(*by, points, eligible, reason)``: a series needs ``min_points``
    periods, not sales, to be forecast."""
    by = list(by)
    reason = f"fewer than {min_points} points"
    return (series.groupBy(*by).agg(F.count(F.lit(1)).alias("points"))
            .select(*by, "points", (F.col("points") >= min_points).alias("eligible"),
                    F.when(F.col("points") < min_points, F.lit(reason)).alias("reason")))


def _fit_function(by: list[str], horizon: int, grain: str):
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        keys = {k: pdf[k].iloc[0] for k in by}
        try:
            ds = pd.to_datetime(pdf["ds"]).values.astype("datetime64[D]")
            y = pdf["y"].astype(float).values
            order = np.argsort(ds)
            ds, y = ds[order], y[order]
            fut = future_dates(ds[-1], horizon, grain)
            all_ds = np.concatenate([ds, fut])
            model = model_for(grain).fit(day_numbers(ds), y)
            yhat, lo, hi = model.predict(day_numbers(all_ds))
            out = pd.DataFrame({"ds": all_ds.astype(object), "yhat": yhat, "yhat_lower": lo,
                                "yhat_upper": hi, "status": "ok"})
        except Exception as exc:  # one failed fit must not stop the other series
            out = pd.DataFrame({"ds": [None], "yhat": [None], "yhat_lower": [None],
                                "yhat_upper": [None], "status": [f"failed: {exc}"]})
        for k, v in keys.items():
            out[k] = v
        return out[[*by, "ds", "yhat", "yhat_lower", "yhat_upper", "status"]]

    return fit


@dataclass
class ForecastResult:
    """Forecast rows, and one status row per series: 'ok', the reason it was
    not eligible, or the error of a failed fit."""

    forecast: DataFrame
    status: DataFrame


def forecast_demand(series: DataFrame, by: Sequence[str] = ("product",), horizon: int = 30,
                    grain: str = "daily", min_points: int = MIN_POINTS,
                    checkpoint: bool = True) -> ForecastResult:
    """Fit every eligible series alone and predict its observed periods and
    the horizon after its last one, with a 95% interval clipped at 0."""
    _check_grain(grain)
    if not 1 <= horizon <= 3660:
        raise ValueError("horizon must be a positive number of days")
    by = list(by)
    key_cols = by or ["_series"]
    s = series if by else series.withColumn("_series", F.lit(0))
    elig = forecast_eligibility(s, key_cols, min_points)
    eligible = s.join(elig.where("eligible").select(*key_cols), key_cols, "left_semi")
    out_schema = T.StructType(
        [s.schema[k] for k in key_cols]
        + [T.StructField("ds", T.DateType()), T.StructField("yhat", T.DoubleType()),
           T.StructField("yhat_lower", T.DoubleType()), T.StructField("yhat_upper", T.DoubleType()),
           T.StructField("status", T.StringType())])
    ship_package(series.sparkSession)
    fitted = eligible.groupBy(*key_cols).applyInPandas(_fit_function(key_cols, horizon, grain), out_schema)
    if checkpoint:
        # The fit is the expensive step: run it once for both outputs.
        fitted = materialize(fitted)
    forecast = (fitted.where(F.col("status") == "ok")
                .select(*key_cols, "ds", "yhat", "yhat_lower", "yhat_upper"))
    fit_status = fitted.groupBy(*key_cols).agg(F.max("status").alias("status"))
    status = (elig.join(fit_status, key_cols, "left")
              .select(*key_cols, "points", F.coalesce("reason", "status").alias("status")))
    if not by:
        forecast, status = forecast.drop("_series"), status.drop("_series")
    return ForecastResult(forecast=forecast, status=status)


def _last_observed(series: DataFrame, by: list[str]) -> DataFrame:
    return series.groupBy(*by).agg(F.max("ds").alias("_last"))


def forecast_future(series: DataFrame, forecast: DataFrame, by: Sequence[str] = ("product",)) -> DataFrame:
    """Forecast rows after each series' last observed period, rounded half
    to even to whole units."""
    by = list(by)
    fut = forecast.join(_last_observed(series, by), by, "inner").where(F.col("ds") > F.col("_last"))
    return fut.select(*by, "ds", F.rint("yhat").cast("long").alias("prediction"),
                      F.rint("yhat_lower").cast("long").alias("lower"),
                      F.rint("yhat_upper").cast("long").alias("upper")).orderBy(*by, "ds")


def forecast_metrics(series: DataFrame, forecast: DataFrame, by: Sequence[str] = ("product",)) -> DataFrame:
    """In-sample MAE, RMSE and MAPE (dividing by 1 where y is 0) over the
    periods present in both the series and the forecast."""
    by = list(by)
    e = F.col("y") - F.col("yhat")
    d = F.when(F.col("y") == 0, F.lit(1.0)).otherwise(F.col("y"))
    return (series.join(forecast.select(*by, "ds", "yhat"), [*by, "ds"], "inner")
            .groupBy(*by)
            .agg(rnd(F.avg(F.abs(e)), 2).alias("mae"),
                 rnd(F.sqrt(F.avg(e * e)), 2).alias("rmse"),
                 rnd(F.avg(F.abs(e) / d) * 100.0, 2).alias("mape"),
                 F.count(F.lit(1)).alias("points")))


def forecast_summary(series: DataFrame, forecast: DataFrame, by: Sequence[str] = ("product",),
                     horizon: int = 30) -> DataFrame:
    """Over each series' horizon: total, max and min (truncated), mean (1
    place), first and last date; the historical mean (1 place) and the %
    change between the unrounded means."""
    by = list(by)
    hist = series.groupBy(*by).agg(F.max("ds").alias("_last"), F.avg("y").alias("_hist"))
    fut = (forecast.join(hist.select(*by, "_last"), by, "inner")
           .where(F.col("ds") > F.col("_last"))
           .groupBy(*by)
           .agg(F.sum("yhat").alias("_total"), F.avg("yhat").alias("_mean"),
                F.max("yhat").alias("_max"), F.min("yhat").alias("_min"),
                F.min("ds").alias("first_date"), F.max("ds").alias("last_date")))
    j = fut.join(hist, by, "inner")
    return j.select(
        *by,
        F.col("_total").cast("long").alias("total"),
        rnd("_mean", 1).alias("mean_demand"),
        F.col("_max").cast("long").alias("max_demand"),
        F.col("_min").cast("long").alias("min_demand"),
        F.lit(horizon).cast("int").alias("days"),
        "first_date", "last_date",
        rnd("_hist", 1).alias("hist_mean"),
        rnd(F.try_divide((F.col("_mean") - F.col("_hist")) * 100.0,
                         F.when(F.col("_hist") != 0, F.col("_hist"))), 2).alias("change_pct"),
    )


def _backtest_function(by: list[str], window: int, min_points: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        keys = {k: pdf[k].iloc[0] for k in by}
        ds = pd.to_datetime(pdf["ds"]).values.astype("datetime64[D]")
        y = pdf["y"].astype(float).values
        start = ds.max() - np.timedelta64(window - 1, "D")
        train, test = ds < start, ds >= start
        if train.sum() < min_points:
            return pd.DataFrame(columns=[*by, "held_out", "covered", "mae"])
        yt, row = y[test], keys | {"held_out": int(test.sum()), "covered": None, "mae": None}
        try:
            yhat, lo, hi = model_for("daily").fit(day_numbers(ds[train]), y[train]).predict(day_numbers(ds[test]))
            row |= {"covered": int(np.sum((yt >= lo) & (yt <= hi))), "mae": float(np.mean(np.abs(yt - yhat)))}
        except np.linalg.LinAlgError:
            pass  # one failed fit must not stop the other series; its row says nothing of the fit
        return pd.DataFrame([row])[[*by, "held_out", "covered", "mae"]]

    return run


def forecast_backtest(series: DataFrame, by: Sequence[str] = ("product",), window: int = 30,
                      min_points: int = MIN_POINTS) -> DataFrame:
    """Out-of-sample check: per series, hold out the ``window`` calendar days
    ending on its last period, fit on the days before, and report held-out
    points, how many fall inside the 95% interval, and their MAE."""
    by = list(by)
    schema = T.StructType([series.schema[k] for k in by] + [
        T.StructField("held_out", T.LongType()), T.StructField("covered", T.LongType()),
        T.StructField("mae", T.DoubleType())])
    ship_package(series.sparkSession)
    res = series.groupBy(*by).applyInPandas(_backtest_function(by, window, min_points), schema)
    return res.select(*by, "held_out", "covered", rnd("mae", 2).alias("mae"))
