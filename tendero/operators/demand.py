"""Demand that a seasonal forecast can't describe: rare sales and lasting shifts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.exprs import day_of
from ..session import ship_package
from .forecast import MIN_POINTS, demand_series

SHORTEST_SEGMENT = 4
# Cuts whose costs differ by less are equally good.
EQUAL = 1e-9


def sparse_demand(sales: DataFrame, by: Sequence[str] = ("branch", "product"), weight: float = 0.1) -> DataFrame:
    """Daily demand of every series, however rare its sales: the smoothed size of
    a day's sales divided by the smoothed gap between days with sales.

    Both start at the first day's values, and each later day moves them by
    ``weight`` towards its own. The last values are therefore weighted sums, whose
    weights follow from a day's place from the end: they are summed like any other
    column. Returns the keys, points, size, interval and daily_demand."""
    by = list(by)
    start = sales.agg(F.date_sub(F.min(day_of("sale_ts")), 1)).scalar()
    series = demand_series(sales, by=by)
    forward, backward = Window.partitionBy(*by).orderBy("ds"), Window.partitionBy(*by).orderBy(F.desc("ds"))
    before = F.lag("ds").over(forward)
    days = (series.withColumn("_gap", F.date_diff("ds", F.coalesce(before, start)))
            .withColumn("_share", F.pow(F.lit(1.0 - weight), F.row_number().over(backward) - 1) * F.when(before.isNull(), 1.0).otherwise(weight)))
    return (days.groupBy(*by).agg(F.count("*").alias("points"), F.sum(F.col("y") * F.col("_share")).alias("size"),
                                  F.sum(F.col("_gap") * F.col("_share")).alias("interval"))
            .withColumn("daily_demand", F.col("size") / F.col("interval")))


def best_cuts(y: np.ndarray, penalty: float, shortest: int = SHORTEST_SEGMENT) -> list[int]:
    """Places where segments after the first begin, so that the squared differences
    from the segments' means plus ``penalty`` for each cut are smallest. Of equally
    good ways, the one with fewest cuts counts, then the one with the earliest."""
    n = len(y)
    z = y - y.mean()
    sums, squares = np.append(0.0, np.cumsum(z)), np.append(0.0, np.cumsum(z * z))
    # Cost and cuts of the best way to divide the first weeks, by their number.
    best: list[tuple[float, list[int]] | None] = [(0.0, [])] + [None] * n
    for end in range(shortest, n + 1):
        starts = np.array([s for s in range(end - shortest + 1) if best[s] is not None])
        own = squares[end] - squares[starts] - (sums[end] - sums[starts]) ** 2 / (end - starts)
        costs = np.array([best[s][0] for s in starts]) + np.maximum(own, 0) + np.where(starts > 0, penalty, 0)
        equal = starts[costs <= costs.min() + EQUAL]
        ways = [(len(cuts), cuts) for cuts in (best[s][1] + ([int(s)] if s else []) for s in equal)]
        best[end] = (float(costs.min()), min(ways)[1])
    return best[n][1] if best[n] else []


def demand_shifts(sales: DataFrame, strictness: float = 3.0) -> DataFrame:
    """Weeks in which a product's demand moved to a lasting new level: product,
    week (its Monday), mean_before and mean_after.

    Demand is the units of each whole week between the first and the last sale of
    all products, 0 without sales; fewer than 10 weeks give no rows. A cut must
    explain more than ``strictness`` times the usual noise between neighbouring
    weeks and the logarithm of their number. A series has one value a week, so a
    task holds few of them, however many sales there are."""
    ship_package(sales.sparkSession)
    first, last = sales.agg(F.min(day_of("sale_ts")), F.max(day_of("sale_ts"))).first()
    schema = "product string, week date, mean_before double, mean_after double"
    monday = first and first + timedelta(-first.weekday() % 7)
    n = ((last + timedelta(1) - monday).days // 7) if first else 0
    if n < MIN_POINTS:
        return sales.sparkSession.createDataFrame([], schema)
    weeks = demand_series(sales, "weekly").withColumn("n", F.floor(F.date_diff("ds", F.lit(monday)) / 7))

    def shifts(series: pd.DataFrame) -> pd.DataFrame:
        y = np.zeros(n)
        whole = series[(series["n"] >= 0) & (series["n"] < n)]
        y[whole["n"].to_numpy(int)] = whole["y"].to_numpy(float)
        noise = float(np.mean(np.diff(y) ** 2)) / 2
        edges = [0, *best_cuts(y, strictness * noise * np.log(n)), n]
        means = [float(y[a:b].mean()) for a, b in zip(edges, edges[1:])]
        return pd.DataFrame({"product": series["product"].iloc[0], "week": pd.Series([monday + timedelta(7 * k) for k in edges[1:-1]], dtype=object),
                             "mean_before": means[:-1], "mean_after": means[1:]})

    return weeks.groupBy("product").applyInPandas(shifts, schema)
