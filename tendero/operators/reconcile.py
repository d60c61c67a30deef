"""Daily forecasts per branch and product, per branch, per product and in total
that add up.

The seasonal model is linear: a forecast is a weighted sum of the past days' units,
and series over the same days share the weights. So the forecasts of all levels are
plain sums over sales, and no series is fitted by itself.

Forecasts below 0 are raised to 0, after which the levels no longer add up. The
nearest values that do, by squared differences, have one correction for each branch,
each product and the total (their multipliers): a pair's value is its forecast less
its three corrections, at least 0. A product's correction follows from the others.
Those are found by Newton's method, for all days at once; each step sums over all
products where they lie, and only sums by day and branch reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.exprs import day_of
from ..session import materialize, ship_package
from .additive_model import forecast_weights
from .forecast import MIN_POINTS, demand_series

COLUMNS = "level string, branch string, product string, ds date, base double, yhat double"
# Values (product, branch, day) that a task corrects at a time.
BLOCK = 2_000_000
MOST_STEPS = 60


def product_corrections(own: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Correction of each product and day, given its branches' values ``own``
    (product, branch, day; minus infinity where a branch never sold it) and the
    product's forecast: what the corrected values, at least 0, sum to over it."""
    falling = -np.sort(-own, axis=1)
    correction, total = -target, np.zeros_like(target)
    for k in range(own.shape[1]):
        more = falling[:, k] > correction  # the k-th largest value stays above 0
        total = np.where(more, total + np.where(more, falling[:, k], 0.0), total)
        correction = np.where(more, (total - target) / (k + 2), correction)
    return correction


def _blocks(batch: pd.DataFrame, branches: int, days: int) -> Iterator[tuple[pd.DataFrame, np.ndarray, np.ndarray]]:
    size = max(1, BLOCK // (branches * days))
    for at in range(0, len(batch), size):
        rows = batch.iloc[at:at + size]
        base = np.full((len(rows), branches, days), -np.inf)
        for n, members in enumerate(rows["members"]):
            for m in members:
                base[n, m["place"]] = m["base"]
        yield rows, base, np.stack(rows["base"].to_list())


def dual_terms(base: np.ndarray, target: np.ndarray, corrections: np.ndarray) -> np.ndarray:
    """Share of some products in the function that Newton's method lowers, in its
    slope and in its curvature: one row a day. ``corrections`` are those of the
    branches and, last, of the total."""
    own = base - (corrections[:, :-1] + corrections[:, -1:]).T
    mine = product_corrections(own, target)
    value = np.maximum(own - mine[:, None], 0.0)
    active = (value > 0).astype(float)
    scale = 1.0 / (1.0 + active.sum(axis=1))
    height = (value ** 2).sum(axis=(0, 1)) / 2 + (mine ** 2 / 2 + mine * target).sum(axis=0)
    days, branches = corrections.shape[0], corrections.shape[1] - 1
    bend = np.zeros((days, branches + 1, branches + 1))
    bend[:, :-1, :-1] = -np.einsum("pbd,pcd,pd->dbc", active, active, scale, optimize=True)
    bend[:, range(branches), range(branches)] += active.sum(axis=0).T
    bend[:, :-1, -1] = bend[:, -1, :-1] = np.einsum("pbd,pd->db", active, scale)
    bend[:, -1, -1] = (1.0 - scale).sum(axis=0)
    sums = value.sum(axis=0).T
    return np.hstack([height[:, None], sums, sums.sum(axis=1, keepdims=True), bend.reshape(days, -1)])


def _summed_terms(products: DataFrame, corrections: np.ndarray) -> np.ndarray:
    days, branches = corrections.shape[0], corrections.shape[1] - 1

    def terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0.0
        for batch in batches:
            for _, base, target in _blocks(batch, branches, days):
                total = total + dual_terms(base, target, corrections)
        if not np.isscalar(total):
            yield pd.DataFrame({"place": np.arange(total.size), "term": total.ravel()})

    summed = products.mapInPandas(terms, "place long, term double").groupBy("place").agg(F.sum("term").alias("term")).toPandas()
    return summed.sort_values("place")["term"].to_numpy().reshape(days, -1)


def find_corrections(products: DataFrame, targets: np.ndarray) -> np.ndarray:
    """Corrections of branches and total for each day; ``targets`` are their
    forecasts. A step that does not lower a day's function is halved."""
    days, n = targets.shape
    found = step = np.zeros((days, n))
    height = np.full(days, np.inf)
    slope, tried = np.zeros((days, n)), found
    for _ in range(MOST_STEPS):
        terms = _summed_terms(products, tried)
        new = terms[:, 0] + (tried ** 2 / 2 + tried * targets).sum(axis=1)
        better = new <= height + 1e-4 * (slope * (tried - found)).sum(axis=1) + 1e-12 * np.abs(new)
        new_slope = tried + targets - terms[:, 1:n + 1]
        bend = terms[:, n + 1:].reshape(days, n, n) + np.eye(n)
        full = -np.linalg.solve(bend, new_slope[..., None])[..., 0]
        found = np.where(better[:, None], tried, found)
        slope = np.where(better[:, None], new_slope, slope)
        height = np.where(better, new, height)
        step = np.where(better[:, None], full, step / 2)
        if (np.abs(slope) <= 1e-7 * (1.0 + targets[:, -1:])).all():
            return found
        tried = found + step
    raise ArithmeticError(f"forecasts do not add up after {MOST_STEPS} steps")


def reconciled_forecast(sales: DataFrame, horizon: int = 30) -> DataFrame:
    """Forecasts of the ``horizon`` days after the last sale: level (pair, branch,
    product or total), branch, product, ds, base (the series' own forecast) and yhat,
    which adds up over all levels.

    Sales without a branch or product are left out; a history under 10 days gives no
    rows. A product's branches are handled together, and each step sums days times
    the square of the number of branches."""
    spark = sales.sparkSession
    ship_package(spark)
    sales = sales.where("branch IS NOT NULL AND product IS NOT NULL")
    first, last = sales.agg(F.min(day_of("sale_ts")), F.max(day_of("sale_ts"))).first()
    if first is None or (last - first).days + 1 < MIN_POINTS:
        return spark.createDataFrame([], COLUMNS)
    past = np.arange(np.datetime64(first), np.datetime64(last) + 1)
    weights = forecast_weights(past, horizon)
    # One row for each day of the calendar, however many sales there are.
    by_day = spark.createDataFrame([(d, w) for d, w in zip(past.tolist(), weights.T.tolist())], "ds date, w array<double>")
    own = F.array(*[F.coalesce(F.sum(F.col("y") * F.col("w")[k]), F.lit(0.0)) for k in range(horizon)])
    pairs = materialize(demand_series(sales, by=["branch", "product"]).join(F.broadcast(by_day), "ds")
                        .groupBy("branch", "product").agg(own.alias("own")), "pairs")

    # A chain has few branches: their names and forecasts may pass the driver.
    per_branch = (pairs.select("branch", F.posexplode("own").alias("day", "own")).groupBy("branch", "day").agg(F.sum("own").alias("own"))
                  .toPandas().pivot(index="branch", columns="day", values="own").sort_index())
    targets = np.maximum(np.vstack([per_branch.to_numpy(), per_branch.to_numpy().sum(axis=0)]), 0.0).T
    names = per_branch.index.to_list()
    places = spark.createDataFrame(list(zip(names, range(len(names)))), "branch string, place int")
    raised = F.transform("own", lambda x: F.greatest(x, F.lit(0.0)))
    products = (pairs.join(F.broadcast(places), "branch").groupBy("product")
                .agg(F.collect_list(F.struct("place", "own", raised.alias("base"))).alias("members"))
                .withColumn("base", F.transform(F.sequence(F.lit(0), F.lit(horizon - 1)), lambda k: F.greatest(F.lit(0.0), F.aggregate(
                    "members", F.lit(0.0), lambda total, m: total + F.get(m["own"], k))))))
    products = materialize(products, "products")
    corrections = find_corrections(products, targets)

    def correct(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for rows, base, target in _blocks(batch, len(names), horizon):
                value = base - (corrections[:, :-1] + corrections[:, -1:]).T
                value = np.maximum(value - product_corrections(value, target)[:, None], 0.0)
                out = [(names[m["place"]], product, m["own"], value[n, m["place"]])
                       for n, (product, members) in enumerate(zip(rows["product"], rows["members"])) for m in members]
                yield pd.DataFrame(out, columns=["branch", "product", "own", "yhat"])

    days = (products.mapInPandas(correct, "branch string, product string, own array<double>, yhat array<double>")
            .select("branch", "product", F.posexplode(F.arrays_zip("own", "yhat")).alias("day", "v"))
            .select("branch", "product", F.date_add(F.lit(last), F.col("day") + 1).alias("ds"), "v.own", "v.yhat"))
    days = materialize(days, "reconciled")
    levels = days.groupingSets([["branch", "product", "ds"], ["branch", "ds"], ["product", "ds"], ["ds"]], "branch", "product", "ds")
    level = (F.when(F.col("_without") == 0, "pair").when(F.col("_without") == 2, "branch")
             .when(F.col("_without") == 4, "product").otherwise("total"))
    return (levels.agg(F.grouping_id().alias("_without"), F.greatest(F.sum("own"), F.lit(0.0)).alias("base"), F.sum("yhat").alias("yhat"))
            .select(level.alias("level"), "branch", "product", "ds", "base", "yhat"))
