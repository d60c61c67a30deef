"""What sales tell about the stock of each branch."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.exprs import day_of
from ..session import materialize, ship_package
from .additive_model import forecast_weights
from .demand import sparse_demand
from .forecast import MIN_POINTS, demand_series

PAIR = ["branch", "product"]


def stock_outs(sales: DataFrame) -> DataFrame:
    """Each period in which a branch had run out of a product: first_day, last_day,
    days (with a report) and back_in_stock, the next day that reports stock, null
    if there is none yet.

    A day reports on a pair if it has a sale with a known stock, and is empty if
    the smallest of them is 0 or less. Days without a report neither end a period
    nor count. Sales are first reduced to one row a day, so a pair that holds a large
    share of all sales is no larger than any other."""
    known = sales.where("branch IS NOT NULL AND product IS NOT NULL AND stock IS NOT NULL")
    days = known.groupBy(*PAIR, day_of("sale_ts").alias("day")).agg((F.min("stock") <= 0).alias("empty"))
    # Each day with stock begins a stretch; empty days follow in it.
    stretch = F.count_if(~F.col("empty")).over(Window.partitionBy(*PAIR).orderBy("day"))
    spans = days.withColumn("_stretch", stretch).groupBy(*PAIR, "_stretch").agg(
        F.min(F.when(F.col("empty"), F.col("day"))).alias("first_day"), F.max(F.when(F.col("empty"), F.col("day"))).alias("last_day"),
        F.count_if("empty").alias("days"), F.min(F.when(~F.col("empty"), F.col("day"))).alias("_stocked"))
    back = F.lead("_stocked").over(Window.partitionBy(*PAIR).orderBy("_stretch"))
    return spans.withColumn("back_in_stock", back).where("days > 0").select(*PAIR, "first_day", "last_day", "days", "back_in_stock")


def forecast_so_far(series: pd.DataFrame, last: np.datetime64, horizon: int) -> np.ndarray:
    """Forecast units of the days after ``last``, each added to those before it,
    from the units (y) of a series' days (ds); days without a row had no sales."""
    days = series["ds"].to_numpy("datetime64[D]")
    past = np.arange(days.min(), last + 1)
    units = np.zeros(len(past))
    units[(days - past[0]).astype(int)] = series["y"].fillna(0.0)
    return np.cumsum(np.maximum(forecast_weights(past, horizon) @ units, 0.0))


def restock_plan(sales: DataFrame, horizon: int = 30) -> DataFrame:
    """What each branch must reorder of each product for the ``horizon`` days after
    the last sale: branch, product, stock, demand, order_units, run_out and status.

    Stock is the smallest one that a pair's latest day with a known stock reports.
    Demand is a seasonal forecast of the pair's daily units. Pairs sold on fewer than
    10 days, and those whose forecast fails, get their usual rate of sales instead,
    and the status says so. A pair whose stock is unknown has no order. Sales without
    a branch or product are left out."""
    ship_package(sales.sparkSession)
    sales = sales.where("branch IS NOT NULL AND product IS NOT NULL")
    last = sales.agg(F.max(day_of("sale_ts"))).first()[0]
    stock = (sales.where("stock IS NOT NULL").groupBy(*PAIR, day_of("sale_ts").alias("day")).agg(F.min("stock").alias("stock"))
             .groupBy(*PAIR).agg(F.max_by("stock", "day").alias("stock")))
    usual = materialize(sparse_demand(sales).select(*PAIR, "points", "daily_demand"), "usual")

    def fit(series: pd.DataFrame) -> pd.DataFrame:
        row = {k: series[k].iloc[0] for k in PAIR} | {"so_far": None, "status": "ok"}
        try:
            so_far = forecast_so_far(series, np.datetime64(last), horizon)
            if not np.isfinite(so_far).all():
                raise ArithmeticError("forecast is not finite")
            row["so_far"] = so_far
        except Exception as problem:  # one failed fit must not stop the other pairs
            row["status"] = f"failed: {problem}"
        return pd.DataFrame([row])

    # A series has one row a day, however many sales the pair has.
    fitted = (demand_series(sales, by=PAIR).join(usual.where(F.col("points") >= MIN_POINTS).select(*PAIR), PAIR, "left_semi")
              .groupBy(*PAIR).applyInPandas(fit, "branch string, product string, so_far array<double>, status string"))
    at_usual_rate = F.transform(F.sequence(F.lit(1), F.lit(horizon)), lambda n: n * F.col("daily_demand"))
    # Days on which the stock still covers the demand so far.
    covered = F.size(F.filter("so_far", lambda units: units <= F.col("stock")))
    return (usual.join(fitted, PAIR, "left").join(stock, PAIR, "left")
            .withColumn("so_far", F.coalesce("so_far", at_usual_rate)).withColumn("demand", F.element_at("so_far", -1))
            .select(*PAIR, "stock", "demand", F.greatest(F.ceil(F.col("demand") - F.col("stock")), F.when(F.col("stock").isNotNull(), 0)).alias("order_units"),
                    F.when(F.col("stock").isNotNull() & (covered < horizon), F.date_add(F.lit(last), covered + 1)).alias("run_out"),
                    F.coalesce("status", F.lit(f"fewer than {MIN_POINTS} points")).alias("status")))
