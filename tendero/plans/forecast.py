"""Forecasting jobs over the sales stored in a warehouse folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import demand as de
from ..operators import forecast as fo
from ..operators import inventory as inv
from ..operators import reconcile as rc
from ..session import scratch_dir
from ..sinks import write_table
from .analytics import STAR_SALES_SQL, star_sales


def demand_series(spark: SparkSession, folder: str, grain: str = "daily",
                  product: str | None = None) -> DataFrame:
    return fo.demand_series(star_sales(spark, folder), grain, ["product"], product).orderBy("product", "ds")


def forecast_eligibility(spark: SparkSession, folder: str) -> DataFrame:
    return fo.forecast_eligibility(fo.demand_series(star_sales(spark, folder)))


HORIZON_RANGE = (7, 90)


def _check_horizon(horizon: int) -> None:
    if not HORIZON_RANGE[0] <= horizon <= HORIZON_RANGE[1]:
        raise ValueError(f"horizon must be between {HORIZON_RANGE[0]} and {HORIZON_RANGE[1]} days")


def forecast_demand(spark: SparkSession, folder: str, horizon: int = 30,
                    product: str | None = None, out: str | None = None) -> DataFrame:
    """Daily forecast of every eligible product (or of one), ``horizon`` days
    ahead (7 to 90). The forecast and a status for every product (ok, or why it
    has none) are written to ``<out>/forecast`` and ``<out>/status``."""
    _check_horizon(horizon)
    out = out or scratch_dir(spark, "forecast")
    series = fo.demand_series(star_sales(spark, folder), product=product)
    found = fo.forecast_demand(series, ["product"], horizon)
    write_table(found.status, f"{out}/status")
    write_table(found.forecast, f"{out}/forecast")
    return spark.read.parquet(f"{out}/forecast")


def forecast_all_products(spark: SparkSession, folder: str, horizon: int = 30) -> DataFrame:
    """The whole forecasting run for every product: series, eligibility,
    fit, future rows, in-sample errors and the horizon summary, as one row
    per product (status says why a product has no forecast)."""
    series = fo.demand_series(star_sales(spark, folder))
    res = fo.forecast_demand(series, ["product"], horizon)
    metrics = fo.forecast_metrics(series, res.forecast)
    summary = fo.forecast_summary(series, res.forecast, ["product"], horizon)
    future = (fo.forecast_future(series, res.forecast)
              .groupBy("product").agg(F.sum("prediction").alias("future_units")))
    elig = fo.forecast_eligibility(series)
    return (elig.join(res.status.select("product", "status"), "product", "left")
            .join(metrics.withColumnRenamed("points", "fitted_points"), "product", "left")
            .join(summary, "product", "left")
            .join(future, "product", "left")
            .orderBy("product"))


def forecast_branch_product(spark: SparkSession, folder: str, horizon: int = 30) -> DataFrame:
    series = fo.demand_series(star_sales(spark, folder), "daily", ["branch", "product"])
    return fo.forecast_demand(series, ["branch", "product"], horizon).forecast


def forecast_backtest(spark: SparkSession, folder: str, window: int = 30) -> DataFrame:
    return fo.forecast_backtest(fo.demand_series(star_sales(spark, folder)), ["product"], window)


def forecast_total_demand(spark: SparkSession, folder: str, horizon: int = 30) -> DataFrame:
    """Total daily demand over all sales (null products included)."""
    series = fo.demand_series(star_sales(spark, folder), "daily", [])
    return fo.forecast_demand(series, [], horizon).forecast


def forecast_selection(spark: SparkSession, folder: str, product: str | None = None, grain: str = "weekly",
                       horizon: int = 30, out: str | None = None) -> DataFrame:
    """Forecast one product, or all sales together, by day, week or month:
    observed periods with their demand ``y``, then those of the next
    ``horizon`` days (7 to 90). The status is written to ``<out>/status``; it
    says why a short series has no rows."""
    _check_horizon(horizon)
    series = fo.demand_series(star_sales(spark, folder), grain, [], product)
    found = fo.forecast_demand(series, [], horizon, grain)
    # A product without any sale has a status too.
    status = found.status.agg(F.coalesce(F.max("points"), F.lit(0)).alias("points"), F.coalesce(F.max("status"), F.lit(fo.SHORT_REASON)).alias("status"))
    write_table(status, f"{out or scratch_dir(spark, 'forecast')}/status")
    return found.forecast.join(series, "ds", "left").select("ds", "y", "yhat", "yhat_lower", "yhat_upper")


def forecast_by_grain(spark: SparkSession, folder: str, grain: str = "weekly", horizon: int = 30) -> DataFrame:
    series = fo.demand_series(star_sales(spark, folder), grain)
    return fo.forecast_demand(series, ["product"], horizon, grain).forecast


def sparse_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Daily demand of every branch and product, however rare its sales."""
    return de.sparse_demand(star_sales(spark, folder))


def demand_shifts(spark: SparkSession, folder: str, strictness: float = 3.0) -> DataFrame:
    """Weeks in which a product's demand moved to a lasting new level."""
    return de.demand_shifts(star_sales(spark, folder), strictness)


def reconciled_forecast(spark: SparkSession, folder: str, horizon: int = 30) -> DataFrame:
    """Daily forecasts per branch and product, per branch, per product and in
    total that add up, ``horizon`` days ahead (7 to 90)."""
    _check_horizon(horizon)
    return rc.reconciled_forecast(star_sales(spark, folder), horizon)


def restock_plan(spark: SparkSession, folder: str, horizon: int = 30, out: str | None = None) -> DataFrame:
    """What each branch must reorder for the next ``horizon`` days (7 to 90).
    The plan, with a status for every branch and product, is written to ``out``."""
    _check_horizon(horizon)
    out = out or scratch_dir(spark, "restock")
    write_table(inv.restock_plan(star_sales(spark, folder), horizon), out)
    return spark.read.parquet(out).drop("status")


# -- SQL stating the same results, for DuckDB over the stored tables ----------

DEMAND_SERIES_SQL = f"""WITH {STAR_SALES_SQL}
SELECT product, CAST(sale_ts AS DATE) AS ds, CAST(SUM(CAST(quantity AS DECIMAL(28,9))) AS DOUBLE) AS y
FROM star WHERE product IS NOT NULL GROUP BY 1, 2"""

FORECAST_ELIGIBILITY_SQL = f"""WITH s AS ({DEMAND_SERIES_SQL})
SELECT product, COUNT(*) AS points, COUNT(*) >= 10 AS eligible,
       CASE WHEN COUNT(*) < 10 THEN 'fewer than 10 points' END AS reason
FROM s GROUP BY product"""
