"""The executive report's data as one long table.

Rows ``(section, position, label, metric, amount)``: the period covered, seven
headline indicators, the top products, the ABC summary, revenue per branch
and, when a cleaning audit is given, the ten cleaning actions.

The sales are read once: they are aggregated to one row per (product,
branch, category) — a table as small as the catalogue — and every section is
computed from that, with the same formulas as the single analytics
operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.exprs import days_elapsed, measure_parts, rnd, whole_sum
from ..session import materialize
from . import analytics as an
from .cleaning import cleaning_actions

KPI_METRICS = ["revenue", "transactions", "avg_ticket", "units", "products", "branches", "days"]
ABC_METRICS = ["products", "revenue", "share_pct"]


def sales_cube(sales: DataFrame) -> DataFrame:
    """Sums and counts per (product, branch, category), null keys included."""
    exact, rest = measure_parts("quantity")
    return sales.groupBy("product", "branch", "category").agg(
        F.coalesce(F.sum("total"), F.lit(0)).cast("decimal(38,2)").alias("rev"),
        F.count(F.lit(1)).alias("tx"),
        F.count("total").alias("n_total"),
        F.sum(exact).alias("units"), F.sum(rest).alias("other_units"),
        F.min("sale_ts").alias("first_sale"),
        F.max("sale_ts").alias("last_sale"))


def _kpis(cube: DataFrame) -> DataFrame:
    return cube.agg(
        F.coalesce(F.sum("rev"), F.lit(0)).cast("double").alias("revenue"),
        F.count_distinct("product").alias("products"),
        F.coalesce(F.sum("tx"), F.lit(0)).alias("transactions"),
        F.try_divide(F.sum("rev").cast("double"), F.sum("n_total").cast("double")).alias("avg_ticket"),
        whole_sum("units", "other_units").alias("units"),
        F.count_distinct("branch").alias("branches"),
        F.count_distinct("category").alias("categories"),
        F.min("first_sale").alias("first_sale"),
        F.max("last_sale").alias("last_sale"),
    ).withColumn("days", days_elapsed("first_sale", "last_sale"))


def _rows(df: DataFrame, section: str, position: F.Column, label: F.Column, metric: F.Column,
          amount: F.Column) -> DataFrame:
    return df.select(F.lit(section).alias("section"), position.cast("int").alias("position"),
                     label.cast("string").alias("label"), metric.alias("metric"),
                     amount.cast("double").alias("amount"))


def executive_report(sales: DataFrame, audit: DataFrame | None = None, top_n: int = 10) -> DataFrame:
    cube = materialize(sales_cube(sales))
    k = _kpis(cube)
    period = k.select(F.explode(F.array(
        F.struct(F.lit(1).alias("p"), F.lit("first_sale").alias("m"), F.col("first_sale").alias("d")),
        F.struct(F.lit(2).alias("p"), F.lit("last_sale").alias("m"), F.col("last_sale").alias("d")),
    )).alias("r"))
    parts = [_rows(period, "period", F.col("r.p"), F.date_format("r.d", "dd/MM/yyyy"), F.col("r.m"),
                   F.lit(None))]
    kpi = k.select(F.explode(F.array(*[
        F.struct(F.lit(i + 1).alias("p"), F.lit(m).alias("m"), F.col(m).cast("double").alias("v"))
        for i, m in enumerate(KPI_METRICS)])).alias("r"))
    parts.append(_rows(kpi, "kpi", F.col("r.p"), F.lit(None), F.col("r.m"), F.col("r.v")))

    # Per-product revenue as a one-row-per-product "sales" input of the
    # analytics operators: they sum total per product, which is unchanged.
    per_product = (cube.where(F.col("product").isNotNull()).groupBy("product")
                   .agg(F.sum("rev").cast("decimal(38,2)").alias("total")))
    top = an.top_products(per_product, top_n)
    parts.append(_rows(top, "top_products", F.col("position"), F.col("product"), F.lit("revenue"),
                       F.col("revenue")))
    abc = an.abc_summary(an.abc_classification(per_product)).select(
        "abc_class", F.explode(F.array(*[
            F.struct(F.lit(m).alias("m"), F.col(m).cast("double").alias("v")) for m in ABC_METRICS
        ])).alias("r"))
    abc_pos = F.when(F.col("abc_class") == "A", 1).when(F.col("abc_class") == "B", 2).otherwise(3)
    parts.append(_rows(abc, "abc", abc_pos, F.col("abc_class"), F.col("r.m"), F.col("r.v")))

    br = (cube.where(F.col("branch").isNotNull()).groupBy("branch")
          .agg(rnd(F.sum("rev"), 2).alias("revenue")))
    br = br.withColumn("_pos", F.row_number().over(Window.orderBy(F.col("revenue").desc(), "branch")))
    parts.append(_rows(br, "branches", F.col("_pos"), F.col("branch"), F.lit("revenue"), F.col("revenue")))
    if audit is not None:
        acts = cleaning_actions(audit)
        parts.append(_rows(acts, "cleaning", F.col("position"), F.col("action"), F.lit("amount"),
                           F.col("amount")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
