"""Analytics over a clean sales table (the ten sales columns).

Every operator is one aggregation: partial aggregates run before the
shuffle, so a product holding a large share of the rows costs no more than
any other. Money is summed as decimals and returned as doubles; rounding is
half to even at the stated places. Rows with a null key are left out of a
breakdown but still count in the headline indicators.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.exprs import (
    day_of, days_elapsed, exact_sum, measure_parts, money_mean, money_sum, rnd, week_start, whole_sum,
)
from .ranges import running_sums

GRAINS = ("daily", "weekly", "monthly")
ABC_LIMITS = (80, 95)


def kpis(sales: DataFrame) -> DataFrame:
    """One unrounded row of headline indicators.

    revenue (0 when no totals), distinct products, transactions (rows),
    avg_ticket (mean of non-null totals), units (summed quantity truncated, null
    beyond the range of a bigint),
    distinct branches and categories, first and last sale, and whole days
    elapsed between them. Empty input gives zero counts and null dates."""
    return sales.agg(
        money_sum("total").alias("revenue"),
        F.count_distinct("product").alias("products"),
        F.count(F.lit(1)).alias("transactions"),
        money_mean("total").alias("avg_ticket"),
        whole_sum(*measure_parts("quantity")).alias("units"),
        F.count_distinct("branch").alias("branches"),
        F.count_distinct("category").alias("categories"),
        F.min("sale_ts").alias("first_sale"),
        F.max("sale_ts").alias("last_sale"),
    ).withColumn("days", days_elapsed("first_sale", "last_sale"))


def _product_revenue(sales: DataFrame) -> DataFrame:
    return (sales.where(F.col("product").isNotNull())
            .groupBy("product")
            .agg(F.coalesce(F.sum("total"), F.lit(0)).alias("rev_dec")))


def abc_classification(sales: DataFrame, limits: tuple[float, float] = ABC_LIMITS) -> DataFrame:
    """Pareto classes by cumulative share of revenue.

    Products are ordered by revenue descending, ties by name; the running
    share includes the product itself, so a leader above the A limit is B or
    C. Classes use the exact (decimal) running sums, then revenue and both
    shares are rounded to 2 places. A zero grand total gives null shares and
    class C.

    The running sum is over products, never over sales, and over ranges of
    them, so a catalogue of any size is ranked by many tasks."""
    a_lim, b_lim = limits
    ranked = running_sums(_product_revenue(sales), "rev_dec", [F.col("rev_dec").desc(), F.col("product").asc()])
    grand = F.col("whole")
    cum100 = F.col("running") * 100

    def within(limit: float) -> F.Column:
        bound = grand * F.lit(limit)
        return F.when(grand > 0, cum100 <= bound).when(grand < 0, cum100 >= bound).otherwise(F.lit(False))

    pct = lambda c: F.try_divide(c.cast("double") * 100.0, F.when(grand != 0, grand.cast("double")))
    return ranked.select(
        "product",
        rnd("rev_dec", 2).alias("revenue"),
        rnd(pct(F.col("rev_dec")), 2).alias("share_pct"),
        rnd(pct(F.col("running")), 2).alias("cumulative_pct"),
        F.when(within(a_lim), "A").when(within(b_lim), "B").otherwise("C").alias("abc_class"),
    ).orderBy(F.col("revenue").desc(), "product")


def abc_summary(abc: DataFrame) -> DataFrame:
    """Products, revenue and share per class present, summing the already
    rounded values (so shares need not total exactly 100)."""
    return (abc.groupBy("abc_class")
            .agg(F.count(F.lit(1)).alias("products"),
                 rnd(F.sum(F.col("revenue").cast("decimal(38,2)")), 2).alias("revenue"),
                 rnd(F.sum(F.col("share_pct").cast("decimal(38,2)")), 2).alias("share_pct"))
            .orderBy("abc_class"))


def product_rotation(sales: DataFrame) -> DataFrame:
    """Units sold per day of the whole sales period, per product.

    The period is whole days from the first to the last sale of the whole
    input (null products included), at least 1; it is one scalar subquery,
    not a join. Stock does not enter the ratio."""
    span = sales.agg(
        F.greatest(F.coalesce(days_elapsed(F.min("sale_ts"), F.max("sale_ts")), F.lit(1)), F.lit(1))
    ).scalar()
    per = (sales.where(F.col("product").isNotNull())
           .groupBy("product")
           .agg(F.count(F.lit(1)).alias("transactions"),
                exact_sum("quantity").alias("units"),
                money_sum("total").alias("revenue_raw"),
                F.avg("stock").alias("avg_stock_raw")))
    return (per.select(
        "product", "transactions", "units",
        rnd("revenue_raw", 2).alias("revenue"),
        rnd("avg_stock_raw", 1).alias("avg_stock"),
        rnd(F.col("units") / span.cast("double"), 2).alias("daily_rotation"),
    ).orderBy(F.col("daily_rotation").desc(), "product"))


def top_products(sales: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products with most revenue, ties by name, numbered 1..n.
    The limit runs as a top-k per partition before a single small merge."""
    top = (_product_revenue(sales)
           .orderBy(F.col("rev_dec").desc(), F.col("product").asc())
           .limit(n))
    w = Window.orderBy(F.col("rev_dec").desc(), F.col("product").asc())
    return top.select(F.row_number().over(w).cast("int").alias("position"), "product",
                      rnd("rev_dec", 2).alias("revenue")).orderBy("position")


def top_rotation(rotation: DataFrame, n: int = 30) -> DataFrame:
    """The ``n`` fastest-rotating products, ranked on the rounded rotation,
    ties by name."""
    order = [F.col("daily_rotation").desc(), F.col("product").asc()]
    top = rotation.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
        "product", "daily_rotation", "units", "transactions", "revenue", "avg_stock",
    ).orderBy("position")


def sales_by_branch(sales: DataFrame) -> DataFrame:
    return (sales.where(F.col("branch").isNotNull())
            .groupBy("branch")
            .agg(money_sum("total").alias("rev"), F.count(F.lit(1)).alias("transactions"),
                 money_mean("total").alias("avg"))
            .select("branch", rnd("rev", 2).alias("revenue"), "transactions",
                    rnd("avg", 2).alias("avg_ticket"))
            .orderBy(F.col("revenue").desc(), "branch"))


def sales_by_category(sales: DataFrame) -> DataFrame:
    return (sales.where(F.col("category").isNotNull())
            .groupBy("category")
            .agg(money_sum("total").alias("rev"), exact_sum("quantity").alias("u"),
                 F.count_distinct("product").alias("products"))
            .select("category", rnd("rev", 2).alias("revenue"),
                    rnd(F.coalesce(F.col("u"), F.lit(0.0)), 2).alias("units"), "products")
            .orderBy(F.col("revenue").desc(), "category"))


def sales_by_payment(sales: DataFrame) -> DataFrame:
    """Share of revenue per payment method, taken from unrounded group
    revenues over the (few) group rows."""
    per = (sales.where(F.col("payment_method").isNotNull())
           .groupBy("payment_method")
           .agg(F.count(F.lit(1)).alias("transactions"),
                F.coalesce(F.sum("total"), F.lit(0)).alias("rev")))
    all_rev = F.sum("rev").over(Window.partitionBy())
    return (per.select(
        "payment_method", "transactions", rnd("rev", 2).alias("revenue"),
        rnd(F.try_divide(F.col("rev").cast("double") * 100.0,
                         F.when(all_rev != 0, all_rev.cast("double"))), 2).alias("share_pct"))
        .orderBy(F.col("revenue").desc(), "payment_method"))


def share_of_total(sales: DataFrame) -> DataFrame:
    """Branch share of revenue and payment-method share of transactions, as
    ``(dimension, member, amount, share_pct)`` rows."""
    branch = (sales.where(F.col("branch").isNotNull()).groupBy(F.col("branch").alias("member"))
              .agg(F.coalesce(F.sum("total"), F.lit(0)).cast("decimal(38,2)").alias("amt"))
              .withColumn("dimension", F.lit("branch")))
    pay = (sales.where(F.col("payment_method").isNotNull())
           .groupBy(F.col("payment_method").alias("member"))
           .agg(F.count(F.lit(1)).cast("decimal(38,2)").alias("amt"))
           .withColumn("dimension", F.lit("payment_method")))
    both = branch.unionByName(pay)
    tot = F.sum("amt").over(Window.partitionBy("dimension"))
    return (both.select(
        "dimension", "member", rnd("amt", 2).alias("amount"),
        rnd(F.try_divide(F.col("amt").cast("double") * 100.0,
                         F.when(tot != 0, tot.cast("double"))), 2).alias("share_pct"))
        .orderBy("dimension", F.col("amount").desc(), "member"))


def _period_measures() -> list[F.Column]:
    return [
        money_sum("total").alias("rev"),
        F.count(F.lit(1)).alias("transactions"),
        exact_sum("quantity").alias("u"),
    ]


def _finish(df: DataFrame, *keys: str) -> DataFrame:
    return df.select(*keys, rnd("rev", 2).alias("revenue"), "transactions",
                     rnd(F.coalesce(F.col("u"), F.lit(0.0)), 2).alias("units"))


def sales_daily(sales: DataFrame) -> DataFrame:
    per = sales.groupBy(day_of("sale_ts").alias("period")).agg(*_period_measures())
    return _finish(per.where(F.col("period").isNotNull()), "period").orderBy("period")


def sales_weekly(sales: DataFrame) -> DataFrame:
    per = (sales.groupBy(week_start("sale_ts").alias("week_start")).agg(*_period_measures())
           .where(F.col("week_start").isNotNull()))
    label = F.concat_ws("/", F.date_format("week_start", "yyyy-MM-dd"),
                        F.date_format(F.date_add("week_start", 6), "yyyy-MM-dd"))
    return _finish(per.withColumn("period", label), "period", "week_start").orderBy("week_start")


def sales_monthly(sales: DataFrame) -> DataFrame:
    per = (sales.groupBy(F.date_format("sale_ts", "yyyy-MM").alias("period")).agg(*_period_measures())
           .where(F.col("period").isNotNull()))
    return _finish(per, "period").orderBy("period")


def sales_by_period(sales: DataFrame, grain: str = "monthly") -> DataFrame:
    """Revenue, transactions and units per day, week or month with sales."""
    if grain not in GRAINS:
        raise ValueError(f"unknown grain {grain!r}; expected one of {GRAINS}")
    return {"daily": sales_daily, "weekly": sales_weekly, "monthly": sales_monthly}[grain](sales)


def branch_category_matrix(sales: DataFrame) -> DataFrame:
    """Revenue with branches as rows and categories as columns; a missing
    cell is 0; 2 places; no margins. The column list is the distinct
    categories (a small set) found by the pivot."""
    cats = sorted(r[0] for r in sales.where(F.col("category").isNotNull())
                  .select("category").distinct().collect())
    piv = (sales.where(F.col("branch").isNotNull() & F.col("category").isNotNull())
           .groupBy("branch").pivot("category", cats)
           .agg(F.coalesce(F.sum("total"), F.lit(0))))
    return piv.select("branch", *[rnd(F.coalesce(F.col(f"`{c.replace('`', '``')}`"), F.lit(0)), 2).alias(c) for c in cats]).orderBy("branch")


def filter_sales(sales: DataFrame, start: date | str | None = None, end: date | str | None = None,
                 branches: Sequence[str] | None = None,
                 categories: Sequence[str] | None = None) -> DataFrame:
    """Keep rows passing every active filter. The date range (both ends
    inclusive, any time on the end date counts) is active only when both
    ends are given; a list only when non-empty. Null keys fail an active
    list."""
    out = sales
    if start is not None and end is not None:
        lo = F.lit(str(start)).cast("date").cast("timestamp_ntz")
        hi = F.date_add(F.lit(str(end)).cast("date"), 1).cast("timestamp_ntz")
        out = out.where((F.col("sale_ts") >= lo) & (F.col("sale_ts") < hi))
    if branches:
        out = out.where(F.col("branch").isin(list(branches)))
    if categories:
        out = out.where(F.col("category").isin(list(categories)))
    return out


def filter_domains(sales: DataFrame) -> DataFrame:
    """The values a filter offers, as ``(field, item)`` rows: distinct
    branches, categories and products, first and last date and year."""
    members = (sales.select("branch", "category", "product")
               .unpivot([], ["branch", "category", "product"], "field", "item")
               .where(F.col("item").isNotNull())
               .distinct())
    bounds = sales.agg(F.min(day_of("sale_ts")).alias("lo"), F.max(day_of("sale_ts")).alias("hi"))
    edge = bounds.select(
        F.explode(F.array(
            F.struct(F.lit("first_date").alias("field"), F.date_format("lo", "yyyy-MM-dd").alias("item")),
            F.struct(F.lit("last_date").alias("field"), F.date_format("hi", "yyyy-MM-dd").alias("item")),
            F.struct(F.lit("first_year").alias("field"), F.year("lo").cast("string").alias("item")),
            F.struct(F.lit("last_year").alias("field"), F.year("hi").cast("string").alias("item")),
        )).alias("r")).select("r.field", "r.item").where(F.col("item").isNotNull())
    return members.unionByName(edge).orderBy("field", "item")


def _long_form(table: DataFrame, analysis: str) -> DataFrame:
    """One row per metric of each member, the member being the first column."""
    member, *metrics = table.columns
    text = {name for name, kind in table.dtypes if kind == "string"}
    cells = [F.struct(F.lit(m).alias("metric"),
                      (F.col(m) if m in text else F.lit(None).cast("string")).alias("label"),
                      (F.lit(None) if m in text else F.col(m)).cast("double").alias("amount")) for m in metrics]
    return table.select(F.lit(analysis).alias("analysis"), F.col(member).cast("string").alias("member"),
                        F.inline(F.array(*cells)))


def dashboard(sales: DataFrame) -> DataFrame:
    """Every breakdown of a sales table as ``(analysis, member, metric, label,
    amount)`` rows. ``sales`` is read once per breakdown, so pass a stored
    table."""
    parts = [_long_form(breakdown(sales), breakdown.__name__)
             for breakdown in (sales_monthly, sales_daily, sales_by_branch, sales_by_category, sales_by_payment,
                               abc_classification, product_rotation)]
    return reduce(DataFrame.unionByName, parts)
