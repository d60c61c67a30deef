"""Running sums and exact medians over orders that no single task could hold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize


def running_sums(rows: DataFrame, value: str | list[str], order: list[Column], by: list[str] | None = None) -> DataFrame:
    """Add ``running``, the sum of ``value`` up to and including each row of its
    ``by`` group, and ``whole``, the sum over the group. For a list of values, the
    columns are ``running_<value>`` and ``whole_<value>``.

    ``order`` leaves no ties within a group, and keys of ``by`` are not null. Rows
    are dealt into ranges of that order and summed within each; a range then adds
    the totals of those before it. Neither a large group nor the whole table is
    ever ordered by one task."""
    by = list(by or [])
    names = {value: ""} if isinstance(value, str) else {v: f"_{v}" for v in value}
    ranged = materialize(rows.repartitionByRange(*by, *order).withColumn("_range", F.spark_partition_id()), "ranges")
    totals = ranged.groupBy(*by, "_range").agg(*[F.sum(v).alias(f"_total{n}") for v, n in names.items()])
    earlier = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # One row per group and range.
    offsets = totals.select(*by, "_range", *[c for n in names.values() for c in (
        F.coalesce(F.sum(f"_total{n}").over(earlier), F.lit(0)).alias(f"_before{n}"),
        F.sum(f"_total{n}").over(Window.partitionBy(*by)).alias(f"whole{n}"))])
    local = Window.partitionBy(*by, "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (ranged.withColumns({f"_local{n}": F.sum(v).over(local) for v, n in names.items()})
            .join(offsets, [*by, "_range"])
            .withColumns({f"running{n}": F.col(f"_before{n}") + F.col(f"_local{n}") for n in names.values()})
            .drop("_range", *[f"{c}{n}" for n in names.values() for c in ("_before", "_local")]))


def medians(rows: DataFrame, value: str, name: str, by: list[str] | None = None, small_groups: bool = False) -> DataFrame:
    """Exact median ``name`` of the non-null values of each ``by`` group; of an
    even number of values, the mean of the middle two. Without ``by`` it is one
    row, null when there are no values.

    Rows are counted per distinct value first, so repeated values cost nothing
    beyond the scan. With ``small_groups``, such as those within one workbook, a
    task orders the distinct values of a whole group."""
    by = list(by or [])
    counts = rows.where(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count(F.lit(1)).alias("_n"))
    if small_groups:
        group = Window.partitionBy(*by)
        ranked = counts.withColumns({"whole": F.sum("_n").over(group), "running": F.sum("_n").over(group.orderBy(value))})
    else:
        ranked = running_sums(counts, "_n", [F.col(value)], by)

    def at(rank: str) -> Column:
        return F.min(F.when(F.col("running") >= F.expr(rank), F.col(value)))

    return ranked.groupBy(*by).agg((at("(whole + 1) div 2") * 0.5 + at("whole div 2 + 1") * 0.5).alias(name))
