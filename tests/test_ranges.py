"""Running sums and medians over several ranges, against plain Python."""

from __future__ import annotations

from statistics import median

from pyspark.sql import functions as F

from tendero.operators.ranges import medians, running_sums

# One large group, ties, an even and an odd number of values, and only nulls.
VALUES = ([("a", float(n % 40)) for n in range(301)] + [("b", 1.0), ("b", 4.0), ("b", 4.0), ("b", 9.5)]
          + [("c", -2.5), ("c", None), ("d", None)])


def test_medians_of_groups_and_of_all(spark, many_ranges):
    rows = spark.createDataFrame(VALUES, "k string, v double")
    want = {k: median(v for g, v in VALUES if g == k and v is not None) for k in "abc"}
    assert {r["k"]: r["m"] for r in medians(rows, "v", "m", ["k"]).collect()} == want
    assert medians(rows, "v", "m").first()["m"] == median(v for _, v in VALUES if v is not None)
    assert medians(rows.where("k = 'd'"), "v", "m").collect() == [(None,)]


def test_running_sums_over_ranges(spark, many_ranges):
    rows = spark.range(1000).select((F.col("id") * 7 % 1000).alias("n"))
    got = running_sums(rows, "n", [F.col("n").desc()]).orderBy(F.col("n").desc()).collect()
    total, whole = 0, sum(range(1000))
    for r, n in zip(got, range(999, -1, -1), strict=True):
        total += n
        assert tuple(r[c] for c in ("n", "running", "whole")) == (n, total, whole)


def test_medians_of_small_groups_equal_those_of_large_ones(spark, many_ranges):
    rows = spark.createDataFrame([(g, float(v * v % 17)) for g in range(5) for v in range(g * 7)] + [(9, None)], "g int, v double")
    small, large = (sorted(map(tuple, medians(rows, "v", "m", ["g"], small_groups=s).collect())) for s in (True, False))
    assert small == large and len(small) == 4
