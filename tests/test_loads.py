"""Loading clean sales into a warehouse folder and reading them back."""

from __future__ import annotations

import hashlib
import tempfile
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tendero.operators import cleaning as cl
from tendero.operators import warehouse as wo
from tendero.schema import CLEAN_SALES
from tendero.session import materialize
from tendero.sources.warehouse import Warehouse, read_star, read_star_period

from . import fixtures as fx

T0 = datetime(2026, 1, 1, 12, 0)


def clean_rows(spark, rows):
    """Clean sales from short tuples (file_id, row_pos, sale_id, day, branch,
    product, category, quantity, price, payment)."""
    data = [(f, r, sid, datetime.fromisoformat(d), b, p, c, q, pr,
             None if pr is None else Decimal(str(round(q * pr, 2))), 10.0, pay, None)
            for f, r, sid, d, b, p, c, q, pr, pay in rows]
    return spark.createDataFrame(data, CLEAN_SALES)


BATCH = [
    (1, 1, "A1", "2025-01-03", "Nova Centro", "Leche 400G", "Lácteos", 2.0, 4.0, "Efectivo"),
    (1, 2, "A2", "2025-01-04", "Nova Lomas", "Pan", "Panadería", 1.0, 2.5, "Tarjeta"),
    (1, 3, None, "2025-01-04", "Nova Lomas", "Pan", "Panadería", 1.0, 2.5, "Tarjeta"),
    (1, 4, None, "2025-01-04", "Nova Lomas", "Pan", "Panadería", 1.0, 2.5, "Tarjeta"),
    (1, 5, "A5", "2025-01-05", "Nova Centro", "Leche 400G", "Bebidas", 1.0, 4.0, "Yape"),
    (1, 6, "A6", "2025-01-06", None, "Pan", "Panadería", 1.0, 2.5, None),
    (1, 7, "A1", "2025-01-03", "Nova Centro", "Leche 400G", "Lácteos", 9.0, 4.0, "Efectivo"),
]


def table_rows(wh, name, *cols):
    df = wh.table(name)
    return sorted(tuple(r) for r in df.select(*(cols or df.columns)).collect())


def test_initial_load(spark, workdir):
    wh = Warehouse(spark, workdir)
    res = wo.star_initial_load(wh, clean_rows(spark, BATCH))
    assert res.counts == {"branches": 2, "categories": 3, "products": 2, "payments": 3,
                          "dates": 3, "input_rows": 6}
    assert table_rows(wh, "dim_branch") == [(1, "Nova Centro", "Centro"), (2, "Nova Lomas", "Lomas")]
    # Leche 400G was first seen under Lácteos; the later Bebidas row changes nothing.
    prods = dict(table_rows(wh, "dim_product", "name", "category_id"))
    cats = dict(table_rows(wh, "dim_category", "name", "category_id"))
    assert prods["Leche 400G"] == cats["Lácteos"]
    sales = {r["sale_id"]: r for r in read_star(wh).collect()}
    assert len(sales) == 5  # A1 once (first by lineage), A2, A5, two generated ids
    assert sales["A1"]["quantity"] == 2.0
    assert sales["A5"]["category"] == "Lácteos"
    assert all(s["sale_ts"].time() == datetime.min.time() for s in sales.values())
    rejected = [tuple(r) for r in res.rejects.collect()]
    assert rejected == [(1, 6, "branch,payment_method")]


def test_repeated_load_appends_nothing(spark, workdir):
    wh = Warehouse(spark, workdir)
    batch = clean_rows(spark, BATCH)
    first = wo.star_incremental_load(wh, batch, "f.xlsx", T0)
    dims = {n: table_rows(wh, n) for n in ("dim_branch", "dim_product", "dim_category", "dim_payment")}
    second = wo.star_incremental_load(wh, batch, "f.xlsx", T0)
    assert first.new_rows == 5 and second.new_rows == 0
    hist = table_rows(wh, "load_history", "load_id", "new_rows", "period_start", "period_end",
                      "branches", "categories", "products")
    # The period and distinct counts describe the whole batch, rejected row included.
    assert hist == [(1, 5, date(2025, 1, 3), date(2025, 1, 6), 2, 3, 2),
                    (2, 0, date(2025, 1, 3), date(2025, 1, 6), 2, 3, 2)]
    assert {n: table_rows(wh, n) for n in dims} == dims
    assert wh.table("fact_sales").count() == 5


def test_generated_ids_are_stable_and_distinct(spark):
    ids = wo.assign_sale_id(clean_rows(spark, BATCH)).where("row_pos IN (3, 4)").orderBy("row_pos").collect()
    want = [hashlib.md5(f"2025-01-04|Nova Lomas|Pan|1.0|{n}".encode()).hexdigest()[:24] for n in (1, 2)]
    assert [r["sale_id"] for r in ids] == want


def test_stored_category_wins_across_loads(spark, workdir):
    wh = Warehouse(spark, workdir)
    wo.star_incremental_load(wh, clean_rows(spark, BATCH[:1]), "a", T0)
    later = [(2, 1, "B1", "2025-02-01", "Nova Centro", "Leche 400G", "Bebidas", 1.0, 4.0, "Efectivo")]
    wo.star_incremental_load(wh, clean_rows(spark, later), "b", T0)
    cats = {r["sale_id"]: r["category"] for r in read_star(wh).collect()}
    assert cats == {"A1": "Lácteos", "B1": "Lácteos"}


def test_reload_includes_other_loads(spark, workdir):
    wh = Warehouse(spark, workdir)
    wo.star_incremental_load(wh, clean_rows(spark, BATCH[:2]), "a", T0)
    other = [(2, 1, "B1", "2025-01-03", "Nova Lomas", "Pan", "Panadería", 3.0, 2.5, "Yape")]
    res = wo.star_incremental_load(wh, clean_rows(spark, other), "b", T0)
    start, end = wo.load_period(wh.table("load_history"), res.load_id)
    got = {r["sale_id"] for r in read_star_period(wh, start, end).collect()}
    assert got == {"A1", "B1"}


def test_stored_snapshot_is_read_not_written(spark, workdir, sf0001):
    wh = Warehouse(spark, workdir, sf0001)
    stored = wh.table("fact_sales").count()
    row = wh.table("fact_sales").select("sale_id").first()["sale_id"]
    batch = [(1, 1, row, "2024-06-01", "Nova Centro", "Pan Nuevo", "Panadería", 1.0, 3.0, "Efectivo"),
             (1, 2, "NEW1", "2024-06-01", "Nova Centro", "Pan Nuevo", "Panadería", 1.0, 3.0, "Efectivo")]
    res = wo.star_incremental_load(wh, clean_rows(spark, batch), "x", T0)
    assert res.new_rows == 1
    assert wh.table("fact_sales").count() == stored + 1
    assert res.load_id == Warehouse(spark, None, sf0001).table("load_history").agg(F.max("load_id")).first()[0] + 1


class StopAfter(Warehouse):
    """A warehouse whose writes stop (as a crash would) after ``n`` appends."""

    def __init__(self, spark, root, stored, n):
        super().__init__(spark, root, stored)
        self.left = n

    def append(self, name, df):
        if self.left == 0:
            raise RuntimeError("stopped")
        self.left -= 1
        super().append(name, df)


@pytest.mark.parametrize("n", [0, 2, 5, 6, 7])
def test_resume_after_a_stop_equals_one_load(spark, tmp_path, sf0001, n):
    batch = clean_rows(spark, BATCH + [
        (1, 8, "C1", "2024-06-02", "Nova Sur", "Queso", "Lácteos", 1.0, 9.0, "Cripto")])
    whole = Warehouse(spark, str(tmp_path / "whole"), sf0001)
    ref = wo.star_incremental_load(whole, batch, "f", T0)
    broken = StopAfter(spark, str(tmp_path / "broken"), sf0001, n)
    with pytest.raises(RuntimeError):
        wo.star_incremental_load(broken, batch, "f", T0)
    resumed = Warehouse(spark, str(tmp_path / "broken"), sf0001)
    res = wo.star_incremental_load(resumed, batch, "f", T0)
    assert res.new_rows == ref.new_rows
    for name in ("dim_branch", "dim_category", "dim_product", "dim_payment", "dim_date", "fact_sales"):
        assert table_rows(resumed, name) == table_rows(whole, name), name
    assert table_rows(resumed, "load_history") == table_rows(whole, "load_history")


def test_rows_are_dealt_before_the_first_of_an_id_is_taken(spark):
    rows = spark.createDataFrame([("a", 1, 2, 5.0), ("a", 1, 1, 7.0), (None, 1, 3, 1.0)],
                                 "sale_id string, file_id long, row_pos long, quantity double")
    first = wo.first_per_id(rows, carry=["quantity"])
    assert [tuple(r) for r in first.collect()] == [("a", 1, 1, 7.0)]
    plan = first._jdf.queryExecution().sparkPlan().toString()
    # Plans list the first step last.
    assert plan.rindex("Exchange hashpartitioning") > plan.rindex("Aggregate"), plan


def test_new_facts_are_dealt_by_sale_id_once(spark, tmp_path, monkeypatch):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wo.star_incremental_load(wh, clean_rows(spark, BATCH[:2]), "f", T0)
    plans, append = [], wh.append

    def explained(name, df):
        if name == "fact_sales":
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        append(name, df)

    monkeypatch.setattr(wh, "append", explained)
    small = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        res = wo.star_incremental_load(wh, clean_rows(spark, BATCH), "g", T0)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", small)
    assert res.new_rows == 3
    # Once for the batch and once for the stored ids.
    assert plans[0].count("Exchange hashpartitioning(sale_id") == 2, plans[0]


def test_members_of_all_dimensions_are_numbered_in_one_pass(spark):
    batch = clean_rows(spark, BATCH).withColumn("_load", F.col("row_pos").cast("int"))
    stored = {kind: spark.createDataFrame([(7, "Pan" if kind == "product" else None)], f"{key} long, name string")
              for kind, key in wo.DIMENSION_IDS.items()}
    new = wo.new_members(wo.batch_members(batch), stored)
    assert sorted(tuple(r) for r in new.drop("category").collect()) == [
        ("branch", "Nova Centro", 8), ("branch", "Nova Lomas", 9),
        ("category", "Bebidas", 10), ("category", "Lácteos", 8), ("category", "Panadería", 9),
        ("payment", "Efectivo", 8), ("payment", "Tarjeta", 9), ("payment", "Yape", 10),
        ("product", "Leche 400G", 8)]


def test_members_without_first_rows_are_the_same_names(spark):
    clean = cl.clean_sales(fx.raw(spark), fx.aliases(spark)).rows
    whole, names = wo.batch_members(clean), wo.batch_members(clean, first_rows=False)
    assert names.schema["first"].dataType == whole.schema["first"].dataType
    assert names.where("first IS NOT NULL").count() == 0 < whole.where("first IS NOT NULL").count()
    assert sorted(map(tuple, names.drop("first").collect())) == sorted(map(tuple, whole.drop("first").collect()))


def test_tables_between_steps_take_little_room(spark):
    # Made-up names that repeat their beginnings, as products do.
    df = spark.range(20_000).selectExpr("id", "concat('Product of the north ', id * 7919 % 20011) AS name").coalesce(1)
    plain = tempfile.mkdtemp(prefix="tendero-test-") + "/plain"
    df.write.option("compression", "snappy").parquet(plain)

    def size(folder):
        return sum(f.stat().st_size for f in Path(folder).glob("*.parquet"))

    kept = materialize(df)
    assert sorted(map(tuple, kept.collect())) == sorted(map(tuple, df.collect()))
    written = sum(Path(f.removeprefix("file://")).stat().st_size for f in kept.inputFiles())
    assert written < 0.8 * size(plain)
