"""The star-schema warehouse kept as parquet tables in a folder.

A warehouse may start from a stored, read-only state (tables saved as
``<name>.parquet`` by earlier loads) and grows by appends that this engine
writes under its own folder. Reading a table returns both parts, so a load
never copies or rewrites what was stored before. Facts written here are
partitioned by ``sale_month`` so period reads prune whole months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ..schema import FACT_SALES, WAREHOUSE_SCHEMAS
from .tables import table_path

DIMENSIONS = ["dim_branch", "dim_category", "dim_product", "dim_payment", "dim_date"]


def sale_month(date_col: str = "sale_date") -> F.Column:
    return F.date_format(F.col(date_col), "yyyy-MM")


class Warehouse:
    """Tables of one warehouse: ``stored`` (optional, read-only) plus the
    parts appended under ``root``."""

    def __init__(self, spark: SparkSession, root: str | None, stored: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/") if root else None
        self.stored = stored.rstrip("/") if stored else None

    # -- reading -----------------------------------------------------------
    def _stored_part(self, name: str) -> DataFrame | None:
        if not self.stored:
            return None
        schema = WAREHOUSE_SCHEMAS[name]
        stored_schema = FACT_SALES if name == "fact_sales" else schema
        try:
            # A declared schema spares reading every footer to infer one.
            df = self.spark.read.schema(stored_schema).parquet(table_path(self.stored, name))
        except AnalysisException:
            return None
        cols = []
        for f in schema.fields:
            if f.name in df.columns:
                cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
            elif name == "fact_sales" and f.name == "sale_month":
                cols.append(sale_month().alias("sale_month"))
            else:
                cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        return df.select(*cols)

    def _own_part(self, name: str) -> DataFrame | None:
        if not self.root:
            return None
        schema = WAREHOUSE_SCHEMAS[name]
        try:
            df = self.spark.read.schema(schema).parquet(f"{self.root}/{name}")
        except AnalysisException:
            return None
        return df.select(*[f.name for f in schema.fields])

    def table(self, name: str) -> DataFrame:
        """The whole table: stored rows and every appended part."""
        parts = [p for p in (self._stored_part(name), self._own_part(name)) if p is not None]
        if not parts:
            return self.spark.createDataFrame([], WAREHOUSE_SCHEMAS[name])
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def facts_between(self, start, end) -> DataFrame:
        """Facts with ``start <= sale_date <= end``; the month predicate lets
        the scan skip whole partitions of appended facts."""
        f = self.table("fact_sales")
        return f.where(
            F.col("sale_month").between(F.date_format(F.lit(start).cast("date"), "yyyy-MM"),
                                        F.date_format(F.lit(end).cast("date"), "yyyy-MM"))
            & F.col("sale_date").between(F.lit(start).cast("date"), F.lit(end).cast("date"))
        )

    # -- writing -----------------------------------------------------------
    def append(self, name: str, df: DataFrame) -> None:
        if not self.root:
            raise RuntimeError("this warehouse is read-only")
        schema = WAREHOUSE_SCHEMAS[name]
        out = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
        if name == "fact_sales":
            # Few files per month: one task writes a month, or several a large one.
            out = out.hint("rebalance", "sale_month")
        w = out.write.mode("append")
        if name == "fact_sales":
            w = w.partitionBy("sale_month")
        w.parquet(f"{self.root}/{name}")

    def write_rejects(self, rejects: DataFrame) -> None:
        """Keep the rows loads set aside, with their reason, beside the loads
        (partitioned by ``load_id``). Only the partitions of these loads are
        overwritten, so a rerun of a load replaces its own rejects."""
        if not self.root:
            raise RuntimeError("this warehouse is read-only")
        (rejects.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("load_id").parquet(f"{self.root}/load_rejects"))

    def rejects(self) -> DataFrame:
        try:
            return self.spark.read.parquet(f"{self.root}/load_rejects")
        except AnalysisException:
            return self.spark.createDataFrame(
                [], "file_id long, row_pos long, reason string, load_id long")


def star_sales(fact: DataFrame, dim_date: DataFrame, dim_branch: DataFrame,
               dim_product: DataFrame, dim_category: DataFrame,
               dim_payment: DataFrame) -> DataFrame:
    """Rebuild the ten sales columns by joining each fact to its dimensions.

    Inner joins: a fact whose date, branch, product, product category or
    payment method is not in its dimension is left out. The category comes
    from the product's stored category. The planner broadcasts dimensions
    that are small in bytes, so the fact side is not shuffled for them."""
    prod = (dim_product.select("product_id", F.col("name").alias("product"), "category_id")
            .join(dim_category.select("category_id", F.col("name").alias("category")),
                  "category_id", "inner")
            .select("product_id", "product", "category"))
    dims = {
        "date": dim_date.select(F.col("date_id").alias("sale_date")),
        "branch": dim_branch.select("branch_id", F.col("name").alias("branch")),
        "product": prod,
        "payment": dim_payment.select("payment_id", F.col("name").alias("payment_method")),
    }
    return (
        fact.join(dims["date"], "sale_date", "left_semi")
        .join(dims["branch"], "branch_id", "inner")
        .join(dims["product"], "product_id", "inner")
        .join(dims["payment"], "payment_id", "inner")
        .select(
            "sale_id",
            F.col("sale_date").cast("timestamp_ntz").alias("sale_ts"),
            "branch", "product", "category", "quantity", "unit_price", "total",
            "stock", "payment_method",
        )
    )


def read_star(wh: Warehouse, facts: DataFrame | None = None) -> DataFrame:
    """Star sales of a warehouse (optionally of a pre-filtered fact set)."""
    return star_sales(
        facts if facts is not None else wh.table("fact_sales"),
        wh.table("dim_date"), wh.table("dim_branch"), wh.table("dim_product"),
        wh.table("dim_category"), wh.table("dim_payment"),
    )


def read_star_period(wh: Warehouse, start, end) -> DataFrame:
    """Star sales with sale date from ``start`` to ``end``, both inclusive."""
    return read_star(wh, wh.facts_between(start, end))
