"""Sales and categories as they were known, or valid, at an earlier time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.exprs import day_of, month_start
from .warehouse import assign_sale_id, loadable

VERSION_COLUMNS = ["sale_id", "version", "file_id", "row_pos", "sale_date", "quantity", "total", "valid_from", "valid_to"]


def sale_versions(clean: DataFrame, files: DataFrame, facts: DataFrame) -> DataFrame:
    """Every version of each sale, with the time from and until which it was the
    one known.

    ``clean`` holds rows cleaned file by file. A file states a sale by its last row
    with the sale's id; rows that no load accepts state nothing. Files follow one
    another by upload time, then file id, after the stored facts, whose versions
    have no beginning. A statement opens a version if its quantity or date differs
    from the one before."""
    stated = (loadable(assign_sale_id(clean, by=["file_id"])).where("sale_id IS NOT NULL")
              # Dealt first: few sales have several rows to combine before the shuffle.
              .repartition("sale_id").groupBy("sale_id", "file_id")
              .agg(F.max(F.struct("row_pos", day_of("sale_ts").alias("sale_date"), "quantity", "total")).alias("s"))
              .join(files.select("file_id", F.col("uploaded_at").alias("valid_from")), "file_id")
              .select("sale_id", "file_id", "s.*", "valid_from"))
    stored = facts.select("sale_id", F.lit(None).cast("long").alias("file_id"), F.lit(None).cast("long").alias("row_pos"),
                          "sale_date", "quantity", "total", F.lit(None).cast("timestamp_ntz").alias("valid_from"))
    # A sale has one statement for each file at most.
    in_order = Window.partitionBy("sale_id").orderBy(F.asc_nulls_first("valid_from"), F.asc_nulls_first("file_id"))
    said = F.struct("quantity", "sale_date")
    opened = (stored.unionByName(stated).withColumn("_before", F.lag(said).over(in_order)).withColumn("_n", F.row_number().over(in_order))
              .where((F.col("_n") == 1) | ~said.eqNullSafe(F.col("_before"))))
    return (opened.withColumn("version", F.row_number().over(in_order).cast("long"))
            .withColumn("valid_to", F.lead("valid_from").over(in_order)).select(*VERSION_COLUMNS))


def sales_known_at(versions: DataFrame, moment) -> DataFrame:
    """The version of each sale that was known at a moment (a timestamp without
    zone, or text that reads as one); null gives the stored state before any
    upload. Later sales are missing."""
    at = F.lit(moment).cast("timestamp_ntz")
    began = F.col("valid_from").isNull() | F.coalesce(F.col("valid_from") <= at, F.lit(False))
    goes_on = F.col("valid_to").isNull() | F.coalesce(F.col("valid_to") > at, F.lit(True))
    return versions.where(began & goes_on)


def category_months(sales: DataFrame) -> DataFrame:
    """The most frequent category of each product in each calendar month with
    sales (ties: the first by code point), with all rows and those filed under
    another one: product, month, category, sales, misfiled."""
    counts = (sales.where("product IS NOT NULL AND category IS NOT NULL")
              .groupBy("product", month_start("sale_ts").alias("month"), "category").agg(F.count("*").alias("n")))
    usual = F.min(F.struct((-F.col("n")).alias("n"), "category"))
    return (counts.groupBy("product", "month").agg(usual.alias("u"), F.sum("n").alias("sales"))
            .select("product", "month", "u.category", "sales", (F.col("sales") + F.col("u.n")).alias("misfiled")))


def category_history(months: DataFrame) -> DataFrame:
    """Intervals in which a product kept its category, from :func:`category_months`:
    product, valid_from, valid_to (null for the last), category, sales, misfiled.
    Months without sales end no interval."""
    by_month = Window.partitionBy("product").orderBy("month")
    begins = F.coalesce(F.col("category") != F.lag("category").over(by_month), F.lit(True))
    spans = (months.withColumn("_begins", begins.cast("int")).withColumn("_span", F.sum("_begins").over(by_month))
             .groupBy("product", "_span", "category")
             .agg(F.min("month").alias("valid_from"), F.sum("sales").alias("sales"), F.sum("misfiled").alias("misfiled")))
    later = F.lead("valid_from").over(Window.partitionBy("product").orderBy("valid_from"))
    return spans.withColumn("valid_to", F.date_sub(later, 1)).select("product", "valid_from", "valid_to", "category", "sales", "misfiled")


def with_valid_category(sales: DataFrame, history: DataFrame) -> DataFrame:
    """Add ``valid_category``, the category valid for a sale's product on its
    date; null if the product has none then."""
    spans = history.select(F.col("product").alias("_product"), "valid_from", "valid_to", F.col("category").alias("valid_category"))
    day = day_of("sale_ts")
    inside = (day >= F.col("valid_from")) & (F.col("valid_to").isNull() | (day <= F.col("valid_to")))
    return sales.join(spans, (F.col("product") == F.col("_product")) & inside, "left").select(*sales.columns, "valid_category")
