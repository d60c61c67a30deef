"""Cleaning of raw, all-text sales rows into typed sales, with an audit.

The thirteen steps run in a fixed order; each is also usable alone:

 1. drop_exact_duplicates   keep the first (by lineage) of rows equal in every cell
 2. parse_dates             day-first or year-first text to a timestamp; drop bad ones
 3. canonicalize_category   alias lookup, else title case
 4. canonicalize_branch     alias lookup on a space-squeezed key, else title case
 5. canonicalize_payment    alias lookup, else title case
 6. normalize_product       strip, collapse whitespace, title case
 7. coerce_numeric          text to double, junk to null
 8. impute_price            null price -> exact median price of the product; no product, no price
 9. impute_stock            null stock -> exact median stock of the input
10. impute_payment          null method -> a default (cash)
11. drop_invalid_quantity   keep quantity > 0
12. clamp_stock             negative stock -> 0
13. recompute_total         total = quantity x price, half-even cents

Medians are taken before the quantity filter, so they include rows that step
11 drops. :func:`clean_sales` runs the steps on flagged rows instead of
dropping them, so the audit counters come from one aggregation over the same
materialized rows as the clean table.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.exprs import (
    lineage_file, lineage_key, lineage_row, normalize_text, parse_number, parse_sale_ts, rnd,
    strip_ws, title_case,
)
from ..schema import CELLS, CLEAN_SALES
from ..session import materialize
from .ranges import medians

DEFAULT_PAYMENT = "Efectivo"
# Raw rows that a task compares with one another, on average.
TASK_ROWS = 200_000
NUMERIC = ["quantity", "unit_price", "total", "stock"]
ALIAS_FIELDS = {"category": "category", "branch": "branch", "payment_method": "payment"}
AUDIT_COLUMNS = [
    "duplicates_removed", "invalid_dates_removed", "categories_merged", "branches_merged",
    "payments_merged", "prices_imputed", "stock_imputed", "payments_imputed",
    "invalid_quantities_removed", "negative_stock_fixed", "initial_rows", "final_rows",
    "removed_rows", "quality_pct",
]
# The ten report actions, in report order.
ACTIONS = AUDIT_COLUMNS[:10]


# -- single steps ------------------------------------------------------------

def copies_together(raw: DataFrame, cells: list[str], rows: int | None = None) -> DataFrame:
    """Deal rows by their cells, ready to be grouped by them. Few rows have
    copies, so a grouping before the shuffle would combine next to nothing while
    it holds, and spills, all the rows that a task reads.

    A task holds every distinct row it is dealt. With their number in ``rows``, more
    rows make more tasks, not larger ones, which would spill."""
    spark = raw.sparkSession
    usual = min(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    tasks = math.ceil((rows or 0) / TASK_ROWS)
    return raw.repartition(tasks, *cells) if tasks > usual else raw.repartition(*cells)


def drop_exact_duplicates(raw: DataFrame, cells: list[str] = CELLS) -> DataFrame:
    """Keep one row per set of rows equal in every cell (null equals null),
    the one with the smallest ``(file_id, row_pos)``. Lineage never takes
    part in the comparison."""
    return (copies_together(raw, cells, raw.count()).groupBy(*cells)
            .agg(F.min(lineage_key()).alias("_first"))
            .select(lineage_file("_first").alias("file_id"), lineage_row("_first").alias("row_pos"), *cells))


def parse_dates(df: DataFrame) -> DataFrame:
    """``sale_ts`` text to a timestamp without zone; rows whose date is
    missing or invalid are dropped."""
    return df.withColumn("sale_ts", parse_sale_ts("sale_ts")).where(F.col("sale_ts").isNotNull())


def alias_lookup(aliases: DataFrame, field: str) -> DataFrame:
    """``(alias, canonical)`` rows of one field; one canonical per alias."""
    return (aliases.where(F.col("field") == field)
            .groupBy(F.col("alias").alias("_key"))
            .agg(F.min("canonical").alias("_canon")))


def _alias_key(column: str) -> F.Column:
    key = F.lower(strip_ws(column))
    if column == "branch":
        # One left-to-right pass: two spaces become one, three become two.
        key = F.replace(key, F.lit("  "), F.lit(" "))
    return key


def canonicalize(df: DataFrame, aliases: DataFrame, column: str, field: str | None = None) -> DataFrame:
    """Replace ``column`` by its canonical name when its key (stripped,
    lower-cased; for branches also with double spaces squeezed once) is a
    listed alias; otherwise title-case the original, untrimmed cell. Null
    stays null."""
    lookup = alias_lookup(aliases, field or ALIAS_FIELDS[column])
    return (df.withColumn("_key", _alias_key(column))
            .join(lookup, "_key", "left")
            .withColumn(column, F.when(F.col(column).isNull(), F.lit(None).cast("string"))
                        .when(F.col("_canon").isNotNull(), F.col("_canon"))
                        .otherwise(title_case(column)))
            .drop("_key", "_canon"))


def canonicalize_category(df: DataFrame, aliases: DataFrame) -> DataFrame:
    return canonicalize(df, aliases, "category")


def canonicalize_branch(df: DataFrame, aliases: DataFrame) -> DataFrame:
    return canonicalize(df, aliases, "branch")


def canonicalize_payment(df: DataFrame, aliases: DataFrame) -> DataFrame:
    return canonicalize(df, aliases, "payment_method")


def normalize_product(df: DataFrame) -> DataFrame:
    return df.withColumn("product", normalize_text("product"))


def coerce_numeric(df: DataFrame, columns: list[str] = NUMERIC) -> DataFrame:
    return df.select(*[parse_number(c).alias(c) if c in columns else F.col(c) for c in df.columns])


def impute_price(df: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Fill a null price with its product's exact median price. Products with
    no known price keep a null price. A row without a product belongs to no
    group of prices, so it has none, even where its cell held one. ``by`` adds grouping keys (for example ``file_id`` to impute per file)."""
    keys = (by or []) + ["product"]
    med = medians(df.where(F.col("product").isNotNull()), "unit_price", "_median_price", keys)
    return (df.join(med, keys, "left")
            .withColumn("unit_price", F.when(F.col("product").isNotNull(), F.coalesce("unit_price", "_median_price")))
            .drop("_median_price"))


def impute_stock(df: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Fill a null stock with the exact median of all non-null stock values
    (negative ones included). Without ``by`` the median is one scalar
    subquery; with ``by`` it is one value per group, joined back."""
    if not by:
        med = medians(df, "stock", "_median_stock").scalar()
        return df.withColumn("stock", F.coalesce(F.col("stock"), med))
    return (df.join(medians(df, "stock", "_median_stock", by), by, "left")
            .withColumn("stock", F.coalesce("stock", "_median_stock")).drop("_median_stock"))


def impute_payment(df: DataFrame, default_method: str = DEFAULT_PAYMENT) -> DataFrame:
    return df.withColumn("payment_method", F.coalesce(F.col("payment_method"), F.lit(default_method)))


def drop_invalid_quantity(df: DataFrame) -> DataFrame:
    return df.where(F.col("quantity") > 0)


def clamp_stock(df: DataFrame) -> DataFrame:
    # `greatest` would turn a null stock into 0; a null must stay null.
    return df.withColumn("stock", F.when(F.col("stock") < 0, F.lit(0.0)).otherwise(F.col("stock")))


def recompute_total(df: DataFrame) -> DataFrame:
    """total = quantity x unit_price in double precision, rounded half to
    even to cents, as decimal(18,2); null when either factor is null."""
    amount = F.col("quantity") * F.col("unit_price")
    # Beyond decimal(18,2) (or infinite) the total cannot be stored: null.
    return df.withColumn(
        "total", F.when(F.abs(amount) < 1e16, rnd(amount, 2).cast("decimal(18,2)")))


# -- the whole cleaning ------------------------------------------------------

@dataclass
class CleanResult:
    """Clean rows, the audit row, and the flagged rows they both come from.
    ``typed`` holds one row per set of equal raw rows, before any filling."""

    rows: DataFrame
    audit: DataFrame
    flagged: DataFrame
    typed: DataFrame


SPELLING_COLUMNS = {"category": "category", "branch": "branch", "payment_method": "payment",
                    "product": None}


def spelling_table(raw: DataFrame, aliases: DataFrame) -> DataFrame:
    """Every distinct raw spelling of category, branch, payment method and
    product with its cleaned value: ``(column, raw_value, clean_value)``.

    Raw rows repeat a few thousand spellings; cleaning each spelling once
    (alias lookup, title case, whitespace folding) and joining the small
    result back turns per-row regular-expression work into one hash lookup
    per row."""
    vals = (raw.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).alias("raw_value")) for c in SPELLING_COLUMNS
    ])).alias("v")).select("v.*").where(F.col("raw_value").isNotNull()).distinct())
    lookups = None
    for column, field in SPELLING_COLUMNS.items():
        if field is None:
            continue
        lk = alias_lookup(aliases, field).select(F.lit(column).alias("column"), "_key", "_canon")
        lookups = lk if lookups is None else lookups.unionByName(lk)
    key = (F.when(F.col("column") == "branch", F.replace(F.lower(strip_ws("raw_value")), F.lit("  "), F.lit(" ")))
           .otherwise(F.lower(strip_ws("raw_value"))))
    keyed = vals.withColumn("_key", key).join(lookups, ["column", "_key"], "left")
    clean = (F.when(F.col("column") == "product", normalize_text("raw_value"))
             .when(F.col("_canon").isNotNull(), F.col("_canon"))
             .otherwise(title_case("raw_value")))
    return keyed.select("column", "raw_value", clean.alias("clean_value"))


def code_spellings(df: DataFrame, spellings: DataFrame) -> DataFrame:
    """Replace the four text columns by the ``code`` of their spelling, so that
    rows are compared, dealt and kept as short numbers. A null cell stays null."""
    for column in SPELLING_COLUMNS:
        lk = spellings.where(F.col("column") == column).select(F.col("raw_value").alias(column), F.col("code").alias("_code"))
        df = df.join(lk, column, "left").withColumn(column, F.col("_code")).drop("_code")
    return df


def apply_spellings(df: DataFrame, spellings: DataFrame) -> DataFrame:
    """Replace the codes of the four text columns by their cleaned spellings;
    a null cell stays null."""
    for column in SPELLING_COLUMNS:
        lk = (spellings.where(F.col("column") == column)
              .select(F.col("code").alias(column), F.col("clean_value").alias("_clean")))
        df = df.join(lk, column, "left").withColumn(column, F.col("_clean")).drop("_clean")
    return df


def clean_texts(df: DataFrame, aliases: DataFrame) -> DataFrame:
    """Steps 3-6 cell by cell, for rows that are too few to list their spellings first."""
    for column in ALIAS_FIELDS:
        df = canonicalize(df, aliases, column)
    return normalize_product(df)


def _typed_rows(raw: DataFrame, aliases: DataFrame, spellings: DataFrame | None, by: list[str]) -> DataFrame:
    """Steps 1-7 with bad dates flagged instead of dropped.

    ``_copies`` is the number of raw rows each surviving row stands for and
    ``_date_ok`` says whether step 2 keeps it. The raw spellings (their codes, if
    they are listed) are kept for the merge counters, and null flags taken before
    any filling."""
    dedup_keys = by + [c for c in CELLS if c not in by]
    # Two cells are equal exactly when their codes are, which take far less room in the shuffle.
    coded, rows = (raw, None) if spellings is None else (code_spellings(raw, spellings), raw.count())
    deduped = (copies_together(coded, dedup_keys, rows).groupBy(*dedup_keys)
               .agg(F.min(lineage_key()).alias("_first"), F.count(F.lit(1)).alias("_copies"))
               .select(lineage_file("_first").alias("file_id"), lineage_row("_first").alias("row_pos"),
                       *CELLS, "_copies", null_cells().alias("_null_cells"))
               .drop("total"))  # Step 13 computes it anew.
    df = (deduped
          .withColumn("_raw_category", F.col("category"))
          .withColumn("_raw_branch", F.col("branch"))
          .withColumn("_raw_payment", F.col("payment_method"))
          .withColumn("sale_ts", parse_sale_ts("sale_ts"))
          .withColumn("_date_ok", F.col("sale_ts").isNotNull()))
    df = coerce_numeric(clean_texts(df, aliases) if spellings is None else apply_spellings(df, spellings))
    return (df.withColumn("_price_was_null", F.col("unit_price").isNull())
              .withColumn("_stock_was_null", F.col("stock").isNull())
              .withColumn("_payment_was_null", F.col("payment_method").isNull()))


def _impute_and_flag(typed: DataFrame, by: list[str]) -> DataFrame:
    """Steps 8-13 on typed rows. Medians cover the rows that survive step 2
    only, including those step 11 drops later."""
    # Prices by product and all stock values are ranked in one pass.
    values = typed.where("_date_ok").select(*by, F.explode(F.array(
        F.struct(F.lit("unit_price").alias("_measure"), "product", F.col("unit_price").alias("_value")),
        F.struct(F.lit("stock").alias("_measure"), F.lit("").alias("product"), F.col("stock").alias("_value")))).alias("_v"))
    found = materialize(medians(values.select(*by, "_v.*").where(F.col("product").isNotNull()), "_value", "_median",
                                [*by, "_measure", "product"], small_groups="file_id" in by), "medians")
    price_med = found.where("_measure = 'unit_price'").select(*by, "product", F.col("_median").alias("_median_price"))
    df = (typed.join(price_med, [*by, "product"], "left")
          .withColumn("unit_price", F.when(F.col("product").isNotNull(), F.coalesce("unit_price", "_median_price")))
          .drop("_median_price"))
    stock_med = found.where("_measure = 'stock'").select(*by, F.col("_median").alias("_median_stock"))
    df = df.join(stock_med, by, "left") if by else df.withColumn("_median_stock", stock_med.scalar())
    df = (df.withColumn("stock", F.coalesce("stock", "_median_stock")).drop("_median_stock")
            .withColumn("payment_method", F.coalesce(F.col("payment_method"), F.lit(DEFAULT_PAYMENT)))
            .withColumn("_qty_bad", F.col("quantity") <= 0)
            .withColumn("_kept", F.col("_date_ok") & (F.col("quantity") > 0))
            .withColumn("_stock_neg", F.col("stock") < 0))
    df = clamp_stock(df)
    return recompute_total(df)


def _audit(flagged: DataFrame, by: list[str]) -> DataFrame:
    ok = F.col("_date_ok")
    # Rows share a few spellings: they are added up per combination of them, and
    # only that small table is counted for distinct values.
    spelled = ["_date_ok", "_payment_was_null", "_raw_category", "category", "_raw_branch", "branch",
               "_raw_payment", "payment_method"]
    sums = {
        "initial_rows": F.sum("_copies"),
        "duplicates_removed": F.sum(F.col("_copies") - 1),
        "invalid_dates_removed": F.count_if(~ok),
        "prices_imputed": F.count_if(ok & F.col("_price_was_null")),
        "stock_imputed": F.count_if(ok & F.col("_stock_was_null")),
        "payments_imputed": F.count_if(ok & F.col("_payment_was_null")),
        "invalid_quantities_removed": F.count_if(ok & F.col("_qty_bad")),
        "negative_stock_fixed": F.count_if(F.col("_kept") & F.col("_stock_neg")),
        "final_rows": F.count_if("_kept"),
    }
    combined = flagged.groupBy(*by, *spelled).agg(*[c.alias(n) for n, c in sums.items()])

    def distinct_when(c: str) -> F.Column:
        return F.count_distinct(F.when(ok, F.col(c)))

    given_payment = F.count_distinct(F.when(ok & ~F.col("_payment_was_null"), F.col("payment_method")))
    agg = combined.groupBy(*by).agg(
        *[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in sums],
        (distinct_when("_raw_category") - distinct_when("category")).alias("categories_merged"),
        (distinct_when("_raw_branch") - distinct_when("branch")).alias("branches_merged"),
        (distinct_when("_raw_payment") - given_payment).alias("payments_merged"),
    )
    initial = F.coalesce(F.col("initial_rows"), F.lit(0)).cast("long")
    final = F.col("final_rows").cast("long")
    return agg.select(
        *by,
        F.col("duplicates_removed").cast("long").alias("duplicates_removed"),
        *[F.col(c).cast("long").alias(c) for c in AUDIT_COLUMNS[1:10]],
        initial.alias("initial_rows"),
        final.alias("final_rows"),
        (initial - final).alias("removed_rows"),
        F.when(initial > 0, rnd(final.cast("double") / initial.cast("double") * 100.0, 1))
        .alias("quality_pct"),
    )


def clean_sales(raw: DataFrame, aliases: DataFrame, by: list[str] | None = None,
                checkpoint: bool = True, sort: bool = False, few_rows: bool = False) -> CleanResult:
    """Run the thirteen steps over all raw rows (or, with ``by``, over each
    group alone, e.g. ``["file_id"]`` to clean every file separately).
    ``sort`` orders the clean rows by date, then lineage. ``few_rows`` gives the
    same result with fewer jobs, whose start takes longer than cleaning an upload.

    The deduplicated, typed rows are checkpointed to the shared checkpoint
    folder once, so the clean table, the medians and the audit all read the
    same materialized rows and never repeat the dedup shuffle. Steps 8-13
    look the medians up and touch nothing else."""
    by = list(by or [])
    # Distinct spellings are few: each is cleaned once and joined back. They are
    # always written, since a code must stay the same wherever it is read.
    spellings = None if few_rows else materialize(
        spelling_table(raw, aliases).withColumn("code", F.monotonically_increasing_id()), "spellings")
    typed = _typed_rows(raw, aliases, spellings, by)
    typed = materialize(typed) if checkpoint else typed
    flagged = _impute_and_flag(typed, by)
    rows = flagged.where("_kept").select(*[f.name for f in CLEAN_SALES.fields])
    if sort:
        # A global sort is a range shuffle: only when a caller needs the order.
        rows = rows.orderBy("sale_ts", "file_id", "row_pos")
    audit = _audit(flagged, by)
    if not by:
        # A global aggregate over no rows still gives one row of zeros.
        audit = audit.select(*[F.coalesce(F.col(c), F.lit(0)).alias(c) if c != "quality_pct" else F.col(c)
                               for c in AUDIT_COLUMNS])
    return CleanResult(rows=rows, audit=audit, flagged=flagged, typed=typed)


def cleaning_actions(audit: DataFrame) -> DataFrame:
    """The audit's ten action counters as ``(position, action, amount)``."""
    stacked = audit.select(F.explode(F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(a).alias("action"),
                 F.coalesce(F.col(a), F.lit(0)).cast("long").alias("amount"))
        for i, a in enumerate(ACTIONS)])).alias("r"))
    return stacked.select("r.position", "r.action", "r.amount").orderBy("position")


# -- profiling of raw rows ---------------------------------------------------

def null_cells() -> F.Column:
    """How many cells of a raw row are null."""
    return sum((F.col(c).isNull().cast("int") for c in CELLS), F.lit(0))


def profile_dataset(raw: DataFrame, typed: DataFrame | None = None) -> DataFrame:
    """One row describing raw rows before cleaning.

    Rows are first grouped by their eleven cells (the same grouping as the
    dedup step), so repeated rows are counted once per set and weighted by
    their number of copies. Where :func:`clean_sales` has cleaned the same rows
    as a whole, its ``typed`` rows are these sets, and spare grouping them again."""
    if typed is None:
        typed = (copies_together(raw, CELLS, raw.count()).groupBy(*CELLS).agg(F.count(F.lit(1)).alias("_copies"))
                 .select("_copies", null_cells().alias("_null_cells"), parse_number("quantity").alias("quantity"),
                         parse_number("stock").alias("stock"), F.col("category").alias("_raw_category"),
                         F.col("branch").alias("_raw_branch"), F.col("payment_method").alias("_raw_payment")))
    n = F.col("_copies")
    out = typed.agg(
        F.coalesce(F.sum(n), F.lit(0)).alias("rows"),
        F.coalesce(F.sum(n - 1), F.lit(0)).alias("duplicates"),
        F.coalesce(F.sum(n * F.col("_null_cells")), F.lit(0)).alias("null_cells"),
        F.coalesce(F.sum(F.when(F.col("quantity") <= 0, n)), F.lit(0)).alias("quantity_le_zero"),
        F.coalesce(F.sum(F.when(F.col("stock") < 0, n)), F.lit(0)).alias("stock_negative"),
        F.count_distinct("_raw_category").alias("distinct_categories"),
        F.count_distinct("_raw_branch").alias("distinct_branches"),
        F.count_distinct("_raw_payment").alias("distinct_payments"),
    )
    return out.select(*[F.col(c).cast("long").alias(c) for c in out.columns])


def profile_nulls(raw: DataFrame) -> DataFrame:
    """``(column_name, nulls)`` for every cell column with null cells."""
    counts = raw.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in CELLS])
    return (counts.unpivot([], CELLS, "column_name", "nulls")
            .where(F.col("nulls") > 0)
            .select("column_name", F.col("nulls").cast("long").alias("nulls")))


def approx_price_medians(df: DataFrame, rel_error: float = 0.01) -> DataFrame:
    """Approximate median price per product with a rank error of at most
    ``rel_error`` of its number of prices. The sketch has a fixed size per
    product however many rows it holds, unlike the exact median."""
    # The sketch's rank error is 1/accuracy; a tenfold margin keeps it well
    # inside the stated bound.
    accuracy = max(1, int(round(10.0 / rel_error)))
    return (df.where(F.col("product").isNotNull() & F.col("unit_price").isNotNull())
            .groupBy("product")
            .agg(F.count(F.lit(1)).alias("prices"),
                 F.percentile_approx("unit_price", 0.5, accuracy).alias("price_median")))
