"""Loading clean sales into the star schema.

A load adds dimension members it has not seen, appends facts whose sale id
is new, and records one history row. It never updates stored rows, so a
repeated load appends nothing. Loads are restartable: a journal row is
written first, facts carry the id of the load that wrote them, and the
history row is written last, so an interrupted load is found and finished
by running it again.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.exprs import day_of, lineage_file, lineage_key, lineage_row
from ..schema import LINEAGE
from ..session import materialize
from ..sources.warehouse import Warehouse, sale_month
from .ranges import running_sums

DIM_FIELDS = ["branch", "product", "category", "payment_method"]
BRAND_PREFIX = "Nova "
# Row positions of a file that are numbered together.
STRETCH = 100_000
# Calendar names stored in the date dimension.
MONTH_NAMES = ["Enero", "Febrero", "Marzo", "Abril", "Mayo", "Junio", "Julio", "Agosto",
               "Septiembre", "Octubre", "Noviembre", "Diciembre"]
WEEKDAY_NAMES = ["Lunes", "Martes", "Miércoles", "Jueves", "Viernes", "Sábado", "Domingo"]


# -- rejects and ids ----------------------------------------------------------

def load_rejects(clean: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Clean rows that cannot be loaded: a null branch, product, category or
    payment method, listed in that order in ``reason``."""
    missing = [F.when(F.col(c).isNull(), F.lit(c)) for c in DIM_FIELDS]
    return (clean.where(" OR ".join(f"{c} IS NULL" for c in DIM_FIELDS))
            .select(*LINEAGE, F.concat_ws(",", *missing).alias("reason"), *(extra or [])))


def loadable(clean: DataFrame) -> DataFrame:
    return clean.where(" AND ".join(f"{c} IS NOT NULL" for c in DIM_FIELDS))


def ignored_corrections(clean: DataFrame, files: DataFrame, facts: DataFrame) -> DataFrame:
    """Sales whose newest upload reports another quantity or date than the
    version a load keeps, since loads never update a stored sale.

    The kept version is the stored fact or, without one, the first uploaded
    row. Rows are ordered by upload time, file and position; those without a
    sale id and those no load accepts are left out. A sale corrected and later
    set back is not listed."""
    rows = loadable(clean).where(F.col("sale_id").isNotNull()).join(files.select("file_id", "uploaded_at"), "file_id")
    place = F.struct("uploaded_at", "file_id", "row_pos")
    version = F.struct("file_id", "quantity", F.to_date("sale_ts").alias("date"))
    # Dealt first: few sales have several rows to combine before the shuffle.
    uploaded = rows.repartition("sale_id").groupBy("sale_id").agg(F.min_by(version, place).alias("first"), F.max_by(version, place).alias("newest"))
    stored = facts.select("sale_id", F.struct("quantity", F.col("sale_date").alias("date")).alias("fact"))
    kept = F.coalesce("fact", F.struct("first.quantity", "first.date"))
    return (uploaded.join(stored, "sale_id", "left")
            .select("sale_id", "newest.file_id", kept.getField("quantity").alias("kept_quantity"),
                    F.col("newest.quantity").alias("newest_quantity"), kept.getField("date").alias("kept_date"),
                    F.col("newest.date").alias("newest_date"))
            .where("NOT (kept_quantity <=> newest_quantity AND kept_date <=> newest_date)"))


def _quantity_text(q: F.Column) -> F.Column:
    """The shortest decimal text that reads back to the same double, with at
    least one decimal place (2 gives 2.0)."""
    text = q.cast("string")
    # From 1e7 on and below 0.001 the text has an exponent: 1.25E7, 1.0E-4.
    power = F.regexp_extract(text, r"E(-?\d+)", 1).try_cast("int")
    digits = F.regexp_replace(F.regexp_extract(text, r"^-?([\d.]+)", 1), r"\.0$|\.", "")
    large = F.rpad(digits, F.greatest(power + 1, F.length(digits)), "0")
    fraction = F.substring(large, power + 2, F.length(large))
    plain = (F.when(power < 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits))
             .otherwise(F.concat(F.substring(large, F.lit(1), power + 1), F.lit("."),
                                 F.when(fraction == "", "0").otherwise(fraction))))
    return F.when(power.isNull(), text).otherwise(F.concat(F.when(q < 0, "-").otherwise(""), plain))


def number_within(df: DataFrame, keys: list, name: str = "_n") -> DataFrame:
    """Number rows 1, 2, ... within each group of ``keys`` in lineage order.

    A group may be very large (a best-selling product), so it is never sent
    to one task whole: rows are numbered within a stretch of ``STRETCH`` row
    positions of one file, and each stretch adds the row counts of the group's
    earlier ones, taken from a small table of counts. A group within one file is
    no larger than a sheet and is numbered at once."""
    if "file_id" in keys:
        return df.withColumn(name, F.row_number().over(Window.partitionBy(*keys).orderBy("row_pos")))
    places = ["file_id", "_stretch"]
    df = df.withColumn("_stretch", F.floor(F.col("row_pos") / STRETCH))
    counts = df.groupBy(*keys, *places).agg(F.count(F.lit(1)).alias("_c"))
    earlier = Window.partitionBy(*keys).orderBy(*places).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_c").over(earlier), F.lit(0))).drop("_c")
    local = Window.partitionBy(*keys, *places).orderBy("row_pos")
    # Group keys may be null (a row without product): join null-safely.
    cols = [*keys, *places]
    offsets = offsets.select(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(cols)], "_off")
    cond = [F.col(c).eqNullSafe(F.col(f"_o{i}")) for i, c in enumerate(cols)]
    return (df.withColumn("_local", F.row_number().over(local))
            .join(offsets, cond, "inner")
            .withColumn(name, F.col("_off") + F.col("_local"))
            .drop("_off", "_local", "_stretch", *[f"_o{i}" for i in range(len(cols))]))


def assign_sale_id(clean: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Keep a present sale id; otherwise generate a stable one.

    A generated id is the first 24 hex digits of the MD5 of
    ``date|branch|product|quantity|n``, where ``n`` numbers the id-less rows
    with the same date, branch, product and quantity by lineage. So the same
    sale gets the same id in separate loads, and ids are distinct within a
    batch. ``by`` restricts the numbering to groups (e.g. one file)."""
    by = list(by or [])
    missing = (clean.where(F.col("sale_id").isNull())
               .withColumn("_day", day_of("sale_ts")))
    keys = [*by, "_day", "branch", "product", "quantity"]
    numbered = number_within(missing, keys)
    parts = [F.date_format("_day", "yyyy-MM-dd"), F.col("branch"), F.col("product"),
             _quantity_text(F.col("quantity"))]
    text = F.concat_ws("|", *[F.coalesce(p, F.lit("")) for p in parts], F.col("_n").cast("string"))
    generated = (numbered.withColumn("sale_id", F.substring(F.md5(text), 1, 24))
                 .drop("_n", "_day").select(*clean.columns))
    return clean.where(F.col("sale_id").isNotNull()).unionByName(generated)


# -- dimensions -----------------------------------------------------------------
#
# A batch may hold several ordered loads (column ``_load``: 1, 2, ... in
# arrival order). New members are numbered by (first load that has them,
# name), which is what loading the files one after another would give.

def _with_load(df: DataFrame) -> DataFrame:
    return df if "_load" in df.columns else df.withColumn("_load", F.lit(1))


def _loadable_flag() -> F.Column:
    return F.coalesce(F.expr(" AND ".join(f"{c} IS NOT NULL" for c in DIM_FIELDS)), F.lit(False))


MEMBER_KINDS = {"branch": "branch", "category": "category", "product": "product",
                "payment": "payment_method"}


def batch_members(batch: DataFrame, first_rows: bool = True) -> DataFrame:
    """Every distinct dimension value of a batch, per load.

    Rows ``(kind, name, _load, loadable, first)``: ``kind`` is branch,
    category, product, payment or date (``name`` then holds the date as
    yyyy-MM-dd); ``loadable`` says whether a row that a load keeps has it;
    for products ``first`` is the first such row by (sale_ts, lineage) with
    its category. Both aggregations reduce the batch to its distinct names,
    so every dimension and the history profile are derived from this small
    table without reading the batch again. Only new products need ``first``,
    which sorts the rows; without ``first_rows`` it is null."""
    b = _with_load(batch).withColumn("_ok", _loadable_flag())
    kinds = [F.struct(F.lit(k).alias("kind"), F.col(c).alias("name")) for k, c in MEMBER_KINDS.items()]
    kinds.append(F.struct(F.lit("date").alias("kind"),
                          F.date_format(day_of("sale_ts"), "yyyy-MM-dd").alias("name")))
    names = (b.select("_load", "_ok", F.explode(F.array(*kinds)).alias("m"))
             .where(F.col("m.name").isNotNull())
             .groupBy(F.col("m.kind").alias("kind"), F.col("m.name").alias("name"), "_load")
             .agg(F.max("_ok").alias("loadable")))
    first = F.struct("sale_ts", *LINEAGE, "category")
    if not first_rows:
        return names.withColumn("first", F.lit(None).cast(b.select(first.alias("first")).schema["first"].dataType))
    firsts = (b.where(F.col("_ok"))
              .groupBy(F.col("product").alias("name"), "_load")
              .agg(F.min(first).alias("first"))
              .withColumn("kind", F.lit("product")))
    return names.join(firsts, ["kind", "name", "_load"], "left")


DIMENSION_IDS = {"branch": "branch_id", "category": "category_id", "product": "product_id", "payment": "payment_id"}


def new_members(members: DataFrame, stored: dict[str, DataFrame]) -> DataFrame:
    """``(kind, name, id, category)`` of the loadable names that the dimensions
    in ``stored`` (by kind) lack. Ids follow the largest stored one of their kind
    in (first load, name) order; ``category`` is that of a product's first row.

    All dimensions are compared and numbered in one pass: a small load would
    spend most of its time on starting jobs for each."""
    known = None
    for kind, dim in stored.items():
        part = dim.select(F.lit(kind).alias("kind"), "name", F.col(DIMENSION_IDS[kind]).cast("long").alias("id"))
        known = part if known is None else known.unionByName(part)
    found = (members.where(F.col("kind").isin(list(stored)) & F.col("loadable"))
             .groupBy("kind", "name").agg(F.min(F.struct("_load", "first")).alias("_f"))
             .select("kind", "name", F.col("_f._load").alias("_first_load"), F.col("_f.first.category").alias("category")))
    fresh = found.join(known.select("kind", "name"), ["kind", "name"], "left_anti")
    ranked = running_sums(fresh.withColumn("_one", F.lit(1)), "_one", [F.col("_first_load"), F.col("name")], ["kind"])
    top = known.groupBy("kind").agg(F.max("id").alias("_top"))
    return ranked.join(top, "kind", "left").select(
        "kind", "name", (F.coalesce("_top", F.lit(0)) + F.col("running")).cast("long").alias("id"), "category")


def _branch_rows(new: DataFrame, brand_prefix: str) -> DataFrame:
    return new.where("kind = 'branch'").select(
        F.col("id").alias("branch_id"), "name", F.replace(F.col("name"), F.lit(brand_prefix), F.lit("")).alias("district"))


def _named_rows(new: DataFrame, kind: str) -> DataFrame:
    return new.where(F.col("kind") == kind).select(F.col("id").alias(DIMENSION_IDS[kind]), "name")


def _product_rows(new: DataFrame, categories: DataFrame) -> DataFrame:
    cats = categories.select(F.col("name").alias("category"), "category_id")
    return (new.where("kind = 'product'").join(cats, "category", "left")
            .select(F.col("id").alias("product_id"), "name", "category_id"))


def new_branches(members: DataFrame, dim_branch: DataFrame, brand_prefix: str = BRAND_PREFIX) -> DataFrame:
    """Branches not yet stored, with new ids and their district (the name
    with every occurrence of the brand prefix removed). ``members`` comes
    from :func:`batch_members`."""
    return _branch_rows(new_members(members, {"branch": dim_branch}), brand_prefix)


def new_categories(members: DataFrame, dim_category: DataFrame) -> DataFrame:
    return _named_rows(new_members(members, {"category": dim_category}), "category")


def new_payments(members: DataFrame, dim_payment: DataFrame) -> DataFrame:
    return _named_rows(new_members(members, {"payment": dim_payment}), "payment")


def new_products(members: DataFrame, dim_product: DataFrame, categories: DataFrame) -> DataFrame:
    """Products not yet stored, with new ids and the id of the category of
    their first row by ``(sale_ts, file_id, row_pos)`` in the first load that
    has them. ``categories`` holds stored and newly added categories."""
    return _product_rows(new_members(members, {"product": dim_product}), categories)


def new_dates(members: DataFrame, dim_date: DataFrame) -> DataFrame:
    observed = (members.where((F.col("kind") == "date") & F.col("loadable"))
                .select(F.col("name").cast("date").alias("date_id")).distinct())
    return calendar(observed.join(dim_date.select("date_id"), "date_id", "left_anti"))


def batch_profile(members: DataFrame) -> DataFrame:
    """Per load: date range and distinct branches, categories and products
    of the whole batch (rejected rows included), the descriptive part of a
    history row."""
    k = F.col("kind")
    return members.groupBy("_load").agg(
        F.min(F.when(k == "date", F.col("name"))).cast("date").alias("period_start"),
        F.max(F.when(k == "date", F.col("name"))).cast("date").alias("period_end"),
        F.count_if(k == "branch").cast("long").alias("branches"),
        F.count_if(k == "category").cast("long").alias("categories"),
        F.count_if(k == "product").cast("long").alias("products"))


def calendar(dates: DataFrame, column: str = "date_id") -> DataFrame:
    """Calendar attributes with Spanish month and weekday names; ``iso_week``
    is the ISO 8601 week (weeks start on Monday)."""
    d = F.col(column)
    months = F.array(*[F.lit(m) for m in MONTH_NAMES])
    days = F.array(*[F.lit(w) for w in WEEKDAY_NAMES])
    return dates.select(
        d.alias("date_id"), F.year(d).alias("year"), F.month(d).alias("month"),
        F.element_at(months, F.month(d)).alias("month_name"), F.quarter(d).alias("quarter"),
        F.weekofyear(d).alias("iso_week"),
        F.element_at(days, F.weekday(d) + 1).alias("weekday_name"),
    )


# -- facts ------------------------------------------------------------------------

def build_fact(clean: DataFrame, dim_branch: DataFrame, dim_product: DataFrame,
               dim_payment: DataFrame) -> DataFrame:
    """Fact rows: names replaced by stored keys (exact match, null when
    none), the timestamp cut to its date. Category hangs off the product."""

    def keys(dim: DataFrame, name: str, key: str) -> DataFrame:
        # A name stored twice counts under its smallest key, so no sale is doubled.
        return dim.groupBy(F.col("name").alias(name)).agg(F.min(key).alias(key))

    extra = ["_load"] if "_load" in clean.columns else []
    return (clean
            .join(keys(dim_branch, "branch", "branch_id"), "branch", "left")
            .join(keys(dim_product, "product", "product_id"), "product", "left")
            .join(keys(dim_payment, "payment_method", "payment_id"), "payment_method", "left")
            .select(*LINEAGE, *extra, "sale_id", day_of("sale_ts").alias("sale_date"), "branch_id",
                    "product_id", "payment_id", "quantity", "unit_price", "total", "stock"))


FACT_COLUMNS = ["sale_date", "branch_id", "product_id", "payment_id", "quantity", "unit_price",
                "total", "stock"]


def first_per_id(rows: DataFrame, order: list[str] = LINEAGE, carry: list[str] | None = None) -> DataFrame:
    """The first row (smallest ``order``) of each non-null ``sale_id``, with
    the ``carry`` columns of that row. With them, rows are dealt by their id
    first: ids seldom repeat, and a min of a struct sorts the rows it groups,
    so grouping them before the shuffle too would sort and spill them twice."""
    carry = carry or []
    if order == LINEAGE and not carry:
        # Packed lineage: a fixed-width min that Spark hash-aggregates.
        return (rows.where(F.col("sale_id").isNotNull())
                .groupBy("sale_id").agg(F.min(lineage_key()).alias("_k"))
                .select("sale_id", lineage_file("_k").alias("file_id"), lineage_row("_k").alias("row_pos")))
    return (rows.where(F.col("sale_id").isNotNull())
            .repartition("sale_id").groupBy("sale_id").agg(F.min(F.struct(*order, *carry)).alias("_first"))
            .select("sale_id", *[F.col(f"_first.{c}").alias(c) for c in order + carry]))


def not_stored(candidates: DataFrame, stored_facts: DataFrame) -> DataFrame:
    """Candidates (one row per ``sale_id``) whose id no stored fact has.

    The stored ids that the candidates have are found first. That side is at
    most as large as the batch, and Spark can filter the stored ids by those of
    the batch before it shuffles them."""
    hits = stored_facts.select("sale_id").join(candidates.select("sale_id"), "sale_id", "left_semi")
    return candidates.join(hits, "sale_id", "left_anti")


def insert_if_absent(batch: DataFrame, stored_facts: DataFrame) -> DataFrame:
    """``(sale_id, file_id, row_pos)`` of each batch id that no stored fact
    has, with the lineage of its first batch row. Stored ids win whatever
    their content; later copies in the batch are ignored."""
    return not_stored(materialize(first_per_id(batch)), stored_facts)


# -- the loads ----------------------------------------------------------------

@dataclass
class Load:
    """One load of a batch: its rank in arrival order, file name and source."""

    rank: int
    file_name: str
    source_id: int | None = None
    load_id: int | None = None
    new_rows: int = 0


@dataclass
class LoadResult:
    loads: list[Load]
    rejects: DataFrame
    counts: dict[str, int]

    @property
    def load_id(self) -> int | None:
        return self.loads[0].load_id if self.loads else None

    @property
    def new_rows(self) -> int:
        return sum(l.new_rows for l in self.loads)


def _append_dimensions(wh: Warehouse, members: DataFrame, brand_prefix: str,
                       count: bool = False) -> dict[str, int]:
    """Append new members of the five dimensions. Categories go before
    products, which look up their category id. Each append reads the stored
    table as listed when its plan was made, so appending to the table it
    reads is safe. With ``count`` the new members are counted first (the
    initial load reports them)."""
    written = {}
    new = materialize(new_members(members, {kind: wh.table(f"dim_{kind}") for kind in DIMENSION_IDS}), "members")
    steps = [
        ("branches", "dim_branch", lambda: _branch_rows(new, brand_prefix)),
        ("categories", "dim_category", lambda: _named_rows(new, "category")),
        ("products", "dim_product", lambda: _product_rows(new, wh.table("dim_category"))),
        ("payments", "dim_payment", lambda: _named_rows(new, "payment")),
        ("dates", "dim_date", lambda: new_dates(members, wh.table("dim_date"))),
    ]
    for key, table, build in steps:
        rows = build()
        if count:
            written[key] = rows.count()
            if not written[key]:
                continue
        wh.append(table, rows)
    return written


def _load_ids(wh: Warehouse, loads: list[Load]) -> DataFrame:
    """The id of each load of a batch by its rank: one row per file."""
    return F.broadcast(wh.spark.createDataFrame([(l.rank, l.load_id) for l in loads], "_load int, load_id long"))


def _append_facts(wh: Warehouse, good: DataFrame, load_ids: DataFrame) -> None:
    """Append each batch sale id not stored yet, from its first good row by
    (load rank, lineage), stamped with the id of the load holding it."""
    facts = build_fact(_with_load(good), wh.table("dim_branch"), wh.table("dim_product"),
                       wh.table("dim_payment"))
    # Both sides are dealt by sale id, so the batch is not dealt again to be compared.
    new = (first_per_id(facts, ["_load", *LINEAGE], FACT_COLUMNS)
           .join(wh.table("fact_sales").select("sale_id"), "sale_id", "left_anti")
           .join(load_ids, "_load")
           .withColumn("sale_month", sale_month()))
    # The anti-join reads the fact files listed when the plan was made; the
    # appended files only appear when the write commits.
    wh.append("fact_sales", new)


def history_rows(spark, members: DataFrame, loads: list[Load], loaded_at: datetime) -> DataFrame:
    """One history row per load: its id, file name, time and new facts, with
    the date range and distinct counts of its whole batch."""
    meta = spark.createDataFrame(
        [(l.rank, l.load_id, l.file_name, l.new_rows) for l in loads],
        "_load int, load_id long, file_name string, new_rows long")
    prof = batch_profile(members)
    return (meta.join(prof, "_load", "left")
            .select("load_id", "file_name", F.lit(loaded_at).cast("timestamp_ntz").alias("loaded_at"),
                    "new_rows", "period_start", "period_end",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                      for c in ("branches", "categories", "products")]))


def record_load(wh: Warehouse, members: DataFrame, loads: list[Load], loaded_at: datetime) -> DataFrame:
    """Append the history rows of ``loads`` to ``load_history``; ``members``
    comes from :func:`batch_members` of the whole batch."""
    rows = materialize(history_rows(wh.spark, members, loads, loaded_at))
    wh.append("load_history", rows)
    return rows


def _resolve_load_ids(wh: Warehouse, loads: list[Load], loaded_at: datetime) -> None:
    """Reuse the id of an open (journaled, not logged) load of the same file
    and source; give the others new ids and journal them."""
    journal = wh.table("load_journal")
    open_ = (journal.join(wh.table("load_history").select("load_id"), "load_id", "left_anti")
             .select("load_id", "file_name", "source_id").collect())
    used: set[int] = set()
    for l in sorted(loads, key=lambda l: l.rank):
        for r in sorted(open_, key=lambda r: r["load_id"]):
            if r["file_name"] == l.file_name and r["source_id"] == l.source_id and r["load_id"] not in used:
                l.load_id = r["load_id"]
                used.add(r["load_id"])
                break
    # New ids follow arrival order.
    fresh = sorted((l for l in loads if l.load_id is None), key=lambda l: l.rank)
    if fresh:
        ids = (wh.table("load_history").select("load_id").unionByName(journal.select("load_id"))
               .agg(F.coalesce(F.max("load_id"), F.lit(0))).first()[0])
        for i, l in enumerate(fresh, start=1):
            l.load_id = int(ids) + i
        wh.append("load_journal", wh.spark.createDataFrame(
            [(l.load_id, l.file_name, l.source_id, loaded_at) for l in fresh],
            "load_id long, file_name string, source_id long, started_at timestamp_ntz"))


def load_batches(wh: Warehouse, clean: DataFrame, loads: list[Load],
                 loaded_at: datetime | None = None, brand_prefix: str = BRAND_PREFIX) -> LoadResult:
    """Load clean rows holding one or more ordered loads (column ``_load``
    with the rank of each of ``loads``) as if each were loaded after the
    previous one.

    Order of writes: journal rows, rejects, new dimension members, new facts,
    history rows. Running it again after a stop finishes the open loads:
    members and facts already written are stored, so they are not written
    twice, and each load's ``new_rows`` counts the facts of both runs."""
    loaded_at = loaded_at or datetime.now().replace(microsecond=0)
    batch = materialize(assign_sale_id(_with_load(clean), by=["_load"]))
    _resolve_load_ids(wh, loads, loaded_at)
    load_ids = _load_ids(wh, loads)
    rejects = load_rejects(batch.join(load_ids, "_load"), extra=["load_id"])
    wh.write_rejects(rejects)
    members = materialize(batch_members(batch))
    counts = _append_dimensions(wh, members, brand_prefix)
    _append_facts(wh, loadable(batch), load_ids)
    appended = {r["load_id"]: r["n"] for r in wh.table("fact_sales")
                .where(F.col("load_id") >= min((l.load_id for l in loads), default=0))
                .join(load_ids, "load_id", "left_semi")
                .groupBy("load_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    for l in loads:
        l.new_rows = int(appended.get(l.load_id, 0))
    record_load(wh, members, loads, loaded_at)
    return LoadResult(loads=loads, rejects=rejects.drop("load_id"), counts=counts)


def star_incremental_load(wh: Warehouse, clean: DataFrame, file_name: str,
                          loaded_at: datetime | None = None, brand_prefix: str = BRAND_PREFIX,
                          source_id: int | None = None) -> LoadResult:
    """Add one clean batch to the warehouse and log it (see
    :func:`load_batches`). Loading the same batch again appends nothing,
    returns 0 and still logs."""
    return load_batches(wh, clean.withColumn("_load", F.lit(1)),
                        [Load(rank=1, file_name=file_name, source_id=source_id)], loaded_at, brand_prefix)


def star_initial_load(wh: Warehouse, clean: DataFrame, brand_prefix: str = BRAND_PREFIX) -> LoadResult:
    """Build the five dimensions and the facts into an empty warehouse.
    Counts: rows written to each dimension, distinct sale dates and rows
    loaded (not rejected). No history row is written."""
    batch = materialize(assign_sale_id(_with_load(clean), by=["_load"]))
    good = loadable(batch)
    rejects = load_rejects(batch)
    wh.write_rejects(rejects.withColumn("load_id", F.lit(0).cast("long")))
    counts = _append_dimensions(wh, materialize(batch_members(batch)), brand_prefix, count=True)
    _append_facts(wh, good, _load_ids(wh, [Load(rank=1, file_name="")]))
    stats = good.agg(F.count_distinct(day_of("sale_ts")).alias("dates"),
                     F.count(F.lit(1)).alias("input_rows")).first()
    counts = {**counts, "dates": int(stats["dates"]), "input_rows": int(stats["input_rows"])}
    return LoadResult(loads=[], rejects=rejects, counts=counts)


# -- reading back -------------------------------------------------------------

def load_history(history: DataFrame) -> DataFrame:
    """Stored loads, newest first (equal times by load id). The load time is
    stored without zone and listed as a timestamp of the session's zone."""
    return (history.orderBy(F.col("loaded_at").desc(), F.col("load_id").asc())
            .select("file_name", F.col("loaded_at").cast("timestamp").alias("loaded_at"), "new_rows",
                    "period_start", "period_end", "branches", "categories", "products"))


def load_period(history: DataFrame, load_id: int | None = None) -> tuple | None:
    """``(period_start, period_end)`` of a load (default: the newest by load
    time, ties by the larger id); None when unknown. The history table is
    small; only the two dates reach the driver, so the period read can push
    them down as literals and prune months."""
    h = history
    if load_id is not None:
        h = h.where(F.col("load_id") == load_id)
    r = h.orderBy(F.col("loaded_at").desc(), F.col("load_id").desc()).select(
        "period_start", "period_end").first()
    if r is None or r[0] is None or r[1] is None:
        return None
    return r[0], r[1]


REASONS = ["missing_date", "missing_branch", "missing_product", "missing_category", "missing_payment"]


def star_consistency_check(fact: DataFrame, dim_date: DataFrame, dim_branch: DataFrame,
                           dim_product: DataFrame, dim_category: DataFrame,
                           dim_payment: DataFrame) -> DataFrame:
    """Facts a star read drops, counted per reason (a fact counts under every
    reason it has; a null key is missing). The facts are scanned once, keys
    only."""
    dims = {
        "date": dim_date.select(F.col("date_id").alias("sale_date"), F.lit(True).alias("_d")),
        "branch": dim_branch.select("branch_id", F.lit(True).alias("_b")),
        "product": dim_product.select("product_id", "category_id", F.lit(True).alias("_p")),
        "category": dim_category.select("category_id", F.lit(True).alias("_c")),
        "payment": dim_payment.select("payment_id", F.lit(True).alias("_m")),
    }
    flagged = (fact.select("sale_date", "branch_id", "product_id", "payment_id")
               .join(dims["date"], "sale_date", "left")
               .join(dims["branch"], "branch_id", "left")
               .join(dims["product"], "product_id", "left")
               .join(dims["category"], "category_id", "left")
               .join(dims["payment"], "payment_id", "left"))
    counts = flagged.agg(
        F.count_if(F.col("_d").isNull()).alias("missing_date"),
        F.count_if(F.col("_b").isNull()).alias("missing_branch"),
        F.count_if(F.col("_p").isNull()).alias("missing_product"),
        F.count_if(F.col("_p").isNotNull() & F.col("_c").isNull()).alias("missing_category"),
        F.count_if(F.col("_m").isNull()).alias("missing_payment"))
    return (counts.unpivot([], REASONS, "reason", "facts")
            .where(F.col("facts") > 0)
            .select("reason", F.col("facts").cast("long").alias("facts")))
