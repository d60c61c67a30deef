"""Warehouse jobs: building dimensions and facts from uploads, loading,
and reading the star back.

Jobs take a session and the folder holding the workbook tables and the
stored warehouse (``dim_*``, ``fact_sales``, ``load_history``). The stored
tables are never modified: a load writes its appends under a fresh folder
of the shared checkpoint folder (or ``root``), and reads see both.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import history as hi
from ..operators import warehouse as wo
from ..schema import WORKBOOK_FILES
from ..session import scratch_dir
from ..sinks import write_table
from ..sources.tables import read_table
from ..sources.warehouse import Warehouse, read_star as star_read, read_star_period as star_period
from . import cleaning as cp
from .analytics import STAR_SALES_SQL
from .cleaning import ACCEPTED_ROWS_SQL, CLEAN_PER_FILE_SQL, CLEAN_SALES_SQL

DEFAULT_FILE_NAME = "batch"


def stored(spark: SparkSession, folder: str) -> Warehouse:
    return Warehouse(spark, None, folder)


def clean_batch(spark: SparkSession, folder: str) -> DataFrame:
    return cp.clean(spark, folder).rows


def load_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return wo.load_rejects(clean_batch(spark, folder))


def assign_sale_id(spark: SparkSession, folder: str) -> DataFrame:
    return wo.assign_sale_id(clean_batch(spark, folder)).select("file_id", "row_pos", "sale_id")


def members(spark: SparkSession, folder: str, first_rows: bool = False) -> DataFrame:
    """Distinct dimension values of the clean uploads, from one pass; another one
    finds the first row of each product."""
    return wo.batch_members(clean_batch(spark, folder), first_rows)


def build_dim_branch(spark: SparkSession, folder: str, brand_prefix: str = wo.BRAND_PREFIX) -> DataFrame:
    return wo.new_branches(members(spark, folder), stored(spark, folder).table("dim_branch"), brand_prefix)


def build_dim_category(spark: SparkSession, folder: str) -> DataFrame:
    return wo.new_categories(members(spark, folder), stored(spark, folder).table("dim_category"))


def build_dim_payment(spark: SparkSession, folder: str) -> DataFrame:
    return wo.new_payments(members(spark, folder), stored(spark, folder).table("dim_payment"))


def build_dim_date(spark: SparkSession, folder: str) -> DataFrame:
    return wo.new_dates(members(spark, folder), stored(spark, folder).table("dim_date"))


def build_dim_product(spark: SparkSession, folder: str) -> DataFrame:
    wh = stored(spark, folder)
    m = members(spark, folder, first_rows=True)
    cats = wh.table("dim_category")
    all_cats = cats.select("category_id", "name").unionByName(wo.new_categories(m, cats))
    return wo.new_products(m, wh.table("dim_product"), all_cats)


def build_fact(spark: SparkSession, folder: str) -> DataFrame:
    wh = stored(spark, folder)
    rows = wo.assign_sale_id(clean_batch(spark, folder))
    return wo.build_fact(rows, wh.table("dim_branch"), wh.table("dim_product"), wh.table("dim_payment"))


def insert_if_absent(spark: SparkSession, folder: str) -> DataFrame:
    batch = cp.raw_rows(spark, folder).select("sale_id", "file_id", "row_pos")
    return wo.insert_if_absent(batch, stored(spark, folder).table("fact_sales"))


def sales_as_known(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write every version of each sale, stored or uploaded, as a table under
    ``out``; :func:`sales_known_at` reads the sales of any moment from it."""
    out = out or scratch_dir(spark, "sale-versions")
    clean = cp.clean(spark, folder, by=["file_id"]).rows
    files = read_table(spark, folder, "workbook_files", WORKBOOK_FILES)
    write_table(hi.sale_versions(clean, files, stored(spark, folder).table("fact_sales")), out)
    return spark.read.parquet(out)


def sales_known_at(spark: SparkSession, versions: str, moment: str | datetime | None) -> DataFrame:
    """The sales as they were known at a moment, from a table of versions."""
    return hi.sales_known_at(spark.read.parquet(versions), moment)


def star_initial_load(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Load the clean uploads into an empty warehouse under ``root``; one row
    of six counts."""
    wh = Warehouse(spark, root or scratch_dir(spark, "initial-load"), None)
    res = wo.star_initial_load(wh, clean_batch(spark, folder))
    c = res.counts
    return spark.createDataFrame(
        [(c["branches"], c["categories"], c["products"], c["payments"], c["dates"], c["input_rows"])],
        "branches long, categories long, products long, payments long, dates long, input_rows long")


def incremental(spark: SparkSession, folder: str, root: str | None = None,
                file_name: str = DEFAULT_FILE_NAME,
                loaded_at: datetime | None = None) -> tuple[Warehouse, wo.LoadResult]:
    wh = Warehouse(spark, root or scratch_dir(spark, "warehouse"), folder)
    return wh, wo.star_incremental_load(wh, clean_batch(spark, folder), file_name, loaded_at)


def star_incremental_load(spark: SparkSession, folder: str, root: str | None = None,
                          file_name: str = DEFAULT_FILE_NAME) -> DataFrame:
    _, res = incremental(spark, folder, root, file_name)
    return spark.createDataFrame([(res.new_rows,)], "new_rows long")


def record_load(spark: SparkSession, folder: str, root: str | None = None,
                file_name: str = DEFAULT_FILE_NAME) -> DataFrame:
    """Load the clean uploads and return the history row the load wrote."""
    wh, res = incremental(spark, folder, root, file_name)
    hist = wh.table("load_history").where(F.col("load_id").isin([l.load_id for l in res.loads]))
    return hist.withColumn("loaded_at", F.col("loaded_at").cast("timestamp"))


def load_history(spark: SparkSession, folder: str) -> DataFrame:
    return wo.load_history(stored(spark, folder).table("load_history"))


def read_star(spark: SparkSession, folder: str) -> DataFrame:
    """Star sales ordered by sale date (a range-partitioned sort)."""
    return star_read(stored(spark, folder)).orderBy("sale_ts")


def read_star_period(spark: SparkSession, folder: str, start: str = "2024-01-01",
                     end: str = "2024-06-30") -> DataFrame:
    return star_period(stored(spark, folder), start, end)


def _reload(wh: Warehouse, load_id: int | None) -> DataFrame:
    period = wo.load_period(wh.table("load_history"), load_id)
    if period is None:
        return star_period(wh, "1970-01-02", "1970-01-01")
    return star_period(wh, period[0], period[1])


def reload_load(spark: SparkSession, folder: str, load_id: int | None = None) -> DataFrame:
    """Every stored sale in the period of a listed load (default the newest)."""
    return _reload(stored(spark, folder), load_id)


def star_round_trip(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Clean the uploads, load them as one batch, and reload that load's
    period: its own sales and any stored earlier in the same dates."""
    wh, res = incremental(spark, folder, root, DEFAULT_FILE_NAME)
    return _reload(wh, res.load_id)


def ignored_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Sales that a newer upload corrects although the warehouse keeps the
    older version; each file is cleaned on its own."""
    files = read_table(spark, folder, "workbook_files", WORKBOOK_FILES)
    return wo.ignored_corrections(cp.clean(spark, folder, by=["file_id"]).rows, files, stored(spark, folder).table("fact_sales"))


def star_consistency_check(spark: SparkSession, folder: str) -> DataFrame:
    wh = stored(spark, folder)
    return wo.star_consistency_check(
        wh.table("fact_sales"), wh.table("dim_date"), wh.table("dim_branch"),
        wh.table("dim_product"), wh.table("dim_category"), wh.table("dim_payment"))


# -- SQL stating the same results, for DuckDB over the stored tables ----------

READ_STAR_SQL = f"WITH {STAR_SALES_SQL} SELECT * FROM star"

READ_STAR_PERIOD_SQL = f"""WITH {STAR_SALES_SQL}
SELECT * FROM star WHERE CAST(sale_ts AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-06-30'"""

RELOAD_LOAD_SQL = f"""WITH {STAR_SALES_SQL},
newest AS (SELECT period_start, period_end FROM load_history
           ORDER BY loaded_at DESC, load_id DESC LIMIT 1)
SELECT star.* FROM star, newest
WHERE CAST(sale_ts AS DATE) BETWEEN newest.period_start AND newest.period_end"""

LOAD_HISTORY_SQL = """SELECT file_name, loaded_at, new_rows, period_start, period_end, branches,
       categories, products FROM load_history"""

STAR_CONSISTENCY_CHECK_SQL = """WITH f AS (
  SELECT d.date_id IS NULL AS md, b.branch_id IS NULL AS mb, p.product_id IS NULL AS mp,
         p.product_id IS NOT NULL AND c.category_id IS NULL AS mc, m.payment_id IS NULL AS mm
  FROM fact_sales s
  LEFT JOIN dim_date d ON s.sale_date = d.date_id
  LEFT JOIN dim_branch b ON s.branch_id = b.branch_id
  LEFT JOIN dim_product p ON s.product_id = p.product_id
  LEFT JOIN dim_category c ON p.category_id = c.category_id
  LEFT JOIN dim_payment m ON s.payment_id = m.payment_id),
c AS (SELECT count_if(md) AS missing_date, count_if(mb) AS missing_branch,
             count_if(mp) AS missing_product, count_if(mc) AS missing_category,
             count_if(mm) AS missing_payment FROM f)
SELECT reason, CAST(facts AS BIGINT) AS facts
FROM (UNPIVOT c ON missing_date, missing_branch, missing_product, missing_category, missing_payment
      INTO NAME reason VALUE facts) WHERE facts > 0"""

INSERT_IF_ABSENT_SQL = f"""WITH {ACCEPTED_ROWS_SQL},
firsts AS (SELECT sale_id, min({{'f': file_id, 'r': row_pos}}) AS first
           FROM accepted WHERE sale_id IS NOT NULL GROUP BY sale_id)
SELECT sale_id, first.f AS file_id, first.r AS row_pos FROM firsts
WHERE sale_id NOT IN (SELECT sale_id FROM fact_sales)"""

_CLEAN = f"clean AS ({CLEAN_SALES_SQL})"
_LOADABLE = ("branch IS NOT NULL AND product IS NOT NULL AND category IS NOT NULL "
             "AND payment_method IS NOT NULL")

LOAD_REJECTS_SQL = f"""WITH {_CLEAN}
SELECT file_id, row_pos,
       concat_ws(',', CASE WHEN branch IS NULL THEN 'branch' END, CASE WHEN product IS NULL THEN 'product' END,
                 CASE WHEN category IS NULL THEN 'category' END,
                 CASE WHEN payment_method IS NULL THEN 'payment_method' END) AS reason
FROM clean WHERE NOT ({_LOADABLE})"""

ASSIGN_SALE_ID_SQL = f"""WITH {_CLEAN},
numbered AS (
  SELECT file_id, row_pos, sale_id, CAST(sale_ts AS DATE) AS d, branch, product, quantity,
         ROW_NUMBER() OVER (PARTITION BY CAST(sale_ts AS DATE), branch, product, quantity
                            ORDER BY file_id, row_pos) AS n
  FROM clean WHERE sale_id IS NULL)
SELECT file_id, row_pos, sale_id FROM clean WHERE sale_id IS NOT NULL
UNION ALL
SELECT file_id, row_pos,
       substr(md5(strftime(d, '%Y-%m-%d') || '|' || coalesce(branch, '') || '|' || coalesce(product, '') || '|'
                  || coalesce(CAST(quantity AS VARCHAR), '') || '|' || CAST(n AS VARCHAR)), 1, 24) AS sale_id
FROM numbered"""


def _new_members_sql(column: str, table: str, id_col: str, extra: str = "") -> str:
    return f"""WITH {_CLEAN},
names AS (SELECT DISTINCT {column} AS name FROM clean WHERE {_LOADABLE}
          AND {column} NOT IN (SELECT name FROM {table} WHERE name IS NOT NULL))
SELECT (SELECT coalesce(max({id_col}), 0) FROM {table}) + ROW_NUMBER() OVER (ORDER BY name) AS {id_col},
       name{extra}
FROM names"""


BUILD_DIM_BRANCH_SQL = _new_members_sql("branch", "dim_branch", "branch_id",
                                        ", replace(name, 'Nova ', '') AS district")
BUILD_DIM_CATEGORY_SQL = _new_members_sql("category", "dim_category", "category_id")
BUILD_DIM_PAYMENT_SQL = _new_members_sql("payment_method", "dim_payment", "payment_id")

BUILD_DIM_DATE_SQL = f"""WITH {_CLEAN},
d AS (SELECT DISTINCT CAST(sale_ts AS DATE) AS date_id FROM clean WHERE {_LOADABLE}
      AND CAST(sale_ts AS DATE) NOT IN (SELECT date_id FROM dim_date))
SELECT date_id, CAST(year(date_id) AS INTEGER) AS year, CAST(month(date_id) AS INTEGER) AS month,
       ['Enero', 'Febrero', 'Marzo', 'Abril', 'Mayo', 'Junio', 'Julio', 'Agosto', 'Septiembre', 'Octubre',
        'Noviembre', 'Diciembre'][month(date_id)] AS month_name,
       CAST(quarter(date_id) AS INTEGER) AS quarter, CAST(weekofyear(date_id) AS INTEGER) AS iso_week,
       ['Lunes', 'Martes', 'Miércoles', 'Jueves', 'Viernes', 'Sábado', 'Domingo'][isodow(date_id)] AS weekday_name
FROM d"""

BUILD_DIM_PRODUCT_SQL = f"""WITH {_CLEAN},
new_cats AS ({BUILD_DIM_CATEGORY_SQL}),
cats AS (SELECT category_id, name FROM dim_category UNION ALL SELECT category_id, name FROM new_cats),
firsts AS (SELECT product AS name, arg_min(category, {{'t': sale_ts, 'f': file_id, 'r': row_pos}}) AS category
           FROM clean WHERE {_LOADABLE} GROUP BY product),
fresh AS (SELECT * FROM firsts WHERE name NOT IN (SELECT name FROM dim_product WHERE name IS NOT NULL))
SELECT (SELECT coalesce(max(product_id), 0) FROM dim_product) + ROW_NUMBER() OVER (ORDER BY fresh.name)
         AS product_id,
       fresh.name, cats.category_id
FROM fresh LEFT JOIN cats ON fresh.category = cats.name"""

BUILD_FACT_SQL = f"""WITH {_CLEAN},
ids AS ({ASSIGN_SALE_ID_SQL})
SELECT c.file_id, c.row_pos, ids.sale_id, CAST(c.sale_ts AS DATE) AS sale_date, b.branch_id, p.product_id,
       m.payment_id, c.quantity, c.unit_price, c.total, c.stock
FROM clean c JOIN ids ON c.file_id = ids.file_id AND c.row_pos = ids.row_pos
LEFT JOIN dim_branch b ON c.branch = b.name
LEFT JOIN dim_product p ON c.product = p.name
LEFT JOIN dim_payment m ON c.payment_method = m.name"""

IGNORED_CORRECTIONS_SQL = f"""WITH uploaded AS (
  SELECT c.sale_id, c.file_id, c.quantity, CAST(c.sale_ts AS DATE) AS day,
         row_number() OVER (PARTITION BY c.sale_id ORDER BY w.uploaded_at, c.file_id, c.row_pos) AS age,
         count(*) OVER (PARTITION BY c.sale_id) AS versions
  FROM ({CLEAN_PER_FILE_SQL}) c JOIN workbook_files w ON c.file_id = w.file_id
  WHERE c.sale_id IS NOT NULL AND c.branch IS NOT NULL AND c.product IS NOT NULL
    AND c.category IS NOT NULL AND c.payment_method IS NOT NULL),
both_versions AS (
  SELECT n.sale_id, n.file_id, coalesce(f.quantity, o.quantity) AS kept_quantity, n.quantity AS newest_quantity,
         coalesce(f.sale_date, o.day) AS kept_date, n.day AS newest_date
  FROM uploaded n JOIN uploaded o ON n.sale_id = o.sale_id AND o.age = 1
  LEFT JOIN fact_sales f ON n.sale_id = f.sale_id
  WHERE n.age = n.versions)
SELECT * FROM both_versions
WHERE kept_quantity IS DISTINCT FROM newest_quantity OR kept_date IS DISTINCT FROM newest_date"""
