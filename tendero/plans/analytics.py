"""Analytics jobs over the sales stored in a warehouse folder.

Each job takes a session and the folder holding the warehouse tables
(``fact_sales.parquet``, ``dim_*.parquet``) and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import analytics as ops
from ..operators import inventory as inv
from ..sources.warehouse import Warehouse, read_star


def star_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The ten sales columns rebuilt from the warehouse stored in ``folder``."""
    return read_star(Warehouse(spark, None, folder))


def kpis(spark: SparkSession, folder: str) -> DataFrame:
    return ops.kpis(star_sales(spark, folder))


def abc_classification(spark: SparkSession, folder: str) -> DataFrame:
    return ops.abc_classification(star_sales(spark, folder))


def abc_summary(spark: SparkSession, folder: str) -> DataFrame:
    return ops.abc_summary(ops.abc_classification(star_sales(spark, folder)))


def product_rotation(spark: SparkSession, folder: str) -> DataFrame:
    return ops.product_rotation(star_sales(spark, folder))


def top_products(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    return ops.top_products(star_sales(spark, folder), n)


def top_rotation(spark: SparkSession, folder: str, n: int = 30) -> DataFrame:
    return ops.top_rotation(ops.product_rotation(star_sales(spark, folder)), n)


def stock_outs(spark: SparkSession, folder: str) -> DataFrame:
    """Each period in which a branch had run out of a product."""
    return inv.stock_outs(star_sales(spark, folder))


def sales_by_branch(spark: SparkSession, folder: str) -> DataFrame:
    return ops.sales_by_branch(star_sales(spark, folder))


def sales_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return ops.sales_by_category(star_sales(spark, folder))


def sales_by_payment(spark: SparkSession, folder: str) -> DataFrame:
    return ops.sales_by_payment(star_sales(spark, folder))


def share_of_total(spark: SparkSession, folder: str) -> DataFrame:
    return ops.share_of_total(star_sales(spark, folder))


def sales_daily(spark: SparkSession, folder: str) -> DataFrame:
    return ops.sales_by_period(star_sales(spark, folder), "daily")


def sales_weekly(spark: SparkSession, folder: str) -> DataFrame:
    return ops.sales_by_period(star_sales(spark, folder), "weekly")


def sales_monthly(spark: SparkSession, folder: str, grain: str = "monthly") -> DataFrame:
    return ops.sales_by_period(star_sales(spark, folder), grain)


def branch_category_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return ops.branch_category_matrix(star_sales(spark, folder))


def filter_sales(spark: SparkSession, folder: str, start: str | None = "2024-01-01",
                 end: str | None = "2024-03-31",
                 branches: list[str] | None = ("Nova Centro", "Nova Puerto"),
                 categories: list[str] | None = ()) -> DataFrame:
    return ops.filter_sales(star_sales(spark, folder), start, end, branches, categories)


def filter_domains(spark: SparkSession, folder: str) -> DataFrame:
    return ops.filter_domains(star_sales(spark, folder))


def executive_report(spark: SparkSession, folder: str) -> DataFrame:
    """The report's data over the stored sales (no cleaning section)."""
    from ..operators.report import executive_report as report
    return report(star_sales(spark, folder))


# -- SQL stating the same results, for DuckDB over the stored tables ----------

def _r(expr: str, n: int) -> str:
    """Half-even rounding at ``n`` places of a double, in SQL."""
    scale = 10 ** n
    return f"(round_even(CAST(({expr}) AS DOUBLE) * {scale}, 0) / {scale})"


STAR_SALES_SQL = """
star AS (
  SELECT f.sale_id, CAST(f.sale_date AS TIMESTAMP) AS sale_ts, b.name AS branch,
         p.name AS product, c.name AS category, f.quantity, f.unit_price, f.total,
         f.stock, m.name AS payment_method
  FROM fact_sales f
  JOIN dim_date d ON f.sale_date = d.date_id
  JOIN dim_branch b ON f.branch_id = b.branch_id
  JOIN dim_product p ON f.product_id = p.product_id
  JOIN dim_category c ON p.category_id = c.category_id
  JOIN dim_payment m ON f.payment_id = m.payment_id)"""

KPIS_SQL = f"""WITH {STAR_SALES_SQL}
SELECT CAST(COALESCE(SUM(total), 0) AS DOUBLE) AS revenue,
       COUNT(DISTINCT product) AS products,
       COUNT(*) AS transactions,
       CAST(SUM(total) AS DOUBLE) / NULLIF(COUNT(total), 0) AS avg_ticket,
       CAST(TRUNC(COALESCE(SUM(CAST(quantity AS DECIMAL(28,9))), 0)) AS BIGINT) AS units,
       COUNT(DISTINCT branch) AS branches,
       COUNT(DISTINCT category) AS categories,
       MIN(sale_ts) AS first_sale, MAX(sale_ts) AS last_sale,
       datesub('day', MIN(sale_ts), MAX(sale_ts)) AS days
FROM star"""

_ABC_BASE = f"""WITH {STAR_SALES_SQL},
rev AS (SELECT product, COALESCE(SUM(total), 0) AS r FROM star
        WHERE product IS NOT NULL GROUP BY product),
run AS (SELECT product, r,
               SUM(r) OVER (ORDER BY r DESC, product
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
               SUM(r) OVER () AS grand
        FROM rev),
abc AS (
  SELECT product,
         {_r("r", 2)} AS revenue,
         {_r("CASE WHEN grand <> 0 THEN CAST(r AS DOUBLE) * 100.0 / CAST(grand AS DOUBLE) END", 2)} AS share_pct,
         {_r("CASE WHEN grand <> 0 THEN CAST(cum AS DOUBLE) * 100.0 / CAST(grand AS DOUBLE) END", 2)} AS cumulative_pct,
         CASE WHEN (grand > 0 AND cum * 100 <= grand * 80) OR (grand < 0 AND cum * 100 >= grand * 80) THEN 'A'
              WHEN (grand > 0 AND cum * 100 <= grand * 95) OR (grand < 0 AND cum * 100 >= grand * 95) THEN 'B'
              ELSE 'C' END AS abc_class
  FROM run)"""

ABC_CLASSIFICATION_SQL = _ABC_BASE + "\nSELECT * FROM abc"

ABC_SUMMARY_SQL = _ABC_BASE + f"""
SELECT abc_class, COUNT(*) AS products,
       {_r("SUM(CAST(revenue AS DECIMAL(38,2)))", 2)} AS revenue,
       {_r("SUM(CAST(share_pct AS DECIMAL(38,2)))", 2)} AS share_pct
FROM abc GROUP BY abc_class"""

_ROTATION_BASE = f"""WITH {STAR_SALES_SQL},
span AS (SELECT GREATEST(COALESCE(datesub('day', MIN(sale_ts), MAX(sale_ts)), 1), 1) AS d FROM star),
per AS (SELECT product, COUNT(*) AS transactions,
               CAST(SUM(CAST(quantity AS DECIMAL(28,9))) AS DOUBLE) AS units,
               CAST(COALESCE(SUM(total), 0) AS DOUBLE) AS rev, AVG(stock) AS st
        FROM star WHERE product IS NOT NULL GROUP BY product),
rot AS (SELECT product, transactions, units, {_r("rev", 2)} AS revenue, {_r("st", 1)} AS avg_stock,
               {_r("units / CAST(span.d AS DOUBLE)", 2)} AS daily_rotation
        FROM per, span)"""

PRODUCT_ROTATION_SQL = _ROTATION_BASE + "\nSELECT * FROM rot"

TOP_ROTATION_SQL = _ROTATION_BASE + """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY daily_rotation DESC, product) AS INTEGER) AS position,
       product, daily_rotation, units, transactions, revenue, avg_stock
FROM rot ORDER BY daily_rotation DESC, product LIMIT 30"""

TOP_PRODUCTS_SQL = f"""WITH {STAR_SALES_SQL},
rev AS (SELECT product, COALESCE(SUM(total), 0) AS r FROM star
        WHERE product IS NOT NULL GROUP BY product)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY r DESC, product) AS INTEGER) AS position, product,
       {_r("r", 2)} AS revenue
FROM rev ORDER BY r DESC, product LIMIT 10"""

SALES_BY_BRANCH_SQL = f"""WITH {STAR_SALES_SQL}
SELECT branch, {_r("COALESCE(SUM(total), 0)", 2)} AS revenue, COUNT(*) AS transactions,
       {_r("CAST(SUM(total) AS DOUBLE) / NULLIF(COUNT(total), 0)", 2)} AS avg_ticket
FROM star WHERE branch IS NOT NULL GROUP BY branch"""

SALES_BY_CATEGORY_SQL = f"""WITH {STAR_SALES_SQL}
SELECT category, {_r("COALESCE(SUM(total), 0)", 2)} AS revenue,
       {_r("COALESCE(SUM(CAST(quantity AS DECIMAL(28,9))), 0)", 2)} AS units,
       COUNT(DISTINCT product) AS products
FROM star WHERE category IS NOT NULL GROUP BY category"""

SALES_BY_PAYMENT_SQL = f"""WITH {STAR_SALES_SQL},
per AS (SELECT payment_method, COUNT(*) AS transactions, COALESCE(SUM(total), 0) AS r
        FROM star WHERE payment_method IS NOT NULL GROUP BY payment_method)
SELECT payment_method, transactions, {_r("r", 2)} AS revenue,
       {_r("CAST(r AS DOUBLE) * 100.0 / NULLIF(CAST(SUM(r) OVER () AS DOUBLE), 0)", 2)} AS share_pct
FROM per"""

SHARE_OF_TOTAL_SQL = f"""WITH {STAR_SALES_SQL},
amounts AS (
  SELECT 'branch' AS dimension, branch AS member, CAST(COALESCE(SUM(total), 0) AS DECIMAL(38,2)) AS amt
  FROM star WHERE branch IS NOT NULL GROUP BY branch
  UNION ALL
  SELECT 'payment_method', payment_method, CAST(COUNT(*) AS DECIMAL(38,2))
  FROM star WHERE payment_method IS NOT NULL GROUP BY payment_method)
SELECT dimension, member, {_r("amt", 2)} AS amount,
       {_r("CAST(amt AS DOUBLE) * 100.0 / NULLIF(CAST(SUM(amt) OVER (PARTITION BY dimension) AS DOUBLE), 0)", 2)} AS share_pct
FROM amounts"""

_PERIOD_MEASURES = f"""{_r("COALESCE(SUM(total), 0)", 2)} AS revenue, COUNT(*) AS transactions,
       {_r("COALESCE(SUM(CAST(quantity AS DECIMAL(28,9))), 0)", 2)} AS units"""

SALES_DAILY_SQL = f"""WITH {STAR_SALES_SQL}
SELECT CAST(sale_ts AS DATE) AS period, {_PERIOD_MEASURES}
FROM star GROUP BY 1"""

SALES_WEEKLY_SQL = f"""WITH {STAR_SALES_SQL}
SELECT strftime(CAST(date_trunc('week', sale_ts) AS DATE), '%Y-%m-%d') || '/' ||
       strftime(CAST(date_trunc('week', sale_ts) AS DATE) + 6, '%Y-%m-%d') AS period,
       CAST(date_trunc('week', sale_ts) AS DATE) AS week_start, {_PERIOD_MEASURES}
FROM star GROUP BY 1, 2"""

SALES_MONTHLY_SQL = f"""WITH {STAR_SALES_SQL}
SELECT strftime(sale_ts, '%Y-%m') AS period, {_PERIOD_MEASURES}
FROM star GROUP BY 1"""

FILTER_SALES_SQL = f"""WITH {STAR_SALES_SQL}
SELECT * FROM star
WHERE sale_ts >= DATE '2024-01-01' AND sale_ts < DATE '2024-04-01'
  AND branch IN ('Nova Centro', 'Nova Puerto')"""

FILTER_DOMAINS_SQL = f"""WITH {STAR_SALES_SQL},
bounds AS (SELECT MIN(CAST(sale_ts AS DATE)) AS lo, MAX(CAST(sale_ts AS DATE)) AS hi FROM star)
SELECT DISTINCT 'branch' AS field, branch AS item FROM star WHERE branch IS NOT NULL
UNION SELECT DISTINCT 'category', category FROM star WHERE category IS NOT NULL
UNION SELECT DISTINCT 'product', product FROM star WHERE product IS NOT NULL
UNION SELECT 'first_date', strftime(lo, '%Y-%m-%d') FROM bounds WHERE lo IS NOT NULL
UNION SELECT 'last_date', strftime(hi, '%Y-%m-%d') FROM bounds WHERE hi IS NOT NULL
UNION SELECT 'first_year', CAST(year(lo) AS VARCHAR) FROM bounds WHERE lo IS NOT NULL
UNION SELECT 'last_year', CAST(year(hi) AS VARCHAR) FROM bounds WHERE hi IS NOT NULL"""

STOCK_OUTS_SQL = f"""WITH {STAR_SALES_SQL},
days AS (
  SELECT branch, product, CAST(sale_ts AS DATE) AS day, MIN(stock) <= 0 AS empty
  FROM star WHERE branch IS NOT NULL AND product IS NOT NULL AND stock IS NOT NULL GROUP BY 1, 2, 3),
placed AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY branch, product ORDER BY day)
          - ROW_NUMBER() OVER (PARTITION BY branch, product, empty ORDER BY day) AS run,
         MIN(CASE WHEN NOT empty THEN day END) OVER (PARTITION BY branch, product ORDER BY day
           ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS stocked FROM days)
SELECT branch, product, MIN(day) AS first_day, MAX(day) AS last_day, COUNT(*) AS days, MIN(stocked) AS back_in_stock
FROM placed WHERE empty GROUP BY branch, product, run"""
