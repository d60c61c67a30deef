"""Jobs over uploaded workbooks: reading, profiling and cleaning.

Each job takes a session and the folder holding ``workbook_files``,
``workbook_rows`` and ``value_aliases`` and returns a DataFrame. Jobs that
must write (the clean table, an export) write under a fresh folder of the
shared checkpoint folder unless given an output folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import analytics as an
from ..operators import cleaning as cl
from ..operators import history as hi
from ..operators import spellings as sp
from ..operators.report import executive_report
from ..schema import CLEAN_SALES, LINEAGE, VALUE_ALIASES, WORKBOOK_FILES, WORKBOOK_ROWS
from ..session import materialize, scratch_dir
from ..sources.tables import read_table
from ..sources.warehouse import Warehouse
from ..sources.workbooks import WorkbookRows, conform_columns as conform
from ..sources.workbooks import read_workbooks as read_wb
from ..sources.xlsx import decode_uploads
from ..sinks import write_table


def workbooks(spark: SparkSession, folder: str) -> WorkbookRows:
    files = read_table(spark, folder, "workbook_files", WORKBOOK_FILES)
    rows = read_table(spark, folder, "workbook_rows", WORKBOOK_ROWS)
    return read_wb(files, rows)


def aliases(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "value_aliases", VALUE_ALIASES)


def raw_rows(spark: SparkSession, folder: str) -> DataFrame:
    """All-text rows of the accepted workbooks, with lineage."""
    return workbooks(spark, folder).rows


def read_workbooks(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Rows of the accepted workbooks. Rows of all other files are written to
    ``<out>/rejects`` with the names of the columns their file lacks."""
    found = workbooks(spark, folder)
    write_table(found.rejects, f"{out or scratch_dir(spark, 'workbooks')}/rejects")
    return found.rows


def workbook_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return workbooks(spark, folder).rejects


def conform_columns(spark: SparkSession, folder: str, require_id: bool = False) -> DataFrame:
    return conform(read_table(spark, folder, "workbook_files", WORKBOOK_FILES), require_id)


def profile_dataset(spark: SparkSession, folder: str) -> DataFrame:
    return cl.profile_dataset(raw_rows(spark, folder))


def profile_nulls(spark: SparkSession, folder: str) -> DataFrame:
    return cl.profile_nulls(raw_rows(spark, folder))


def drop_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return cl.drop_exact_duplicates(raw_rows(spark, folder)).select(*LINEAGE)


def parse_dates(spark: SparkSession, folder: str) -> DataFrame:
    return cl.parse_dates(raw_rows(spark, folder)).select(*LINEAGE, "sale_ts")


def canonicalize_category(spark: SparkSession, folder: str) -> DataFrame:
    return cl.canonicalize_category(raw_rows(spark, folder), aliases(spark, folder)).select(*LINEAGE, "category")


def canonicalize_branch(spark: SparkSession, folder: str) -> DataFrame:
    return cl.canonicalize_branch(raw_rows(spark, folder), aliases(spark, folder)).select(*LINEAGE, "branch")


def canonicalize_payment(spark: SparkSession, folder: str) -> DataFrame:
    return cl.canonicalize_payment(raw_rows(spark, folder), aliases(spark, folder)).select(*LINEAGE, "payment_method")


def normalize_product(spark: SparkSession, folder: str) -> DataFrame:
    return cl.normalize_product(raw_rows(spark, folder)).select(*LINEAGE, "product")


def coerce_numeric(spark: SparkSession, folder: str) -> DataFrame:
    return cl.coerce_numeric(raw_rows(spark, folder)).select(*LINEAGE, *cl.NUMERIC)


def impute_price(spark: SparkSession, folder: str) -> DataFrame:
    typed = cl.coerce_numeric(cl.normalize_product(raw_rows(spark, folder)), ["unit_price"])
    return cl.impute_price(typed).select(*LINEAGE, "unit_price")


def impute_stock(spark: SparkSession, folder: str) -> DataFrame:
    typed = cl.coerce_numeric(raw_rows(spark, folder), ["stock"])
    return cl.impute_stock(typed).select(*LINEAGE, "stock")


def impute_payment(spark: SparkSession, folder: str, default_method: str = cl.DEFAULT_PAYMENT) -> DataFrame:
    canon = cl.canonicalize_payment(raw_rows(spark, folder), aliases(spark, folder))
    return cl.impute_payment(canon, default_method).select(*LINEAGE, "payment_method")


def drop_invalid_quantity(spark: SparkSession, folder: str) -> DataFrame:
    typed = cl.coerce_numeric(raw_rows(spark, folder), ["quantity"])
    return cl.drop_invalid_quantity(typed).select(*LINEAGE, "quantity")


def clamp_stock(spark: SparkSession, folder: str) -> DataFrame:
    typed = cl.coerce_numeric(raw_rows(spark, folder), ["stock"])
    return cl.clamp_stock(typed).select(*LINEAGE, "stock")


def recompute_total(spark: SparkSession, folder: str) -> DataFrame:
    typed = cl.coerce_numeric(raw_rows(spark, folder), ["quantity", "unit_price"])
    return cl.recompute_total(typed).select(*LINEAGE, "total")


def approx_price_medians(spark: SparkSession, folder: str, rel_error: float = 0.01) -> DataFrame:
    typed = cl.coerce_numeric(cl.normalize_product(raw_rows(spark, folder)), ["unit_price"])
    return cl.approx_price_medians(typed, rel_error)


def clean(spark: SparkSession, folder: str, by: list[str] | None = None) -> cl.CleanResult:
    return cl.clean_sales(raw_rows(spark, folder), aliases(spark, folder), by=by)


def clean_sales(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Clean every accepted row, write the clean table and its audit under
    ``out`` (``rows/`` and ``audit/``) and return the written rows."""
    out = out or scratch_dir(spark, "clean")
    res = clean(spark, folder)
    write_table(res.rows, f"{out}/rows")
    write_table(res.audit, f"{out}/audit")
    return spark.read.schema(CLEAN_SALES).parquet(f"{out}/rows")


def cleaning_audit(spark: SparkSession, folder: str) -> DataFrame:
    return clean(spark, folder).audit


def cleaning_actions(spark: SparkSession, folder: str) -> DataFrame:
    return cl.cleaning_actions(clean(spark, folder).audit)


def clean_per_file(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Clean each file on its own in one job; writes rows and one audit row
    per file under ``out`` and returns the rows."""
    out = out or scratch_dir(spark, "clean-per-file")
    res = clean(spark, folder, by=["file_id"])
    write_table(res.rows, f"{out}/rows")
    write_table(res.audit, f"{out}/audit")
    return spark.read.schema(CLEAN_SALES).parquet(f"{out}/rows")


def spelling_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Known names near each unlisted spelling of the uploads and the stored
    dimensions: candidates for the alias list."""
    stored = Warehouse(spark, None, folder)
    dims = {kind: stored.table(f"dim_{kind}") for kind in ("category", "branch", "payment", "product")}
    return sp.spelling_matches(raw_rows(spark, folder), aliases(spark, folder), dims)


def category_history(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Category of each product over time. Writes the history and every clean sale
    with the category valid on its date under ``out`` (``history/`` and ``sales/``)."""
    out = out or scratch_dir(spark, "category-history")
    sales = materialize(clean(spark, folder).rows, "clean")
    write_table(hi.category_history(hi.category_months(sales)), f"{out}/history")
    history = spark.read.parquet(f"{out}/history")
    write_table(hi.with_valid_category(sales, history), f"{out}/sales")
    return history


def clean_excel_uploads(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Clean raw Excel uploads, each workbook on its own. Under ``out`` go the
    clean ``rows``, which are returned, one ``audit`` row per workbook, and the
    ``rejects``: damaged workbooks and those lacking columns, which they name."""
    out = out or scratch_dir(spark, "excel-uploads")
    files, rows = decode_uploads(read_table(spark, folder, "workbook_blobs"))
    damaged = F.col("sheet_name").isNull()
    rejects = files.join(conform(files).where(~F.col("valid")), "file_id").select(
        "file_id", "file_name", F.when(~damaged, F.col("missing")).alias("missing"),
        F.when(damaged, "damaged").otherwise("missing columns").alias("reason"))
    write_table(rejects, f"{out}/rejects")
    res = cl.clean_sales(read_wb(files, rows).rows, aliases(spark, folder), by=["file_id"])
    write_table(res.rows, f"{out}/rows")
    write_table(res.audit, f"{out}/audit")
    return spark.read.schema(CLEAN_SALES).parquet(f"{out}/rows")


def upload_analysis(spark: SparkSession, folder: str, out: str | None = None, start: str | None = None,
                    end: str | None = None, branches: list[str] | None = None,
                    categories: list[str] | None = None) -> DataFrame:
    """The upload flow: set aside files missing required columns, profile the
    raw rows, clean them with an audit, filter, and return the headline
    indicators of the clean rows. The rejected rows, the profile and the
    audit (all of the unfiltered input) are written under ``out``; the clean
    rows are materialized once since several results read them."""
    out = out or scratch_dir(spark, "upload")
    wb = workbooks(spark, folder)
    write_table(wb.rejects, f"{out}/rejects")
    res = cl.clean_sales(wb.rows, aliases(spark, folder))
    write_table(cl.profile_dataset(wb.rows, res.typed), f"{out}/profile")
    rows = materialize(res.rows)
    write_table(res.audit, f"{out}/audit")
    return an.kpis(an.filter_sales(rows, start, end, branches, categories))


def upload_dashboard(spark: SparkSession, folder: str, start: str | None = None, end: str | None = None,
                     branches: list[str] | None = None, categories: list[str] | None = None) -> DataFrame:
    """All breakdowns of the cleaned, optionally filtered uploads in one long
    table: a row per analysis, member and metric, with the number in
    ``amount`` and the ABC class, which is text, in ``label``."""
    rows = materialize(an.filter_sales(clean(spark, folder).rows, start, end, branches, categories))
    return an.dashboard(rows)


def upload_report(spark: SparkSession, folder: str, start: str | None = None, end: str | None = None,
                  branches: list[str] | None = None, categories: list[str] | None = None) -> DataFrame:
    """The executive report of the cleaned, optionally filtered uploads, with
    what cleaning changed in all of them: sections ``cleaning`` (one row per
    action) and ``cleaning_total`` (rows before, removed and after)."""
    res = cl.clean_sales(raw_rows(spark, folder), aliases(spark, folder))
    rows, audit = materialize(res.rows), materialize(res.audit)
    totals = F.posexplode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("amount"))
                                    for m in ("initial_rows", "removed_rows", "final_rows")])).alias("place", "r")
    nothing = F.lit(None).cast("string").alias("label")
    actions = cl.cleaning_actions(audit).select(F.lit("cleaning").alias("section"), F.col("position").cast("int").alias("position"),
                                                nothing, F.col("action").alias("metric"), F.col("amount").cast("double").alias("amount"))
    counts = audit.select(totals).select(F.lit("cleaning_total").alias("section"), (F.col("place") + 1).alias("position"),
                                         nothing, "r.metric", "r.amount")
    report = executive_report(an.filter_sales(rows, start, end, branches, categories))
    return report.unionByName(actions).unionByName(counts)


def export_clean(spark: SparkSession, folder: str, out: str | None = None, fmt: str = "parquet",
                 overwrite: bool = False, start: str | None = None, end: str | None = None,
                 branches: list[str] | None = None, categories: list[str] | None = None) -> DataFrame:
    """Write clean (optionally filtered) rows to a new folder and read them
    back. Writing into an existing folder fails unless ``overwrite``."""
    from ..sinks import export_sales, read_export

    out = out or scratch_dir(spark, "export")
    rows = an.filter_sales(clean(spark, folder).rows, start, end, branches, categories)
    export_sales(rows, out, fmt=fmt, overwrite=overwrite)
    return read_export(spark, out, fmt=fmt)


# -- SQL stating the same results, for DuckDB over the upload tables ----------

_WS = r"[\s\x{0B}\x{85}\pZ]"
_REQUIRED = "['FECHA', 'SUCURSAL', 'PRODUCTO', 'CATEGORIA', 'CANTIDAD', 'PRECIO_UNITARIO', " \
            "'TOTAL_VENTA', 'STOCK_ACTUAL', 'METODO_PAGO']"


def _strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WS}+|{_WS}+$', '', 'g')"


def _title(expr: str) -> str:
    return (f"array_to_string(list_transform(regexp_extract_all({expr}, '(\\p{{L}}+|\\P{{L}}+)'), "
            f"lambda w: CASE WHEN regexp_matches(w, '^\\p{{L}}') THEN upper(w[1]) || lower(w[2:]) ELSE w END), '')")


def _number(expr: str) -> str:
    s = _strip(expr)
    return (f"(CASE WHEN regexp_full_match({s}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"AND isfinite(TRY_CAST({s} AS DOUBLE)) THEN TRY_CAST({s} AS DOUBLE) END)")


def _sale_ts(expr: str) -> str:
    s = _strip(expr)
    date = ("([0-9]{1,2}/[0-9]{1,2}/[0-9]{4}|[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}"
            "|[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}|[0-9]{4}/[0-9]{1,2}/[0-9]{1,2})")
    pattern = date + "( [0-9]{1,2}:[0-9]{1,2}(:[0-9]{1,2})?)?"
    p = f"string_split_regex({s}, '[-/ :]')"
    yf = f"(length({p}[1]) = 4)"

    def part(i: int) -> str:
        return f"lpad(coalesce({p}[{i}], '0'), 2, '0')"

    text = (f"(CASE WHEN {yf} THEN {p}[1] ELSE {p}[3] END) || '-' || {part(2)} || '-' || "
            f"lpad(CASE WHEN {yf} THEN {p}[3] ELSE {p}[1] END, 2, '0') || ' ' || "
            f"{part(4)} || ':' || {part(5)} || ':' || {part(6)}")
    return (f"(CASE WHEN regexp_full_match({s}, '{pattern}') "
            f"THEN try_strptime({text}, '%Y-%m-%d %H:%M:%S') END)")


ACCEPTED_ROWS_SQL = f"""accepted AS (
  SELECT r.* FROM workbook_rows r JOIN workbook_files f ON r.file_id = f.file_id
  WHERE list_has_all(list_transform(f.header, lambda h: upper(h)), {_REQUIRED}))"""


def _alias(field: str) -> str:
    return (f"(SELECT alias, min(canonical) AS canonical FROM value_aliases "
            f"WHERE field = '{field}' GROUP BY alias)")


READ_WORKBOOKS_SQL = f"WITH {ACCEPTED_ROWS_SQL} SELECT * FROM accepted"

CONFORM_COLUMNS_SQL = f"""WITH h AS (SELECT file_id, list_transform(header, lambda x: upper(x)) AS header_upper
                                     FROM workbook_files)
SELECT file_id, header_upper,
       list_filter({_REQUIRED}, lambda x: NOT list_contains(header_upper, x)) AS missing,
       list_contains(header_upper, 'ID_VENTA') AS has_id,
       len(list_filter({_REQUIRED}, lambda x: NOT list_contains(header_upper, x))) = 0 AS valid
FROM h"""

_CELL_LIST = ", ".join(["sale_id", "sale_ts", "branch", "product", "category", "quantity",
                        "unit_price", "total", "stock", "payment_method", "note"])

PROFILE_NULLS_SQL = f"""WITH {ACCEPTED_ROWS_SQL},
c AS (SELECT {", ".join(f"count_if({x} IS NULL) AS {x}" for x in _CELL_LIST.split(", "))} FROM accepted)
SELECT column_name, CAST(nulls AS BIGINT) AS nulls
FROM (UNPIVOT c ON {_CELL_LIST} INTO NAME column_name VALUE nulls) WHERE nulls > 0"""

PROFILE_DATASET_SQL = f"""WITH {ACCEPTED_ROWS_SQL}
SELECT COUNT(*) AS rows,
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT {_CELL_LIST} FROM accepted)) AS duplicates,
       CAST(SUM({" + ".join(f"CAST({x} IS NULL AS INTEGER)" for x in _CELL_LIST.split(", "))}) AS BIGINT) AS null_cells,
       count_if({_number("quantity")} <= 0) AS quantity_le_zero,
       count_if({_number("stock")} < 0) AS stock_negative,
       COUNT(DISTINCT category) AS distinct_categories,
       COUNT(DISTINCT branch) AS distinct_branches,
       COUNT(DISTINCT payment_method) AS distinct_payments
FROM accepted"""

DROP_EXACT_DUPLICATES_SQL = f"""WITH {ACCEPTED_ROWS_SQL}
SELECT file_id, row_pos FROM (
  SELECT file_id, row_pos, ROW_NUMBER() OVER (PARTITION BY {_CELL_LIST} ORDER BY file_id, row_pos) AS n
  FROM accepted) WHERE n = 1"""

PARSE_DATES_SQL = f"""WITH {ACCEPTED_ROWS_SQL}
SELECT file_id, row_pos, ts AS sale_ts FROM (
  SELECT file_id, row_pos, {_sale_ts("sale_ts")} AS ts FROM accepted) WHERE ts IS NOT NULL"""

CANONICALIZE_CATEGORY_SQL = f"""WITH {ACCEPTED_ROWS_SQL}
SELECT r.file_id, r.row_pos,
       CASE WHEN r.category IS NULL THEN NULL WHEN a.canonical IS NOT NULL THEN a.canonical
            ELSE {_title("r.category")} END AS category
FROM accepted r LEFT JOIN {_alias("category")} a ON lower({_strip("r.category")}) = a.alias"""

CANONICALIZE_BRANCH_SQL = f"""WITH {ACCEPTED_ROWS_SQL}
SELECT r.file_id, r.row_pos,
       CASE WHEN r.branch IS NULL THEN NULL WHEN a.canonical IS NOT NULL THEN a.canonical
            ELSE {_title("r.branch")} END AS branch
FROM accepted r LEFT JOIN {_alias("branch")} a
  ON replace(lower({_strip("r.branch")}), '  ', ' ') = a.alias"""

CANONICALIZE_PAYMENT_SQL = f"""WITH {ACCEPTED_ROWS_SQL}
SELECT r.file_id, r.row_pos,
       CASE WHEN r.payment_method IS NULL THEN NULL WHEN a.canonical IS NOT NULL THEN a.canonical
            ELSE {_title("r.payment_method")} END AS payment_method
FROM accepted r LEFT JOIN {_alias("payment")} a ON lower({_strip("r.payment_method")}) = a.alias"""

IMPUTE_PAYMENT_SQL = f"""WITH p AS ({CANONICALIZE_PAYMENT_SQL})
SELECT file_id, row_pos, coalesce(payment_method, 'Efectivo') AS payment_method FROM p"""

_NORMALIZED_PRODUCT = _title(f"regexp_replace({_strip('product')}, '{_WS}+', ' ', 'g')")

NORMALIZE_PRODUCT_SQL = f"""WITH {ACCEPTED_ROWS_SQL}
SELECT file_id, row_pos, {_NORMALIZED_PRODUCT} AS product FROM accepted"""

COERCE_NUMERIC_SQL = f"""WITH {ACCEPTED_ROWS_SQL}
SELECT file_id, row_pos, {_number("quantity")} AS quantity, {_number("unit_price")} AS unit_price,
       {_number("total")} AS total, {_number("stock")} AS stock
FROM accepted"""

IMPUTE_PRICE_SQL = f"""WITH {ACCEPTED_ROWS_SQL},
t AS (SELECT file_id, row_pos, {_NORMALIZED_PRODUCT} AS product, {_number("unit_price")} AS price
      FROM accepted),
m AS (SELECT product, median(price) AS med FROM t
      WHERE product IS NOT NULL AND price IS NOT NULL GROUP BY product)
SELECT t.file_id, t.row_pos, CASE WHEN t.product IS NOT NULL THEN coalesce(t.price, m.med) END AS unit_price
FROM t LEFT JOIN m ON t.product = m.product"""

IMPUTE_STOCK_SQL = f"""WITH {ACCEPTED_ROWS_SQL},
t AS (SELECT file_id, row_pos, {_number("stock")} AS stock FROM accepted)
SELECT file_id, row_pos, coalesce(stock, (SELECT median(stock) FROM t)) AS stock FROM t"""

DROP_INVALID_QUANTITY_SQL = f"""WITH {ACCEPTED_ROWS_SQL},
t AS (SELECT file_id, row_pos, {_number("quantity")} AS quantity FROM accepted)
SELECT * FROM t WHERE quantity > 0"""

CLAMP_STOCK_SQL = f"""WITH {ACCEPTED_ROWS_SQL},
t AS (SELECT file_id, row_pos, {_number("stock")} AS stock FROM accepted)
SELECT file_id, row_pos, CASE WHEN stock < 0 THEN 0.0 ELSE stock END AS stock FROM t"""

RECOMPUTE_TOTAL_SQL = f"""WITH {ACCEPTED_ROWS_SQL},
t AS (SELECT file_id, row_pos, {_number("quantity")} AS q, {_number("unit_price")} AS p FROM accepted)
SELECT file_id, row_pos, CAST(round_even(q * p * 100, 0) / 100 AS DECIMAL(18,2)) AS total FROM t"""

APPROX_PRICE_MEDIANS_CHECK_SQL = f"""WITH {ACCEPTED_ROWS_SQL},
t AS (SELECT {_NORMALIZED_PRODUCT} AS product, {_number("unit_price")} AS price FROM accepted)
SELECT product, COUNT(*) AS prices, list(price) AS price_values
FROM t WHERE product IS NOT NULL AND price IS NOT NULL GROUP BY product"""

_CELLS_PARTITION = ", ".join(["sale_id", "sale_ts", "branch", "product", "category", "quantity", "unit_price",
                              "total", "stock", "payment_method", "note"])

def _clean_steps_sql(per_file: bool) -> str:
    """The thirteen steps as CTEs; ``per_file`` takes duplicates and medians
    within each file."""
    part = "file_id, " if per_file else ""
    join_sm = "LEFT JOIN sm ON v.file_id = sm.file_id" if per_file else "CROSS JOIN sm"
    join_pm = "v.product = pm.product AND v.file_id = pm.file_id" if per_file else "v.product = pm.product"
    return f"""WITH {ACCEPTED_ROWS_SQL},
dedup AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY {part}{_CELLS_PARTITION} ORDER BY file_id, row_pos) AS n,
              COUNT(*) OVER (PARTITION BY {part}{_CELLS_PARTITION}) AS copies
    FROM accepted) WHERE n = 1),
typed AS (
  SELECT d.file_id, d.row_pos, d.sale_id, d.copies, {_sale_ts("d.sale_ts")} AS ts,
         d.category AS raw_category, d.branch AS raw_branch, d.payment_method AS raw_payment,
         CASE WHEN d.category IS NULL THEN NULL WHEN ca.canonical IS NOT NULL THEN ca.canonical
              ELSE {_title("d.category")} END AS category,
         CASE WHEN d.branch IS NULL THEN NULL WHEN ba.canonical IS NOT NULL THEN ba.canonical
              ELSE {_title("d.branch")} END AS branch,
         CASE WHEN d.payment_method IS NULL THEN NULL WHEN pa.canonical IS NOT NULL THEN pa.canonical
              ELSE {_title("d.payment_method")} END AS payment,
         {_title(f"regexp_replace({_strip('d.product')}, '{_WS}+', ' ', 'g')")} AS product,
         {_number("d.quantity")} AS q, {_number("d.unit_price")} AS p, {_number("d.stock")} AS st, d.note
  FROM dedup d
  LEFT JOIN {_alias("category")} ca ON lower({_strip("d.category")}) = ca.alias
  LEFT JOIN {_alias("branch")} ba ON replace(lower({_strip("d.branch")}), '  ', ' ') = ba.alias
  LEFT JOIN {_alias("payment")} pa ON lower({_strip("d.payment_method")}) = pa.alias),
valid AS (SELECT * FROM typed WHERE ts IS NOT NULL),
pm AS (SELECT {part}product, median(p) AS med FROM valid WHERE product IS NOT NULL AND p IS NOT NULL
       GROUP BY {part}product),
sm AS (SELECT {part}median(st) AS med FROM valid {"GROUP BY file_id" if per_file else ""}),
filled AS (
  SELECT v.*, CASE WHEN v.product IS NOT NULL THEN coalesce(v.p, pm.med) END AS price, coalesce(v.st, sm.med) AS stock_filled,
         coalesce(v.payment, 'Efectivo') AS pay
  FROM valid v LEFT JOIN pm ON {join_pm} {join_sm})"""


_CLEAN_STEPS_SQL = _clean_steps_sql(False)


CLEAN_SALES_SQL = _CLEAN_STEPS_SQL + """
SELECT file_id, row_pos, sale_id, ts AS sale_ts, branch, product, category, q AS quantity,
       price AS unit_price,
       CASE WHEN abs(q * price) < 1e16 THEN CAST(round_even(q * price * 100, 0) / 100 AS DECIMAL(18,2)) END
         AS total,
       CASE WHEN stock_filled < 0 THEN 0.0 ELSE stock_filled END AS stock, pay AS payment_method, note
FROM filled WHERE q > 0"""

CLEANING_AUDIT_SQL = _CLEAN_STEPS_SQL + """
SELECT (SELECT CAST(SUM(copies) - COUNT(*) AS BIGINT) FROM typed) AS duplicates_removed,
       (SELECT count_if(ts IS NULL) FROM typed) AS invalid_dates_removed,
       (SELECT COUNT(DISTINCT raw_category) - COUNT(DISTINCT category) FROM valid) AS categories_merged,
       (SELECT COUNT(DISTINCT raw_branch) - COUNT(DISTINCT branch) FROM valid) AS branches_merged,
       (SELECT COUNT(DISTINCT raw_payment) - COUNT(DISTINCT payment) FROM valid) AS payments_merged,
       (SELECT count_if(p IS NULL) FROM valid) AS prices_imputed,
       (SELECT count_if(st IS NULL) FROM valid) AS stock_imputed,
       (SELECT count_if(payment IS NULL) FROM valid) AS payments_imputed,
       (SELECT count_if(q <= 0) FROM valid) AS invalid_quantities_removed,
       (SELECT count_if(q > 0 AND stock_filled < 0) FROM filled) AS negative_stock_fixed,
       (SELECT COUNT(*) FROM accepted) AS initial_rows,
       (SELECT count_if(q > 0) FROM filled) AS final_rows,
       (SELECT COUNT(*) FROM accepted) - (SELECT count_if(q > 0) FROM filled) AS removed_rows,
       round_even((SELECT count_if(q > 0) FROM filled) * 1000.0 / NULLIF((SELECT COUNT(*) FROM accepted), 0), 0)
         / 10 AS quality_pct"""

_CLEAN_OUTPUT = """
SELECT file_id, row_pos, sale_id, ts AS sale_ts, branch, product, category, q AS quantity,
       price AS unit_price,
       CASE WHEN abs(q * price) < 1e16 THEN CAST(round_even(q * price * 100, 0) / 100 AS DECIMAL(18,2)) END
         AS total,
       CASE WHEN stock_filled < 0 THEN 0.0 ELSE stock_filled END AS stock, pay AS payment_method, note
FROM filled WHERE q > 0"""

CLEAN_PER_FILE_SQL = _clean_steps_sql(True) + _CLEAN_OUTPUT

CATEGORY_HISTORY_SQL = f"""WITH clean AS ({CLEAN_SALES_SQL}),
counts AS (
  SELECT product, CAST(date_trunc('month', sale_ts) AS DATE) AS month, category, COUNT(*) AS n
  FROM clean WHERE product IS NOT NULL AND category IS NOT NULL GROUP BY 1, 2, 3),
months AS (
  SELECT *, SUM(n) OVER (PARTITION BY product, month) AS sales,
         ROW_NUMBER() OVER (PARTITION BY product, month ORDER BY n DESC, encode(category)) AS place FROM counts),
usual AS (
  SELECT *, category IS DISTINCT FROM LAG(category) OVER (PARTITION BY product ORDER BY month) AS begins
  FROM months WHERE place = 1),
spans AS (SELECT *, COUNT(*) FILTER (begins) OVER (PARTITION BY product ORDER BY month) AS span FROM usual)
SELECT product, MIN(month) AS valid_from,
       CAST(LEAD(MIN(month)) OVER (PARTITION BY product ORDER BY span) - INTERVAL 1 DAY AS DATE) AS valid_to,
       category, CAST(SUM(sales) AS BIGINT) AS sales, CAST(SUM(sales - n) AS BIGINT) AS misfiled
FROM spans GROUP BY product, span, category"""

UPLOAD_ANALYSIS_SQL = f"""WITH clean AS ({CLEAN_SALES_SQL})
SELECT CAST(COALESCE(SUM(total), 0) AS DOUBLE) AS revenue, COUNT(DISTINCT product) AS products,
       COUNT(*) AS transactions, CAST(SUM(total) AS DOUBLE) / NULLIF(COUNT(total), 0) AS avg_ticket,
       CAST(TRUNC(COALESCE(SUM(CAST(quantity AS DECIMAL(28,9))), 0)) AS BIGINT) AS units,
       COUNT(DISTINCT branch) AS branches, COUNT(DISTINCT category) AS categories,
       MIN(sale_ts) AS first_sale, MAX(sale_ts) AS last_sale,
       datesub('day', MIN(sale_ts), MAX(sale_ts)) AS days
FROM clean"""
