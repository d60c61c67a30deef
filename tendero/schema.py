"""Declared schemas of every table the engine reads or writes."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw cells of an uploaded workbook, in file-column order, and the workbook
# header each one comes from.
CELLS = [
    "sale_id", "sale_ts", "branch", "product", "category", "quantity",
    "unit_price", "total", "stock", "payment_method", "note",
]
HEADER_OF = {
    "sale_id": "ID_VENTA", "sale_ts": "FECHA", "branch": "SUCURSAL",
    "product": "PRODUCTO", "category": "CATEGORIA", "quantity": "CANTIDAD",
    "unit_price": "PRECIO_UNITARIO", "total": "TOTAL_VENTA",
    "stock": "STOCK_ACTUAL", "payment_method": "METODO_PAGO",
    "note": "OBSERVACIONES",
}
# Header names a workbook must carry, in the order missing ones are reported.
REQUIRED_HEADERS = [
    "FECHA", "SUCURSAL", "PRODUCTO", "CATEGORIA", "CANTIDAD",
    "PRECIO_UNITARIO", "TOTAL_VENTA", "STOCK_ACTUAL", "METODO_PAGO",
]
ID_HEADER = "ID_VENTA"
LINEAGE = ["file_id", "row_pos"]

WORKBOOK_FILES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("uploaded_at", T.TimestampNTZType()),
    T.StructField("sheet_name", T.StringType()),
    T.StructField("header", T.ArrayType(T.StringType())),
])

WORKBOOK_ROWS = T.StructType(
    [T.StructField("file_id", T.LongType()), T.StructField("row_pos", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in CELLS]
)

VALUE_ALIASES = T.StructType([
    T.StructField("alias_id", T.LongType()),
    T.StructField("field", T.StringType()),
    T.StructField("alias", T.StringType()),
    T.StructField("canonical", T.StringType()),
])

CLEAN_SALES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("row_pos", T.LongType()),
    T.StructField("sale_id", T.StringType()),
    T.StructField("sale_ts", T.TimestampNTZType()),
    T.StructField("branch", T.StringType()),
    T.StructField("product", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("quantity", T.DoubleType()),
    T.StructField("unit_price", T.DoubleType()),
    T.StructField("total", T.DecimalType(18, 2)),
    T.StructField("stock", T.DoubleType()),
    T.StructField("payment_method", T.StringType()),
    T.StructField("note", T.StringType()),
])

# The ten sales columns an analysis works on.
SALES_COLUMNS = [
    "sale_id", "sale_ts", "branch", "product", "category", "quantity",
    "unit_price", "total", "stock", "payment_method",
]

DIM_BRANCH = T.StructType([
    T.StructField("branch_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("district", T.StringType()),
])
DIM_CATEGORY = T.StructType([
    T.StructField("category_id", T.LongType()),
    T.StructField("name", T.StringType()),
])
DIM_PRODUCT = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("category_id", T.LongType()),
])
DIM_PAYMENT = T.StructType([
    T.StructField("payment_id", T.LongType()),
    T.StructField("name", T.StringType()),
])
DIM_DATE = T.StructType([
    T.StructField("date_id", T.DateType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("month_name", T.StringType()),
    T.StructField("quarter", T.IntegerType()),
    T.StructField("iso_week", T.IntegerType()),
    T.StructField("weekday_name", T.StringType()),
])
FACT_SALES = T.StructType([
    T.StructField("sale_id", T.StringType()),
    T.StructField("sale_date", T.DateType()),
    T.StructField("branch_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("payment_id", T.LongType()),
    T.StructField("quantity", T.DoubleType()),
    T.StructField("unit_price", T.DoubleType()),
    T.StructField("total", T.DecimalType(18, 2)),
    T.StructField("stock", T.DoubleType()),
])
# Facts this engine appends also carry the load that wrote them and the
# month partition they are stored under.
FACT_SALES_STORED = T.StructType(
    FACT_SALES.fields + [
        T.StructField("load_id", T.LongType()),
        T.StructField("sale_month", T.StringType()),
    ]
)
LOAD_HISTORY = T.StructType([
    T.StructField("load_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
    T.StructField("new_rows", T.LongType()),
    T.StructField("period_start", T.DateType()),
    T.StructField("period_end", T.DateType()),
    T.StructField("branches", T.LongType()),
    T.StructField("categories", T.LongType()),
    T.StructField("products", T.LongType()),
])
# One row per started load, written before anything else so an interrupted
# load can be found and finished.
LOAD_JOURNAL = T.StructType([
    T.StructField("load_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("source_id", T.LongType()),
    T.StructField("started_at", T.TimestampNTZType()),
])

WAREHOUSE_SCHEMAS = {
    "dim_branch": DIM_BRANCH,
    "dim_category": DIM_CATEGORY,
    "dim_product": DIM_PRODUCT,
    "dim_payment": DIM_PAYMENT,
    "dim_date": DIM_DATE,
    "fact_sales": FACT_SALES_STORED,
    "load_history": LOAD_HISTORY,
    "load_journal": LOAD_JOURNAL,
}

FORECAST = T.StructType([
    T.StructField("ds", T.DateType()),
    T.StructField("yhat", T.DoubleType()),
    T.StructField("yhat_lower", T.DoubleType()),
    T.StructField("yhat_upper", T.DoubleType()),
])
