"""Reading the named parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``. With a
    schema, the declared columns are read without inference and in order."""
    if schema is not None:
        # A declared schema spares reading every file footer to infer one.
        return spark.read.schema(schema).parquet(table_path(folder, name))
    return spark.read.parquet(table_path(folder, name))
