"""Fact tables in an external relational store, through JDBC.

Rows are appended in batches (``batch_size`` rows per insert round trip)
from at most ``max_connections`` tasks at once; the table is never
truncated or overwritten. Reading back can be split into ranges of a
numeric column so several tasks read in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..schema import FACT_SALES


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                batch_size: int = 500, max_connections: int | None = None) -> None:
    out = df.coalesce(max_connections) if max_connections else df
    props = dict(properties or {})
    props["batchsize"] = str(batch_size)
    out.write.jdbc(url, table, mode="append", properties=props)


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
              partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
              partitions: int | None = None) -> DataFrame:
    if partition_column:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower,
                               upperBound=upper, numPartitions=partitions, properties=properties or {})
    return spark.read.jdbc(url, table, properties=properties or {})


def read_facts_jdbc(spark: SparkSession, url: str, table: str,
                    properties: dict[str, str] | None = None) -> DataFrame:
    """Fact rows read back with the warehouse's fact types (dates as dates,
    totals as decimal(18,2))."""
    df = read_jdbc(spark, url, table, properties)
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in FACT_SALES.fields])
