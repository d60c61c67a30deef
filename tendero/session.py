"""Session settings, scratch folders and tables written between steps."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "tendero",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with adaptive execution and a UTC clock. On a cluster pass
    no master and let the launcher decide."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in RECOMMENDED_CONF.items():
        b = b.config(k, v)
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in (extra or {}).items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    A local session without one gets a fresh temporary folder; on a cluster
    the setting is required, since executors on other machines must reach
    what one task writes."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; jobs that write intermediate "
                "tables need a shared folder")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tendero-"))
        root = spark.sparkContext.getCheckpointDir()
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder under the checkpoint folder for one run."""
    return f"{checkpoint_root(spark)}/tendero-{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Cut lineage by writing ``df`` as a parquet table in a fresh folder of
    the shared checkpoint folder and reading it back.

    Later stages then survive lost executors without recomputing shuffles,
    the plan runs once (a reliable RDD checkpoint would compute it twice),
    and the planner sees the table's real size."""
    spark = df.sparkSession
    path = scratch_dir(spark, name)
    # Read a few times and never kept: small files matter more than the codec that others expect.
    df.write.option("compression", "zstd").parquet(path)
    # A declared schema spares a job that reads footers to infer one.
    return spark.read.schema(df.schema).parquet(path)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers, once per application.

    Pandas UDFs run this package's functions on executors; unless it is
    installed there, the package's source is zipped and added with
    ``addPyFile`` so every later task can import it."""
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    base = os.path.dirname(pkg_dir)
    archive = os.path.join(tempfile.mkdtemp(prefix="tendero-code-"), "tendero.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as z:
        for root, _, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(root, f)
                    z.write(full, os.path.relpath(full, base))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
