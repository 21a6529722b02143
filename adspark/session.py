"""Session-level helpers: where tables and checkpoints live, and how landing tables load."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

WAREHOUSE_CONF = "spark.adspark.warehouse"


def _strip_scheme(path: str) -> str:
    return path[5:] if path.startswith("file:") else path


def warehouse_root(spark: SparkSession) -> str:
    """Root folder for written tables.

    ``spark.adspark.warehouse`` when set, else the session's
    ``spark.sql.warehouse.dir``; on a cluster both name shared storage.
    """
    root = spark.conf.get(WAREHOUSE_CONF, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def warehouse_for(spark: SparkSession, landing: str) -> str:
    """Warehouse folder that belongs to one landing zone.

    Tables built from different landing folders never overwrite each other:
    each landing path gets its own sub-folder, named after the folder and a
    short digest of its full path.
    """
    clean = landing.rstrip("/")
    digest = hashlib.sha1(clean.encode("utf-8")).hexdigest()[:10]
    name = os.path.basename(clean) or "landing"
    return f"{warehouse_root(spark)}/{name}-{digest}"


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    It is read from the session. Only when nothing is configured (a local
    test session) is a folder under the warehouse used and set.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or f"{warehouse_root(spark)}/_checkpoints"
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target


def read_landing(spark: SparkSession, landing: str, name: str) -> DataFrame:
    """Read one landing table (``<landing>/<name>.parquet``)."""
    return spark.read.parquet(f"{landing.rstrip('/')}/{name}.parquet")


def rebalanced(df: DataFrame, columns: list[str]) -> DataFrame:
    """Group rows by the write partition columns before a partitioned write.

    The REBALANCE hint lets adaptive execution size the output: small
    partitions are merged (few, larger files) and a skewed one, such as a
    day or account holding a large share of the rows, is split across
    several tasks instead of landing in one.
    """
    return df.hint("rebalance", *columns)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the table read back.

    Reading the written files back cuts the lineage: later steps start from
    the stored table instead of recomputing the plan.
    """
    spark = df.sparkSession
    if partition_by:
        df = rebalanced(df, partition_by)
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    # An explicit schema keeps partition values typed as written (digit-string
    # ids stay strings) and the select restores the column order.
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a staging folder that the calling job created in this run (any Hadoop file system)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)
