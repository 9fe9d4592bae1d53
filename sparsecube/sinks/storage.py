"""Where jobs write, and how a table is replaced without readers seeing half
of it.

Outputs live under the shared folder the cluster names in
``spark.checkpoint.dir``. A table that is rewritten as a whole (the registry,
the merged cell table) is written as a new version folder; readers take the
newest version whose write committed (it holds Spark's ``_SUCCESS`` marker),
so a stopped run leaves the previous version in force and a rerun simply
writes the next one.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Only a local session without one gets a fresh folder of its own, so tests
    and single-machine runs work; a cluster session must name one.
    """
    value = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if value:
        return value
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    value = tempfile.mkdtemp(prefix="sparsecube-")
    spark.conf.set("spark.checkpoint.dir", value)
    spark.sparkContext.setCheckpointDir(value)
    return value


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run's output under the checkpoint root."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{int(time.time() * 1000)}-{uuid.uuid4().hex[:8]}"


def saved(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read from there, so what it took is done once."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def committed_versions(spark: SparkSession, base: str) -> list[str]:
    """Version folders under ``base`` whose write committed, oldest first."""
    fs, p = _fs(spark, base)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("version-"):
            if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                out.append(name)
    return sorted(out)


def write_version(df: DataFrame, base: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> str:
    """Write ``df`` as the next version of the table at ``base``; returns its path."""
    name = f"version-{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    path = f"{base.rstrip('/')}/{name}"
    writer = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def read_current(spark: SparkSession, base: str, fmt: str = "parquet") -> DataFrame | None:
    """The newest committed version of the table at ``base``, or ``None``."""
    versions = committed_versions(spark, base)
    if not versions:
        return None
    return spark.read.format(fmt).load(f"{base.rstrip('/')}/{versions[-1]}")
