"""Session-level settings the jobs rely on: where to write, how to cut lineage."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

OUTPUT_CONF = "rowsift.output.dir"
# Version of the stored-table layout; a new layout never reads old tables.
STORAGE_VERSION = "5"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Register the configured checkpoint folder with the SparkContext so that
    ``DataFrame.checkpoint()`` can use it."""
    root = checkpoint_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or directory at ``path``, on any Hadoop-supported file system."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a directory, on any Hadoop-supported file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def output_root(spark: SparkSession) -> str:
    """Where jobs write their tables: ``rowsift.output.dir`` if set, else a
    folder inside the shared checkpoint folder."""
    root = spark.conf.get(OUTPUT_CONF, None)
    return root.rstrip("/") if root else checkpoint_root(spark) + "/rowsift"


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """A stable output folder for ``job`` run over the input at ``source``;
    different inputs never share stored tables."""
    digest = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    return f"{output_root(spark)}/v{STORAGE_VERSION}/{job}/{digest}"
