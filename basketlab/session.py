"""Session helpers: the scratch folder for materialised intermediates.

Iterative operators (the level-wise miner, global ranking, incremental and
streaming jobs) cut their lineage by writing intermediate tables as Parquet
under the session's checkpoint folder (``spark.checkpoint.dir``), which on a
cluster is a shared, fault-tolerant file system.  Reading the written table
back gives short plans, exact size statistics and recomputation from files
when an executor is lost.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def work_dir(spark: SparkSession) -> str:
    """Return the shared folder for intermediate tables.

    The folder comes from ``spark.checkpoint.dir`` (or a checkpoint folder
    already set on the context).  Only a local-mode session without one gets
    a fresh temporary folder; a cluster session without one is an error,
    because a machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get(_CHECKPOINT_KEY, None) or sc.getConf().get(_CHECKPOINT_KEY, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError(f"set {_CHECKPOINT_KEY} to a shared folder before running iterative operators")
        configured = tempfile.mkdtemp(prefix="basketlab-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under :func:`work_dir` for one intermediate."""
    return f"{work_dir(spark)}/basketlab/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet into a fresh scratch folder and read it back."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def remove_materialized(df: DataFrame) -> None:
    """Delete the scratch folder behind a table made by :func:`materialize`.

    Only folders under this library's scratch area are removed, so a table
    read from a user path is never touched.
    """
    spark = df.sparkSession
    files = df.inputFiles()
    if not files:
        return
    root = f"{work_dir(spark)}/basketlab/"
    folder = files[0].rsplit("/", 1)[0]
    if not folder.startswith(root):
        return
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(path, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-compatible file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)
