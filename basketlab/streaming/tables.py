"""Tables that streaming jobs keep up to date, with exactly-once writes.

A micro-batch may run again after a failure or restart, so every write is
keyed by the batch id:

* :func:`append_batch` writes a batch's rows to ``<root>/batch=<id>`` in
  overwrite mode, so a rerun replaces its own earlier attempt.  Reading the
  root gives every batch once.  Running counts are kept as one such part per
  batch and summed when read, so a batch never rewrites what came before.
* :class:`VersionedTable` keeps a small table that each batch replaces,
  such as a summary.  Batch ``n`` reads the newest complete version older than
  ``n``, combines it with the batch and writes version ``n``; a rerun of
  ``n`` recomputes the same version from the same input.  A version is
  complete when Spark's ``_SUCCESS`` marker is present.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def append_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows as the ``batch=<id>`` part of ``root``."""
    df.write.mode("overwrite").parquet(f"{root.rstrip('/')}/batch={int(batch_id)}")


def read_batches(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """Every batch written under ``root`` (empty with ``schema`` before the first)."""
    p, fs = _fs(spark, root)
    if not fs.exists(p):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(root).drop("batch")


class VersionedTable:
    """A table replaced batch by batch, one folder per version under ``root``."""

    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self._written: list[int] = []

    def _versions(self) -> list[int]:
        p, fs = _fs(self.spark, self.root)
        if not fs.exists(p):
            return []
        found = []
        for status in fs.listStatus(p):
            name = status.getPath().getName()
            if name.startswith("v=") and fs.exists(status.getPath().suffix("/_SUCCESS")):
                found.append(int(name[2:]))
        return sorted(found)

    def path(self, version: int) -> str:
        return f"{self.root}/v={int(version)}"

    def before(self, batch_id: int) -> DataFrame:
        """The newest complete version older than ``batch_id`` (empty if none)."""
        older = [v for v in self._versions() if v < int(batch_id)]
        if not older:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self.path(older[-1]))

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write version ``batch_id``, then drop this run's versions older than the last two.

        The two newest versions stay, because a rerun of the newest batch
        reads the one before it.
        """
        df.write.mode("overwrite").parquet(self.path(batch_id))
        self._written.append(int(batch_id))
        keep = set(self._versions()[-2:])
        for version in [v for v in self._written if v not in keep and v < int(batch_id)]:
            p, fs = _fs(self.spark, self.path(version))
            fs.delete(p, True)
            self._written.remove(version)

    def current(self) -> DataFrame:
        """The newest complete version (empty before the first batch)."""
        versions = self._versions()
        if not versions:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self.path(versions[-1]))
