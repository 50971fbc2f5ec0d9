"""Several outputs that become visible together.

A *release* is a folder of tables.  Readers find the newest one through a log,
and a release enters the log with one row, after all of its tables are
written.  A run that stops leaves the earlier release in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlab.session import path_exists, scratch_path

_LOG = "release int, folder string"


def _folders(spark: SparkSession, path: str) -> list[str]:
    """The folders of all releases, oldest first (one small row each)."""
    if not path_exists(spark, f"{path}/log"):
        return []
    return [row["folder"] for row in spark.read.schema(_LOG).parquet(f"{path}/log").orderBy("release", "folder").collect()]


def publish_release(path: str, tables: dict[str, DataFrame]) -> None:
    """Write ``tables`` as the next release in ``path``."""
    spark = next(iter(tables.values())).sparkSession
    folder = f"releases/{scratch_path(spark, 'release').rsplit('/', 1)[-1]}"
    for name, table in tables.items():
        table.write.parquet(f"{path}/{folder}/{name}")
    number = len(_folders(spark, path)) + 1
    spark.createDataFrame([(number, folder)], _LOG).coalesce(1).write.mode("append").parquet(f"{path}/log")


def read_release(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A table of the newest release in ``path``."""
    folders = _folders(spark, path)
    if not folders:
        raise FileNotFoundError(f"no release in {path}")
    return spark.read.parquet(f"{path}/{folders[-1]}/{name}")


def move_together(spark: SparkSession, moves: dict[str, str]) -> None:
    """Rename finished folders to their final paths; if one can't be renamed, none is."""
    jvm, done = spark.sparkContext._jvm, []
    path = jvm.org.apache.hadoop.fs.Path
    system = lambda p: path(p).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for source, target in moves.items():
        parent = path(target).getParent()
        if system(target).exists(path(target)) or not (
            system(target).mkdirs(parent) and system(source).rename(path(source), path(target))
        ):
            for moved, back in reversed(done):
                system(moved).rename(path(moved), path(back))
            raise FileExistsError(f"output path can't be written: {target}")
        done.append((target, source))
