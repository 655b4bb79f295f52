"""Publish tables that belong together so that readers always find one finished set.

A run writes its tables into a folder of its own. Only when all of them are complete does an empty
file name that folder as the current one, and a file appears at once or not at all. A reader who
holds an earlier set can go on reading it, a run that stops midway is never seen, and a rerun
replaces what readers find without touching what they read. Earlier sets stay until the storage's
own retention rules remove them.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def _file_system(spark: SparkSession, path: str):
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), at


def current(spark: SparkSession, root: str) -> str | None:
    """Folder of the set that readers of ``root`` should read now; None before the first."""
    files, at = _file_system(spark, f"{root}/current")
    names = [f.getPath().getName() for f in files.listStatus(at)] if files.exists(at) else []
    return f"{root}/sets/{max(names)}" if names else None


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of the current set."""
    folder = current(spark, root)
    if folder is None:
        raise FileNotFoundError(f"nothing is published in {root}")
    return spark.read.parquet(f"{folder}/{name}")


class Publication:
    """A set of tables in the making. As a context, it is published at the end, or discarded if an error ends it."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root
        before = current(spark, root)
        number = int(before.rsplit("/", 1)[1].split("-")[0]) + 1 if before else 1
        self.name = f"{number:012d}-{uuid4().hex}"
        self.folder = f"{root}/sets/{self.name}"

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write one table of the set and return it as read back."""
        df.write.parquet(f"{self.folder}/{name}")
        return self.spark.read.schema(df.schema).parquet(f"{self.folder}/{name}")

    def publish(self) -> None:
        files, at = _file_system(self.spark, f"{self.root}/current/{self.name}")
        files.create(at, False).close()

    def discard(self) -> None:
        files, at = _file_system(self.spark, self.folder)
        files.delete(at, True)

    def __enter__(self) -> "Publication":
        return self

    def __exit__(self, error, *_) -> None:
        if error is None:
            self.publish()
        else:
            self.discard()
