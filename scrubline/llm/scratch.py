"""Tables that an operator writes between its steps.

They lie in the session's shared checkpoint folder, so they cut the lineage, survive lost
executors, and are read with column pruning. Each run has a folder of its own.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from scrubline import storage


class Scratch:
    def __init__(self, spark: SparkSession, name: str) -> None:
        self.spark = spark
        self.folder = f"{storage.checkpoint_dir(spark).rstrip('/')}/{name}-{uuid4().hex}"
        self.tables = 0

    def save(self, df: DataFrame) -> DataFrame:
        """Write a table and return it as read back."""
        self.tables += 1
        path = f"{self.folder}/{self.tables}"
        df.write.option("compression", "zstd").parquet(path)
        saved = self.spark.read.schema(df.schema).parquet(path)
        saved.scratch_path = path
        return saved

    def drop(self, *saved: DataFrame) -> None:
        """Delete tables of this run that nothing reads any more."""
        jvm = self.spark.sparkContext._jvm
        for df in saved:
            path = jvm.org.apache.hadoop.fs.Path(df.scratch_path)
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
