"""Micro-batch bookkeeping shared by the streaming jobs.

Each job runs ``foreachBatch`` and writes what a batch produced into a
table partitioned by ``batch_id``, overwriting only that batch's partition.
A batch replayed after a failure therefore replaces its own output, and
the streaming checkpoint makes a restarted query continue after the last
committed batch. What earlier batches wrote is the job's state: reads of
it keep only ``batch_id`` below the current batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started in this context keep their state in RocksDB on local disks instead of in memory,
    unless the session names a state store of its own. A query that goes on from a checkpoint keeps
    the store that it began with."""
    if spark.conf.get(STATE_STORE, ""):
        yield
        return
    spark.conf.set(STATE_STORE, ON_DISK)
    try:
        yield
    finally:
        spark.conf.unset(STATE_STORE)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    (df.withColumn("batch_id", F.lit(batch_id))
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy("batch_id").parquet(path))


def earlier_batches(spark: SparkSession, path: str, batch_id: int, schema) -> DataFrame:
    """Rows written by batches before ``batch_id`` (empty before the first write)."""
    try:
        return spark.read.parquet(path).where(F.col("batch_id") < batch_id).drop("batch_id")
    except AnalysisException:
        return spark.createDataFrame([], schema)


def read_table(spark: SparkSession, path: str, schema, batch_id: int | None = None) -> DataFrame:
    """Rows of all batches, or of one (empty before the first write)."""
    try:
        rows = spark.read.parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)
    return (rows if batch_id is None else rows.where(F.col("batch_id") == batch_id)).drop("batch_id")


def run_available(query) -> None:
    """Wait until a query started with ``availableNow`` has drained its source."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
