"""Streaming monitor of file arrival notices."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scrubline.streaming.batches import earlier_batches, read_table, write_batch

FACTS_SCHEMA = ("window_start timestamp_ntz, src_file string, notices bigint, "
                "declared_rows bigint, repeat_notices bigint")


def start_arrivals_monitor(notices: DataFrame, facts: str, checkpoint: str,
                           trigger: dict | None = None) -> StreamingQuery:
    """Per batch, record per (hour, file) the notices, declared lines and
    repeat notices; a notice is a repeat when its file had an earlier notice,
    in this batch (by arrived_at, then arrival_id) or in an earlier one."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        seen = (earlier_batches(spark, facts, batch_id, FACTS_SCHEMA)
                .select(F.col("src_file").alias("_seen")).distinct())
        order = Window.partitionBy("src_file").orderBy("arrived_at", "arrival_id")
        flagged = (batch.withColumn("_n", F.row_number().over(order))
                        .join(seen, F.col("src_file") == F.col("_seen"), "left")
                        .withColumn("_repeat", (F.col("_n") > 1) | F.col("_seen").isNotNull()))
        hour = F.date_trunc("hour", F.col("arrived_at")).cast("timestamp_ntz")
        per = (flagged.groupBy(hour.alias("window_start"), "src_file")
                      .agg(F.count(F.lit(1)).alias("notices"),
                           F.coalesce(F.sum("declared_rows"), F.lit(0)).cast("bigint").alias("declared_rows"),
                           F.count_if("_repeat").alias("repeat_notices")))
        write_batch(per, facts, batch_id)

    return (notices.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
                   .trigger(**(trigger or {"availableNow": True})).start())


def hourly_counts(spark, facts: str) -> DataFrame:
    per = read_table(spark, facts, FACTS_SCHEMA)
    return (per.groupBy("window_start")
               .agg(F.sum("notices").cast("bigint").alias("notices"),
                    F.count_distinct("src_file").alias("files"),
                    F.sum("declared_rows").cast("bigint").alias("declared_rows"),
                    F.sum("repeat_notices").cast("bigint").alias("repeat_notices"))
               .orderBy("window_start"))
