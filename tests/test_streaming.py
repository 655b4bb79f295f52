"""Streaming jobs over two hand-made micro-batches (the order lines are made up for the test)."""

import datetime
import time
from scrubline.operators.dedup import dedup_keep_first
from scrubline.streaming import arrivals
from scrubline.streaming.batches import run_available

SCHEMA = ("order_id string, date string, region string, product string, sales_rep string, "
          "quantity double, revenue double, status string, discount_pct double, customer_rating double, "
          "src_file string, src_line bigint, loaded_at timestamp_ntz")
T1 = datetime.datetime(2024, 1, 10, 8, 0)
T2 = datetime.datetime(2024, 2, 10, 8, 0)

BATCH_1 = [
    ("A", "2024-01-05", " north", "laptop", "ann", 1.0, 100.0, "PENDING", 10.0, 4.0, "f1", 3, T1),
    ("A", "2024-01-06", "South", "Phone", "Bob", 2.0, 50.0, "Pending", 0.0, 3.0, "f1", 2, T1),
    (None, "2024-01-07", "East", "Tablet", None, 1.0, 10.0, None, 0.0, None, "f1", 4, T1),
    ("B", "junk", "West", "Tablet", "Cy", 1.0, 20.0, "Completed", 0.0, 2.0, "f1", 5, T1),
]
BATCH_2 = [
    ("A", "2024-01-09", "West", "Phone", "Dee", 3.0, 70.0, "Cancelled", 5.0, 1.0, "f2", 2, T2),
    (None, "2024-02-01", "North", "Phone", "Eve", 1.0, 30.0, "Pending", 0.0, 5.0, "f2", 3, T2),
    ("C", "2023-12-31", "North", "Phone", "Eve", 1.0, 40.0, "Pending", 50.0, 5.0, "f2", 4, T2),
]


def staged_stream(spark, tmp_path):
    folder = tmp_path / "landing"
    for i, batch in enumerate([BATCH_1, BATCH_2]):
        spark.createDataFrame(batch, SCHEMA).coalesce(1).write.parquet(str(folder / f"c{i}"))
        time.sleep(1.1)
    return (spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1)
                 .parquet(str(folder / "*" / "*.parquet")))


def staged_again(spark, tmp_path):
    return (spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1)
                 .parquet(str(tmp_path / "landing" / "*" / "*.parquet")))


def test_arrivals_monitor_flags_repeats_across_batches(spark, tmp_path):
    schema = "arrival_id bigint, src_file string, feed string, arrived_at timestamp_ntz, declared_rows bigint, byte_size bigint, sender string"
    folder = tmp_path / "notices"
    batches = [[(1, "a", "orders", datetime.datetime(2024, 1, 1, 9, 5), 10, 1, "s"),
                (2, "b", "orders", datetime.datetime(2024, 1, 1, 9, 50), None, 1, "s")],
               [(3, "a", "orders", datetime.datetime(2024, 1, 1, 10, 1), 12, 1, "s")]]
    for i, b in enumerate(batches):
        spark.createDataFrame(b, schema).coalesce(1).write.parquet(str(folder / f"c{i}"))
        time.sleep(1.1)
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(str(folder / "*" / "*.parquet"))
    run_available(arrivals.start_arrivals_monitor(stream, str(tmp_path / "facts"), str(tmp_path / "ck")))
    rows = [tuple(r) for r in arrivals.hourly_counts(spark, str(tmp_path / "facts")).collect()]
    assert rows == [(datetime.datetime(2024, 1, 1, 9, 0), 2, 2, 10, 0),
                    (datetime.datetime(2024, 1, 1, 10, 0), 1, 1, 12, 1)]
