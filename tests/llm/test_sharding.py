from collections import Counter, defaultdict
from zlib import crc32

from pyspark.sql import functions as F

from scrubline.llm import sharding


def test_weights_set_the_shares_and_a_new_shard_takes_rows_only_into_itself(spark):
    placed = sharding.assign_shards(spark.range(40_000).withColumn("slot", F.lit("own")), "id", [1, 1, 2, 0]).collect()
    n = Counter(r.shard for r in placed)
    assert set(n) == {0, 1, 2} and abs(n[2] - 20_000) < 600 and abs(n[0] - 10_000) < 500
    moved = [r for r in placed if r.grown_shard != r.shard]
    assert {r.grown_shard for r in moved} == {4} and abs(len(moved) - 8_000) < 500
    slots = defaultdict(list)
    for r in placed:
        slots[r.shard].append(r.slot)
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())


def test_null_and_repeated_keys_are_placed_and_numbered(spark):
    df = spark.createDataFrame([(None,), (None,), (7,), (7,), (7,)], "k long")
    rows = sharding.assign_shards(df, "k", [1.0] * 3).collect()
    assert len(rows) == 5 and len({(r.shard, r.slot) for r in rows}) == 5
    assert len({r.shard for r in rows if r.k == 7}) == 1
    assert sharding.assign_shards(df.limit(0), "k", [1.0]).count() == 0


def test_sizes_and_checksums_of_documents(spark, tmp_path):
    texts = [None, "", "é", "a" * 70_000]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    df.write.parquet(f"{tmp_path}/documents.parquet")
    for r in sharding.shard_documents(spark, str(tmp_path)).collect():
        data = (texts[r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32, r.law) == (len(data) + 1, crc32(data), "key")
