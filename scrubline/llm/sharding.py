"""Weighted rendezvous sharding of records by a stable key.

Every shard draws a score for every key, and the highest score wins. The draw depends on
the key and the shard's number alone, so a further shard only wins rows for itself and all
other rows stay where they are. With a weight w the score is -w / ln(u) for a uniform draw
u, which gives a shard its weight's share of the keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SHARDS = 16
#: Numbering runs inside so many hash ranges of every shard, so no shard is one task.
RANGES = 512
_DRAWS = 1 << 53


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard, from 0, that wins the key. Null keys are one key of their own. A weight of
    0 takes no rows."""
    if not any(w > 0 for w in weights) or any(w < 0 for w in weights):
        raise ValueError("weights must not be negative, and one must be above 0")

    def score(shard: int, weight: float) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(shard), key.isNull()), 11)
        uniform = (bits.cast("double") + 0.5) / _DRAWS
        return F.struct((-F.lit(float(weight)) / F.ln(uniform)).alias("score"), F.lit(-shard).alias("shard"))

    best = F.array_max(F.array(*[score(i, w) for i, w in enumerate(weights) if w > 0]))
    return (-best["shard"]).cast("int")


def number_rows(df: DataFrame, group: str, key: str, name: str = "slot") -> DataFrame:
    """Number the rows of each group from 0 without gaps, in an order fixed by the key.

    The key's hash cuts each group into ranges. Ranges are counted first (one row for each
    group and range), and a row's number is the count of all earlier ranges plus its place in
    its own. Rows that share a key are numbered too, in any order.
    """
    df = df.withColumn("_range", F.pmod(F.xxhash64(F.lit("range"), key), F.lit(RANGES)).cast("int"))
    before = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each group and range: bounded by the number of groups, whatever the input.
    starts = df.groupBy(group, "_range").count().select(
        group, "_range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy(group, "_range").orderBy(key))
    return (df.withColumn("_place", place).join(starts, [group, "_range"])
            .withColumn(name, F.col("_start") + F.col("_place") - 1).drop("_range", "_start", "_place"))


def assign_shards(records: DataFrame, key: str, weights: Sequence[float]) -> DataFrame:
    """Add ``shard`` and ``slot``, and ``grown_shard``: the shard after one more of mean weight
    has joined. Other columns pass through; columns of these names are replaced."""
    mean = sum(weights) / len(weights)
    placed = records.drop("shard", "slot", "grown_shard").withColumns({
        "shard": rendezvous_shard(F.col(key), weights),
        "grown_shard": rendezvous_shard(F.col(key), [*weights, mean]),
    })
    return number_rows(placed, "shard", key)


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place every document in one of 16 equal shards by its id.

    Returns its size (bytes of text plus 1), a checksum of the text, the shard, its slot there,
    and the shard it would have among 17. Null and empty texts have size 1 and the checksum of
    no bytes.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return assign_shards(sized, "doc_id", [1.0] * SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard",
        F.col("slot").cast("long").alias("slot"), "grown_shard")
