"""Approximate statistics for very large inputs, each with a stated error.

``percentile_approx`` keeps a Greenwald-Khanna summary whose rank error is
at most n / accuracy; it returns values that occur in the data.
``approx_count_distinct`` is HyperLogLog++ with a relative standard
deviation ``rsd``; groups whose estimate is small enough to be checked are
recounted exactly, so small groups are never approximate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrubline.functions.dates import month_key
from scrubline.functions.numeric import is_missing


def approx_quantiles(df: DataFrame, column: str, probs: list[float], rank_error: float) -> DataFrame:
    """One row: ``q`` (array of data values) and exact ``n`` of non-missing values.

    The sketch accuracy is chosen so the rank error is a tenth of the bound.
    """
    accuracy = max(100, int(10 / rank_error))
    c = F.col(column)
    return (df.where(~is_missing(c))
              .agg(F.percentile_approx(c, probs, accuracy).alias("q"), F.count(F.lit(1)).alias("n")))


def approx_median(df: DataFrame, column: str = "revenue", rank_error: float = 0.01) -> DataFrame:
    q = approx_quantiles(df, column, [0.5], rank_error)
    return q.select(F.col("q")[0].alias(f"median_{column}"), "n")


def approx_fence(df: DataFrame, column: str = "revenue", rank_error: float = 0.001, k: float = 1.5
                 ) -> DataFrame:
    q = approx_quantiles(df, column, [0.25, 0.75], rank_error).select(
        F.col("q")[0].alias("q1"), F.col("q")[1].alias("q3"), "n")
    iqr = F.col("q3") - F.col("q1")
    return q.select("q1", "q3", (F.col("q1") - F.lit(k) * iqr).alias("lower"),
                    (F.col("q3") + F.lit(k) * iqr).alias("upper"), "n")


def distinct_per_month(df: DataFrame, key: str = "order_id", time: str = "loaded_at",
                       rsd: float = 0.005, exact_below: int = 1000) -> DataFrame:
    """Lines and distinct keys per 'YYYY-MM' month of ``time``.

    HyperLogLog++ at ``rsd`` puts a 2% error at four standard deviations.
    The estimates (one row per month, so bounded by the time span) come back
    to the driver once; months estimated under twice ``exact_below`` are
    recounted exactly, reading only their rows.
    """
    spark = df.sparkSession
    month = month_key(time)
    estimates = (df.groupBy(month.alias("load_month"))
                   .agg(F.count(F.lit(1)).alias("lines"),
                        F.approx_count_distinct(key, rsd).alias("approx_distinct"))
                   .collect())
    small = [r["load_month"] for r in estimates if r["approx_distinct"] < 2 * exact_below]
    exact: dict[str, int] = {}
    if small:
        recount = (df.where(F.col(key).isNotNull() & month.isin(small))
                     .groupBy(month.alias("load_month")).agg(F.count_distinct(key).alias("n")))
        exact = {r["load_month"]: r["n"] for r in recount.collect()}
    rows = [(r["load_month"], r["lines"], exact.get(r["load_month"], r["approx_distinct"]))
            for r in estimates]
    return (spark.createDataFrame(rows, "load_month string, lines bigint, distinct_orders bigint")
                 .orderBy("load_month"))


def frequent_values(df: DataFrame, column: str, share: float = 0.01) -> DataFrame:
    """Values holding at least ``share`` of all rows (nulls count in the total).

    A grouped count with map-side combining is exact and costs one shuffle of
    the distinct values; the threshold is applied against the row total.
    """
    total = df.agg(F.count(F.lit(1)).alias("_n"))
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("lines"))
    return (counts.crossJoin(F.broadcast(total)).where(F.col("lines") >= F.lit(share) * F.col("_n"))
                  .select(column, "lines").orderBy(F.col("lines").desc(), F.col(column)))
