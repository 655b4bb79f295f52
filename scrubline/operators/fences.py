"""Fences per group and repeated fences."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrubline import storage
from scrubline.functions.numeric import is_missing
from scrubline.operators.outliers import iqr_fence, inside_fence
from scrubline.operators.stats import group_quantiles

FEW_GROUPS = 100_000


def fences_by_group(df: DataFrame, group: str, column: str, k: float = 1.5) -> DataFrame:
    """Interpolated quartiles, fence and outside count per non-null group.

    The fence joins back to the rows on the group key (one row per group). Unless there are very many
    groups, their fences are sent to all tasks and the rows stay where they are.
    """
    storage.checkpoint_dir(df.sparkSession)
    c = F.col(column)
    rows = df.where(F.col(group).isNotNull())
    quartiles = group_quantiles(rows.where(~is_missing(c)).select(F.col(group).alias("group"), c.cast("double").alias("v")), [0.25, 0.75])
    fences = rows.groupBy(group).agg(F.count(F.lit(1)).alias("rows")).join(quartiles, F.col(group) == F.col("group"), "left").select(
        group, F.col("q")[0].alias("q1"), F.col("q")[1].alias("q3"), "rows")
    iqr = F.col("q3") - F.col("q1")
    fences = fences.withColumns({"lower": F.col("q1") - F.lit(k) * iqr, "upper": F.col("q3") + F.lit(k) * iqr}).checkpoint()
    bounds = fences.select(group, "lower", "upper")
    outside = (rows.join(F.broadcast(bounds) if fences.count() <= FEW_GROUPS else bounds, group)
                   .groupBy(group)
                   .agg(F.count_if(~is_missing(c) & ((c < F.col("lower")) | (c > F.col("upper")))).alias("outside")))
    return (fences.join(outside, group, "left")
                  .select(group, "q1", "q3", "lower", "upper", "rows",
                          F.coalesce("outside", F.lit(0)).cast("bigint").alias("outside"))
                  .orderBy(group))


def fence_until_stable(df: DataFrame, column: str) -> list[dict]:
    """Apply the interquartile filter repeatedly until a pass removes nothing.

    Every fence is a literal, so pass p reads the input through one filter
    holding the p fences found so far; the plan stays flat however many
    passes run. ``df`` should be cached by the caller.
    """
    remaining = df.count()
    kept = F.lit(True)
    passes = []
    for p in count(1):
        current = df.where(kept)
        fence = iqr_fence(current, column)
        kept = kept & inside_fence(column, fence)
        left = df.where(kept).count()
        removed = remaining - left
        remaining = left
        passes.append({"pass": p, "q1": fence.q1, "q3": fence.q3, "lower": fence.lower,
                       "upper": fence.upper, "removed": removed, "remaining": remaining})
        if removed == 0:
            break
    return passes
