"""Exact column statistics that stay distributed at any size.

Spark's exact ``percentile`` and ``median`` merge every distinct value of a
column into one task. Here an exact order statistic is found by narrowing:
``percentile_approx`` (Greenwald-Khanna) brackets the wanted rank, one
aggregate counts the rows below and inside the bracket, and the search
repeats inside the bracket until it holds few rows; those are ranked with a
running count. Each round shrinks the candidates by about the sketch's
accuracy, so a trillion values need three or four passes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scrubline.functions.numeric import is_missing

SMALL_BRACKET = 200_000
SKETCH_ACCURACY = 10_000
GROUP_ACCURACY = 2_000
SMALL_GROUP = 20_000


def numeric_values(df: DataFrame, column: str | Column) -> DataFrame:
    """Single column ``v`` of the non-null, non-NaN values of a numeric column."""
    c = F.col(column) if isinstance(column, str) else column
    return df.select(c.cast("double").alias("v")).where(~is_missing(F.col("v")))


def _rank_small(values: DataFrame, ranks: Sequence[int]) -> dict[int, float]:
    """Exact values at 0-based ``ranks`` of a bracket with few rows.

    Distinct values with their counts get a running total in one ordered
    window; the bracket's size bound keeps that window small.
    """
    counted = values.groupBy("v").agg(F.count(F.lit(1)).alias("c"))
    w = Window.orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = counted.withColumn("upto", F.sum("c").over(w))
    hit = F.lit(False)
    for r in ranks:
        hit = hit | ((F.col("upto") - F.col("c") <= r) & (F.lit(r) < F.col("upto")))
    rows = cum.where(hit).select("v", "c", "upto").collect()
    out = {}
    for r in ranks:
        for row in rows:
            if row["upto"] - row["c"] <= r < row["upto"]:
                out[r] = float(row["v"])
    return out


def order_statistics(values: DataFrame, n: int, ranks: Sequence[int],
                     small: int = SMALL_BRACKET, accuracy: int = SKETCH_ACCURACY
                     ) -> dict[int, float]:
    """Exact values at the 0-based ``ranks`` of column ``v`` holding ``n`` rows."""
    ranks = sorted(set(int(r) for r in ranks))
    if not ranks:
        return {}
    if n <= small:
        return _rank_small(values, ranks)
    margin = 3.0 / accuracy
    probs = []
    for r in ranks:
        p = r / max(n - 1, 1)
        probs += [max(0.0, p - margin), min(1.0, p + margin)]
    bounds = values.agg(F.percentile_approx("v", probs, accuracy).alias("b")).first()["b"]
    v = F.col("v")
    aggs = []
    for i in range(len(ranks)):
        lo, hi = bounds[2 * i], bounds[2 * i + 1]
        aggs += [F.count_if(v < lo).alias(f"below{i}"),
                 F.count_if(v.between(lo, hi)).alias(f"inside{i}")]
    counts = values.agg(*aggs).first()
    out: dict[int, float] = {}
    for i, r in enumerate(ranks):
        lo, hi = bounds[2 * i], bounds[2 * i + 1]
        below, inside = counts[f"below{i}"], counts[f"inside{i}"]
        if below <= r < below + inside:
            if lo == hi:
                out[r] = float(lo)
                continue
            sub, sub_n, sub_r = values.where(v.between(lo, hi)), inside, r - below
        elif r < below:
            sub, sub_n, sub_r = values.where(v < lo), below, r
        else:
            sub, sub_n, sub_r = values.where(v > hi), n - below - inside, r - below - inside
        if sub_n >= n:
            # No narrowing means a few values repeat very often; rank the
            # distinct values directly.
            out[r] = _rank_small(sub, [sub_r])[sub_r]
        else:
            out[r] = order_statistics(sub, sub_n, [sub_r], small, accuracy)[sub_r]
    return out


def exact_quantiles(df: DataFrame, column: str, probs: Sequence[float]) -> tuple[list[float | None], int]:
    """Linearly interpolated quantiles (position p*(n-1)) and the value count."""
    found = group_quantiles(numeric_values(df, column).select(F.lit(0).alias("group"), "v"), probs).first()
    return (found["q"], found["n"]) if found else ([None] * len(probs), 0)


def exact_median(df: DataFrame, column: str, n: int | None = None) -> tuple[float | None, int]:
    """Middle value, or the mean of the two middle values; and the count.

    ``n``, when the caller already knows the number of non-missing values,
    saves a counting pass.
    """
    values = numeric_values(df, column)
    n = values.count() if n is None else n
    if n == 0:
        return None, 0
    lo, hi = (n - 1) // 2, n // 2
    found = order_statistics(values, n, [lo, hi])
    return (found[lo] + found[hi]) / 2.0, n


def group_quantiles(values: DataFrame, probs: Sequence[float], accuracy: int = GROUP_ACCURACY, small: int = SMALL_GROUP) -> DataFrame:
    """Exact interpolated quantiles of every group: ``group``, ``n``, and by probability the arrays
    ``q`` and ``neighbours``, the two values that each lies between.

    ``values`` has the columns group (not null) and v (not missing), and is read twice. A sketch gives
    each group of more than ``small`` rows a bracket around every wanted rank; such groups are few
    beside the rows, so their brackets are sent to all tasks and the rows stay where they are. Values
    beside a bracket are only counted. Those inside it, and all those of small groups, are ranked. So
    neither a large group nor one with many values is held in one task.
    """
    places, margin = range(len(probs)), 3.0 / accuracy
    edges = [min(1.0, max(0.0, p + d)) for p in probs for d in (-margin, margin)]
    brackets = (values.groupBy("group").agg(F.count(F.lit(1)).alias("_rows"), F.percentile_approx("v", edges, accuracy).alias("edge"))
                      .where(F.col("_rows") > small).select(F.col("group").alias("_group"), "edge"))
    v, edge = F.col("v"), F.col("edge")
    # -1 below the bracket, 1 above it, 0 inside or without one.
    sides = [F.when(v < edge[2 * i], -1).when(v > edge[2 * i + 1], 1).otherwise(0) for i in places]
    cells = F.explode(F.array(*[F.struct(F.lit(i).alias("place"), side.alias("side")) for i, side in enumerate(sides)]))
    counted = (values.join(F.broadcast(brackets), F.col("group") == F.col("_group"), "left").select("group", "v", cells.alias("cell"))
                     .groupBy("group", "cell.place", "cell.side", F.when(F.col("cell.side") == 0, v).alias("inside"))
                     .agg(F.count(F.lit(1)).alias("c"), F.min("v").alias("lowest"), F.max("v").alias("highest")))
    of_place = Window.partitionBy("group", "place")
    ranked = counted.withColumns({"upto": F.sum("c").over(of_place.orderBy("side", "inside")), "n": F.sum("c").over(of_place)})
    at = F.element_at(F.array(*[F.lit(float(p)) for p in probs]), F.col("place") + 1) * (F.col("n") - 1)
    first = F.floor(at)
    second = F.least(first + 1, F.col("n") - 1)
    # A rank can lie one place beside its bracket, where the nearest value is known too.
    value = F.when(F.col("side") > 0, F.col("lowest")).otherwise(F.col("highest"))

    def value_at(rank: Column) -> Column:
        return F.max(F.when((F.col("upto") - F.col("c") <= rank) & (rank < F.col("upto")), value))

    found = ranked.groupBy("group", "place").agg(F.first("n").alias("n"), F.first(at - first).alias("t"), value_at(first).alias("a"), value_at(second).alias("b"))
    a, b, t = F.col("a"), F.col("b"), F.col("t")
    value = F.when(t >= 0.5, b - (b - a) * (1.0 - t)).otherwise(a + (b - a) * t)
    by_place = F.array_sort(F.collect_list(F.struct("place", value.alias("value"), "a", "b")))
    return found.groupBy("group").agg(F.first("n").alias("n"), by_place.alias("found")).select(
        "group", "n", F.col("found.value").alias("q"), F.transform("found", lambda x: F.struct(x["a"].alias("a"), x["b"].alias("b"))).alias("neighbours"))


def column_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Exact medians of several columns, found together; columns without values are left out."""
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("group"), F.col(c).cast("double").alias("v")) for c in columns]))
    values = df.select(cells.alias("cell")).select("cell.*").where(~is_missing(F.col("v")))
    # Half of the sum, as the mean of two middle values is rounded.
    return {r["group"]: (r["neighbours"][0]["a"] + r["neighbours"][0]["b"]) / 2.0 if r["n"] % 2 == 0 else r["q"][0]
            for r in group_quantiles(values, [0.5]).collect()}


def commonest(df: DataFrame, column: str):
    """Most frequent non-null value; the smallest value wins a tie.

    A grouped count with map-side combining, then a distributed top-1.
    """
    c = F.col(column)
    top = (df.where(~is_missing(c, df.schema[column].dataType))
             .groupBy(c.alias("value")).agg(F.count(F.lit(1)).alias("n"))
             .orderBy(F.col("n").desc(), F.col("value").asc())
             .limit(1).collect())
    return top[0]["value"] if top else None
