"""Seeded fault injection: make dirty test input from a clean table.

Counts that must be exact ("exactly k rows") pick the k rows with the
smallest seeded draw. The k-th smallest draw is found with the distributed
order-statistic search of ``stats``, so the pick is one filter against a
literal threshold; nothing of size k passes through the driver. Rates
compare a draw with the rate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scrubline import storage
from scrubline.functions.draws import choice, draw_bits, draw_hash, uniform
from scrubline.operators.stats import order_statistics

def pick_exactly(df: DataFrame, k: int, seed: int, tag: str, keys: Sequence[str]) -> Column:
    """Boolean column true for exactly ``k`` rows chosen by the seed.

    Rows must be distinct in ``keys``. Rows tied with the threshold draw (a
    53-bit collision) are settled by their keys.
    """
    bits = draw_bits(seed, tag, keys)
    if k <= 0:
        return F.lit(False)
    values = df.select(bits.alias("v"))
    n = values.count()
    if k >= n:
        return F.lit(True)
    t = order_statistics(values, n, [k - 1])[k - 1]
    counts = df.agg(F.count_if(bits < t).alias("lt"), F.count_if(bits == t).alias("eq")).first()
    need = k - counts["lt"]
    if counts["eq"] == need:
        return bits <= F.lit(t)
    tied = (df.where(bits == F.lit(t)).select(*keys).orderBy(*keys).limit(need).collect())
    tie_pick = F.lit(False)
    for row in tied:
        same = F.lit(True)
        for c in keys:
            same = same & F.col(c).eqNullSafe(F.lit(row[c]))
        tie_pick = tie_pick | same
    return (bits < F.lit(t)) | ((bits == F.lit(t)) & tie_pick)


def inject_nulls(df: DataFrame, seed: int, exact: dict[str, int] | None = None,
                 rates: dict[str, float] | None = None, keys: Sequence[str] = ("order_id",)
                 ) -> DataFrame:
    """Null exactly k cells of each ``exact`` column and each cell of a
    ``rates`` column with that probability."""
    updates = {}
    for c, k in (exact or {}).items():
        updates[c] = F.when(~pick_exactly(df, k, seed, f"null:{c}", keys), F.col(c))
    for c, p in (rates or {}).items():
        updates[c] = F.when(uniform(seed, f"null-rate:{c}", keys) >= F.lit(float(p)), F.col(c))
    return df.withColumns(updates) if updates else df


def inject_sentinels(df: DataFrame, seed: int, column: str, k: int,
                     sentinels: Sequence[float | None] = (None, -999.0, 99999.0),
                     keys: Sequence[str] = ("order_id",)) -> DataFrame:
    """Overwrite exactly k values with a sentinel, each picked uniformly."""
    picked = pick_exactly(df, k, seed, f"sentinel:{column}", keys)
    options = F.array(*[F.lit(s).cast("double") for s in sentinels])
    which = choice(seed, f"sentinel-kind:{column}", keys, len(sentinels))
    return df.withColumn(column, F.when(picked, F.element_at(options, which + 1)).otherwise(F.col(column)))


def respellings(c: Column, nullable: bool) -> list[Column]:
    """The value itself, lower case, upper case, trailing space, leading space[, null]."""
    forms = [c, F.lower(c), F.upper(c), F.concat(c, F.lit(" ")), F.concat(F.lit(" "), c)]
    return forms + ([F.lit(None).cast("string")] if nullable else [])


def inject_label_noise(df: DataFrame, seed: int, columns: Sequence[str],
                       nullable: Sequence[str] = (), keys: Sequence[str] = ("order_id",)) -> DataFrame:
    """Replace each label by a seeded, uniformly drawn respelling."""
    updates = {}
    for c in columns:
        forms = respellings(F.col(c), c in nullable)
        which = choice(seed, f"noise:{c}", keys, len(forms))
        updates[c] = F.element_at(F.array(*forms), which + 1)
    return df.withColumns(updates)


def donor_values(df: DataFrame, seed: int, columns: Sequence[str], keys: Sequence[str]) -> DataFrame:
    """All values of ``columns``, numbered by ``_index`` from 0 in a seeded order, so that any row can be drawn.

    Rows are sorted by their draw over many tasks. A row's number is its place in its partition plus
    the rows of all partitions before; only those counts come to the driver.
    """
    storage.checkpoint_dir(df.sparkSession)
    place, part = F.monotonically_increasing_id(), F.spark_partition_id()
    ordered = df.orderBy(draw_bits(seed, "donor", keys), *keys).select(*columns, place.alias("_place"), part.alias("_part")).checkpoint()
    before, total = [], 0
    for r in ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("rows"), F.min("_place").alias("first")).orderBy("_part").collect():
        before.append((r["_part"], total - r["first"]))
        total += r["rows"]
    offsets = df.sparkSession.createDataFrame(before, "_part int, _offset bigint")
    return ordered.join(offsets, "_part").withColumn("_index", F.col("_place") + F.col("_offset")).drop("_place", "_part", "_offset")


def redraw(copies: DataFrame, donors: DataFrame, seed: int, columns: Sequence[str],
           keys: Sequence[str]) -> DataFrame:
    """Replace each of ``columns`` in each copy with the value of a seeded donor row of its own."""
    n = donors.count()
    out = copies
    for c in columns:
        want = F.pmod(draw_hash(seed, f"redraw:{c}", keys), F.lit(max(n, 1)))
        d = donors.select(F.col("_index").alias(f"_b_{c}"), F.col(c).alias(f"_v_{c}"))
        out = (out.withColumn(f"_want_{c}", want).join(d, F.col(f"_want_{c}") == F.col(f"_b_{c}"), "left")
                  .withColumn(c, F.col(f"_v_{c}")).drop(f"_want_{c}", f"_b_{c}", f"_v_{c}"))
    return out


def inject_duplicates(df: DataFrame, seed: int, k: int,
                      redrawn: Sequence[str] = ("region", "product", "sales_rep", "status",
                                                "discount_pct", "customer_rating"),
                      keys: Sequence[str] = ("order_id",)) -> DataFrame:
    """All rows with ``copy`` false, then exactly k copies (``copy`` true) of
    seeded distinct rows whose ``redrawn`` columns are drawn afresh."""
    picked = pick_exactly(df, k, seed, "duplicate", keys)
    donors = donor_values(df, seed, redrawn, keys)
    copies = redraw(df.where(picked), donors, seed, redrawn, keys).select(*df.columns)
    return (df.withColumn("copy", F.lit(False))
              .unionByName(copies.withColumn("copy", F.lit(True))))
