"""Keep-first deduplication.

"First" needs an explicit order because Spark keeps no row order. The
window below keeps row number 1 per key; Spark plans it with a partial
``WindowGroupLimit`` before the shuffle, so each map task sends at most one
row per key and a hot key does not pile its rows into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scrubline.sources.tables import LANDING_ORDER, row_order


def _as_list(keys: str | Sequence[str] | None) -> list[str] | None:
    if keys is None:
        return None
    return [keys] if isinstance(keys, str) else list(keys)


def dedup_keep_first(
    df: DataFrame,
    keys: str | Sequence[str] | None = "order_id",
    order_by: Sequence[str | Column] | None = None,
) -> DataFrame:
    """One row per key: the row that sorts first by ``order_by``.

    Without ``order_by``, the landing order decides where the table has its columns, and else the
    order in which the rows stand in their files. ``keys=None`` compares all columns other than the
    ordering columns. Null keys are equal to each other and keep one row. Nulls come first in the
    order; give ``F.col(name).asc_nulls_last()`` instead of a name to have them last.
    """
    given = df.columns
    if not order_by:
        df, order_by = row_order(df)
    key_cols = _as_list(keys)
    if key_cols is None:
        names = [c for c in order_by if isinstance(c, str)]
        key_cols = [c for c in df.columns if c not in names]
    missing = [c for c in [*key_cols, *order_by] if isinstance(c, str) and c not in df.columns]
    if missing:
        raise KeyError(f"columns not found: {missing}")
    w = Window.partitionBy(*key_cols).orderBy(*[F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order_by])
    return (df.withColumn("_first_rank", F.row_number().over(w))
              .where(F.col("_first_rank") == 1)
              .select(*[F.col(f"`{c}`") for c in given]))


def first_line_per_key(
    df: DataFrame, key: str = "order_id", order_by: Sequence[str] = LANDING_ORDER
) -> DataFrame:
    """(key, first) where ``first`` is the smallest ``order_by`` struct of the key.

    A plain grouped ``min`` with partial aggregation: a key holding a third of
    all rows still sends one value per map task.
    """
    return df.groupBy(key).agg(F.min(F.struct(*order_by)).alias("first"))


def mark_first_lines(
    df: DataFrame, key: str = "order_id", order_by: Sequence[str] = LANDING_ORDER
) -> DataFrame:
    """All rows with a boolean ``is_first``: true for exactly one row per key.

    Rows whose ordering columns tie with the first (exact copies of one line)
    are numbered within that tiny group so that only one of them is first.
    The per-key table joins back on a null-safe key; adaptive execution
    splits a skewed key on the row side.
    """
    firsts = first_line_per_key(df, key, order_by).withColumnRenamed(key, "_fk")
    joined = df.join(firsts, df[key].eqNullSafe(firsts["_fk"]), "inner").drop("_fk")
    ties = F.struct(*[F.col(c) for c in order_by]) == F.col("first")
    tie_rank = F.row_number().over(
        Window.partitionBy(*[F.col(c) for c in order_by], F.col(key)).orderBy(F.lit(1)))
    lead = joined.where(ties).withColumn("is_first", tie_rank == 1)
    rest = joined.where(~ties).withColumn("is_first", F.lit(False))
    return lead.unionByName(rest).drop("first")
