"""How orders and figures change over time: versions of an order, restated months, change feeds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from scrubline.functions.dates import month_key
from scrubline.functions.numeric import money, nan_to_null
from scrubline.operators.standardise import standardise_text

VERSION_COLUMNS = ("region", "product", "sales_rep", "status", "discount_pct", "customer_rating")
VERSION_LABELS = ("region", "product", "sales_rep", "status")


def order_versions(rows: DataFrame, columns: Sequence[str] = VERSION_COLUMNS, labels: Sequence[str] = VERSION_LABELS) -> DataFrame:
    """Each order's versions with the time in which they held.

    A load counts by its last line of an order. It starts a version if one of ``columns`` differs
    from the load before; how labels are spelt makes no difference.
    """
    loads = (rows.where(F.col("order_id").isNotNull()).groupBy("order_id", "loaded_at")
                 .agg(F.max_by(F.struct(*columns), F.struct("src_file", "src_line")).alias("v")).select("order_id", "loaded_at", "v.*"))
    floats = [f.name for f in loads.schema if isinstance(f.dataType, (DoubleType, FloatType))]
    plain = standardise_text(loads, labels).withColumns({c: nan_to_null(c) for c in floats})
    in_time, value = Window.partitionBy("order_id").orderBy("loaded_at"), F.struct(*columns)
    starts = plain.withColumns({"_before": F.lag(value).over(in_time), "_first": F.row_number().over(in_time) == 1}).where(
        F.col("_first") | ~value.eqNullSafe(F.col("_before")))
    until = F.lead("loaded_at").over(in_time)
    return starts.select("order_id", F.row_number().over(in_time).alias("version"), *columns, F.col("loaded_at").alias("valid_from"),
                         until.alias("valid_to"), until.isNull().alias("is_current"))


def restated_months(clean: DataFrame) -> DataFrame:
    """Each order month's orders and net revenue as known at the end of every month since.

    ``clean`` has the load time of each order's line. Few rows are left once orders are summed by
    order month and landing month; the months in between are filled in there.
    """
    month, landed = F.trunc("date", "month"), F.trunc(F.to_date("loaded_at"), "month")
    sums = clean.groupBy(month.alias("month"), F.greatest(month, landed).alias("as_of")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum(money("net_revenue")).alias("net"))
    latest = clean.agg(F.max(landed).alias("latest"))
    months = sums.select("month").distinct().join(F.broadcast(latest)).where("month <= latest").select(
        "month", F.explode(F.expr("sequence(month, latest, interval 1 month)")).alias("as_of"))
    so_far = Window.partitionBy("month").orderBy("as_of")
    known = months.join(sums, ["month", "as_of"], "left").select(
        "month", "as_of", F.sum(F.coalesce("orders", F.lit(0))).over(so_far).alias("orders"),
        F.coalesce(F.sum("net").over(so_far), F.lit(0)).cast("double").alias("net_revenue"))
    last = F.max_by("net_revenue", "as_of").over(Window.partitionBy("month"))
    return known.select(month_key("month").alias("month"), month_key("as_of").alias("as_of"), "orders", "net_revenue",
                        F.when(last != 0, F.col("net_revenue") / last).alias("share_of_latest"))


def table_changes(before: DataFrame, after: DataFrame, key: str = "order_id") -> DataFrame:
    """What to add, remove and change in ``before`` to get ``after``; keys do not repeat, and null is a key.

    Changed rows name the columns that differ. Removed rows have their old values, others the new.
    """
    columns = [c for c in after.columns if c != key]
    old = before.select(F.col(key).alias("_old_key"), F.struct(*columns).alias("old"))
    new = after.select(F.col(key).alias("_new_key"), F.struct(*columns).alias("new"))
    both = old.join(new, F.col("_old_key").eqNullSafe(F.col("_new_key")), "full_outer")
    differing = F.filter(F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in columns]), lambda c: c.isNotNull())
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(F.size(differing) > 0, "changed")
    return (both.withColumns({"change": change, "changed_columns": F.when(change == "changed", differing), "row": F.coalesce("new", "old")})
                .where(F.col("change").isNotNull()).select(F.coalesce("_new_key", "_old_key").alias(key), "change", "changed_columns", "row.*"))
