"""Order figures at several levels of grouping from one pass over the clean rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrubline.functions.dates import month_key
from scrubline.functions.numeric import exact_avg, exact_sum

DIMENSIONS = ("region", "product", "status", "month")
TOP_REPS = 8


def _at_levels(grouped, dims: Sequence[str], *figures) -> DataFrame:
    """Figures by level. ``_all_<dim>`` is 1 where a dimension is summed over, which tells such rows
    from those of a null value; the latter are left out."""
    out = grouped.agg(*[F.grouping(d).alias(f"_all_{d}") for d in dims], *figures)
    return out.where(reduce(lambda a, b: a & b, [(F.col(f"_all_{d}") == 1) | F.col(d).isNotNull() for d in dims]))


def sales_cube(clean: DataFrame) -> DataFrame:
    """Orders, units, net revenue and means for every subset of region, product, status and month.

    Null in a dimension means all its values. A row that lacks a value counts only in the subsets
    without that dimension.
    """
    rows = clean.withColumn("month", month_key("date"))
    return _at_levels(
        rows.cube(*DIMENSIONS), DIMENSIONS, F.count("order_id").alias("orders"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units_sold"), exact_sum("net_revenue").alias("net_revenue"),
        exact_avg("net_revenue").alias("avg_order_value"), exact_avg("customer_rating").alias("avg_rating"),
    ).drop(*[f"_all_{d}" for d in DIMENSIONS])


def charted_reports(orders: DataFrame) -> DataFrame:
    """The series behind the five charts as rows (report, label, value), from one grouping pass.

    Net revenue by region, month, product and for the best sales reps, and the number of orders
    by status. Rows without a value have no label and are left out.
    """
    series = {"region": "revenue_by_region", "month": "monthly_revenue", "product": "product_mix", "sales_rep": "top_reps", "status": "status_distribution"}
    rows = orders.withColumn("month", month_key("date"))
    figures = _at_levels(rows.groupingSets([[d] for d in series], *series), list(series),
                         exact_sum("net_revenue").alias("net_revenue"), F.count(F.lit(1)).alias("orders"))
    report = F.coalesce(*[F.when(F.col(f"_all_{d}") == 0, F.lit(name)) for d, name in series.items()])
    value = F.when(F.col("_all_status") == 0, F.col("orders").cast("double")).otherwise(F.col("net_revenue"))
    out = figures.select(report.alias("report"), F.coalesce(*series).alias("label"), value.alias("value"))
    top = out.where("report = 'top_reps'").orderBy(F.desc("value"), "label").limit(TOP_REPS)
    return out.where("report != 'top_reps'").unionAll(top)


def discount_bands(clean: DataFrame, width: int = 5) -> DataFrame:
    """Orders, units and net revenue per band of discounts, each ``width`` percent wide."""
    band = (F.floor(F.col("discount_pct") / width) * width).cast("int")
    return (clean.where(F.col("discount_pct").isNotNull() & ~F.isnan("discount_pct")).groupBy(band.alias("band_from"))
                 .agg(F.count("order_id").alias("orders"), F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units_sold"),
                      exact_sum("net_revenue").alias("net_revenue"), exact_avg("net_revenue").alias("avg_net_revenue")))
