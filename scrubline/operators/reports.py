"""Sales reports over a clean order table.

Groups with a null key are left out; sums over only nulls are 0. Money is
summed on exact decimals (``exact_sum``), so totals do not depend on how
rows fall into partitions, and rounded half-even to cents where a report
shows cents. Every report ends with a sort on its measure and then its key.
Small one-row results (a grand total, a top value) join the grouped rows
as broadcast cross joins: their size is one row by construction.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scrubline.functions.dates import month_key
from scrubline.functions.numeric import (MONEY, exact_avg_r2, exact_sum,
                                         exact_sum_r2, money, r1, r2)


def _money_total(c: str) -> Column:
    """Exact decimal sum of a money column; 0 for a group of nulls."""
    return F.coalesce(F.sum(money(c)), F.lit(0).cast(MONEY))


def revenue_by(df: DataFrame, dim: str, measure: str = "net_revenue") -> DataFrame:
    """Summed measure per non-null value of ``dim``, highest first."""
    return (df.where(F.col(dim).isNotNull())
              .groupBy(dim).agg(exact_sum(measure).alias(measure))
              .orderBy(F.col(measure).desc(), F.col(dim).asc()))


def revenue_by_region(df: DataFrame) -> DataFrame:
    return revenue_by(df, "region")


def monthly_revenue(df: DataFrame, date: str = "date") -> DataFrame:
    """Net revenue per 'YYYY-MM' month that has rows, oldest first."""
    return (df.where(F.col(date).isNotNull())
              .groupBy(month_key(date).alias("month"))
              .agg(exact_sum("net_revenue").alias("net_revenue"))
              .orderBy("month"))


def product_mix(df: DataFrame) -> DataFrame:
    """Net revenue per product and its share of the total, to one place."""
    per = (df.where(F.col("product").isNotNull())
             .groupBy("product").agg(_money_total("net_revenue").alias("_total")))
    grand = per.agg(F.sum("_total").alias("_grand"))
    return (per.crossJoin(F.broadcast(grand))
               .select("product",
                       F.col("_total").cast("double").alias("net_revenue"),
                       F.when(F.col("_grand") != 0,
                              r1(F.lit(100.0) * F.col("_total").cast("double")
                                 / F.col("_grand").cast("double"))).alias("share_pct"))
               .orderBy(F.col("net_revenue").desc(), F.col("product").asc()))


def status_distribution(df: DataFrame) -> DataFrame:
    return (df.where(F.col("status").isNotNull())
              .groupBy("status").agg(F.count(F.lit(1)).alias("orders"))
              .orderBy(F.col("orders").desc(), F.col("status").asc()))


REGIONAL_MEASURES = ("orders", "total_revenue", "net_revenue", "avg_order_value", "avg_rating")


def regional_summary(df: DataFrame) -> DataFrame:
    """Per region: orders, revenue sums and means, each money figure to cents."""
    return (df.where(F.col("region").isNotNull())
              .groupBy("region")
              .agg(F.count("order_id").alias("orders"),
                   exact_sum_r2("revenue").alias("total_revenue"),
                   exact_sum_r2("net_revenue").alias("net_revenue"),
                   exact_avg_r2("net_revenue").alias("avg_order_value"),
                   exact_avg_r2("customer_rating").alias("avg_rating"))
              .orderBy(F.col("net_revenue").desc(), F.col("region").asc()))


def regional_totals(df: DataFrame) -> DataFrame:
    """Regional summary plus a TOTAL row.

    The TOTAL row sums the regions' counts and rounded money figures and
    takes the unweighted mean of the rounded averages, as a workbook's
    SUM and AVERAGE formulas over the rows above would.
    """
    summary = regional_summary(df)
    total = summary.agg(
        F.sum("orders").cast("bigint").alias("orders"),
        exact_sum_r2("total_revenue").alias("total_revenue"),
        exact_sum_r2("net_revenue").alias("net_revenue"),
        exact_avg_r2("avg_order_value").alias("avg_order_value"),
        exact_avg_r2("avg_rating").alias("avg_rating"),
    ).select(F.lit("TOTAL").alias("region"), *REGIONAL_MEASURES)
    return (summary.withColumn("_last", F.lit(0))
                   .unionByName(total.withColumn("_last", F.lit(1)))
                   .orderBy("_last", F.col("net_revenue").desc(), F.col("region").asc())
                   .drop("_last"))


def product_performance(df: DataFrame) -> DataFrame:
    """Per product: orders, units, rounded net revenue, mean discount, revenue per unit."""
    per = (df.where(F.col("product").isNotNull())
             .groupBy("product")
             .agg(F.count("order_id").alias("orders"),
                  F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units_sold"),
                  exact_sum_r2("net_revenue").alias("net_revenue"),
                  exact_avg_r2("discount_pct").alias("avg_discount")))
    return (per.withColumn("revenue_per_unit",
                           r2(F.try_divide(F.col("net_revenue"), F.col("units_sold").cast("double"))))
               .orderBy(F.col("net_revenue").desc(), F.col("product").asc()))


def monthly_trend(df: DataFrame, date: str = "date") -> DataFrame:
    """Per 'YYYY-MM' month: orders with an id and the unrounded net revenue."""
    return (df.where(F.col(date).isNotNull())
              .groupBy(month_key(date).alias("month"))
              .agg(F.count("order_id").alias("orders"), exact_sum("net_revenue").alias("net_revenue"))
              .orderBy("month"))


def top_value(df: DataFrame, dim: str, measure: str = "net_revenue") -> DataFrame:
    """One row: the non-null ``dim`` value with the largest summed measure.

    Ties go to the smallest value. ``min_by`` over the grouped sums is an
    ordinary aggregate with partial merging, not a sort of all groups.
    """
    per = (df.where(F.col(dim).isNotNull())
             .groupBy(F.col(dim).alias("value")).agg(_money_total(measure).alias("total")))
    pick = F.min_by(F.struct("value", "total"), F.struct((-F.col("total")).alias("neg"), F.col("value")))
    return per.agg(pick.alias("top")).select(F.col("top.value").alias("top_value"),
                                             F.col("top.total").cast("double").alias(measure))


def top_group(df: DataFrame, dims: Sequence[str] = ("region", "product", "sales_rep", "status")
              ) -> DataFrame:
    parts = [top_value(df, d).select(F.lit(d).alias("dimension"), "top_value", "net_revenue")
             for d in dims]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def top_reps(df: DataFrame, k: int = 8) -> DataFrame:
    """The k reps with the highest net revenue; rank 1 is the top performer.

    ``orderBy().limit(k)`` plans as a distributed top-k; the numbering then
    runs over those k rows only.
    """
    top = (df.where(F.col("sales_rep").isNotNull())
             .groupBy("sales_rep").agg(_money_total("net_revenue").alias("_total"))
             .orderBy(F.col("_total").desc(), F.col("sales_rep").asc())
             .limit(k))
    w = Window.orderBy(F.col("_total").desc(), F.col("sales_rep").asc())
    return (top.withColumn("rank", F.row_number().over(w))
               .select("rank", "sales_rep", F.col("_total").cast("double").alias("net_revenue"),
                       (F.col("rank") == 1).alias("top_performer"))
               .orderBy("rank"))


def kpis(df: DataFrame) -> DataFrame:
    """Headline figures over all clean rows, unrounded.

    The rows are read once. All figures come from their sums per region and product, which are exact.
    """
    net, rating = money("net_revenue"), money("customer_rating")
    cells = df.groupBy("region", "product").agg(F.count(F.lit(1)).alias("orders"), F.sum(net).alias("net"), F.count(net).alias("net_count"),
                                                F.sum(rating).alias("rating"), F.count(rating).alias("rating_count"))
    zero = F.lit(0).cast(MONEY)
    cells = cells.withColumns({f"{dim}_net": F.coalesce(F.sum("net").over(Window.partitionBy(dim)), zero) for dim in ("region", "product")})

    def mean(total: str) -> Column:
        return F.try_divide(F.sum(total).cast("double"), F.sum(f"{total}_count").cast("double"))

    def top(dim: str) -> Column:
        return F.min_by(dim, F.when(F.col(dim).isNotNull(), F.struct((-F.col(f"{dim}_net")).alias("neg"), F.col(dim))))

    return cells.agg(F.coalesce(F.sum("net"), zero).cast("double").alias("total_net_revenue"),
                     F.coalesce(F.sum("orders"), F.lit(0)).cast("bigint").alias("orders"), mean("net").alias("avg_net_revenue"),
                     top("region").alias("top_region"), top("product").alias("top_product"), mean("rating").alias("avg_rating"))


def _grouped_money(x: Column, places: int) -> Column:
    """Thousands-grouped text of a value already rounded to ``places``."""
    return F.format_number(F.abs(x), places)


def format_measures(kpi: DataFrame) -> DataFrame:
    """Display strings for the headline figures.

    Values are first rounded half-even on their binary value (``rint``), so
    that 1234.5 gives '1,234' as Python's formatting does; ``format_number``
    then only inserts the thousands separators.
    """
    def dollars(c: str) -> Column:
        v = F.rint(F.col(c))
        text = F.concat(F.lit("$"), _grouped_money(v, 0))
        return F.when(v < 0, F.concat(F.lit("-"), text)).otherwise(text)

    rating = r2(F.col("avg_rating"))
    return kpi.select(
        dollars("total_net_revenue").alias("total_revenue_text"),
        F.format_number(F.col("orders"), 0).alias("orders_text"),
        dollars("avg_net_revenue").alias("avg_order_text"),
        "top_region", "top_product",
        F.when(rating < 0, F.concat(F.lit("-"), _grouped_money(rating, 2)))
         .otherwise(_grouped_money(rating, 2)).alias("rating_text"))


def display_label(name: str) -> str:
    """'net_revenue' -> 'Net Revenue'."""
    return name.replace("_", " ").title()


def display_headers(summary: DataFrame, key: str = "region",
                    measures: Sequence[str] = REGIONAL_MEASURES) -> DataFrame:
    """Long form of a summary: one row per key and measure, labelled for display."""
    labelled = summary.select(key, *[F.col(m).cast("double").alias(display_label(m)) for m in measures])
    return labelled.unpivot(key, [display_label(m) for m in measures], "measure", "value")


def quarterly_rep_leaderboard(df: DataFrame, k: int = 3) -> DataFrame:
    """Top k reps by net revenue in each year and quarter.

    The window runs over grouped sums (one row per rep and quarter), and
    the rank filter becomes a partial group limit before its shuffle.
    """
    per = (df.where(F.col("sales_rep").isNotNull() & F.col("year").isNotNull())
             .groupBy("year", "quarter", "sales_rep")
             .agg(_money_total("net_revenue").alias("_total")))
    w = Window.partitionBy("year", "quarter").orderBy(F.col("_total").desc(), F.col("sales_rep").asc())
    return (per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
               .select("year", "quarter", "rank", "sales_rep",
                       F.col("_total").cast("double").alias("net_revenue"))
               .orderBy("year", "quarter", "rank"))


def product_month_matrix(df: DataFrame, date: str = "date") -> DataFrame:
    return (df.where(F.col("product").isNotNull() & F.col(date).isNotNull())
              .groupBy(month_key(date).alias("month"), "product")
              .agg(F.count(F.lit(1)).alias("orders"), exact_sum("net_revenue").alias("net_revenue"))
              .orderBy("month", "product"))


def region_status_crosstab(df: DataFrame) -> DataFrame:
    """Orders and net revenue per region and status, with each status's share
    of the region's orders; the share window spans one region's statuses."""
    per = (df.where(F.col("region").isNotNull() & F.col("status").isNotNull())
             .groupBy("region", "status")
             .agg(F.count(F.lit(1)).alias("orders"), exact_sum("net_revenue").alias("net_revenue")))
    region_orders = F.sum("orders").over(Window.partitionBy("region"))
    return (per.withColumn("share_of_region_pct",
                           r1(F.lit(100.0) * F.col("orders") / region_orders))
               .orderBy("region", "status"))


def yearly_region_growth(df: DataFrame) -> DataFrame:
    """Net revenue per region and year, with growth over the year before.

    Growth needs the row of exactly year-1; a gap year gives null.
    """
    per = (df.where(F.col("region").isNotNull() & F.col("year").isNotNull())
             .groupBy("region", "year").agg(_money_total("net_revenue").alias("_total")))
    w = Window.partitionBy("region").orderBy("year")
    prev_year, prev = F.lag("year").over(w), F.lag("_total").over(w)
    growth = F.when((prev_year == F.col("year") - 1) & (prev != 0),
                    r1(F.lit(100.0) * (F.col("_total").cast("double") / prev.cast("double") - 1.0)))
    return (per.select("region", "year", F.col("_total").cast("double").alias("net_revenue"),
                       growth.alias("growth_pct"))
               .orderBy("region", "year"))
