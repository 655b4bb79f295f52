"""Derived calendar and money columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrubline.functions.dates import month_name, quarter_label
from scrubline.functions.numeric import is_missing, r2

CALENDAR_COLUMNS = ("year", "month", "quarter")


def derive_calendar(df: DataFrame, date: str = "date") -> DataFrame:
    """Add year, full English month name and 'Q1'..'Q4'; null for a null date."""
    if date not in df.columns:
        raise KeyError(date)
    d = F.col(date)
    return df.withColumns({"year": F.year(d), "month": month_name(d), "quarter": quarter_label(d)})


def net_revenue(revenue: str = "revenue", discount: str = "discount_pct"):
    """revenue * (1 - discount/100) in that order, rounded half-even to cents."""
    r, d = F.col(revenue), F.col(discount)
    value = r2(r * (F.lit(1.0) - d / F.lit(100.0)))
    return F.when(~is_missing(r) & ~is_missing(d), value)


def derive_net_revenue(df: DataFrame, revenue: str = "revenue",
                       discount: str = "discount_pct", out: str = "net_revenue") -> DataFrame:
    for c in (revenue, discount):
        if c not in df.columns:
            raise KeyError(c)
    return df.withColumn(out, net_revenue(revenue, discount))
