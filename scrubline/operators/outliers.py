"""Interquartile outlier filters."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrubline.functions.numeric import is_missing
from scrubline.operators.stats import exact_quantiles


@dataclass
class Fence:
    lower: float | None
    upper: float | None
    q1: float | None = None
    q3: float | None = None
    n: int = 0


def iqr_fence(df: DataFrame, column: str, lower: float | None = None,
              upper: float | None = None, k: float = 1.5, method: str = "iqr") -> Fence:
    """Fence [Q1 - k*IQR, Q3 + k*IQR] from interpolated quartiles.

    A bound the caller gives replaces its side (0 counts as given).
    Quartiles are computed only when a side is left open.
    """
    if method != "iqr":
        raise ValueError(f"unknown outlier method {method!r}")
    if lower is not None and upper is not None:
        return Fence(float(lower), float(upper))
    (q1, q3), n = exact_quantiles(df, column, [0.25, 0.75])
    if n == 0:
        return Fence(lower, upper, None, None, 0)
    iqr = q3 - q1
    lo = float(lower) if lower is not None else q1 - k * iqr
    hi = float(upper) if upper is not None else q3 + k * iqr
    return Fence(lo, hi, q1, q3, n)


def inside_fence(column: str, fence: Fence):
    """Rows to keep: inside the fence (ends included), or missing."""
    c = F.col(column)
    keep = is_missing(c)
    if fence.lower is None and fence.upper is None:
        return F.lit(True)
    cond = F.lit(True)
    if fence.lower is not None:
        cond = cond & (c >= F.lit(fence.lower))
    if fence.upper is not None:
        cond = cond & (c <= F.lit(fence.upper))
    return keep | cond


def remove_outliers(df: DataFrame, column: str, fence: Fence) -> DataFrame:
    return df.where(inside_fence(column, fence))
