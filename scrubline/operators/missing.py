"""Missing-value handling: drop, statistic fills and literal fills.

Statistics are fitted on the rows present when the step runs and applied
back as literals, so the plan never joins a table with its own aggregate.
NaN counts as missing in floating-point columns.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, NumericType, StringType, IntegralType,
                               DoubleType, FloatType)

from scrubline.functions.numeric import is_missing, money
from scrubline.operators.stats import commonest, exact_median

STRATEGY_WORDS = ("drop", "mean", "median", "mode")


def py_r2(x: float) -> float:
    """Half-even rounding of a double to 2 places on its binary value."""
    return round(x * 100.0) / 100.0 + 0.0


def missing_mask(df: DataFrame, column: str):
    return is_missing(F.col(column), df.schema[column].dataType)


def null_count(df: DataFrame, column: str) -> int:
    return df.agg(F.count_if(missing_mask(df, column))).first()[0]


def drop_missing(df: DataFrame, column: str) -> DataFrame:
    return df.where(~missing_mask(df, column))


def mean_fill_value(df: DataFrame, column: str) -> float | None:
    """Mean of the non-missing values, rounded half-even to cents.

    The mean is taken on exact decimals so that it does not depend on how
    rows are split; it is then rounded like NumPy rounds the double.
    """
    m = df.where(~missing_mask(df, column)).agg(F.avg(money(column)).cast("double")).first()[0]
    return None if m is None else py_r2(m)


def median_fill_value(df: DataFrame, column: str, present: int | None = None) -> float | None:
    return exact_median(df, column, present)[0]


def mode_fill_value(df: DataFrame, column: str):
    return commonest(df, column)


def fill_value(df: DataFrame, column: str, method: Any, present: int | None = None):
    """The value a method fills with; ``present`` is the known count of
    non-missing values, if any."""
    if method == "mean":
        return mean_fill_value(df, column)
    if method == "median":
        return median_fill_value(df, column, present)
    if method == "mode":
        return mode_fill_value(df, column)
    return method


def _check_literal(dtype, value) -> None:
    if isinstance(dtype, StringType):
        if not isinstance(value, str):
            raise TypeError(f"cannot fill a string column with {value!r}")
    elif isinstance(dtype, BooleanType):
        if not isinstance(value, bool):
            raise TypeError(f"cannot fill a boolean column with {value!r}")
    elif isinstance(dtype, NumericType):
        if isinstance(value, bool) or not isinstance(value, (int, float)):
            raise TypeError(f"cannot fill a numeric column with {value!r}")


def fill_missing(df: DataFrame, column: str, value) -> DataFrame:
    """Replace null (and NaN) cells of one column by a literal.

    An integer column filled with a fraction widens to double, as ``coalesce``
    does; ``fillna`` would truncate it. A literal of another kind raises.
    """
    if value is None:
        return df
    dtype = df.schema[column].dataType
    _check_literal(dtype, value)
    lit = F.lit(value)
    if isinstance(dtype, IntegralType) and isinstance(value, float):
        lit = lit.cast("double")
    elif isinstance(dtype, (DoubleType, FloatType)):
        lit = lit.cast(dtype)
    return df.withColumn(column, F.when(missing_mask(df, column), lit).otherwise(F.col(column)))


@dataclass
class MissingStep:
    column: str
    method: Any
    nulls: int
    fill: Any = None


def apply_strategy(df: DataFrame, strategy: dict[str, Any]) -> tuple[DataFrame, list[MissingStep]]:
    """Apply per-column drop or fill steps in dict order.

    Each step sees the rows left by the ones before. A column that is absent
    or has no missing cells at its turn is left alone. A statistic over an
    all-missing column fills nothing.
    """
    steps: list[MissingStep] = []
    pending = [c for c in strategy if c in df.columns]
    counts: dict[str, int] | None = None
    for column in pending:
        method = strategy[column]
        if counts is None:
            row = df.agg(*[F.count_if(missing_mask(df, c)).alias(c) for c in pending]).first()
            counts = {c: int(row[c]) for c in pending}
        n = counts[column]
        if n == 0:
            continue
        if method == "drop":
            df = drop_missing(df, column)
            steps.append(MissingStep(column, method, n))
            counts = None
            continue
        value = fill_value(df, column, method)
        if value is None and method in STRATEGY_WORDS:
            steps.append(MissingStep(column, method, 0))
            continue
        df = fill_missing(df, column, value)
        counts[column] = 0
        steps.append(MissingStep(column, method, n, value))
    return df, steps
