"""All-or-nothing casts.

One bad value cancels the cast of its whole column, so a bare ``try_cast``
is not enough: one aggregate counts the failing values of every requested
column, then only the columns without failures are cast.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (DataType, DoubleType, FloatType, IntegralType,
                               NumericType, StringType)

# Target names accepted, and the Spark type each becomes.
TARGET_TYPES = {
    "int64": "bigint", "int32": "int", "Int64": "bigint", "Int32": "int",
    "float64": "double", "float32": "float", "str": "string", "string": "string",
    "object": None, "category": None, "datetime64[ns]": "timestamp_ntz", "bool": "boolean",
}

_INT_RANGE = {"bigint": (-(2 ** 63), 2 ** 63 - 1), "int": (-(2 ** 31), 2 ** 31 - 1)}


@dataclass
class CastOutcome:
    column: str
    target: str
    cast: bool
    reason: str


def _failure(c: Column, dtype: DataType, target: str) -> tuple[Column, str]:
    """Condition that marks a value the cast cannot take, and its description."""
    spark_type = TARGET_TYPES[target]
    if spark_type is None or spark_type == "string":
        return F.lit(False), ""
    floating = isinstance(dtype, (DoubleType, FloatType))
    if target in ("int64", "int32", "Int64", "Int32"):
        lo, hi = _INT_RANGE[spark_type]
        nullable = target[0] == "I"
        if isinstance(dtype, IntegralType):
            bad = F.lit(False) if nullable else c.isNull()
            if spark_type == "int":
                bad = bad | ~c.between(lo, hi)
            return bad, "missing values" if not nullable else "values out of range"
        if isinstance(dtype, NumericType):
            num = c.cast("double")
            nan = F.isnan(num) if floating else F.lit(False)
            absent = c.isNull() | nan
            bad_value = (num != F.floor(num)) if nullable else F.lit(False)
            out_range = ~absent & ((num < lo) | (num > hi) | (F.abs(num) == float("inf")))
            if nullable:
                return ~absent & (bad_value | out_range), "values with a fraction or out of range"
            return absent | out_range, "missing, infinite or out-of-range values"
        parsed = c.try_cast(spark_type)
        absent = c.isNull()
        if nullable:
            return ~absent & parsed.isNull(), "text that is not a whole number"
        return absent | parsed.isNull(), "missing values or text that is not a whole number"
    if target in ("float64", "float32"):
        if isinstance(dtype, NumericType):
            return F.lit(False), ""
        return c.isNotNull() & c.try_cast(spark_type).isNull(), "text that is not a number"
    if target == "datetime64[ns]":
        if isinstance(dtype, StringType):
            return c.isNotNull() & c.try_cast("timestamp_ntz").isNull(), "text that is not a time"
        return F.lit(False), ""
    if target == "bool":
        if isinstance(dtype, StringType):
            return c.isNotNull() & c.try_cast("boolean").isNull(), "text that is not a boolean"
        return F.lit(False), ""
    raise ValueError(target)


def _convert(c: Column, dtype: DataType, target: str) -> Column:
    spark_type = TARGET_TYPES[target]
    if spark_type is None:
        return c
    if spark_type in ("bigint", "int") and isinstance(dtype, (DoubleType, FloatType)):
        # Doubles truncate toward zero; NaN has already been refused or is null.
        return F.when(~F.isnan(c), c).cast(spark_type)
    return c.cast(spark_type)


def enforce_types(df: DataFrame, schema: dict[str, str]) -> tuple[DataFrame, list[CastOutcome]]:
    """Cast each existing column of ``schema`` if every value fits its target.

    Unknown target names raise; absent columns are skipped. Returns the new
    frame and one outcome per existing column, in ``schema`` order.
    """
    for target in schema.values():
        if target not in TARGET_TYPES:
            raise ValueError(f"unknown target type {target!r}")
    cols = [(c, t) for c, t in schema.items() if c in df.columns]
    if not cols:
        return df, []
    checks = []
    reasons = {}
    for c, t in cols:
        cond, reason = _failure(F.col(c), df.schema[c].dataType, t)
        checks.append(F.count_if(cond).alias(c))
        reasons[c] = reason
    failures = df.agg(*checks).first().asDict()
    outcomes, updates = [], {}
    for c, t in cols:
        bad = failures[c]
        if bad:
            outcomes.append(CastOutcome(c, t, False, f"{bad} {reasons[c]}"))
        else:
            outcomes.append(CastOutcome(c, t, True, ""))
            updates[c] = _convert(F.col(c), df.schema[c].dataType, t)
    return (df.withColumns(updates) if updates else df), outcomes
