"""Numeric expressions: NaN handling and binary half-even rounding.

Money is rounded the way NumPy rounds a double: scale by a power of ten,
round half to even on the binary value, scale back. Spark's ``round`` rounds
half up on the decimal expansion and ``bround`` rounds the decimal expansion
half even; both differ from that on a few values in a thousand, while
``rint(x * 10**d) / 10**d`` agrees with it exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType

MONEY = "decimal(28,6)"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: Column | str, dtype: DataType | None = None) -> Column:
    """True for null, and for NaN when the column is floating point."""
    c = col(c)
    if dtype is None or isinstance(dtype, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes null; other values pass through."""
    c = col(c)
    return F.when(~F.isnan(c), c)


def round_half_even(c: Column | str, places: int) -> Column:
    """Round a double to ``places`` decimals, half to even on the binary value.

    Adding 0.0 turns a negative zero into zero.
    """
    scale = float(10 ** places)
    return F.rint(col(c) * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def r2(c: Column | str) -> Column:
    return round_half_even(c, 2)


def r1(c: Column | str) -> Column:
    return round_half_even(c, 1)


def money(c: Column | str) -> Column:
    """Cast a double holding at most six decimals to an exact decimal.

    Sums over the decimal are exact and do not depend on how rows are split
    between partitions, unlike sums of doubles.
    """
    return col(c).cast(MONEY)


def exact_sum(c: Column | str) -> Column:
    """Partition-independent sum of a money column, as a double; 0 when empty."""
    return F.coalesce(F.sum(money(c)), F.lit(0).cast(MONEY)).cast("double")


def exact_avg(c: Column | str) -> Column:
    """Mean of the non-null values: their exact sum by their number, as doubles."""
    return F.try_divide(F.sum(money(c)).cast("double"), F.count(money(c)).cast("double"))


def decimal_round(c: Column, places: int) -> Column:
    """Half-even rounding of an exact decimal value, returned as a double."""
    return F.bround(c, places).cast("double") + F.lit(0.0)


def exact_sum_r2(c: Column | str) -> Column:
    """Sum rounded half-even to cents on its exact decimal value."""
    return decimal_round(F.coalesce(F.sum(money(c)), F.lit(0).cast(MONEY)), 2)


def exact_avg_r2(c: Column | str) -> Column:
    """Mean rounded half-even to cents on its exact decimal value."""
    return decimal_round(F.avg(money(c)), 2)
