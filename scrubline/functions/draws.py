"""Seeded pseudo-random draws that do not depend on partitioning.

Every draw hashes the row's key columns together with a seed and a tag
naming the draw, so a row gets the same value however the table is split
and whichever order its rows are read in.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_53 = float(2 ** 53)


def draw_hash(seed: int, tag: str, keys: Sequence[Column | str]) -> Column:
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    return F.xxhash64(F.lit(int(seed)), F.lit(tag), *cols)


def draw_bits(seed: int, tag: str, keys: Sequence[Column | str]) -> Column:
    """A 53-bit integer draw as a double (exact, so it sorts and compares exactly)."""
    return F.pmod(draw_hash(seed, tag, keys), F.lit(2 ** 53)).cast("double")


def uniform(seed: int, tag: str, keys: Sequence[Column | str]) -> Column:
    """Uniform draw in [0, 1)."""
    return draw_bits(seed, tag, keys) / F.lit(TWO_53)


def choice(seed: int, tag: str, keys: Sequence[Column | str], n: int) -> Column:
    """Uniform integer draw in [0, n)."""
    return F.pmod(draw_hash(seed, tag, keys), F.lit(int(n))).cast("int")
