"""Data-quality profiles: missing cells, duplicate keys, text and date changes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrubline.functions.numeric import is_missing
from scrubline.operators.parsing import coerced_dates
from scrubline.operators.standardise import changed_cell, present
from scrubline.functions.text import standardise_label


def null_cells(df: DataFrame, columns: Sequence[str] | None = None):
    """Aggregates counting missing cells (NaN included) for each column."""
    cols = list(columns) if columns is not None else df.columns
    return [F.count_if(is_missing(F.col(c), df.schema[c].dataType)).alias(c) for c in cols]


def total_nulls(df: DataFrame) -> int:
    """Missing cells over all columns, in one pass."""
    if not df.columns:
        return 0
    row = df.agg(*null_cells(df)).first()
    return int(sum(row))


def null_profile(df: DataFrame) -> DataFrame:
    """One row per column in table order: position, name, missing cells, rows, columns."""
    cols = df.columns
    wide = df.agg(F.count(F.lit(1)).alias("_rows"), *null_cells(df))
    entries = F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column_name"),
                 F.col(f"`{c}`").cast("bigint").alias("null_cells"))
        for i, c in enumerate(cols)])
    return (wide.select(F.col("_rows").alias("rows"), F.explode(entries).alias("e"))
                .select("e.position", "e.column_name", "e.null_cells", "rows",
                        F.lit(len(cols)).alias("columns")))


def duplicate_count(df: DataFrame, keys: Sequence[str] = ("order_id",), line: Sequence[str] | None = None) -> DataFrame:
    """Rows, distinct keys (null is one value), duplicates and exact repeats.

    ``line`` names columns that are equal only in copies of one row; without it, whole rows are
    compared. Distinct counts over a struct keep the null key as a value. Each distinct
    aggregate combines on the map side, so a hot key costs one row per task.
    """
    return (df.agg(F.count(F.lit(1)).alias("rows"),
                   F.count_distinct(F.struct(*keys)).alias("distinct_keys"),
                   F.count_distinct(F.struct(*(line or df.columns))).alias("distinct_rows"))
              .select("rows", "distinct_keys",
                      (F.col("rows") - F.col("distinct_keys")).alias("duplicates"),
                      (F.col("rows") - F.col("distinct_rows")).alias("exact_repeats")))


def text_change_count(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Changed cells per label column plus a TOTAL row."""
    cols = present(df, columns)
    wide = df.agg(*[F.count_if(changed_cell(F.col(c), standardise_label(c))).alias(c)
                    for c in cols])
    total = sum((F.col(c) for c in cols), F.lit(0))
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"),
                                 F.col(c).cast("bigint").alias("changed_cells"))
                        for c in cols],
                      F.struct(F.lit("TOTAL").alias("column_name"),
                               total.cast("bigint").alias("changed_cells")))
    return wide.select(F.explode(entries).alias("e")).select("e.*")


def date_coercion_count(df: DataFrame, column: str = "date") -> DataFrame:
    c = F.col(column)
    return (df.agg(F.count_if(c.isNotNull()).alias("present"),
                   coerced_dates(column).alias("coerced"))
              .select("present", "coerced", (F.col("present") - F.col("coerced")).alias("parsed")))
