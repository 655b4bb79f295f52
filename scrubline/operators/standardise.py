"""Label standardisation and the count of cells it changes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scrubline.functions.text import standardise_label


def present(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """The requested columns that exist, in request order; others are skipped."""
    return [c for c in columns if c in df.columns]


def standardise_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Strip Unicode white space, title-case and null the text 'None'."""
    cols = present(df, columns)
    return df.withColumns({c: standardise_label(c) for c in cols}) if cols else df


def changed_cell(old: Column, new: Column) -> Column:
    """A cell counts as changed if it was null or its value differs afterwards."""
    return old.isNull() | ~old.eqNullSafe(new)


def text_change_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row with ``<column>`` = changed cells for each existing column."""
    cols = present(df, columns)
    return df.agg(*[F.count_if(changed_cell(F.col(c), standardise_label(c))).alias(c)
                    for c in cols])
