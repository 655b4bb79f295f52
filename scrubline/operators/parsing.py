"""Strict date parsing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scrubline.functions.dates import first_date_form, parse_iso_date


# Forms in which orders arrive besides YYYY-MM-DD. The first that fits decides.
OTHER_FORMS = ("YYYY-MM-DD HH:MM:SS", "MM/DD/YYYY", "DD/MM/YYYY", "YYYY-M-D")


def parse_dates(df: DataFrame, column: str = "date", forms: Sequence[str] = ()) -> DataFrame:
    """Replace a text column with its date; unparseable text becomes null.

    Text is read as YYYY-MM-DD, or else in the first of the given forms that fits.
    """
    if column not in df.columns:
        raise KeyError(column)
    return df.withColumn(column, date_of(column, forms))


def date_of(column: str, forms: Sequence[str] = ()) -> Column:
    return F.coalesce(parse_iso_date(column), first_date_form(column, forms)["date"]) if forms else parse_iso_date(column)


def recovered_dates(rows: DataFrame, column: str = "date", forms: Sequence[str] = OTHER_FORMS) -> DataFrame:
    """Rows whose date text is not YYYY-MM-DD, with the form that it has and the date it then names."""
    lost = rows.where(F.col(column).isNotNull() & parse_iso_date(column).isNull())
    return lost.select("order_id", "src_file", "src_line", F.col(column).alias("date_text"), first_date_form(column, forms).alias("found")).select(
        "order_id", "src_file", "src_line", "date_text", "found.form", "found.date")


def coerced_dates(column: str = "date"):
    """Aggregate: present values that the parse turns into null."""
    c = F.col(column)
    return F.count_if(c.isNotNull() & parse_iso_date(c).isNull())
