"""Date expressions."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from scrubline.functions.numeric import col

# Exactly four, two and two ASCII digits; \z so a trailing line break fails.
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_iso_date(c: Column | str) -> Column:
    """Date for text that is exactly YYYY-MM-DD naming a real day, else null.

    Year 0000 does not exist in the Gregorian calendar and is rejected.
    """
    c = col(c)
    ok = c.rlike(ISO_DATE) & ~c.startswith("0000")
    return F.when(ok, c.try_cast("date"))


# Parts of a date form, and the text that each stands for. MM after HH are minutes.
FORM_PARTS = {"YYYY": "([0-9]{4})", "MM": "([0-9]{2})", "DD": "([0-9]{2})", "M": "([0-9]{1,2})", "D": "([0-9]{1,2})",
              "HH": "(?:[01][0-9]|2[0-3])", "minutes": "[0-5][0-9]", "SS": "[0-5][0-9]"}


def parse_date_form(c: Column | str, form: str) -> Column:
    """Date for text of exactly this form, such as 'DD/MM/YYYY' or 'YYYY-MM-DD HH:MM:SS', else null.

    The text must name a real day, and a real time if the form has one.
    """
    pattern, groups = "", {}
    for part in re.findall("YYYY|MM|DD|HH|SS|M|D|.", form, re.DOTALL):
        name = "minutes" if part == "MM" and "M" in groups else part
        pattern += FORM_PARTS.get(name, re.escape(part))
        if FORM_PARTS.get(name, "").startswith("([") and part[0] not in groups:
            groups[part[0]] = len(groups) + 1
    if len(groups) < 3:
        raise ValueError(f"a date form needs a year, a month and a day: {form!r}")
    text, pattern = col(c), rf"^{pattern}\z"
    year, month, day = (F.lpad(F.regexp_extract(text, pattern, groups[g]), n, "0") for g, n in (("Y", 4), ("M", 2), ("D", 2)))
    return F.when(text.rlike(pattern), parse_iso_date(F.concat_ws("-", year, month, day)))


def first_date_form(c: Column | str, forms: Sequence[str]) -> Column:
    """Struct of form and date: the first form in which the text can be read; both null if none."""
    tries = [F.struct(F.lit(form).alias("form"), parse_date_form(c, form).alias("date")) for form in forms]
    found = F.coalesce(*[F.when(t["date"].isNotNull(), t) for t in tries])
    return F.struct(found["form"].alias("form"), found["date"].alias("date"))


def month_key(d: Column | str) -> Column:
    """Calendar month of a date as 'YYYY-MM'."""
    return F.date_format(col(d), "yyyy-MM")


def month_name(d: Column | str) -> Column:
    """Full English month name, 'January'..'December'."""
    return F.date_format(col(d), "MMMM")


def quarter_label(d: Column | str) -> Column:
    """'Q1'..'Q4', null for a null date."""
    return F.concat(F.lit("Q"), F.quarter(col(d)).cast("string"))
