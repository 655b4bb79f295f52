"""Column expressions shared by the operators."""

from scrubline.functions.numeric import nan_to_null, r1, r2, round_half_even
from scrubline.functions.text import strip_unicode, title_case, standardise_label
from scrubline.functions.dates import parse_iso_date, month_key

__all__ = [
    "nan_to_null", "r1", "r2", "round_half_even",
    "strip_unicode", "title_case", "standardise_label",
    "parse_iso_date", "month_key",
]
