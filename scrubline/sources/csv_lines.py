"""Parse raw CSV export lines into typed order rows.

Each line is checked against a CSV grammar with a regular expression and
split into fields with another, both inside the JVM. A field is either
double-quoted (a doubled quote inside stands for one quote, and commas,
tabs and line breaks are literal) or unquoted (no comma, and not starting
with a quote). Lines are classified as good, bad (with a reason) or skipped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEADER = "order_id,date,region,product,sales_rep,quantity,revenue,status,discount_%,customer_rating"
FIELD_NAMES = ("order_id", "date", "region", "product", "sales_rep", "quantity", "revenue",
               "status", "discount_pct", "customer_rating")
NUMERIC_FIELDS = ("quantity", "revenue", "discount_pct", "customer_rating")

# Field texts that mean "no value", quoted or not.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "null", "NULL", "None", "nan", "NaN", "#N/A", "<NA>")

_FIELD = r'(?:"(?:[^"]|"")*+"|[^,"][^,]*+|)'
LINE_GRAMMAR = rf"^{_FIELD}(?:,{_FIELD})*+\z"
# Every field comes after a comma, so the line is read with one put before it.
FIELD_PATTERN = r',("(?:[^"]|"")*+"|[^,"][^,]*+|)'
PLAIN_DECIMAL = r"^[+-]?[0-9]+(?:\.[0-9]+)?\z"


def is_blank(text: Column) -> Column:
    """Whether a line is empty or holds only spaces and tabs."""
    return text.rlike(r"^[ \t]*\z")


def is_well_formed(text: Column) -> Column:
    return text.rlike(LINE_GRAMMAR)


def split_fields(text: Column, null_tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """The fields of a line as an array of texts, without their quotes; null tokens become null."""
    fields = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(FIELD_PATTERN), 1)
    # A quoted field loses its outer quotes and has doubled quotes undone.
    unquoted = F.transform(fields, lambda f: F.when(
        f.startswith('"'),
        F.regexp_replace(F.regexp_replace(f, r'^"|"\z', ""), '""', '"')).otherwise(f))
    return F.transform(unquoted, lambda f: F.when(~f.isin(*null_tokens), f)) if null_tokens else unquoted


def classify_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Every line with ``kind`` (good, bad, skipped), ``reason`` and its fields.

    Output columns: src_file, line_no, loaded_at, line, kind, reason, then
    the ten order fields as text (null tokens mapped to null).
    """
    text = F.col(line)
    staged = lines.select("src_file", "line_no", "loaded_at", text.alias("line"),
                          is_well_formed(text).alias("_well_formed"),
                          split_fields(text).alias("_fields"))
    n_fields = F.size("_fields")
    values = {name: F.when(n_fields == 10, F.col("_fields")[i]) for i, name in enumerate(FIELD_NAMES)}
    staged = staged.withColumns(values)
    bad_number = F.lit(False)
    for name in NUMERIC_FIELDS:
        v = F.col(name)
        bad_number = bad_number | (v.isNotNull() & ~v.rlike(PLAIN_DECIMAL))
    skipped = is_blank(F.col("line")) | (F.col("line") == HEADER)
    reason = (F.when(skipped, F.lit(None))
               .when(~F.col("_well_formed"), "unclosed_quote")
               .when(n_fields != 10, "field_count")
               .when(bad_number, "bad_number"))
    kind = F.when(skipped, "skipped").when(reason.isNotNull(), "bad").otherwise("good")
    return staged.withColumns({"kind": kind, "reason": reason}).drop("_well_formed", "_fields")


def good_rows(classified: DataFrame) -> DataFrame:
    """Typed order rows of the good lines; ``discount_%`` becomes ``discount_pct``."""
    casts = {name: F.col(name).cast("double") for name in NUMERIC_FIELDS}
    return (classified.where(F.col("kind") == "good").withColumns(casts)
                      .select("src_file", "line_no", *FIELD_NAMES, "loaded_at"))


def quarantine(classified: DataFrame) -> DataFrame:
    return (classified.where(F.col("kind") == "bad")
                      .select("src_file", "line_no", "reason", "line", "loaded_at"))


def line_counts(classified: DataFrame) -> DataFrame:
    """Good, bad and skipped lines per file."""
    k = F.col("kind")
    return (classified.groupBy("src_file")
                      .agg(F.count_if(k == "good").alias("good_lines"),
                           F.count_if(k == "bad").alias("bad_lines"),
                           F.count_if(k == "skipped").alias("skipped_lines")))
