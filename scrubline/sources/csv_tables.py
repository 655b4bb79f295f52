"""Read CSV of any layout as a typed table: names from the header, types from the values.

All fields are read as text first. One aggregate over them finds the narrowest type that every
value of a column fits, in the order whole number, decimal number, boolean, text.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.sources.csv_lines import PLAIN_DECIMAL, is_blank, is_well_formed, split_fields
from scrubline.sources.tables import with_file_order

# Field texts that mean "no value", quoted or not.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "-NaN", "-nan", "<NA>",
               "#NA", "#N/A", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN")
WHOLE_NUMBER = r"^[+-]?[0-9]+\z"


class ColumnType(NamedTuple):
    name: str
    type: str
    nulls: int
    rows: int


def column(name: str) -> Column:
    """A column by its exact name, dots and backticks included."""
    return F.col("`" + name.replace("`", "``") + "`")


def unique_names(header: Sequence[str | None]) -> list[str]:
    """Names that tables can have: a repeated one gets a number, a missing one its place."""
    names: list[str] = []
    for place, name in enumerate(header, 1):
        name = plain = name or f"column_{place}"
        number = 0
        while name.lower() in (n.lower() for n in names):
            number += 1
            name = f"{plain}.{number}"
        names.append(name)
    return names


def infer_types(texts: DataFrame, columns: Sequence[str]) -> list[ColumnType]:
    """The narrowest type of each text column. A column without values counts as double."""
    checks = [F.count(F.lit(1)).alias("rows")]
    for i, name in enumerate(columns):
        v = column(name)
        fits = {"whole": v.rlike(WHOLE_NUMBER) & v.try_cast("bigint").isNotNull(), "decimal": v.rlike(PLAIN_DECIMAL),
                "boolean": F.lower(v).isin("true", "false")}
        checks += [F.count(v).alias(f"present{i}"), *(F.count_if(v.isNotNull() & fit).alias(f"{kind}{i}") for kind, fit in fits.items())]
    found = texts.agg(*checks).first()
    out = []
    for i, name in enumerate(columns):
        present = found[f"present{i}"]
        kind = next((t for t, kind in (("bigint", "whole"), ("double", "decimal"), ("boolean", "boolean")) if found[f"{kind}{i}"] == present), "string")
        out.append(ColumnType(name, kind if present else "double", found["rows"] - present, found["rows"]))
    return out


def with_types(texts: DataFrame, types: Sequence[ColumnType]) -> DataFrame:
    return texts.withColumns({t.name: column(t.name).cast(t.type) for t in types if t.type != "string"})


def split_table(lines: DataFrame) -> tuple[DataFrame, DataFrame, list[str]]:
    """Rows of text and bad lines of stored CSV lines (src_file, line_no, line), and the column names.

    The header is line 1 of the first file. Lines that repeat it or hold only spaces and tabs are
    skipped. Lines with an unclosed quote or another number of fields than the header are bad.
    """
    first = lines.where("line_no = 1").agg(F.min_by("line", "src_file").alias("line"))
    header = first.select("line", split_fields(F.col("line"), ()).alias("names")).first()
    names = unique_names(header["names"] or [])
    line = F.col("line")
    fields = lines.where(~is_blank(line) & (line != F.lit(header["line"]))).withColumns(
        {"_fields": split_fields(line, NULL_TOKENS), "_closed": is_well_formed(line)})
    fits = F.col("_closed") & (F.size("_fields") == len(names))
    rows = fields.where(fits).select(*[F.get("_fields", i).alias(n) for i, n in enumerate(names)])
    bad = fields.where(~fits).select("src_file", "line_no", "line", F.when(~F.col("_closed"), "unclosed_quote").otherwise("field_count").alias("reason"))
    return rows, bad, names


def read_csv_files(spark: SparkSession, path: str, null_tokens: Sequence[str] = NULL_TOKENS, line_breaks: bool = True) -> DataFrame:
    """A folder of CSV files with one header as a typed table in file order.

    ``line_breaks`` allows breaks inside quoted fields; then one task reads a whole file. Without it,
    large files are split. Files whose header differs from the first one's are refused.
    """
    texts = spark.read.csv(path, header=True, multiLine=line_breaks, escape='"', enforceSchema=False,
                           ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    columns = texts.columns
    mapped = with_file_order(texts).withColumns({c: F.when(~column(c).isin(*null_tokens), column(c)) for c in columns})
    return with_types(mapped, infer_types(mapped, columns))
