"""Publishing the clean table and its reports."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from scrubline.operators import reports
from scrubline.operators.reports import display_label
from scrubline.snapshots import Publication

Report = Callable[[DataFrame], DataFrame]

# CSV settings that keep every character of a label: no trimming, quotes
# doubled inside quoted fields, nulls as empty fields, empty text as "".
CSV_OPTIONS = {
    "header": "true", "escape": '"', "quote": '"', "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false", "dateFormat": "yyyy-MM-dd",
}
# What the reader takes an empty field for before it becomes null. No text holds it, so "" stays text.
_NO_VALUE = "\x00"

# Reports of one cleaning run, by output name.
REPORTS: dict[str, Report] = {
    "revenue_by_region": reports.revenue_by_region,
    "monthly_revenue": reports.monthly_revenue,
    "product_mix": reports.product_mix,
    "status_distribution": reports.status_distribution,
    "top_reps": reports.top_reps,
    "regional_totals": reports.regional_totals,
    "product_performance": reports.product_performance,
    "monthly_trend": reports.monthly_trend,
    "kpis": reports.kpis,
}

# Workbook sheets published as tables, and the report behind each.
SHEETS: dict[str, Report] = {
    "Cleaned Data": lambda clean: clean,
    "Regional Summary": reports.regional_totals,
    "Product Performance": reports.product_performance,
    "Monthly Trend": reports.monthly_trend,
}

MANIFEST_SCHEMA = StructType([StructField("output", StringType(), False),
                              StructField("rows", LongType(), False)])


def write_csv(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").options(**CSV_OPTIONS, nullValue="", emptyValue='""').csv(path)


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.options(**CSV_OPTIONS, nullValue=_NO_VALUE, emptyValue="", multiLine="true").schema(schema).csv(path)


def with_labels(df: DataFrame) -> DataFrame:
    """Column names turned into display labels: 'net_revenue' -> 'Net Revenue'."""
    return df.withColumnsRenamed({c: display_label(c) for c in df.columns})


def folder_name(sheet: str) -> str:
    return sheet.lower().replace(" ", "_")


def write_reports(publication: Publication, clean: DataFrame, extra: dict[str, Report] | None = None) -> dict[str, DataFrame]:
    """Write every report of ``clean``, and those that the caller adds, and return them as written."""
    taken = sorted(set(REPORTS) & set(extra or {}))
    if taken:
        raise ValueError(f"these reports have standard names: {taken}")
    return {name: publication.write(name, build(clean)) for name, build in {**REPORTS, **(extra or {})}.items()}


def write_sheets(publication: Publication, clean: DataFrame) -> dict[str, DataFrame]:
    return {sheet: publication.write(folder_name(sheet), with_labels(build(clean))) for sheet, build in SHEETS.items()}


def publish_partitioned(clean: DataFrame, path: str) -> None:
    """Write the clean table partitioned by year and month name.

    The whole table is replaced, so no partition of an earlier run lingers.
    """
    clean.write.mode("overwrite").partitionBy("year", "month").parquet(path)


def partition_counts(spark: SparkSession, path: str) -> DataFrame:
    return (spark.read.parquet(path).groupBy("year", "month")
                 .agg(F.count(F.lit(1)).alias("rows")).orderBy("year", "month"))
