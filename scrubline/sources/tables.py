"""Parquet tables of a landing folder.

Each table lives at ``<folder>/<name>.parquet``. Readers only name the
table; Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Landing order of order lines: file load time, then file, then line.
LANDING_ORDER = ("loaded_at", "src_file", "src_line")

# Place of a row in the files it was read from.
FILE_ORDER = "_file_order"

ORDER_COLUMNS = (
    "order_id", "date", "region", "product", "sales_rep", "quantity",
    "revenue", "status", "discount_pct", "customer_rating",
)
LABEL_COLUMNS = ("region", "product", "status", "sales_rep")


def read_table(spark: SparkSession, folder: str, name: str, spread: bool = False) -> DataFrame:
    """Read one table, spread over at least the session's default parallelism.

    A table stored as a few large row groups scans in as few tasks, which
    would leave every narrow step after the scan (regular expressions,
    parsing) on one core. Only then are its rows spread over the cores by a
    hash of all their columns (deterministic, and unlike round-robin it needs
    no sort); a large table already scans in many splits and is left alone.
    """
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    if not spread:
        return df
    want = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < want:
        df = df.repartition(want, F.xxhash64(*[F.col(c) for c in df.columns]))
    return df


def with_file_order(df: DataFrame) -> DataFrame:
    """Add ``FILE_ORDER``, which sorts rows by the path of their file and their place in it.

    Only a table as read from files has such places, not one that was joined or grouped since.
    """
    try:
        return df.withColumn(FILE_ORDER, F.struct("_metadata.file_path", "_metadata.file_block_start",
                                                  F.monotonically_increasing_id().alias("row")))
    except AnalysisException as e:
        raise ValueError("these rows were not read from files as they are, so name the columns that order them") from e


def row_order(df: DataFrame) -> tuple[DataFrame, tuple[str, ...]]:
    """The columns that tell which row is first where the caller names none: those of the landing
    order, or else the place in the files, which is added."""
    if all(c in df.columns for c in LANDING_ORDER):
        return df, LANDING_ORDER
    return (df if FILE_ORDER in df.columns else with_file_order(df)), (FILE_ORDER,)


def landed_orders(spark: SparkSession, folder: str, spread: bool = False) -> DataFrame:
    """Landed order lines, one row per data line of an export file."""
    return read_table(spark, folder, "order_rows", spread)
