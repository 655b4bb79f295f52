"""Resumable landing load.

An earlier loader logged one attempt per file and stopped midway. This
loader lands every line exactly once: files with a succeeded attempt keep
their lines as loaded earlier, and all other files (cut off, failed or
never attempted) are loaded now, in commits. A commit covers the unlogged
files of one hash bucket of the file name: it overwrites its own folder of
lines and then writes its log entry. A stop between the two only makes the
restart redo that commit, so no line lands twice and no file is skipped.
Nothing about the file list passes through the driver.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from scrubline.operators.landing import distinct_lines


def _logged(spark: SparkSession, log_dir: str) -> DataFrame:
    """Files landed so far, with the number of their commit."""
    try:
        return spark.read.parquet(log_dir).select("src_file", "commit")
    except AnalysisException:
        return spark.createDataFrame([], "src_file string, commit int")


def _of_files(rows: DataFrame, files: DataFrame, how: str) -> DataFrame:
    """Rows of the given files, or of all others. Lines without a file name are one file."""
    names = files.select(F.col("src_file").alias("_named"))
    return rows.join(names, F.col("src_file").eqNullSafe(F.col("_named")), how)


def resume_load(spark: SparkSession, rows: DataFrame, load_runs: DataFrame, target: str,
                buckets: int = 8, stop_after: int | None = None) -> DataFrame:
    """Finish the load into ``target`` and return the landed table.

    Only files that no earlier commit logged are loaded, so files that arrive between two runs
    are landed by the second. ``stop_after`` ends the run after that many new commits, as a stop
    would; calling again goes on with the files that are left.
    """
    lines_dir, log_dir = f"{target}/lines", f"{target}/log"
    done = load_runs.where(F.col("outcome") == "succeeded").select("src_file").distinct()
    logged = _logged(spark, log_dir)
    last = logged.agg(F.max("commit")).first()[0]
    commit = 0 if last is None else int(last) + 1
    # A fixed list of commits: what this run logs must not change what it reads.
    todo = _of_files(distinct_lines(rows), logged.where(F.col("commit") < commit), "left_anti")
    if last is not None and todo.isEmpty():
        return spark.read.parquet(lines_dir).select(*rows.columns, "loaded_by")
    bucket = F.pmod(F.xxhash64("src_file"), F.lit(buckets)).cast("int")
    pending = _of_files(todo, done, "left_anti")
    plan = [(_of_files(todo, done, "left_semi"), "earlier")]
    plan += [(pending.where(bucket == b), "resumed") for b in range(buckets)]
    for part, how in plan[:stop_after]:
        out = part.select(*rows.columns, F.lit(how).alias("loaded_by"))
        out.write.mode("overwrite").parquet(f"{lines_dir}/commit={commit}")
        landed = spark.read.parquet(f"{lines_dir}/commit={commit}")
        (landed.groupBy("src_file").agg(F.count(F.lit(1)).alias("rows_loaded"))
               .withColumns({"outcome": F.lit("succeeded"), "loaded_by": F.lit(how),
                             "finished_at": F.lit(datetime.now()).cast("timestamp_ntz"),
                             "commit": F.lit(commit)})
               .write.mode("append").partitionBy("commit").parquet(log_dir))
        commit += 1
    return spark.read.parquet(lines_dir).select(*rows.columns, "loaded_by")


def load_log(spark: SparkSession, target: str) -> DataFrame:
    """Per-file outcome of each commit made by ``resume_load``."""
    return spark.read.parquet(f"{target}/log")
