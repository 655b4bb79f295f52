"""Where jobs write their tables.

Output goes below a shared folder that every executor can reach: the
session setting ``spark.scrubline.outputDir`` when given, otherwise a
``scrubline`` folder below the session's checkpoint directory
(``spark.checkpoint.dir``). Only a local-mode session without either
setting gets a fresh temporary folder, as in tests.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

OUTPUT_SETTING = "spark.scrubline.outputDir"


def _session_checkpoint_dir(spark: SparkSession) -> str | None:
    try:
        found = spark.sparkContext.getCheckpointDir()
    except Exception:
        found = None
    return found or spark.conf.get("spark.checkpoint.dir", None)


def _is_local(spark: SparkSession) -> bool:
    try:
        return spark.sparkContext.master.startswith("local")
    except Exception:
        return False


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; set to a temporary one only in local mode."""
    found = _session_checkpoint_dir(spark)
    if found:
        return found
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for checkpoints")
    folder = tempfile.mkdtemp(prefix="scrubline-ckpt-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir() or folder


def output_root(spark: SparkSession) -> str:
    explicit = spark.conf.get(OUTPUT_SETTING, None)
    if explicit:
        return explicit.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/scrubline"


def output_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([output_root(spark), *parts])


def source_key(folder: str) -> str:
    """Short stable name for an input folder, so that state kept for one
    input (load logs, stream checkpoints) is never reused for another."""
    import hashlib

    return hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:12]


def delete(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller has made in this run."""
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(at, True)
