"""From raw documents to sampled token ids, in five stages.

Each stage takes the documents that the one before kept and is written before the next one reads.
All but the last return documents with the columns they came with.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.llm import decontaminate, jaccard, segment, substrings, toxicity
from scrubline.llm.rows import ROW, number_rows
from scrubline.llm.scratch import Scratch


def _recounted(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are likelier toxic than not. Documents without text stay."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~toxicity.held_out(F.col("doc_id")))
    scored = toxicity.score(docs, toxicity.fit(docs, labels), name="__toxicity")
    return scored.where("__toxicity < 0.5 OR coalesce(text, '') = ''").drop("__toxicity")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every group of near copies: that of smallest id. Ids may repeat or be null.
    Near copies have 80 % of their runs of five words in common."""
    rows = number_rows(docs)
    kept = jaccard.near_copies(rows, key=ROW, words=5, percent=80).where(
        F.col(ROW) == F.col("component_id")).select(F.col(ROW).alias("__kept"))
    return rows.join(kept, rows[ROW] == kept["__kept"], "left_semi").select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut strings that an earlier document, or the same one, holds before."""
    return _recounted(substrings.remove_repeats(docs))


def cut_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of benchmark items."""
    return _recounted(decontaminate.cut_phrases(docs, spark.read.parquet(f"{folder}/benchmark.parquet")))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sampled segmentations of each document as token ids."""
    return segment.sample_segmentations(docs, os.path.join(os.environ["TOKENIZER_DIR"], segment.MODEL_FILE))


STAGES = [
    ("toxicity", drop_toxic),
    ("n-gram Jaccard join", drop_near_copies),
    ("suffix-array dedup", cut_repeats),
    ("benchmark decontamination", cut_benchmark),
    ("SentencePiece encoding and decoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    scratch = Scratch(spark, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES[:-1]):
        before, docs = docs, scratch.save(stage(spark, docs, folder))
        if i:
            scratch.drop(before)
    return STAGES[-1][1](spark, docs, folder)
