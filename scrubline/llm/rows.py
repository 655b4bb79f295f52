"""Tell the rows of a table apart, also where their keys repeat or are null."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrubline.llm.scratch import Scratch

ROW = "__row"


def number_rows(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Add ``__row``, a whole number for each row that no other row has, in the order of the keys.

    Keys that name every row are its numbers. Otherwise the rows are written in order of key and
    text, those without a key last, so that each keeps its number whenever it is read.
    """
    rows, keys = docs.agg(F.count("*"), F.count_distinct(key)).first()
    if rows == keys:
        return docs.withColumn(ROW, F.col(key).cast("long"))
    placed = docs.withColumn(ROW, F.monotonically_increasing_id())
    ordered = placed.orderBy(F.col(key).asc_nulls_last(), F.xxhash64(text), ROW)
    return Scratch(docs.sparkSession, "rows").save(ordered.withColumn(ROW, F.monotonically_increasing_id()))
