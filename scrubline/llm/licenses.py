"""Find license phrases and notices by diagonal voting.

Every run of k words of a text is hashed and joined with the same runs of a small set of
templates. A match at word p of the text and word t of a template votes for the diagonal
p - t. An unbroken copy puts all its votes on one diagonal; a word put in or left out moves
the rest to a neighbouring one, so neighbouring diagonals are merged before the span is
verified against the template's length.

Phrases must match word for word. Notices may differ in some words.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scrubline.llm import packed
from scrubline.llm.rows import ROW, number_rows


class Template(NamedTuple):
    label: str
    text: str
    base: bool = False


#: Phrases whose places are counted.
BASE_PHRASES = (
    Template("gpl", "gnu general public license", True),
    Template("apache", "apache license", True),
    Template("cc-by", "cc by", True),
    Template("mit", "mit license", True),
)
#: Further phrases that name a license.
PHRASES = (
    Template("agpl", "gnu affero general public license"),
    Template("lgpl", "gnu lesser general public license"),
    Template("bsd", "bsd license"),
    Template("isc", "isc license"),
    Template("mpl", "mozilla public license"),
    Template("epl", "eclipse public license"),
    Template("cc-by-nc", "cc by nc"),
    Template("cc-by-sa", "cc by sa"),
    Template("cc-by-nd", "cc by nd"),
    Template("cc0", "cc0 1 0 universal"),
    Template("cc-by", "creative commons attribution"),
)
#: Opening notices of licenses, as their texts give them.
NOTICES = (
    Template("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"),
    Template("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    Template("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    Template("apache", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    Template("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    Template("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    Template("unlicense", "This is free and unencumbered software released into the public domain"),
)

PHRASE_WORDS = 2
NOTICE_WORDS = 5
#: Diagonals this close belong to one copy.
DIAGONAL_GAP = 3
#: Least share of a notice's words that a copy must hold.
NOTICE_COVER = 0.7
#: A gram that every text has once, so that texts without any match keep a row.
_PRESENT = 0


def _grams(hashes: np.ndarray, by_text: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    inside = packed.within_text(by_text, k)
    counts = np.concatenate([[0], np.cumsum(inside)])
    return packed.gram_hash(hashes, k)[inside], counts[np.minimum(by_text, len(inside))]


def _hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per text: its number of words, its 2-word hashes, then its 5-word hashes, then the mark."""
    for batch in batches:
        for rows in packed.row_blocks(batch):
            hashes, by_text = packed.text_words(rows.column("text"), packed.ALPHANUMERIC)
            short, short_at = _grams(hashes, by_text, PHRASE_WORDS)
            long, long_at = _grams(hashes, by_text, NOTICE_WORDS)
            offsets = short_at + long_at + np.arange(len(by_text))
            grams = np.full(offsets[-1], _PRESENT, dtype=np.uint64)
            n_short, n_long = np.diff(short_at), np.diff(long_at)
            grams[np.arange(len(short)) + np.repeat(offsets[:-1] - short_at[:-1], n_short)] = short
            grams[np.arange(len(long)) + np.repeat(offsets[:-1] + n_short - long_at[:-1], n_long)] = long
            yield pa.RecordBatch.from_arrays(
                [rows.column("_row"), pa.array(np.diff(by_text)), packed.list_array(grams.view(np.int64), offsets)],
                names=["_row", "n_words", "grams"])


def template_grams(spark: SparkSession, templates: Sequence[Template]) -> DataFrame:
    """One row for each run of words of each template: its hash, place and template."""
    rows = [(_PRESENT, PHRASE_WORDS, -1, 0, 0)]
    for number, template in enumerate(templates):
        words, by_text = packed.text_words(pa.array([template.text]), packed.ALPHANUMERIC)
        k = PHRASE_WORDS if template in BASE_PHRASES or template in PHRASES else NOTICE_WORDS
        k = k if len(words) >= NOTICE_WORDS else PHRASE_WORDS
        rows += [(int(h), k, number, at, len(words))
                 for at, h in enumerate(packed.gram_hash(words, k).view(np.int64))]
    return spark.createDataFrame(rows, "gram long, k int, template int, at int, size int")


def find_spans(docs: DataFrame, key: str, text: str, templates: Sequence[Template]) -> DataFrame:
    """Spans of words that copy a template: key, n_words, template, first_word, end_word, cover.

    A text without any span has one row with a null template. Null texts have no words.
    """
    spark = docs.sparkSession
    hashed = docs.select(F.col(key).alias("_row"), F.col(text).alias("text")).mapInArrow(
        _hash_texts, f"_row {docs.schema[key].dataType.simpleString()}, n_words long, grams array<long>")
    place = F.when(F.col("k") == NOTICE_WORDS, F.col("i") - F.greatest(F.col("n_words") - (PHRASE_WORDS - 1), F.lit(0)))
    hits = (hashed.select("_row", "n_words", F.posexplode("grams").alias("i", "gram"))
            # The templates are a few hundred rows, fixed by the caller's list.
            .join(F.broadcast(template_grams(spark, templates)), "gram")
            .withColumn("diagonal", F.coalesce(place, F.col("i")) - F.col("at")))
    votes = hits.groupBy("_row", "n_words", "template", "size", "k", F.when(F.col("template") >= 0, F.col("diagonal")).alias("diagonal")).agg(
        F.collect_set("at").alias("ats"))
    exact = F.col("k") == PHRASE_WORDS
    order = Window.partitionBy("_row", "template").orderBy("diagonal")
    apart = exact | (F.col("diagonal") - F.lag("diagonal").over(order) > DIAGONAL_GAP)
    merged = (votes.withColumn("copy", F.sum(F.when(apart, 1).otherwise(0)).over(order))
              .groupBy("_row", "n_words", "template", "size", "k", "copy")
              .agg(F.array_distinct(F.flatten(F.collect_list("ats"))).alias("ats"),
                   F.min(F.col("diagonal") + F.array_min("ats")).alias("first_word"),
                   F.max(F.col("diagonal") + F.array_max("ats") + F.col("k")).alias("end_word")))
    words = F.array_distinct(F.flatten(F.transform("ats", lambda a: F.sequence(a, a + F.col("k") - 1))))
    # A phrase needs every vote; a notice most of its words, on a stretch of about its length.
    full = F.size("ats") == F.col("size") - F.col("k") + 1
    near = (F.col("cover") >= NOTICE_COVER) & (F.col("end_word") - F.col("first_word") <= 2 * F.col("size"))
    checked = merged.withColumn("cover", F.when(F.col("template") >= 0, F.size(words) / F.col("size")))
    held = F.when(exact, full).otherwise(near) & (F.col("template") >= 0)
    return checked.where(held | (F.col("template") < 0)).select(
        F.col("_row").alias(key), "n_words", F.when(held, F.col("template")).alias("template"),
        F.when(held, F.col("first_word")).cast("long").alias("first_word"),
        F.when(held, F.col("end_word")).cast("long").alias("end_word"), "cover")


def license_labels(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per text: its words, the places of the base phrases, and the labels of all templates.

    Keys are whole numbers that can repeat or be null; each row has its own result. ``score`` is the best cover of a template, 0 where none was found.
    Null and empty texts have no words and no labels. Other columns are not used.
    """
    templates = [*BASE_PHRASES, *PHRASES, *NOTICES]
    names = F.array(*[F.lit(t.label) for t in templates])
    base = F.col("template") < len(BASE_PHRASES)
    label = F.when(F.col("template").isNotNull(), F.get(names, F.col("template")))

    def joined(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.collect_set(labels)), ",")

    rows = number_rows(docs.select(key, text), key, text).select(F.struct(ROW, key).alias(ROW), text)
    return find_spans(rows, ROW, text, templates).groupBy(ROW).agg(
        F.max("n_words").alias("n_words"), F.count_if(base).alias("n_base"),
        F.min(F.when(base, F.col("first_word"))).alias("first_word"),
        F.max(F.when(base, F.col("first_word"))).alias("last_word"),
        joined(F.when(base, label)).alias("base_labels"), joined(label).alias("labels"),
        F.coalesce(F.max("cover"), F.lit(0.0)).alias("score")).select(F.col(ROW)[key].alias(key), "*").drop(ROW)


def scan_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices in every document."""
    return license_labels(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
