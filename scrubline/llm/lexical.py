"""Rank all documents for each item of a query set by the words they share.

Scores are whole numbers, so they do not depend on how documents are spread. A first pass counts
how many documents hold each word of the items and packs what a document has of these words. A
second pass multiplies dense tiles: items by words, and words by documents. Every product of two
tiles stays below 2^53, where float64 is exact, and is added up in 64-bit integers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scrubline.llm import packed
from scrubline.llm.exchange import squeeze, unsqueeze
from scrubline.llm.scratch import Scratch

#: Items are searched in groups of about so many words, which every task holds in memory.
GROUP_WORDS = 1 << 19
#: Items and words of a tile. Its documents are those of one block of text.
ITEM_TILE, WORD_TILE = 256, 2048
#: No document has more than this of one word.
IMPACT_LIMIT = 1_000_000
_NO_KEY = np.iinfo(np.int64).max

#: Packed documents, or what a task counted: documents with words, their words, and documents by term.
_PACKED = pa.schema([("keys", pa.list_(pa.int64())), ("words", pa.binary()), ("posting", pa.binary()), ("times", pa.binary()),
                     ("texts", pa.int64()), ("total", pa.int64()), ("term", pa.list_(pa.int64())), ("held", pa.list_(pa.int64()))])
_PACKED_COLUMNS = "keys array<long>, words binary, posting binary, times binary, texts long, total long, term array<long>, held array<long>"


class Items(NamedTuple):
    """Words of up to ``ITEM_TILE`` items: entry i says that an item holds a term so many times."""

    keys: pa.Array
    item: np.ndarray
    term: np.ndarray
    times: np.ndarray


def _item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in packed.row_blocks(batch):
            words, by_text = packed.text_words(rows.column("text"), packed.ALPHANUMERIC)
            yield pa.RecordBatch.from_arrays(
                [rows.column("item"), packed.list_array(words.view(np.int64), by_text, pa.int64())], names=["item", "words"])


def _item_tiles(table: pa.Table) -> tuple[np.ndarray, list[Items]]:
    """The distinct words of a group of items, and its tiles."""
    keys = table["item"].combine_chunks()
    words = table["words"].combine_chunks()
    flat = words.flatten().to_numpy().view(np.uint64)
    vocabulary, term = np.unique(flat, return_inverse=True)
    row = np.repeat(np.arange(len(words)), np.diff(words.offsets.to_numpy()))
    pairs, times = np.unique(row * len(vocabulary) + term, return_counts=True)
    row, term = pairs // max(1, len(vocabulary)), pairs % max(1, len(vocabulary))
    cuts = np.searchsorted(row, np.arange(0, len(keys) + ITEM_TILE, ITEM_TILE))
    return vocabulary, [Items(keys.slice(i * ITEM_TILE, ITEM_TILE), row[a:b] - i * ITEM_TILE, term[a:b], times[a:b])
                        for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]


def _row(**values) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([values.get(f.name)], f.type) for f in _PACKED], schema=_PACKED)


def _pack_documents(vocabulary: np.ndarray):
    """Blocks of documents with what they hold of the vocabulary, then one row with the task's counts."""
    size = len(vocabulary)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, total, held = 0, 0, np.zeros(size, np.int64)
        for batch in batches:
            for rows in packed.row_blocks(batch):
                words, by_text = packed.text_words(rows.column("text"), packed.ALPHANUMERIC)
                length = np.diff(by_text)
                at = np.minimum(np.searchsorted(vocabulary, words), size - 1)
                known = vocabulary[at] == words
                posting, times = np.unique(np.repeat(np.arange(len(rows)), length)[known] * size + at[known], return_counts=True)
                texts, total = texts + int((length > 0).sum()), total + len(words)
                held += np.bincount(posting % size, minlength=size)
                yield _row(keys=rows.column("key").to_pylist(), words=squeeze(length),
                           posting=squeeze(np.diff(posting, prepend=0)), times=squeeze(times))
        term = np.flatnonzero(held)
        yield _row(texts=texts, total=total, term=term, held=held[term])

    return pack


def tile_scores(items: Items, values: np.ndarray, row: np.ndarray, term: np.ndarray, impact: np.ndarray, rows: int) -> np.ndarray:
    """Scores of a tile's documents for a tile's items: the sums of value times impact over common terms.

    ``values`` belong to the entries of ``items``. Words are taken ``WORD_TILE`` at a time. A value so
    large that a sum could reach 2^53 is multiplied in parts.
    """
    totals = np.zeros((len(items.keys), rows), np.int64)
    own, column = np.unique(items.term, return_inverse=True)
    place = np.minimum(np.searchsorted(own, term), len(own) - 1)
    common = own[place] == term
    place, row, impact = place[common], row[common], impact[common]
    most = (1 << 53) // (IMPACT_LIMIT * WORD_TILE)
    for first in range(0, len(own), WORD_TILE):
        width = min(WORD_TILE, len(own) - first)
        here = (place >= first) & (place < first + width)
        if not here.any():
            continue
        impacts = np.zeros((width, rows))
        impacts[place[here] - first, row[here]] = impact[here]
        entry = np.flatnonzero((column >= first) & (column < first + width))
        left = values[entry]
        while left.any():
            part = np.minimum(left, most)
            weights = np.zeros((len(items.keys), width))
            weights[items.item[entry], column[entry] - first] = part
            totals += (weights @ impacts).astype(np.int64)
            left = left - part
    return totals


def _best(item: np.ndarray, key: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best of each item: highest score first, then smallest key."""
    order = np.lexsort((key, -score, item))
    item, key, score = item[order], key[order], score[order]
    keep = np.arange(len(item)) - np.searchsorted(item, item) < k
    return item[keep], key[keep], score[keep]


def _search(tiles: list[Items], weight: np.ndarray, texts: int, words: int, k: int):
    """The k best documents of each task for each item."""
    def impacts(times: np.ndarray, length: np.ndarray, row: np.ndarray) -> np.ndarray:
        if 75 * int(length.max(initial=0)) * texts >= 1 << 63:
            length = length.astype(object)
        relative = (100 - 75 + 75 * length * texts // words).astype(np.int64)
        return 1_000_000_000 * times // (1000 * times + 8 * relative[row])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64),) * 3 for _ in tiles]
        for batch in batches:
            for keys, length, posting, times in zip(*(batch.column(c) for c in ("keys", "words", "posting", "times"))):
                keys = keys.values.fill_null(_NO_KEY).to_numpy()
                length, posting, times = (unsqueeze(x.as_py(), np.int64) for x in (length, posting, times))
                row, term = np.divmod(np.cumsum(posting), len(weight))
                impact = impacts(times, length, row)
                for i, items in enumerate(tiles):
                    totals = tile_scores(items, items.times * weight[items.term], row, term, impact, len(keys))
                    item, key, score = best[i]
                    # What is below an item's k-th score so far cannot enter; what equals it can.
                    least = np.ones(len(items.keys), np.int64)
                    full = np.flatnonzero(np.bincount(item, minlength=len(least)) == k)
                    least[full] = score[np.searchsorted(item, full, side="right") - 1]
                    new_item, at = np.nonzero(totals >= least[:, None])
                    best[i] = _best(np.append(item, new_item), np.append(key, keys[at]), np.append(score, totals[new_item, at]), k)
        for items, (item, key, score) in zip(tiles, best):
            yield pa.RecordBatch.from_arrays(
                [items.keys.take(pa.array(item)), pa.array(key, mask=key == _NO_KEY), pa.array(score)], names=["item", "key", "score"])

    return search


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10, key: str = "doc_id", item: str = "item_id",
                   text: str = "text") -> DataFrame:
    """For each item its k highest-scoring documents: item, rank from 1, key, score.

    Only documents with a score above 0 are returned; equal scores go by the smaller key. Words are
    runs of letters, digits and characters beyond ASCII, with A-Z lower-cased; they are told apart
    by 64-bit hashes. Null and empty texts have no words. Rows that share an item's key are one
    item with all their words, also those without a key. Equal documents are ranked one by one;
    a document without a key comes after those of equal score and has a null key. Items without
    words have no rows. Keys of documents are whole numbers.
    """
    spark, scratch = docs.sparkSession, Scratch(docs.sparkSession, "lexical")
    kind = items.schema[item].dataType.simpleString()
    queries = scratch.save(items.select(F.col(item).alias("item"), F.col(text).alias("text"))
                           .mapInArrow(_item_words, f"item {kind}, words array<long>"))
    total = queries.agg(F.sum(F.size("words"))).first()[0] or 0
    groups = -(-total // GROUP_WORDS)
    texts = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    found = [_rank_group(scratch, texts, queries.where(F.pmod(F.xxhash64("item"), F.lit(groups)) == g), kind, k) for g in range(groups)]
    if not found:
        return spark.createDataFrame([], f"`{item}` {kind}, rank int, `{key}` long, score long")
    return reduce(DataFrame.unionAll, found).select(F.col("item").alias(item), "rank", F.col("key").alias(key), "score")


def _rank_group(scratch: Scratch, texts: DataFrame, queries: DataFrame, kind: str, k: int) -> DataFrame:
    """Ranks for one group of items, whose words fit into every task's memory."""
    merged = queries.groupBy("item").agg(F.flatten(F.collect_list("words")).alias("words")).where(F.size("words") > 0)
    vocabulary, tiles = _item_tiles(merged.toArrow())
    if not tiles:
        return scratch.spark.createDataFrame([], f"item {kind}, rank int, key long, score long")
    stored = scratch.save(texts.mapInArrow(_pack_documents(vocabulary), _PACKED_COLUMNS))
    count, words = (x or 0 for x in stored.agg(F.sum("texts"), F.sum("total")).first())
    counts = (stored.where("term IS NOT NULL").select(F.explode(F.arrays_zip("term", "held")).alias("c"))
                    .groupBy("c.term").agg(F.sum("c.held").alias("held")).toArrow())
    held = np.zeros(len(vocabulary), np.int64)
    held[counts["term"].to_numpy()] = counts["held"].to_numpy()
    weight = np.array([math.floor(1000 * math.log((2 * count + 2) / (2 * int(h) + 1))) for h in held])
    found = stored.where("keys IS NOT NULL").mapInArrow(_search(tiles, weight, count, max(1, words), k), f"item {kind}, key long, score long")
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), F.col("key").asc_nulls_last()))
    ranked = scratch.save(found.withColumn("rank", rank).where(F.col("rank") <= k).select("item", "rank", "key", "score"))
    scratch.drop(stored)
    return ranked


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents closest to each benchmark item, among all documents."""
    return rank_documents(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
