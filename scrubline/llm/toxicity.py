"""Score texts for toxicity with a linear model over character n-grams.

A text's features are the n-grams it holds, hashed into slots. Each slot is scaled by its naive
Bayes log-count ratio: how much likelier a toxic text holds it than a clean one. Slots whose
ratio could be chance are left out, so long clean texts gather no noise. A logistic regression
over the scaled slots gives the score.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.llm import packed
from scrubline.llm.scratch import Scratch

#: Characters of an n-gram.
GRAMS = (4, 6)
#: Bytes of text that a task takes apart at a time.
BLOCK_BYTES = 256 << 10
SLOT_BITS = 20
#: The model is fitted on about so many labelled texts, chosen by the hash of their key.
FIT_ROWS = 20_000
#: Standard errors that a log-count ratio must lie from 0.
SURE = 4.0
_FIT_TASKS = 8
#: Features that a gradient step reads at a time.
_PART = 1 << 19


class Model(NamedTuple):
    #: By slot: 0, or 1 + the place of its weight.
    places: np.ndarray
    weights: np.ndarray
    bias: float


def _slots(rows: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n: the row and slot of every n-gram."""
    data, offsets = packed.text_bytes(rows.column("text"))
    data = packed.lower(data)
    data = np.where(packed.NOT_SPACE[data], data, 32).astype(np.uint8)
    # Every byte but a continuation of UTF-8 starts a character.
    starts = np.flatnonzero((data & 0xC0) != 0x80)
    by_text, edges = np.searchsorted(starts, offsets), np.append(starts, len(data))
    sums, row = packed.prefix_hash(data), np.repeat(np.arange(len(rows)), np.diff(by_text))
    for n in GRAMS:
        first = np.flatnonzero(packed.within_text(by_text, n))
        yield row[first], (packed.span_hash(sums, edges[first], edges[first + n]) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def _features(rows: pa.RecordBatch, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs of row and chosen slot's place."""
    found = []
    for row, slot in _slots(rows):
        place = places[slot]
        held = place > 0
        found.append(row[held] * (1 << SLOT_BITS) + place[held] - 1)
    pairs = np.unique(np.concatenate(found))
    return pairs >> SLOT_BITS, pairs & ((1 << SLOT_BITS) - 1)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many clean and toxic texts of this task hold each slot."""
    counts, texts = np.zeros((2, 1 << SLOT_BITS), np.int32), np.zeros(2, np.int64)
    for batch in batches:
        for rows in packed.row_blocks(batch, limit=BLOCK_BYTES):
            toxic = rows.column("toxic").to_numpy().astype(np.int64)
            texts += np.bincount(toxic, minlength=2)
            row, slot = (np.concatenate(x) for x in zip(*_slots(rows)))
            pairs = np.unique(row * (1 << SLOT_BITS) + slot)
            row, slot = pairs >> SLOT_BITS, pairs & ((1 << SLOT_BITS) - 1)
            for label in (0, 1):
                counts[label] += np.bincount(slot[toxic[row] == label], minlength=1 << SLOT_BITS).astype(np.int32)
    yield pa.RecordBatch.from_pydict({"counts": [pa.compress(counts, codec="zstd", asbytes=True)], "texts": [texts]}, schema=_COUNTS)


_COUNTS = pa.schema([("counts", pa.binary()), ("texts", pa.list_(pa.int64()))])


def _read(places: np.ndarray):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in packed.row_blocks(batch, limit=BLOCK_BYTES):
                row, place = _features(rows, places)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("toxic").cast(pa.int32()), packed.list_array(place, np.searchsorted(row, np.arange(len(rows) + 1)), pa.int32())],
                    names=["toxic", "places"])

    return read


def _logistic(starts: np.ndarray, places: np.ndarray, ratios: np.ndarray, toxic: np.ndarray, steps: int = 600) -> tuple[np.ndarray, float]:
    """Weights of a ridge-penalised logistic regression, by gradient steps scaled for each weight.

    Text i has the features ``places[starts[i]:starts[i + 1]]``. Texts are read a part at a time, so
    little more than the places is in memory.
    """
    n, bias = len(toxic), len(ratios)
    cuts = np.unique([0, *np.searchsorted(starts, np.arange(0, len(places), _PART)), n])
    counts, scale = np.diff(starts), np.append(ratios, 1.0)
    weight, mean, square = np.zeros((3, bias + 1))
    weight[bias] = np.log((toxic.sum() + 1) / (n - toxic.sum() + 1))
    for step in range(1, steps + 1):
        slope, scaled = np.zeros(bias + 1), weight * scale
        for first, end in zip(cuts, cuts[1:]):
            held, row = places[starts[first]:starts[end]], np.repeat(np.arange(end - first), counts[first:end])
            total = scaled[bias] + np.bincount(row, weights=scaled[held], minlength=end - first)
            error = 1 / (1 + np.exp(-np.clip(total, -30, 30))) - toxic[first:end]
            slope += np.bincount(held, weights=error[row], minlength=bias + 1)
            slope[bias] += error.sum()
        slope = slope * scale / n + 1e-5 * weight
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weight -= 0.03 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return (weight * scale)[:bias], float(weight[bias])


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", rows: int = FIT_ROWS) -> Model:
    """Fit on about ``rows`` labelled texts. Only the columns key, text and toxic are read; rows
    with a null among key and toxic are left out. Without labels of both kinds, every score is
    the share of toxic labels."""
    spark, scratch = docs.sparkSession, Scratch(docs.sparkSession, "toxicity")
    labels = labels.select(key, "toxic").where(F.col("toxic").isin(0, 1) & F.col(key).isNotNull())
    share = min(1.0, rows / max(1, labels.count()))
    chosen = F.pmod(F.xxhash64(F.lit("fit"), F.col(key)), F.lit(1_000_000)) < int(1_000_000 * share)
    sample = scratch.save(docs.select(key, "text").where(chosen).join(labels.where(chosen), key)
                          .select("text", "toxic").repartition(_FIT_TASKS))
    counts, texts = np.zeros((2, 1 << SLOT_BITS)), np.zeros(2)
    # One row for each of a few tasks.
    for r in sample.coalesce(_FIT_TASKS).mapInArrow(_count, "counts binary, texts array<long>").collect():
        counts += np.frombuffer(pa.decompress(r.counts, 8 << SLOT_BITS, codec="zstd", asbytes=True), np.int32).reshape(2, -1)
        texts += r.texts
    share_of = (counts + 1) / (texts[:, None] + 2)
    ratios = np.log(share_of[1] / share_of[0])
    sure = np.abs(ratios) > SURE * np.sqrt(1 / (counts[1] + 1) + 1 / (counts[0] + 1))
    places = np.zeros(1 << SLOT_BITS, np.int32)
    places[sure] = np.arange(1, sure.sum() + 1)
    toxic, counts, held = [], [], []
    for batch in sample.mapInArrow(_read(places), "toxic int, places array<int>").toArrow().to_batches():
        toxic.append(batch.column("toxic").to_numpy().astype(float))
        counts.append(np.diff(batch.column("places").offsets.to_numpy()))
        held.append(batch.column("places").flatten().to_numpy())
    weights, bias = np.zeros(sure.sum()), 0.0
    if toxic:
        weights, bias = _logistic(np.append(0, np.cumsum(np.concatenate(counts))), np.concatenate(held), ratios[sure], np.concatenate(toxic))
    scratch.drop(sample)
    return Model(places, weights, bias)


def score(docs: DataFrame, model: Model, text: str = "text", name: str = "toxicity") -> DataFrame:
    """Add the chance, from 0 to 1, that a text is toxic. Null and empty texts get the model's
    score without any feature. All other columns pass through; one of this name is replaced."""
    docs = docs.drop(name)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in packed.row_blocks(batch, text, BLOCK_BYTES):
                only = pa.RecordBatch.from_arrays([rows.column(text)], names=["text"])
                row, place = _features(only, model.places)
                total = model.bias + np.bincount(row, weights=model.weights[place], minlength=len(rows))
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.array(1 / (1 + np.exp(-np.clip(total, -500, 500))))], names=[*rows.schema.names, name])

    kept = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.schema)
    return docs.mapInArrow(rate, f"{kept}`{name}` double")


def held_out(key: Column) -> Column:
    """One in five documents never teaches the model."""
    return F.pmod(F.crc32(key.cast("string")), F.lit(5)) == 0


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learnt from the labelled ones that are not held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out(F.col("doc_id")))
    return score(docs, fit(docs, labels)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
