"""Score texts with a two-word language model smoothed by deleted interpolation.

The chance of a word after another mixes two estimates: how often it followed that word, and how
often it occurs at all, with one added to every count. How far the first is trusted depends on how
often the word before occurs: each doubling of that count is a bucket with its own weight. The
weights are learnt by expectation-maximisation on all training words, each scored with its own
occurrence taken out of the counts.

Texts are encoded in shards of some megabytes. A shard asks the parts that hold the counts for
each of its words and word pairs once, packed, and gets the counts back in its own order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.llm import exchange, packed
from scrubline.llm.scratch import Scratch

SHARD_BYTES = 8 << 20
_END, _START = np.uint64(0x5EED00000000E11D), np.uint64(0x5EED000000057A27)
#: Buckets of how often a word occurs, and steps of the ratio between the two estimates.
BUCKETS, STEPS = 48, 1024
#: Stands for a missing id in packed rows.
_NO_ID = np.iinfo(np.int64).min
_SHARD = "ids binary, held binary, at binary, vocabulary binary, codes binary"


def _row(**arrays: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({name: pa.array([exchange.squeeze(a)], pa.binary()) for name, a in arrays.items()})


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in packed.row_blocks(batch, limit=SHARD_BYTES):
            # Bytes take more memory than words, so they are read in smaller blocks.
            found = [packed.text_words(block.column("text"), packed.NOT_SPACE) for block in packed.row_blocks(rows)]
            words = np.concatenate([words for words, _ in found])
            at = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(at) for _, at in found]))])
            tokens = np.insert(words, at[1:], _END)
            vocabulary, codes = np.unique(tokens, return_inverse=True)
            yield _row(ids=rows.column("id").fill_null(_NO_ID).to_numpy(), held=rows.column("held").to_numpy(zero_copy_only=False),
                       at=at + np.arange(len(at)), vocabulary=vocabulary, codes=codes.astype(np.int32))


def _read(row: dict) -> tuple[np.ndarray, ...]:
    kinds = {"ids": np.int64, "held": bool, "at": np.int64, "vocabulary": np.uint64, "codes": np.int32}
    return tuple(exchange.unsqueeze(row[name], kind) for name, kind in kinds.items())


def _pairs(vocabulary: np.ndarray, codes: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes of each word with the one before, and the place of every word's."""
    words = vocabulary[codes]
    before = np.concatenate([[_START], words[:-1]])
    before[at[:-1]] = _START
    return np.unique(packed.mix(before * np.uint64(3) + words), return_inverse=True)


def _ask(parts: int):
    """For every part: the words (kind 0) and pairs (kind 1) of a shard with their training counts."""
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                _, held, at, vocabulary, codes = _read(row)
                learnt = np.repeat(~held, np.diff(at))
                for kind, (keys, which) in enumerate(((vocabulary, codes), _pairs(vocabulary, codes, at))):
                    n = np.bincount(which, weights=learnt, minlength=len(keys)).astype(np.uint32)
                    # The part stands for the upper bits; 48 lower ones tell keys in a part apart.
                    sent = exchange.scatter(exchange.part_of(keys, parts), low=keys.astype(np.uint32),
                                            high=(keys >> np.uint64(32)).astype(np.uint16), n=n)
                    yield pa.RecordBatch.from_arrays(
                        [*sent.columns, pa.array(np.full(len(sent), kind, np.int32)), pa.array(np.full(len(sent), row["shard"], np.int64))],
                        names=[*sent.schema.names, "kind", "shard"])

    return ask


def _answer(table: pa.Table) -> pa.Table:
    """Sum a part's counts and give every shard its keys' sums, in the order it sent them. The row
    of shard -1 has the part's training tokens and distinct ones."""
    keys = exchange.gather(table["high"], np.uint16).astype(np.uint64) << np.uint64(32) | exchange.gather(table["low"], np.uint32)
    unique, which = np.unique(keys, return_inverse=True)
    total = np.bincount(which, weights=exchange.gather(table["n"], np.uint32), minlength=len(unique))
    answers, ends = total[which].astype(np.uint32), np.cumsum(exchange.sizes(table["low"], 4))
    packed_answers = [exchange.squeeze(a) for a in np.split(answers, ends[:-1])]
    rows = table.num_rows + 1
    return pa.table({
        "shard": pa.array([*table["shard"].to_pylist(), -1], pa.int64()), "kind": pa.array([table["kind"][0].as_py()] * rows, pa.int32()),
        "part": pa.array([table["part"][0].as_py()] * rows, pa.int32()), "counts": pa.array([*packed_answers, b""], pa.binary()),
        "tokens": pa.array([0] * (rows - 1) + [int(total.sum())], pa.int64()), "distinct": pa.array([0] * (rows - 1) + [int((total > 0).sum())], pa.int64())})


def _attach(shard: pa.Table, answers: pa.Table) -> pa.Table:
    """Per token of a shard: the training counts of the word and of the pair it ends."""
    if not shard.num_rows:
        return pa.table({c: pa.array([], pa.binary()) for c in ("ids", "held", "at", "word", "pair")})
    ids, held, at, vocabulary, codes = _read(shard.to_pylist()[0])
    counts = []
    answers = answers.sort_by([("kind", "ascending"), ("part", "ascending")])
    for kind in (0, 1):
        own = answers.filter(pa.compute.equal(answers["kind"], kind))
        counts.append(np.concatenate([np.zeros(0, np.uint32), *(exchange.unsqueeze(a, np.uint32) for a in own["counts"].to_pylist())]))
    _, which = _pairs(vocabulary, codes, at)
    return pa.Table.from_batches([_row(ids=ids, held=held, at=at, word=counts[0][codes], pair=counts[1][which])])


def _estimates(row: dict, texts: int) -> tuple[np.ndarray, ...]:
    """Ids, held, offsets, and per token the counts of the word, the pair and the word before."""
    ids, held, at, word, pair = (exchange.unsqueeze(row[c], t) for c, t in
                                 (("ids", np.int64), ("held", bool), ("at", np.int64), ("word", np.uint32), ("pair", np.uint32)))
    word, pair = word.astype(np.int64), pair.astype(np.int64)
    before = np.concatenate([[texts], word[:-1]])
    before[at[:-1]] = texts
    return ids, held, at, word, pair, before


def _bucket(before: np.ndarray) -> np.ndarray:
    return np.minimum(np.frexp(before.astype(float))[1], BUCKETS - 1)


def _ratios(tokens: int, distinct: int, texts: int):
    """Count training words by bucket and by how much likelier the pair's estimate makes them,
    with the word itself taken out of all counts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS * STEPS, np.int64)
        for batch in batches:
            for i in range(len(batch)):
                _, held, at, word, pair, before = _estimates(batch.slice(i, 1).to_pylist()[0], texts)
                learnt = np.repeat(~held, np.diff(at)) & (before > 1)
                word, pair, before = word[learnt], pair[learnt], before[learnt]
                with np.errstate(divide="ignore"):
                    ratio = np.log2((pair - 1) / (before - 1) * (tokens + distinct) / word)
                step = np.where(pair > 1, np.clip(np.round(ratio * 8) + STEPS // 2, 1, STEPS - 1), 0).astype(np.int64)
                total += np.bincount(_bucket(before) * STEPS + step, minlength=len(total))
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["at", "n"])

    return count


def learn_weights(counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Each bucket's trust in the pair's estimate, by expectation-maximisation. ``counts`` has a row
    for each bucket and a column for each step of the ratio; column 0 is a ratio of 0."""
    ratio = 2.0 ** ((np.arange(STEPS) - STEPS // 2) / 8)
    ratio[0] = 0
    weight, seen = np.full(len(counts), 0.5), np.maximum(counts.sum(axis=1), 1)
    for _ in range(rounds):
        part = weight[:, None] * ratio
        weight = (counts * part / (part + 1 - weight[:, None])).sum(axis=1) / seen
        weight = np.clip(weight, 0, 1 - 1e-6)
    return weight


def _score(tokens: int, distinct: int, texts: int, weights: np.ndarray):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                ids, held, at, word, pair, before = _estimates(batch.slice(i, 1).to_pylist()[0], texts)
                single = (word + 1) / (tokens + distinct + 1)
                trust = np.where(before > 0, weights[_bucket(before)], 0)
                mixed = trust * pair / np.maximum(before, 1) + (1 - trust) * single
                sums = [np.add.reduceat(x, at[:-1]) for x in (word > 0, np.log10(single), np.log10(mixed))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, mask=ids == _NO_ID), pa.array(held), pa.array(np.diff(at)), pa.array(sums[0].astype(np.int64)), pa.array(np.full(len(ids), tokens)), *map(pa.array, sums[1:])],
                    names=["id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return score


def score_texts(docs: DataFrame, held_out: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every text with a model of those that are not held out.

    Returns key, held_out, n_tokens, n_known (tokens seen in training), train_tokens, base_score and
    score. Words end at white space, A-Z count as a-z, and each text has one end token more. Both
    scores are log10 probabilities: of the words alone, one added to each count, and of the model.
    Null and empty texts are an end token. Keys are whole numbers; they can repeat or be null.
    """
    scratch = Scratch(docs.sparkSession, "language-model")
    docs = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"), F.coalesce(held_out, F.lit(False)).alias("held"))
    parts = exchange.part_count(docs)
    shards = scratch.save(docs.mapInArrow(_encode, _SHARD).withColumn("shard", F.monotonically_increasing_id()))
    answers = scratch.save(shards.mapInArrow(_ask(parts), "part int, low binary, high binary, n binary, kind int, shard long")
                           .groupBy("part", "kind").applyInArrow(_answer, "shard long, kind int, part int, counts binary, tokens long, distinct long"))
    sums = answers.where("shard = -1 AND kind = 0").agg(F.sum("tokens"), F.sum("distinct")).first()
    tokens, distinct = (int(x or 0) for x in sums)
    texts = docs.where(~F.col("held")).count()
    counted = scratch.save(shards.groupBy("shard").cogroup(answers.where("shard >= 0").groupBy("shard"))
                           .applyInArrow(_attach, "ids binary, held binary, at binary, word binary, pair binary"))
    scratch.drop(shards, answers)
    found = counted.mapInArrow(_ratios(tokens, distinct, texts), "at long, n long").groupBy("at").agg(F.sum("n")).collect()
    ratios = np.zeros(BUCKETS * STEPS)
    for at, n in found:
        ratios[at] = n
    weights = learn_weights(ratios.reshape(BUCKETS, STEPS))
    return counted.mapInArrow(_score(tokens, distinct, texts, weights), "id long, held_out boolean, n_tokens long, n_known long, "
                              "train_tokens long, base_score double, score double").withColumnRenamed("id", key)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of all documents; one in seven is held out of the counts."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(7)) == 2
    return score_texts(spark.read.parquet(f"{folder}/documents.parquet"), held_out)
