"""Find paragraphs that repeat across texts, nearly word for word, by MinHash banding.

A paragraph is a line. Its set of word shingles gives ``BANDS`` keys of ``ROWS`` minima each; two sets
that overlap by 0.8 share a key with a chance of 0.999. Keys are packed and exchanged first, and only
lines that collide go on: they are compared exactly, and their links form clusters.

Lines are also cut into pieces of some ten words, so that a passage is found inside a longer line. A
piece ends at a word picked by its hash and those of its neighbours, with the ends of sentences
first: a passage is then cut alike wherever it stands. Pieces with equal sets form clusters; in so
short ones a changed word always changes too much, but leaves the pieces around it equal.

All but the first of a cluster are repeats. Those that stand together make a passage.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scrubline.llm import exchange, packed
from scrubline.llm.jaccard import FLAGS, SETS, link_places, set_flags, set_keys, shingle_sets
from scrubline.llm.rows import ROW, number_rows
from scrubline.llm.scratch import Scratch

SHINGLE_WORDS = 5
PERCENT = 80
BANDS, ROWS = 10, 3
#: A passage of fewer repeated words, such as a heading, is counted but stays in its text.
PASSAGE_WORDS = 20
#: A piece ends at a word that goes before so many on each side.
NEIGHBOURS = 4
#: A key that over one in so many rows hold is joined by broadcast: there are at most so many.
OFTEN = 1000
#: Band keys that a task gathers before it sends them, and parts of the texts (of 2 MB) behind one exchange.
_SEND, _PARTS_TOGETHER = 2_000_000, 8


class Paragraphs(NamedTuple):
    """Lines (level 0) or pieces (level 1) of some texts: their text's place, their first word in it,
    how many words they have, their distinct shingles with offsets, and one hash for each set."""

    level: int
    text: np.ndarray
    first: np.ndarray
    n_words: np.ndarray
    shingles: np.ndarray
    at: np.ndarray
    node: np.ndarray


def _piece_begins(words: np.ndarray, lines: np.ndarray, last_bytes: np.ndarray) -> np.ndarray:
    """Flags the words that begin a piece, given those that begin a line."""
    inside = ~np.isin(last_bytes, np.frombuffer(b".!?", np.uint8))
    order = words >> np.uint64(1) | inside.astype(np.uint64) << np.uint64(63)
    line, last = np.cumsum(lines), np.ones(len(words), bool)
    for n in range(1, NEIGHBOURS + 1):
        apart = line[n:] != line[:-n]
        last[n:] &= apart | (order[n:] < order[:-n])
        last[:-n] &= apart | (order[:-n] < order[n:])
    begins = lines.copy()
    begins[1:] |= last[:-1]
    return begins


def split_paragraphs(rows: pa.RecordBatch, k: int, pieces: bool = False) -> Iterator[Paragraphs]:
    """The lines of the texts, then their pieces if wanted. Hashes of the two levels never agree."""
    data, offsets = packed.text_bytes(rows.column("text"))
    starts, ends, by_text = packed.find_words(data, offsets, packed.NOT_SPACE)
    if not len(starts):
        return
    text = np.repeat(np.arange(len(rows)), np.diff(by_text))
    line = np.cumsum(data == 0x0A)[starts]
    lines = np.concatenate([[True], (line[1:] != line[:-1]) | (text[1:] != text[:-1])])
    words = packed.span_hash(packed.prefix_hash(packed.lower(data)), starts, ends) if pieces else None
    for level, begins in enumerate([lines, _piece_begins(words, lines, data[ends - 1])] if pieces else [lines]):
        first = np.flatnonzero(begins)
        at = np.append(starts[first], len(data)).astype(np.int64)
        cut = pa.Array.from_buffers(pa.large_string(), len(first), [None, pa.py_buffer(at), pa.py_buffer(np.ascontiguousarray(data))])
        shingles, at = shingle_sets(pa.RecordBatch.from_arrays([cut], names=["text"]), k)
        node = packed.mix(set_keys(shingles, at) + np.uint64(level))
        yield Paragraphs(level, text[first], first - by_text[text[first]], np.diff(np.append(first, len(starts))), shingles, at, node)


def band_keys(found: Paragraphs, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Band keys and the hashes of their sets, once for each set. The smallest sets overlap enough
    with equal ones only, which need no keys to meet."""
    size = np.diff(found.at)
    one = np.unique(found.node, return_index=True)[1]
    one = one[size[one] * 100 >= (size[one] + 1) * percent]
    keys = np.zeros((BANDS, len(size)), np.uint64)
    for i in range(BANDS * ROWS):
        minima = np.minimum.reduceat((found.shingles ^ packed.mix(np.array([i + 1], np.uint64))) * np.uint64(0x9E3779B97F4A7C15), found.at[:-1])
        keys[i // ROWS] = packed.mix(keys[i // ROWS] * np.uint64(3) + minima + np.uint64(i))
    return keys[:, one].ravel(), np.tile(found.node[one], BANDS)


def _describe(k: int):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in packed.row_blocks(batch):
                for p in split_paragraphs(rows, k, pieces=True):
                    yield pa.RecordBatch.from_arrays(
                        [rows.column(ROW).take(pa.array(p.text)), pa.array(p.first), pa.array(p.n_words), pa.array(np.full(len(p.text), p.level == 0)),
                         pa.array(np.diff(p.at)), pa.array(p.node.view(np.int64))],
                        names=[ROW, "first_word", "n_words", "whole_line", "n", "node"])

    return describe


def _sets(k: int):
    """The sets of those lines that a text is asked for."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in packed.row_blocks(batch):
                wanted = rows.column("wanted")
                owner = np.repeat(np.arange(len(rows)), wanted.value_lengths().to_numpy())
                asked = packed.mix(wanted.flatten().to_numpy().view(np.uint64)) + owner.astype(np.uint64)
                for p in split_paragraphs(rows, k):
                    mine, one = np.unique(packed.mix(p.node) + p.text.astype(np.uint64), return_index=True)
                    one = pa.array(one[np.isin(mine, asked)])
                    columns = [pa.array(p.node.view(np.int64)), packed.list_array(p.shingles.view(np.int64), p.at), *set_flags(p.shingles, p.at)]
                    yield pa.RecordBatch.from_arrays([c.take(one) for c in columns], names=["node", "shingles", *FLAGS])

    return sets


def _by_key(key: np.ndarray, node: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs by key, the first of each key, and which pairs share their key with another."""
    order = np.lexsort((node, key))
    key, node = key[order], node[order]
    new = np.ones(len(key), bool)
    new[1:] = (key[1:] != key[:-1]) | (node[1:] != node[:-1])
    key, node = key[new], node[new]
    first = np.ones(len(key), bool)
    first[1:] = key[1:] != key[:-1]
    shared = ~first
    shared[:-1] |= ~first[1:]
    return key, node, first, shared


def _send_keys(k: int, percent: int, parts: int):
    """Send each band key with one of its sets. Sets that already meet in the task are known to
    collide and go to parts of their own, so a key that very many sets hold never fills a part."""
    def flush(gathered: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        key, node, first, shared = _by_key(*map(np.concatenate, zip(*gathered)))
        for known, pick, by in ((False, first, key), (True, shared, node)):
            sent = exchange.scatter(exchange.part_of(by[pick], parts), key=key[pick], node=node[pick])
            yield sent.append_column("known", pa.array(np.full(len(sent), known)))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            for rows in packed.row_blocks(batch):
                gathered += [band_keys(p, percent) for p in split_paragraphs(rows, k)]
                if sum(len(keys) for keys, _ in gathered) > _SEND:
                    yield from flush(gathered)
                    gathered = []
        if gathered:
            yield from flush(gathered)

    return send


def _colliding(table: pa.Table) -> pa.Table:
    """Of one part: the sets that share a band key, and that key."""
    known = table["known"].combine_chunks()
    (old_key, old_node), (key, node) = (
        [exchange.gather(rows[c], np.uint64) for c in ("key", "node")] for rows in (table.filter(known), table.filter(pc.invert(known))))
    key, node, _, shared = _by_key(key, node)
    return pa.table({"node": np.concatenate([old_node, node[shared]]).view(np.int64), "shingle": np.concatenate([old_key, key[shared]]).view(np.int64)})


def _join_often(rows: DataFrame, table: DataFrame, key: str, held: Column) -> DataFrame:
    """Join rows with a saved table of one row for each key, which ``held`` of the rows hold. Keys
    of very many rows are joined where the rows are; less than ``OFTEN`` keys can be so frequent."""
    often = held > F.lit(rows.count() // OFTEN)
    hot = F.broadcast(table.where(often))
    return rows.join(hot, key).unionByName(rows.join(hot.select(key), key, "left_anti").join(table.where(~often), key))


def _clusters(docs: DataFrame, words: int, percent: int, scratch: Scratch) -> DataFrame:
    """Repeated paragraphs of numbered texts: row, first_word, n_words, whole_line, cluster, removed."""
    found = scratch.save(docs.mapInArrow(
        _describe(words), f"{ROW} long, first_word long, n_words long, whole_line boolean, n long, node long"))
    parts = -(-exchange.part_count(docs) // _PARTS_TOGETHER)
    places = scratch.save(docs.mapInArrow(_send_keys(words, percent, parts), "part int, key binary, node binary, known boolean")
                          .groupBy("part").applyInArrow(_colliding, "node long, shingle long").distinct())

    # Equal sets are one node. Only nodes that stand several times or collide with another go on.
    near = places.select("node").distinct().withColumn("near", F.lit(True))
    nodes = scratch.save(found.groupBy("node").agg(
        F.first("n").alias("n"), F.count("*").alias("members"), F.min(F.struct(ROW, "first_word")).alias("head")
    ).join(near, "node", "left").where("members > 1 OR near"))
    wanted = nodes.where("near").groupBy(F.col(f"head.{ROW}").alias(ROW)).agg(F.collect_list("node").alias("wanted"))
    sets = scratch.save(docs.join(wanted, ROW).select("text", "wanted").mapInArrow(_sets(words), SETS))
    joined = link_places(places.join(nodes.select("node", "n", F.col("n").alias("rest")), "node"), sets, percent, scratch)

    nodes = scratch.save(nodes.join(joined, "node", "left").select("node", "members", "head", F.coalesce("component", "node").alias("cluster")))
    heads = scratch.save(nodes.groupBy("cluster").agg(
        F.min("head").alias("head"), F.sum("members").alias("all"), F.count("*").alias("nodes")).where("all > 1"))
    marked = scratch.save(_join_often(nodes.drop("head"), heads, "cluster", F.col("nodes")).select("node", "members", "cluster", "head"))
    repeated = _join_often(found, marked, "node", F.col("members")).select(
        ROW, "first_word", "n_words", "whole_line", "cluster", (F.struct(ROW, "first_word") != F.col("head")).alias("removed"))
    repeated = scratch.save(repeated)
    scratch.drop(found, places, sets, nodes, heads, marked)
    return repeated


def _numbered(docs: DataFrame, key: str, text: str) -> DataFrame:
    return number_rows(docs.select(F.col(key).alias("id"), F.col(text).alias("text")), "id")


def repeated_paragraphs(docs: DataFrame, *, key: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS,
                        percent: int = PERCENT) -> DataFrame:
    """Lines that are nearly alike and pieces that are alike: key, first_word (from 0), n_words, whole_line, cluster, removed.

    ``whole_line`` tells lines from pieces of lines, which have clusters of their own. ``removed`` is
    false for the first of a cluster, by key and place. Words end at white space, and A-Z count as
    a-z. Null texts and texts without words have no part. Rows whose keys repeat or are null count
    as texts of their own, those without a key last.
    """
    docs = _numbered(docs, key, text)
    found = _clusters(docs.select(ROW, "text"), words, percent, Scratch(docs.sparkSession, "paragraphs"))
    return docs.select(ROW, F.col("id").alias(key)).join(found, ROW).drop(ROW)


def repeated_passages(docs: DataFrame, *, key: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS,
                      percent: int = PERCENT, least: int = PASSAGE_WORDS) -> DataFrame:
    """One row for each text: its key, ``n_removed``, ``n_short`` and ``passages``.

    A passage is a run of words that repeated paragraphs cover without a gap. Those of at least
    ``least`` words are to be removed: ``n_removed`` counts their words, and ``passages`` lists
    first_word, n_words and the smallest cluster of each, in order. ``n_short`` counts the words of
    shorter ones, which stay. The first place of a passage is no repeat. Texts without repeats,
    null and empty ones have zeros and an empty list. See ``repeated_paragraphs`` for keys.
    """
    docs = _numbered(docs, key, text)
    found = _clusters(docs.select(ROW, "text"), words, percent, Scratch(docs.sparkSession, "paragraphs"))
    in_order = Window.partitionBy(ROW).orderBy("first_word", "end")
    spans = found.where("removed").withColumn("end", F.col("first_word") + F.col("n_words"))
    reach = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = spans.withColumn("begins", F.coalesce(F.col("first_word") > reach, F.lit(True)).cast("int"))
    passages = begins.withColumn("passage", F.sum("begins").over(in_order.rowsBetween(Window.unboundedPreceding, 0))).groupBy(ROW, "passage").agg(
        F.min("first_word").alias("first_word"), (F.max("end") - F.min("first_word")).alias("n_words"), F.min("cluster").alias("cluster"))
    long = F.col("n_words") >= least
    by_text = passages.groupBy(ROW).agg(
        F.sum(F.when(long, F.col("n_words"))).alias("n_removed"), F.sum(F.when(~long, F.col("n_words"))).alias("n_short"),
        F.array_sort(F.collect_list(F.when(long, F.struct("first_word", "n_words", "cluster")))).alias("passages"))
    none = F.array().cast("array<struct<first_word:bigint,n_words:bigint,cluster:bigint>>")
    return docs.select(ROW, F.col("id").alias(key)).join(by_text, ROW, "left").select(
        key, F.coalesce("n_removed", F.lit(0)).alias("n_removed"), F.coalesce("n_short", F.lit(0)).alias("n_short"),
        F.coalesce("passages", none).alias("passages"))


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What to remove from each document, as it nearly repeats a passage of another place."""
    return repeated_passages(spark.read.parquet(f"{folder}/documents.parquet"))
