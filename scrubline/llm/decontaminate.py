"""Find and remove test phrases in training texts with an FM-index for each shard of texts.

A shard is some megabytes of whole texts inside one task. Its words become symbols, the index
is built over them, and all phrases are searched at once from their last word to their first.
Places are read from sampled suffix positions and merged into spans. Nothing is shuffled: a
text's result is whole as soon as its shard is done.

Words that no phrase holds cannot be part of a match. They only part the stretches between
them, which keeps the index small.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.llm import packed

WINDOW_WORDS = 10
#: Phrases go to the tasks in blocks of about so many bytes of text.
PHRASE_BLOCK_BYTES = 8 << 20
#: Every so-manieth suffix position is kept for locating.
POSITION_STEP = 8


class Phrases(NamedTuple):
    """Windows of all phrases of a block, as symbols from 1 in the sorted vocabulary."""

    vocabulary: np.ndarray
    windows: np.ndarray
    lengths: np.ndarray
    #: items[items_at[w] : items_at[w + 1]] hold window w.
    items: np.ndarray
    items_at: np.ndarray
    names: list[str]


def compile_phrases(names: list[str], texts: pa.Array, size: int = WINDOW_WORDS) -> Phrases | None:
    """Cut phrases into windows of ``size`` words; a shorter phrase is one window. None if no
    phrase has a word."""
    words, at = packed.text_words(texts, packed.ALPHANUMERIC)
    counts = np.diff(at)
    if not len(words):
        return None
    vocabulary, symbols = np.unique(words, return_inverse=True)
    item = np.repeat(np.arange(len(names)), np.where(counts > 0, np.maximum(counts - size + 1, 1), 0))
    first = np.concatenate([np.arange(s, max(e - size + 1, s + 1)) for s, e in zip(at, at[1:]) if e > s])
    length = np.minimum(counts[item], size)
    take = first[:, None] + np.arange(size)
    windows = np.where(np.arange(size) < length[:, None], np.append(symbols + 1, np.zeros(size, int))[take], 0)
    windows, which = np.unique(windows, axis=0, return_inverse=True)
    pairs = np.unique(np.stack([which.ravel(), item]), axis=1)
    return Phrases(vocabulary, windows, (windows > 0).sum(axis=1), pairs[1],
                   np.searchsorted(pairs[0], np.arange(len(windows) + 1)), names)


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Sorted suffix starts, by doubling; only suffixes that still tie are sorted again."""
    n = len(text)
    order = np.argsort(text, kind="stable")
    first = np.concatenate([[True], text[order][1:] != text[order][:-1]])
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(first, np.arange(n), 0))
    step = 1
    tied = np.flatnonzero(~(first & np.append(first[1:], True)))
    while len(tied):
        starts = order[tied]
        after = np.where(starts + step < n, rank[np.minimum(starts + step, n - 1)], -1) + 1
        group = rank[starts]
        by = np.lexsort((after, group))
        starts, after, group = starts[by], after[by], group[by]
        order[tied] = starts
        first = np.concatenate([[True], (group[1:] != group[:-1]) | (after[1:] != after[:-1])])
        rank[starts] = np.maximum.accumulate(np.where(first, tied, 0))
        tied = tied[~(first & np.append(first[1:], True))]
        step *= 2
    return order


class WaveletMatrix:
    """Counts and reads symbols of a sequence, one bit a level, for many places at once."""

    def __init__(self, symbols: np.ndarray, top: int) -> None:
        self.levels = []
        for bit in range(max(1, int(top).bit_length()) - 1, -1, -1):
            ones = (symbols >> bit) & 1
            before = np.concatenate([[0], np.cumsum(ones)]).astype(np.int32)
            self.levels.append((bit, before, len(symbols) - int(before[-1])))
            symbols = np.concatenate([symbols[ones == 0], symbols[ones == 1]])

    def rank(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        """How often a symbol stands before a place."""
        start = np.zeros_like(place)
        for bit, before, zeros in self.levels:
            one = (symbol >> bit) & 1 == 1
            place = np.where(one, zeros + before[place], place - before[place])
            start = np.where(one, zeros + before[start], start - before[start])
        return place - start

    def symbol(self, place: np.ndarray) -> np.ndarray:
        out = np.zeros_like(place)
        for bit, before, zeros in self.levels:
            one = before[place + 1] - before[place]
            place = np.where(one == 1, zeros + before[place], place - before[place])
            out |= one.astype(out.dtype) << bit
        return out


class FMIndex:
    """A self-index of a sequence of symbols from 1; 0 is kept for its end."""

    def __init__(self, text: np.ndarray, top: int) -> None:
        text = np.append(text, 0)
        order = suffix_order(text)
        self.wavelet = WaveletMatrix(text[order - 1], top)
        self.below = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=top + 1))])
        self.sampled = order % POSITION_STEP == 0
        self.sample_at = np.cumsum(self.sampled) - 1
        self.samples = order[self.sampled]
        self.size = len(text)

    def search(self, patterns: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of suffixes that begin with each pattern."""
        low = np.zeros(len(patterns), np.int64)
        high = np.full(len(patterns), self.size, np.int64)
        for column in range(patterns.shape[1] - 1, -1, -1):
            live = np.flatnonzero((column < lengths) & (low < high))
            symbol = patterns[live, column]
            low[live] = self.below[symbol] + self.wavelet.rank(symbol, low[live])
            high[live] = self.below[symbol] + self.wavelet.rank(symbol, high[live])
        return low, np.maximum(low, high)

    def locate(self, suffixes: np.ndarray) -> np.ndarray:
        """Where suffixes start, walking back to the next sampled one."""
        out = np.empty(len(suffixes), np.int64)
        open_, steps = np.arange(len(suffixes)), 0
        while len(open_):
            done = self.sampled[suffixes]
            out[open_[done]] = self.samples[self.sample_at[suffixes[done]]] + steps
            open_, suffixes = open_[~done], suffixes[~done]
            symbol = self.wavelet.symbol(suffixes)
            suffixes = self.below[symbol] + self.wavelet.rank(symbol, suffixes)
            steps += 1
        return out


def find_windows(words: np.ndarray, by_text: np.ndarray, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """Every place in a shard where a window stands: its first word and the window."""
    nothing = np.zeros(0, np.int64), np.zeros(0, np.int64)
    symbol = np.searchsorted(phrases.vocabulary, words)
    symbol[symbol == len(phrases.vocabulary)] = 0
    known = np.flatnonzero(phrases.vocabulary[symbol] == words)
    if not len(known):
        return nothing
    text_of = np.searchsorted(by_text, known, side="right")
    begins = np.concatenate([[True], (np.diff(known) > 1) | (np.diff(text_of) > 0)])
    run = np.cumsum(begins) - 1
    kept = known[np.bincount(run)[run] >= phrases.lengths.min()]
    begins = begins[np.bincount(run)[run] >= phrases.lengths.min()]
    if not len(kept):
        return nothing
    # Symbol 1 parts the stretches; words count from 2.
    at = np.arange(len(kept)) + np.cumsum(begins)
    text = np.ones(at[-1] + 1, np.int64)
    text[at] = symbol[kept] + 2
    word_at = np.zeros(len(text), np.int64)
    word_at[at] = kept
    index = FMIndex(text, len(phrases.vocabulary) + 1)
    low, high = index.search(phrases.windows + 1, phrases.lengths)
    window = np.repeat(np.arange(len(low)), high - low)
    within = np.arange(len(window)) - np.repeat(np.cumsum(high - low) - (high - low), high - low)
    return word_at[index.locate(low[window] + within)], window


def _covered(n: int, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    change = np.bincount(first, minlength=n + 1) - np.bincount(end, minlength=n + 1)
    return np.cumsum(change[:n]) > 0


def _marker(phrases: Phrases | None, text: str) -> Callable:
    """Adds what this block of phrases hits to the columns _words, _spans and _items."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in packed.row_blocks(batch, text):
                data, offsets = packed.text_bytes(rows.column(text))
                data = packed.lower(data)
                starts, ends, by_text = packed.find_words(data, offsets, packed.ALPHANUMERIC)
                hit = np.zeros(len(starts), bool)
                pairs = np.zeros((2, 0), np.int64)
                if phrases is not None and len(starts):
                    words = packed.span_hash(packed.prefix_hash(data), starts, ends)
                    first, window = find_windows(words, by_text, phrases)
                    hit = _covered(len(starts), first, first + phrases.lengths[window])
                    n = np.diff(phrases.items_at)[window]
                    item_at = np.repeat(phrases.items_at[window] - np.cumsum(n) + n, n) + np.arange(n.sum())
                    row = np.searchsorted(by_text, first, side="right") - 1
                    pairs = np.unique(np.stack([np.repeat(row, n), phrases.items[item_at]]), axis=1)
                # A span is a run of hit words of one text; it is cut from its first to its last byte.
                row = np.repeat(np.arange(len(rows)), np.diff(by_text))
                at = np.flatnonzero(hit)
                new = np.concatenate([[True], (np.diff(at) > 1) | (np.diff(row[at]) > 0)])[: len(at)]
                head, tail = at[new], at[np.append(new[1:], True)[: len(at)]]
                base = offsets[row[head]]
                spans = pa.StructArray.from_arrays(
                    [pa.array(head - by_text[row[head]]), pa.array(tail + 1 - by_text[row[head]]),
                     pa.array(starts[head] - base), pa.array(ends[tail] - base)],
                    names=["first_word", "end_word", "first_byte", "end_byte"])
                names = pa.array(phrases.names if phrases else [], pa.string()).take(pa.array(pairs[1]))
                rows_at = np.arange(len(rows) + 1)
                found = {
                    "_words": pa.array(np.diff(by_text)),
                    "_spans": pa.ListArray.from_arrays(pa.array(np.searchsorted(row[head], rows_at).astype(np.int32)), spans),
                    "_items": pa.ListArray.from_arrays(pa.array(np.searchsorted(pairs[0], rows_at).astype(np.int32)), names),
                }
                yield pa.RecordBatch.from_arrays([*rows.columns, *found.values()], names=[*rows.schema.names, *found])

    return mark


_FOUND = "_words long, _spans array<struct<first_word:long,end_word:long,first_byte:long,end_byte:long>>, _items array<string>"


def _phrase_blocks(phrases: DataFrame, item: str, text: str, size: int) -> Iterator[Phrases | None]:
    """Phrases with a word, compiled a block at a time; a block has a bounded size."""
    phrases = phrases.select(F.col(item).cast("string").alias("item"), F.col(text).alias("text")).where(
        F.col("item").isNotNull() & F.col("text").isNotNull())
    total = phrases.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    blocks = max(1, -(-total // PHRASE_BLOCK_BYTES))
    for i in range(blocks):
        block = phrases.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == i).toArrow()
        names = block.column("item").to_pylist()
        yield compile_phrases(names, block.column("text"), size)


def _merged(spans: Column) -> Column:
    """Sorted spans without overlaps."""
    def add(done: Column, span: Column) -> Column:
        last = F.element_at(done, -1)
        joined = F.struct(last["first_word"].alias("first_word"), F.greatest(last["end_word"], span["end_word"]).alias("end_word"),
                          last["first_byte"].alias("first_byte"), F.greatest(last["end_byte"], span["end_byte"]).alias("end_byte"))
        touches = (F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["end_word"] >= span["first_word"])
        return F.when(touches, F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined))).otherwise(F.concat(done, F.array(span)))

    return F.aggregate(F.array_sort(spans), F.slice(spans, 1, 0), add)


def mark_phrases(docs: DataFrame, phrases: DataFrame, *, text: str = "text", item: str = "item_id",
                 phrase_text: str = "text", size: int = WINDOW_WORDS) -> DataFrame:
    """Add ``phrase_words`` (the text's words), ``phrase_spans`` and ``phrase_items`` to every row.

    A span is a run of words that lie in an occurrence of any window of ``size`` words of a
    phrase, with its place in words and in bytes. Items are the distinct ids of the phrases found, as text.
    Null and empty texts have none. Phrases without id or words match nothing. Columns of these
    names are replaced; all others pass through.
    """
    docs = docs.drop("phrase_words", "phrase_spans", "phrase_items")
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    out = None
    for block in _phrase_blocks(phrases, item, phrase_text, size):
        if out is None:
            out = docs.mapInArrow(_marker(block, text), f"{kept}, {_FOUND}").withColumnsRenamed(
                {"_words": "phrase_words", "_spans": "phrase_spans", "_items": "phrase_items"})
            continue
        more = f"{kept}, phrase_words long, phrase_spans {out.schema['phrase_spans'].dataType.simpleString()}, phrase_items array<string>"
        out = out.mapInArrow(_marker(block, text), f"{more}, {_FOUND}").withColumns({
            "phrase_spans": _merged(F.concat("phrase_spans", "_spans")),
            "phrase_items": F.array_union("phrase_items", "_items")}).drop("_words", "_spans", "_items")
    # Several phrases can be of one item.
    return out.withColumn("phrase_items", F.array_distinct("phrase_items"))


def cut_phrases(docs: DataFrame, phrases: DataFrame, text: str = "text") -> DataFrame:
    """The same rows and columns with every found span cut out of the text."""
    columns = docs.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in packed.row_blocks(batch, text):
                data, offsets = packed.text_bytes(rows.column(text))
                spans = rows.column("phrase_spans")
                flat = spans.flatten()
                row = np.repeat(np.arange(len(rows)), np.diff(spans.offsets.to_numpy()))
                first, end = (offsets[row] + flat.field(k).to_numpy() for k in ("first_byte", "end_byte"))
                texts = packed.keep_bytes(rows.column(text), data, offsets, ~_covered(len(data), first, end))
                yield pa.RecordBatch.from_arrays(
                    [texts if name == text else rows.column(name) for name in columns], names=columns)

    return mark_phrases(docs, phrases, text=text).mapInArrow(cut, docs.schema)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document lie in a passage of a benchmark item, and in which items."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = mark_phrases(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    hit = F.aggregate("phrase_spans", F.lit(0).cast("long"), lambda n, s: n + s["end_word"] - s["first_word"])
    return found.select(
        "doc_id", F.col("phrase_words").alias("n_words"), hit.alias("n_hit"),
        F.size("phrase_items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("phrase_items"), ","), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"))
