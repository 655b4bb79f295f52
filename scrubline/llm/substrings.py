"""Remove every byte that lies in a long string seen earlier, with suffix arrays.

All windows of ``size`` bytes are parted by the smallest hash among their shorter strings. Equal
windows have the same one, and so do most neighbours, so a stretch of text goes to a bucket as
one piece. Each bucket is sorted by itself, which bounds the memory: suffixes are ranked first at a
difference cover of the places (two of every three), and all others, and all ties, are then put in
order by these ranks. Equal windows lie side by side in that order, and all but the earliest are
repeats.

Three things keep the buckets small. Stretches whose smallest hash occurs once in all texts cannot
repeat and stay where they are. Of equal stretches only the earliest is sorted. Where a passage is
so frequent that the different stretches around it would fill a bucket, their windows are parted and
compared by the hash of all their bytes instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.llm import exchange, packed
from scrubline.llm.rows import ROW, number_rows

SIZE = 100
#: Places a part has in the filter of repeated hashes, and the most that all parts have. A full
#: filter sends more text to the buckets and changes no result.
PART_PLACES, MOST_PLACES = 1 << 19, 1 << 28
#: A smallest hash with more stretches is frequent. Results do not depend on it.
FREQUENT = 1 << 14
_SEND_BYTES = 4 << 20


def _stretches(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First and last window of every run of windows with one smallest hash, that hash, and
    whether the run holds it at several places."""
    short = max(1, size // 3)
    window = np.flatnonzero(packed.within_text(offsets, size))
    if not len(window):
        return window, window, np.zeros(0, np.uint64), np.zeros(0, bool)
    starts = np.arange(len(data) - short + 1)
    hashes = packed.span_hash(packed.prefix_hash(data), starts, starts + short)
    # The upper bits of a hash and its place: the smallest is the first of the least in a window.
    bits = np.uint64(int(len(data)).bit_length())
    least = ((hashes >> bits) << bits) | starts.astype(np.uint64)
    span, width = size - short + 1, 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < span:
        least = np.minimum(least[: len(least) - span + width], least[span - width :])
    place = (least[window] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    value = hashes[place]
    new = np.flatnonzero(np.concatenate([[True], (value[1:] != value[:-1]) | (np.diff(window) > 1)]))
    last = np.append(new[1:], len(window)) - 1
    # Smallest hashes are small; mixed again, they spread evenly over the parts.
    return window[new], window[last], packed.mix(value[new]), place[last] != place[new]


def _send_hashes(size: int, parts: int):
    """Each smallest hash of a task once, and about how many places it has there."""
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, held = [], 0
        for batch in batches:
            for rows in packed.row_blocks(batch):
                found.append(_stretches(*packed.text_bytes(rows.column("text")), size)[2:])
                held += len(found[-1][0])
                if held > 1_000_000:
                    yield _count_hashes(found, parts)
                    found, held = [], 0
        if held:
            yield _count_hashes(found, parts)

    return send


def _count_hashes(found: list[tuple[np.ndarray, np.ndarray]], parts: int) -> pa.RecordBatch:
    value, which = np.unique(np.concatenate([f[0] for f in found]), return_inverse=True)
    places = np.bincount(which, weights=1 + np.concatenate([f[1] for f in found]), minlength=len(value))
    # The number's bits: 1 only for a single place.
    return exchange.scatter(exchange.part_of(value, parts), value=value, bits=np.frexp(places)[1].astype(np.uint8))


def _places(values: np.ndarray, parts: int, places: int) -> np.ndarray:
    """A hash's place in the filter; a part's hashes have neighbouring places."""
    within = ((values >> np.uint64(32)) * np.uint64(parts)) & np.uint64(0xFFFFFFFF)
    return exchange.part_of(values, parts) * places + (within * np.uint64(places) >> np.uint64(32)).astype(np.int64)


def _filter_of_part(parts: int, places: int, frequent: int):
    """Of one part: flags for the hashes that repeat, and those that are frequent."""
    def repeated(table: pa.Table) -> pa.Table:
        value, bits = exchange.gather(table["value"], np.uint64), exchange.gather(table["bits"], np.uint8)
        value, which = np.unique(value, return_inverse=True)
        most = np.bincount(which, weights=np.exp2(bits) - 1)
        often, value = value[most > frequent], value[most > 1]
        part = table["part"][0].as_py()
        flags = np.zeros(places, bool)
        flags[_places(value, parts, places) - part * places] = True
        return pa.table({"part": pa.array([part], pa.int32()), "flags": pa.array([np.packbits(flags).tobytes()]),
                         "frequent": pa.array([often.tobytes()])})

    return repeated


def _order_stretches(doc: np.ndarray, start: np.ndarray, content: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All stretches by document and place, and which of them are the first with their content."""
    order = np.lexsort((start, doc))
    first = np.zeros(len(order), bool)
    first[np.unique(content[order], return_index=True)[1]] = True
    return order, first


def _runs(doc: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, first and last place of all runs of neighbouring windows, given in order."""
    new = np.concatenate([[True], (np.diff(start) != 1) | (np.diff(doc) != 0)])[: len(start)]
    return doc[new], start[new], start[np.append(new[1:], True)[: len(start)]]


def _rows(part: np.ndarray, **values: np.ndarray) -> pa.RecordBatch:
    """Packed rows with all columns of ``_SENT``; those not given are null."""
    rows = exchange.scatter(part, **values)
    return pa.RecordBatch.from_arrays(
        [rows.column("part"), *(rows.column(c) if c in values else pa.nulls(len(rows), pa.binary()) for c in _SENT)], names=["part", *_SENT])


#: A row holds stretches with their text, windows with their hashes, or spans known to repeat.
_SENT = ("doc", "start", "last", "text", "window")


def _send_stretches(size: int, parts: int, places: int, repeated: object):
    """The text of stretches that may repeat, and the windows of those with a frequent hash. Later
    copies inside the task are repeats at once."""
    def windows(texts: np.ndarray, at: np.ndarray, doc: np.ndarray, start: np.ndarray, last: np.ndarray) -> Iterator[pa.RecordBatch]:
        n = last - start + 1
        step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        begin, doc, start = np.repeat(at, n) + step, np.repeat(doc, n), np.repeat(start, n) + step
        window = packed.span_hash(packed.prefix_hash(texts), begin, begin + size)
        order, first = _order_stretches(doc, start, window)
        own = order[first]
        yield _rows(exchange.part_of(window[own], parts), doc=doc[own], start=start[own], window=window[own])
        doc, start, last = _runs(doc[order[~first]], start[order[~first]])
        yield _rows(exchange.part_of(packed.mix(doc.view(np.uint64)), parts), doc=doc, start=start, last=last)

    def flush(held: list[tuple]) -> Iterator[pa.RecordBatch]:
        value, content, doc, start, last = (np.concatenate([h[i] for h in held]) for i in range(5))
        texts = np.concatenate([h[5] for h in held])
        length = last - start + size
        at = np.cumsum(length) - length
        order, first = _order_stretches(doc, start, content)
        part = exchange.part_of(value, parts)
        later = order[~first]
        first = order[first]
        often = np.isin(value[first], np.frombuffer(repeated.value[1], np.uint64))
        if often.any():
            own = first[often]
            yield from windows(texts, at[own], doc[own], start[own], last[own])
            first = first[~often]
        first = first[np.argsort(part[first], kind="stable")]
        picked = np.repeat(at[first] - (np.cumsum(length[first]) - length[first]), length[first]) + np.arange(length[first].sum())
        sent = exchange.scatter(part[first], doc=doc[first], start=start[first], last=last[first])
        text = exchange.scatter(np.repeat(part[first], length[first]), text=texts[picked])
        yield pa.RecordBatch.from_arrays([*sent.columns, text.column("text"), pa.nulls(len(sent), pa.binary())], names=["part", *_SENT])
        # Known repeats need no comparison, so they are spread by document.
        part = exchange.part_of(packed.mix(doc[later].view(np.uint64)), parts)
        yield _rows(part, doc=doc[later], start=start[later], last=last[later])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, total = [], 0
        filter_ = np.frombuffer(repeated.value[0], np.uint8)
        for batch in batches:
            for rows in packed.row_blocks(batch):
                data, offsets = packed.text_bytes(rows.column("text"))
                first, last, value, _ = _stretches(data, offsets, size)
                place = _places(value, parts, places)
                open_ = (filter_[place >> 3] >> (7 - (place & 7)).astype(np.uint8)) & 1 == 1
                first, last, value = first[open_], last[open_], value[open_]
                if not len(first):
                    continue
                row = np.searchsorted(offsets, first, side="right") - 1
                length = last - first + size
                picked = np.repeat(first - (np.cumsum(length) - length), length) + np.arange(length.sum())
                content = packed.span_hash(packed.prefix_hash(data), first, last + size)
                held.append((value, content, rows.column("id").to_numpy()[row], first - offsets[row], last - offsets[row], data[picked]))
                total += length.sum()
                if total > _SEND_BYTES:
                    yield from flush(held)
                    held, total = [], 0
        if held:
            yield from flush(held)

    return send


def _ranks(keys: np.ndarray) -> np.ndarray:
    """Equal keys get equal ranks, in the keys' order, from 1."""
    order = np.argsort(keys)
    ordered = keys[order]
    rank = np.empty(len(keys), np.uint64)
    rank[order] = np.cumsum(np.concatenate([[True], ordered[1:] != ordered[:-1]])[: len(keys)]).astype(np.uint64)
    return rank


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """All places in the order of the suffixes there, right for ``depth`` bytes at least.

    The cover holds the places 1 and 2 modulo 3: from any two places, the same short step leads to
    two covered ones. Covered suffixes are ranked by doubling. A place that isn't covered follows
    from its byte and the next place's rank, and is put among the others with one or two bytes.
    """
    n = len(text)
    padded = np.concatenate([text.astype(np.uint64) + np.uint64(1), np.zeros(8, np.uint64)])
    place = np.arange(n)
    cover = place[place % 3 != 0]
    key = np.zeros(len(cover), np.uint64)
    for i in range(6):
        key = key * np.uint64(257) + padded[cover + i]
    rank = np.zeros(n + 3, np.uint64)
    rank[cover] = _ranks(key)
    step = 6
    while step < depth:
        after = cover + step
        key = (rank[cover] << np.uint64(32)) + np.where(after < n, rank[np.minimum(after, n)], np.uint64(0))
        rank[cover] = _ranks(key)
        step *= 2
    one, two, rest = place[1::3], place[2::3], place[::3]

    def by_one(at: np.ndarray) -> np.ndarray:
        return (padded[at] << np.uint64(32)) + rank[at + 1]

    def by_two(at: np.ndarray) -> np.ndarray:
        return ((padded[at] * np.uint64(257) + padded[at + 1]) << np.uint64(32)) + rank[at + 2]

    rest = rest[np.argsort(by_one(rest), kind="stable")]
    cover = cover[np.argsort(rank[cover], kind="stable")]
    before = np.searchsorted(np.sort(by_one(one)), by_one(rest)) + np.searchsorted(np.sort(by_two(two)), by_two(rest))
    # Suffixes that tie to full depth may stand in any order, but each needs a place of its own.
    before = np.maximum.accumulate(before)
    out = np.empty(n, np.int64)
    at = before + np.arange(len(rest))
    out[at] = rest
    free = np.ones(n, bool)
    free[at] = False
    out[free] = cover
    return out


def repeated_windows(text: np.ndarray, window: np.ndarray, size: int) -> np.ndarray:
    """Flags the places among ``window`` whose ``size`` bytes also stand at an earlier one."""
    is_window = np.zeros(len(text), bool)
    is_window[window] = True
    order = suffix_order(text, size)
    order = order[is_window[order]]
    same = np.ones(max(len(order) - 1, 0), bool)
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    eight = np.lib.stride_tricks.sliding_window_view(padded, 8)
    for i in [*range(0, size - 7, 8), size - 8] if size >= 8 else ():
        left = np.flatnonzero(same)
        words = np.ascontiguousarray(eight[order + i]).view(np.uint64)[:, 0]
        same[left] = words[left] == words[left + 1]
    for i in range(size if size < 8 else 0):
        same &= text[order[1:] + i] == text[order[:-1] + i]
    begins = np.flatnonzero(np.concatenate([[True], ~same]))[: len(order)]
    repeated = np.zeros(len(text), bool)
    if len(order):
        least = np.minimum.reduceat(order, begins)
        repeated[order] = order != np.repeat(least, np.diff(np.append(begins, len(order))))
    return repeated


def _sort_bucket(size: int, parts: int):
    """Of one bucket: the spans of bytes that repeat, by document."""
    def sort(table: pa.Table) -> pa.Table:
        known = table.filter(pa.compute.and_(pa.compute.is_null(table["text"]), pa.compute.is_null(table["window"])))
        windows = table.filter(pa.compute.is_valid(table["window"]))
        table = table.filter(pa.compute.is_valid(table["text"]))
        doc, start, last = (exchange.gather(table[c], np.int64) for c in ("doc", "start", "last"))
        text = exchange.gather(table["text"], np.uint8)
        length = last - start + size
        at = np.cumsum(length) - length
        content = packed.span_hash(packed.prefix_hash(text), at, at + length)
        order, first = _order_stretches(doc, start, content)
        spans = [(doc[order[~first]], start[order[~first]], last[order[~first]])]
        spans.append(tuple(exchange.gather(known[c], np.int64) for c in ("doc", "start", "last")))
        at_doc, at_start = (exchange.gather(windows[c], np.int64) for c in ("doc", "start"))
        seen, earliest = _order_stretches(at_doc, at_start, exchange.gather(windows["window"], np.uint64))
        spans.append(_runs(at_doc[seen[~earliest]], at_start[seen[~earliest]]))
        own = order[first]
        if len(own):
            begin = np.cumsum(length[own]) - length[own]
            text = text[np.repeat(at[own] - begin, length[own]) + np.arange(length[own].sum())]
            n = last[own] - start[own] + 1
            window = np.repeat(begin - (np.cumsum(n) - n), n) + np.arange(n.sum())
            hit = np.flatnonzero(repeated_windows(text, window, size))
            # A stretch's last windows are followed by size - 1 bytes without one, which part the runs.
            new = np.concatenate([[True], np.diff(hit) > 1])[: len(hit)]
            head, tail = hit[new], hit[np.append(new[1:], True)[: len(hit)]]
            of = np.searchsorted(begin, head, side="right") - 1
            spans.append((doc[own][of], head - begin[of] + start[own][of], tail - begin[of] + start[own][of]))
        doc, start, last = (np.concatenate([s[i] for s in spans]) for i in range(3))
        part = exchange.part_of(packed.mix(doc.view(np.uint64)), parts)
        return pa.Table.from_batches([exchange.scatter(part, doc=doc, start=start.astype(np.int64), end=(last + size).astype(np.int64))])

    return sort


def _spans_by_document(table: pa.Table) -> pa.Table:
    """One row for each document, with its spans merged."""
    doc, start, end = (exchange.gather(table[c], np.int64) for c in ("doc", "start", "end"))
    order = np.lexsort((start, doc))
    doc, start, end = doc[order], start[order], end[order]
    ids, first = np.unique(doc, return_index=True)
    group = np.repeat(np.arange(len(ids)), np.diff(np.append(first, len(doc))))
    # Running ends within a document: later documents count from beyond all earlier ones.
    beyond = group * (end.max(initial=0) + 1)
    reach = np.maximum.accumulate(end + beyond)
    new = np.concatenate([[True], (start + beyond)[1:] > reach[:-1]])[: len(doc)]
    heads = np.flatnonzero(new)
    ends = (reach - beyond)[np.append(heads[1:], len(doc)) - 1] if len(heads) else reach
    at = np.searchsorted(heads, np.append(first, len(doc)))
    return pa.table({"id": ids, "starts": packed.list_array(start[heads], at), "ends": packed.list_array(ends, at)})


def _candidates(docs: DataFrame, size: int, parts: int, frequent: int) -> DataFrame:
    """All that may repeat in the texts, packed by bucket."""
    places = max(8, min(PART_PLACES, MOST_PLACES // parts) // 8 * 8)
    flags = (docs.mapInArrow(_send_hashes(size, parts), "part int, value binary, bits binary")
             .groupBy("part").applyInArrow(_filter_of_part(parts, places, frequent), "part int, flags binary, frequent binary"))
    # All flags together never take more than MOST_PLACES bits.
    filter_, often = np.zeros((parts, places // 8), np.uint8), []
    for part, bits, values in flags.toLocalIterator():
        filter_[part] = np.frombuffer(bits, np.uint8)
        often.append(bytes(values))
    repeated = docs.sparkSession.sparkContext.broadcast((filter_.tobytes(), b"".join(often)))
    return docs.mapInArrow(_send_stretches(size, parts, places, repeated), "part int, " + ", ".join(f"{c} binary" for c in _SENT))


def find_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = SIZE) -> DataFrame:
    """Rows (id, starts, ends): for each text with repeats, the spans of bytes that lie in a string
    of ``size`` bytes which starts earlier too: in a text of smaller key, or further to the front.

    Overlapping occurrences count, and touching spans are one. Keys are whole numbers that do not
    repeat. Strings never reach from one text into the next. Null texts are empty.
    """
    docs = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    parts = exchange.part_count(docs)
    return (_candidates(docs, size, parts, FREQUENT)
            .groupBy("part").applyInArrow(_sort_bucket(size, parts), "part int, doc binary, start binary, end binary")
            .groupBy("part").applyInArrow(_spans_by_document, "id long, starts array<long>, ends array<long>"))


def _covered(rows: pa.RecordBatch, offsets: np.ndarray) -> np.ndarray:
    starts, ends = rows.column("__repeat_starts"), rows.column("__repeat_ends")
    n = np.diff(starts.offsets.to_numpy()) if len(rows) else np.zeros(0, np.int64)
    base = np.repeat(offsets[:-1], n)
    size = int(offsets[-1]) + 1
    change = np.bincount(starts.flatten().to_numpy() + base, minlength=size) - np.bincount(ends.flatten().to_numpy() + base, minlength=size)
    return np.cumsum(change[:-1]) > 0


def _with_spans(docs: DataFrame, key: str, text: str, size: int) -> DataFrame:
    docs = number_rows(docs, key, text)
    spans = find_repeats(docs, ROW, text, size).select(
        F.col("id").alias("__repeat_id"), F.col("starts").alias("__repeat_starts"), F.col("ends").alias("__repeat_ends"))
    none = F.array().cast("array<long>")
    return docs.join(spans, docs[ROW] == spans["__repeat_id"], "left").drop("__repeat_id", ROW).withColumns(
        {c: F.coalesce(c, none) for c in ("__repeat_starts", "__repeat_ends")})


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = SIZE) -> DataFrame:
    """The same rows and columns, with repeated spans cut from the text. A character goes only if
    all its bytes repeat. Keys may repeat or be null: of equal rows, one keeps its text."""
    columns, schema = docs.columns, docs.schema

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in packed.row_blocks(batch, text):
                data, offsets = packed.text_bytes(rows.column(text))
                keep = ~_covered(rows, offsets)
                first = np.flatnonzero((data & 0xC0) != 0x80)
                if len(first):
                    keep = np.repeat(np.logical_or.reduceat(keep, first), np.diff(np.append(first, len(data))))
                texts = packed.keep_bytes(rows.column(text), data, offsets, keep)
                yield pa.RecordBatch.from_arrays([texts if c == text else rows.column(c) for c in columns], names=columns)

    return _with_spans(docs, key, text, size).mapInArrow(cut, schema)


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What repeats in every document, and a checksum of the bytes that are left."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in packed.row_blocks(batch):
                data, offsets = packed.text_bytes(rows.column("text"))
                covered = _covered(rows, offsets)
                removed = np.diff(np.concatenate([[0], np.cumsum(covered)])[offsets])
                kept, at = data[~covered], offsets - np.concatenate([[0], np.cumsum(removed)])
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(np.diff(offsets)), pa.array(removed), pa.array(np.diff(rows.column("__repeat_starts").offsets.to_numpy()).astype(np.int64)),
                     pa.array([sha256(kept[a:b]).hexdigest() for a, b in zip(at, at[1:])], pa.string())],
                    names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return _with_spans(docs, "doc_id", "text", SIZE).mapInArrow(
        describe, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
