"""Link texts whose sets of word shingles overlap almost wholly.

Two sets that overlap by a share t must have a common shingle among the first
n - ceil(t n) + 1 of each, in whatever order all shingles are put. A pair must pass this test
under several orders before the sets are compared:

1. by hash: texts with too few shared shingles among their first ones go at once, most of all;
2. common shingles last, the others by hash: boilerplate no longer makes candidates;
3. common shingles last, the others by another hash.

Groups of near copies would give all their pairs. So each shingle's texts are first compared
with two of them, which joins such a group by about as many links as it has texts. After that only
pairs between different components are candidates. Two bounds rule out most of those that come
close without overlapping enough: how many shingles are left in the order from the shared one on,
and in how many of 512 flags the sets differ. All others are compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.llm import exchange, packed
from scrubline.llm.components import connected_components
from scrubline.llm.scratch import Scratch

SHINGLE_WORDS = 4
PERCENT = 85
#: So many more first shingles, in % of the set, are looked at when sets are thinned out: each
#: of them must then be shared as well. Results do not depend on it.
MORE_PERCENT = 5
#: A shingle that more texts hold is common: it goes last in the order. Results do not depend on it.
COMMON_TEXTS = 32
#: Columns of 64 flags for each set, see ``set_flags``. Results do not depend on their number.
FLAGS = [f"flags{i}" for i in range(8)]
#: Shingles that a task gathers before it sends them.
_SEND = 4_000_000
#: Columns of the table of sets.
SETS = ", ".join(["node long", "shingles array<long>", *(f"{f} long" for f in FLAGS)])


def shingle_sets(rows: pa.RecordBatch, k: int, word_bytes: np.ndarray = packed.NOT_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct hashes of runs of k words of each text, and the offsets by text.
    A text of fewer words has one hash for all of them, one without words none."""
    words, at = packed.text_words(rows.column("text"), word_bytes)
    counts, row = np.diff(at), np.repeat(np.arange(len(rows)), np.diff(at))
    inside = packed.within_text(at, k)
    hashes, owner = [packed.gram_hash(words, k)[inside]], [row[: len(inside)][inside]]
    for n in range(1, k):
        short = np.flatnonzero(counts == n)
        if len(short):
            hashes.append(packed.gram_hash(words, n)[at[short]])
            owner.append(short)
    hashes, owner = np.concatenate(hashes), np.concatenate(owner)
    order = np.argsort(hashes)
    order = order[np.argsort(owner[order].astype(np.uint16 if len(rows) < 65536 else np.int64), kind="stable")]
    hashes, owner = hashes[order], owner[order]
    new = np.concatenate([[True], (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])])[: len(hashes)]
    return hashes[new], np.searchsorted(owner[new], np.arange(len(rows) + 1))


def set_keys(hashes: np.ndarray, at: np.ndarray) -> np.ndarray:
    """One hash for each set."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(packed.mix(hashes))])
    return packed.mix(sums[at[1:]] - sums[at[:-1]] + np.diff(at).astype(np.uint64))


def set_flags(hashes: np.ndarray, at: np.ndarray) -> list[pa.Array]:
    """Flags of each set, 64 a column: each tells if an odd number of its hashes fall on it. So
    two sets differ in at least as many hashes as flags."""
    flags = np.zeros((len(FLAGS), len(hashes) + 1), np.uint64)
    flags[(hashes >> np.uint64(6)) % np.uint64(len(FLAGS)), np.arange(1, len(hashes) + 1)] = np.uint64(1) << (hashes & np.uint64(63))
    np.bitwise_xor.accumulate(flags, axis=1, out=flags)
    return [pa.array((f[at[1:]] ^ f[at[:-1]]).view(np.int64)) for f in flags]


def first_shingles(n: np.ndarray, percent: int) -> np.ndarray:
    """How many first shingles of a set of n must hold one of any set that overlaps enough."""
    return n + (-n * percent) // 100 + 1


def _describe(k: int):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in packed.row_blocks(batch):
                hashes, at = shingle_sets(rows, k)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("id"), pa.array(np.diff(at)), pa.array(set_keys(hashes, at).view(np.int64))],
                    names=["id", "n", "set"])

    return describe


def _distinct_pairs(token: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs by token, where each token begins, and whether its pairs are several."""
    order = np.lexsort((key, token))
    token, key = token[order], key[order]
    new = np.concatenate([[True], (token[1:] != token[:-1]) | (key[1:] != key[:-1])])[: len(token)]
    token, key = token[new], key[new]
    first = np.flatnonzero(np.concatenate([[True], token[1:] != token[:-1]])[: len(token)])
    return token, key, first, np.diff(np.append(first, len(token))) > 1


def _send_first(k: int, percent: int, parts: int):
    """Send the first shingles of each set by hash. Sets that share one inside the task count it
    at once, and the shingle is then sent without a set: so a common one is sent once."""
    def flush(shingles: list[np.ndarray], sets: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        token, key, first, shared = _distinct_pairs(np.concatenate(shingles), np.concatenate(sets))
        yield exchange.scatter(exchange.part_of(token[first], parts), token=token[first],
                               key=np.where(shared, np.uint64(0), key[first]), n=np.zeros(len(first), np.uint32))
        key, n = np.unique(key[np.repeat(shared, np.diff(np.append(first, len(token))))], return_counts=True)
        yield exchange.scatter(exchange.part_of(key, parts), token=np.zeros(len(key), np.uint64), key=key, n=n.astype(np.uint32))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles: list[np.ndarray] = []
        sets: list[np.ndarray] = []
        for batch in batches:
            for rows in packed.row_blocks(batch):
                hashes, at = shingle_sets(rows, k)
                n = np.diff(at)
                place = np.arange(len(hashes)) - np.repeat(at[:-1], n)
                first = place < np.repeat(first_shingles(n, percent) + n * MORE_PERCENT // 100, n)
                shingles.append(hashes[first])
                sets.append(np.repeat(set_keys(hashes, at), n)[first])
                if sum(map(len, shingles)) > _SEND:
                    yield from flush(shingles, sets)
                    shingles, sets = [], []
        if sum(map(len, shingles)):
            yield from flush(shingles, sets)

    return send


def _count_shared(parts: int):
    """Of one part: how many of its shingles each set shares with another set, by the set's part."""
    def count(table: pa.Table) -> pa.Table:
        return pa.Table.from_batches([_shared_in_part(table, parts)])

    return count


def _shared_in_part(table: pa.Table, parts: int) -> pa.RecordBatch:
    token, key, n = (exchange.gather(table[c], t) for c, t in (("token", np.uint64), ("key", np.uint64), ("n", np.uint32)))
    known, n = key[token == 0], n[token == 0]
    token, key, first, shared = _distinct_pairs(token[token != 0], key[token != 0])
    found = key[np.repeat(shared, np.diff(np.append(first, len(token))))]
    found = found[found != 0]
    keys, which = np.unique(np.concatenate([known, found]), return_inverse=True)
    total = np.bincount(which, weights=np.concatenate([n, np.ones(len(found), np.uint32)]), minlength=len(keys))
    return exchange.scatter(exchange.part_of(keys, parts), key=keys, n=total.astype(np.uint32))


def _sum_shared(table: pa.Table) -> pa.Table:
    keys, which = np.unique(exchange.gather(table["key"], np.uint64), return_inverse=True)
    return pa.table({"set": keys.view(np.int64), "shared": np.bincount(which, weights=exchange.gather(table["n"], np.uint32)).astype(np.int64)})


def _write_sets(k: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in packed.row_blocks(batch):
                hashes, at = shingle_sets(rows, k)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("id"), packed.list_array(hashes.view(np.int64), at), *set_flags(hashes, at)],
                    names=["node", "shingles", *FLAGS])

    return write


def _send_counts(parts: int):
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            token, n = np.unique(batch.column("shingles").flatten().to_numpy().view(np.uint64), return_counts=True)
            if len(token):
                yield exchange.scatter(exchange.part_of(token, parts), token=token, n=n.astype(np.uint16))

    return send


def _common(limit: int):
    def common(table: pa.Table) -> pa.Table:
        token, n = exchange.gather(table["token"], np.uint64), exchange.gather(table["n"], np.uint16)
        token, which = np.unique(token, return_inverse=True)
        return pa.table({"shingle": token[np.bincount(which, weights=n) > limit].view(np.int64)})

    return common


def _by_other_hash(shingles: Column) -> Column:
    pairs = F.transform(shingles, lambda s: F.struct(F.xxhash64(s).alias("hash"), s.alias("shingle")))
    return F.transform(F.array_sort(pairs), lambda p: p["shingle"])


def _overlap(links: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose sets overlap enough."""
    a = sets.select(F.col("node").alias("a"), F.col("shingles").alias("sa"))
    b = sets.select(F.col("node").alias("b"), F.col("shingles").alias("sb"))
    shared = F.size(F.array_intersect("sa", "sb"))
    return links.join(a, "a").join(b, "b").where(
        shared * 100 >= (F.size("sa") + F.size("sb") - shared) * percent).select("a", "b")


def _across(placed: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of different components that share a place and may overlap enough. Whole
    components are ruled out first, then the smaller one's sets meet those of the other."""
    def side(df: DataFrame, x: str, *keys: str) -> DataFrame:
        return df.withColumnsRenamed({c: f"{c}_{x}" for c in df.columns if c not in keys})

    def near(differ: Column, n_a: str, n_b: str) -> Column:
        return (100 + percent) * differ <= (100 - percent) * (F.col(n_a) + F.col(n_b))

    groups = placed.groupBy("shingle", "component").agg(
        F.count("*").alias("sets"), F.max("rest").alias("rest"), F.min("n").alias("low"), F.max("n").alias("high"),
        *(F.bit_and(f).alias(f"all_{f}") for f in FLAGS), *(F.bit_or(f).alias(f"any_{f}") for f in FLAGS))
    only = [F.col(f"all_{f}_{x}").bitwiseAND(F.bitwise_not(f"any_{f}_{y}")) for f in FLAGS for x, y in ("ab", "ba")]
    across = side(groups, "a", "shingle").join(side(groups, "b", "shingle"), "shingle").where(
        (F.struct("sets_a", "component_a") < F.struct("sets_b", "component_b"))
        & (F.least("rest_a", "rest_b") * (100 + percent) >= (F.col("low_a") + F.col("low_b")) * percent)
        & near(sum(map(F.bit_count, only)), "high_a", "high_b")).select("shingle", "component_a", "component_b")
    a, b = (side(placed, x, "shingle") for x in "ab")
    return across.join(a, ["shingle", "component_a"]).join(b, ["shingle", "component_b"]).where(
        (F.least("rest_a", "rest_b") * (100 + percent) >= (F.col("n_a") + F.col("n_b")) * percent)
        & near(sum(F.bit_count(F.col(f"{f}_a").bitwiseXOR(F.col(f"{f}_b"))) for f in FLAGS), "n_a", "n_b")
    ).select(F.col("node_a").alias("a"), F.col("node_b").alias("b"))


def link_places(places: DataFrame, sets: DataFrame, percent: int, scratch: Scratch,
                passing: Callable[[DataFrame], DataFrame] = lambda pairs: pairs) -> DataFrame:
    """Components (node, component) of the sets that overlap enough, among those that share a
    place. ``places`` has node, n (the set's size), shingle, which is any kind of common key, and
    rest: no more shingles than this are shared with a set that is first met here. ``passing``
    may thin out pairs (a, b) before their sets are compared."""
    def pairs(found: DataFrame) -> DataFrame:
        return passing(found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())

    mark = F.xxhash64("node", "shingle")
    centres = places.groupBy("shingle").agg(
        F.min_by(F.struct("node", "n"), mark).alias("low"), F.max_by(F.struct("node", "n"), mark).alias("high")).where("low != high")
    centres = centres.select("shingle", F.explode(F.array("low", "high")).alias("one"))
    stars = places.join(centres, "shingle").where(
        (F.col("node") != F.col("one.node")) & (F.least("n", "one.n") * 100 >= F.greatest("n", "one.n") * percent))
    links = scratch.save(_overlap(pairs(stars.select(F.col("node").alias("a"), F.col("one.node").alias("b"))), sets, percent))
    joined = scratch.save(connected_components(links, scratch))

    # Now every pair between components that share a first shingle.
    placed = places.join(joined, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = placed.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    placed = scratch.save(placed.join(mixed.select("shingle"), "shingle").join(sets.select("node", *FLAGS), "node"))
    more = _overlap(pairs(_across(placed, percent)), sets, percent)
    whole = scratch.save(connected_components(
        more.union(joined.select(F.col("node").alias("a"), F.col("component").alias("b"))), scratch))
    scratch.drop(links, joined, placed)
    return whole


def near_copies(docs: DataFrame, *, key: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS,
                percent: int = PERCENT) -> DataFrame:
    """Per text: its key, ``n_shingles`` and ``component_id``, the smallest key that links lead to.

    Two texts link if their sets of ``words``-word shingles have at least ``percent`` % of their
    union in common. Words end at white space, and A-Z count as a-z. Texts of fewer words have
    one shingle. Null texts and texts without words have none and link to nothing. Keys are whole
    numbers that do not repeat. Sets and shingles are compared by 64-bit hashes.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "near-copies")
    docs = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    parts = exchange.part_count(docs)
    described = scratch.save(docs.mapInArrow(_describe(words), "id long, n long, set long"))

    # One text stands for all with its set, if enough of its first shingles by hash are shared.
    shared = (docs.mapInArrow(_send_first(words, percent, parts), "part int, token binary, key binary, n binary")
              .groupBy("part").applyInArrow(_count_shared(parts), "part int, key binary, n binary")
              .groupBy("part").applyInArrow(_sum_shared, "set long, shared long"))
    classes = described.where("n > 0").groupBy("set").agg(F.min("id").alias("id"), F.first("n").alias("n"))
    chosen = classes.join(shared, "set").where(F.col("shared") > F.floor(F.col("n") * MORE_PERCENT / 100)).select("id")
    sets = scratch.save(docs.join(chosen, "id").mapInArrow(_write_sets(words), SETS))

    common = scratch.save(sets.mapInArrow(_send_counts(parts), "part int, token binary, n binary")
                          .groupBy("part").applyInArrow(_common(COMMON_TEXTS), "shingle long"))
    held = (sets.select("node", F.explode("shingles").alias("shingle")).join(common, "shingle")
            .groupBy("node").agg(F.array_sort(F.collect_list("shingle")).alias("common")))
    n = F.size("shingles")
    first = (n - F.ceil(n * percent / 100) + 1).cast("int")
    late = F.coalesce("common", F.array().cast("array<long>"))
    rare = F.array_except("shingles", late)
    orders = scratch.save(sets.join(held, "node", "left").select(
        "node", n.alias("n"), F.slice(F.concat(rare, late), F.lit(1), first).alias("one"),
        F.slice(F.concat(_by_other_hash(rare), _by_other_hash(late)), F.lit(1), first).alias("two")))

    places = orders.select("node", "n", F.posexplode("one").alias("place", "shingle")).select(
        "node", "n", "shingle", (F.col("n") - F.col("place")).alias("rest"))
    two = orders.select("node", "two")

    def share_other(pairs: DataFrame) -> DataFrame:
        a, b = (two.select(F.col("node").alias(x), F.col("two").alias(f"two_{x}")) for x in "ab")
        return pairs.join(a, "a").join(b, "b").where(F.arrays_overlap("two_a", "two_b")).select("a", "b")

    whole = link_places(places, sets, percent, scratch, share_other)
    scratch.drop(sets, common, orders)

    roots = classes.join(whole, classes["id"] == whole["node"], "left").select(
        "set", F.coalesce("component", "id").alias("component_id"))
    return described.join(roots.withColumnRenamed("set", "_set"), (F.col("set") == F.col("_set")) & (F.col("n") > 0), "left").select(
        F.col("id").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near copies among all documents."""
    return near_copies(spark.read.parquet(f"{folder}/documents.parquet"))
