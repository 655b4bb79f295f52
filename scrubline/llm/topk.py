"""Exact top-k by inner product: branch and bound over a ball tree for each shard of vectors.

A ball with centre c and radius r holds no vector whose inner product with q is above
q.c + |q| r. Each query visits a shard's balls from the highest such bound down and stops when
it falls below its current k-th score. Every block of queries first searches one shard; the
k-th scores found there are where all other shards start.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scrubline.llm.scratch import Scratch

#: Vectors of a leaf, a shard and a block of queries.
LEAF, SHARD, BLOCK = 64, 2048, 256
#: Vector components become whole numbers at this scale.
SCALE = 256
_FLOAT = "float64"


def _whole_vectors(batch: pa.RecordBatch, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scaled vectors, filled up with 0 to ``size``, of the rows whose vector is whole."""
    lists = batch.column("vector").cast(pa.list_(pa.float64()))
    n = np.diff(lists.offsets.to_numpy()) if len(lists) else np.zeros(0, np.int64)
    values = lists.values.slice(lists.offsets[0].as_py(), int(n.sum())).to_numpy(zero_copy_only=False) if len(lists) else np.zeros(0)
    row = np.repeat(np.arange(len(n)), n)
    good = lists.is_valid().to_numpy(zero_copy_only=False) & (np.bincount(row[~np.isfinite(values)], minlength=len(n)) == 0)
    out = np.zeros((len(n), size))
    out[row, np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)] = np.where(np.isfinite(values), values, 0)
    return batch.column("id").to_numpy()[good], np.floor(SCALE * out[good])


def _tree_order(vectors: np.ndarray) -> np.ndarray:
    """Rows in the order of the tree's leaves: each ball is halved along its widest direction."""
    def halve(rows: np.ndarray) -> list[np.ndarray]:
        if len(rows) <= LEAF:
            return [rows]
        own = vectors[rows]
        far = own[np.argmax(((own - own[0]) ** 2).sum(axis=1))]
        other = own[np.argmax(((own - far) ** 2).sum(axis=1))]
        order = rows[np.argsort(own @ (far - other), kind="stable")]
        middle = -(-len(rows) // 2 // LEAF) * LEAF
        return halve(order[:middle]) + halve(order[middle:])

    return np.concatenate(halve(np.arange(len(vectors))))


def _pack(size: int, rows: int, tree: bool):
    """Gather vectors into packed rows of so many, in tree order for shards."""
    def row(ids: np.ndarray, vectors: np.ndarray) -> pa.RecordBatch:
        order = _tree_order(vectors) if tree else np.arange(len(ids))
        return pa.RecordBatch.from_pydict({"ids": [ids[order].tobytes()], "vectors": [vectors[order].tobytes()]})

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, vectors = np.zeros(0, np.int64), np.zeros((0, size))
        for batch in batches:
            more_ids, more = _whole_vectors(batch, size)
            ids, vectors = np.concatenate([ids, more_ids]), np.concatenate([vectors, more])
            while len(ids) >= rows:
                yield row(ids[:rows], vectors[:rows])
                ids, vectors = ids[rows:], vectors[rows:]
        if len(ids):
            yield row(ids, vectors)

    return pack


def search_shard(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                 least: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of each query's best k of a shard in tree order, best first. Vectors that
    score below ``least`` may be missing; places without one have the score -inf."""
    leaves = -(-len(ids) // LEAF)
    pad = leaves * LEAF - len(ids)
    ids = np.append(ids, np.full(pad, np.iinfo(np.int64).max)).reshape(leaves, LEAF)
    vectors = np.concatenate([vectors, np.repeat(vectors[-1:], pad, axis=0)]).reshape(leaves, LEAF, -1)
    centre = vectors.mean(axis=1)
    radius = np.sqrt(((vectors - centre[:, None]) ** 2).sum(axis=2).max(axis=1))
    reach = np.linalg.norm(queries, axis=1)[:, None] * radius
    bound = queries @ centre.T + reach
    # Rounding must not cut off a tie.
    bound += 1e-9 * (np.abs(bound) + reach) + 1e-6
    order = np.argsort(-bound, axis=1)
    best = np.full((len(queries), k), -np.inf)
    best_ids = np.full((len(queries), k), np.iinfo(np.int64).max)
    for place in range(leaves):
        leaf = order[:, place]
        live = np.flatnonzero(bound[np.arange(len(leaf)), leaf] >= np.maximum(least, best[:, -1]))
        if not len(live):
            break
        found = np.matmul(vectors[leaf[live]], queries[live, :, None])[:, :, 0]
        own = ids[leaf[live]]
        found[(own == query_ids[live, None]) | (own == np.iinfo(np.int64).max)] = -np.inf
        scores, names = np.concatenate([best[live], found], axis=1), np.concatenate([best_ids[live], own], axis=1)
        top = np.lexsort((names, -scores))[:, :k]
        best[live], best_ids[live] = np.take_along_axis(scores, top, 1), np.take_along_axis(names, top, 1)
    return best_ids, best


def _search(size: int, k: int, only_least: bool):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                ids, query_ids = np.frombuffer(r["ids"], np.int64), np.frombuffer(r["query_ids"], np.int64)
                vectors, queries = (np.frombuffer(r[c], _FLOAT).reshape(-1, size) for c in ("vectors", "queries"))
                least = np.frombuffer(r["least"], _FLOAT) if r["least"] else np.full(len(queries), -np.inf)
                names, scores = search_shard(ids, vectors, query_ids, queries, least, k)
                if only_least:
                    yield pa.RecordBatch.from_pydict({"block": pa.array([r["block"]], pa.int32()), "least": [scores[:, -1].tobytes()]})
                    continue
                query, place = np.nonzero((scores > -np.inf) & (scores >= least[:, None]))
                yield pa.RecordBatch.from_pydict({"query_id": query_ids[query], "vec_id": names[query, place],
                                                  "score": np.clip(scores[query, place], -(2.0**63), 2.0**63 - 1024).astype(np.int64)})

    return search


def top_k(rows: DataFrame, is_query: Column, k: int = 5, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """For every query its k best other rows: query_id, rank from 1, vec_id, score.

    Components become floor(256 x), and the score is their inner product, exact up to 2^53.
    Equal scores go by the smaller id. Shorter vectors count as filled up with 0. Vectors that are
    null or hold a null or a number that isn't finite take no part, nor do rows without a key.
    """
    scratch = Scratch(rows.sparkSession, "top-k")
    given = rows.where(F.col(key).isNotNull() & F.col(vector).isNotNull())
    size = max(1, given.agg(F.max(F.size(vector))).first()[0] or 1)
    packed = "ids binary, vectors binary"

    def numbered(df: DataFrame, name: str, count: int, tree: bool) -> DataFrame:
        df = df.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector")).mapInArrow(_pack(size, count, tree), packed)
        # Numbers from 0: some hundred thousand vectors are a few hundred rows here.
        stored = scratch.save(df.withColumn("at", F.monotonically_increasing_id()))
        places = stored.select("at", F.row_number().over(Window.orderBy("at")).alias(name)).withColumn(name, F.col(name) - 1)
        return stored.join(places, "at").drop("at")

    shards = scratch.save(numbered(given, "shard", SHARD, True))
    blocks = scratch.save(numbered(given.where(is_query), "block", BLOCK, False).withColumnsRenamed({"ids": "query_ids", "vectors": "queries"}))
    n = shards.count()
    first = blocks.withColumns({"shard": F.pmod("block", F.lit(max(n, 1))).cast("int"), "least": F.lit(None).cast("binary")}).join(shards, "shard")
    least = scratch.save(first.mapInArrow(_search(size, k, True), "block int, least binary"))
    # Every block of queries meets every shard.
    everywhere = blocks.join(least, "block").withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(max(n, 1) - 1)))).join(shards, "shard")
    found = everywhere.mapInArrow(_search(size, k, False), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    return top_k(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
