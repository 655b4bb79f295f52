"""Compress vectors to one byte for each of their parts, by codebooks learned from all vectors.

A vector is cut into equal parts. Each part position has a codebook of up to 256 entries, and a
part's code is its nearest entry. All numbers are whole, so codes do not depend on how vectors are
spread. Inner products run through float64 matrix multiplication nevertheless: numbers are split
into limbs so small that every product stays below 2^53, and put together in 64-bit integers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.llm.scratch import Scratch

PARTS, ENTRIES, ROUNDS = 4, 256, 4
#: Vector components become whole numbers at this scale.
SCALE = 1024
#: Vectors that a task handles at a time.
BLOCK = 4096


def exact_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Inner products of all rows of two tables of whole numbers, exact where they fit into 64 bits."""
    width = max(1, left.shape[1])
    # Limbs lie between -2^(bits-1) and 2^(bits-1), so a sum over the width stays below 2^53.
    bits = (53 - (width - 1).bit_length()) // 2 + 1
    out = np.zeros((len(left), len(right)), np.int64)
    others = list(_limbs(right, bits))
    for i, a in enumerate(_limbs(left, bits)):
        for j, b in enumerate(others):
            out += (a @ b.T).astype(np.int64) << (bits * (i + j))
    return out


def _limbs(values: np.ndarray, bits: int) -> Iterator[np.ndarray]:
    half = 1 << (bits - 1)
    while values.any():
        low = ((values + half) & (2 * half - 1)) - half
        yield low.astype(np.float64)
        values = (values - low) >> bits


def nearest(parts: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part, the first among equals, and its squared distance."""
    apart = (book**2).sum(axis=1) - 2 * exact_products(parts, book)
    code = apart.argmin(axis=1)
    return code, apart[np.arange(len(parts)), code] + (parts**2).sum(axis=1)


def _whole(vectors: pa.Array, size: int) -> np.ndarray:
    """Vectors as rows of ``size`` whole numbers, shorter ones filled up with 0."""
    n = np.diff(vectors.offsets.to_numpy())
    values = np.floor(SCALE * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    out = np.zeros((len(n), size), np.int64)
    # Squared distances of larger components would not fit into 64 bits.
    most = 1 << ((61 - (size - 1).bit_length()) // 2)
    row = np.repeat(np.arange(len(n)), n)
    out[row, np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)] = np.clip(values, -most, most)
    return out


def _blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Slices of rows with their vectors cut into parts: an array by part, row and place."""
    for batch in batches:
        for first in range(0, len(batch), BLOCK):
            rows = batch.slice(first, BLOCK)
            vectors = pa.concat_arrays([rows.column("vector")])
            yield rows, _whole(vectors, size).reshape(len(rows), PARTS, -1).transpose(1, 0, 2)


def _sum_parts(books: np.ndarray, size: int):
    """For every entry that a task's parts chose: the sums of their components, then their number."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((PARTS, books.shape[1], books.shape[2] + 1), np.int64)
        for _, parts in _blocks(batches, size):
            for own, book, part in zip(total, books, parts):
                code, _ = nearest(part, book)
                order = np.argsort(code, kind="stable")
                used, first, count = np.unique(code[order], return_index=True, return_counts=True)
                own[used, :-1] += np.add.reduceat(part[order], first, axis=0)
                own[used, -1] += count
        total = total.reshape(-1, total.shape[2])
        entry = np.flatnonzero(total[:, -1])
        yield pa.RecordBatch.from_arrays([pa.array(entry), pa.array(list(total[entry]), pa.list_(pa.int64()))], names=["entry", "sums"])

    return sums


def _encode(books: np.ndarray, size: int):
    hexadecimal = np.frombuffer(b"".join(b"%02x" % i for i in range(ENTRIES)), np.uint8).reshape(ENTRIES, 2)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, parts in _blocks(batches, size):
            codes, errors = zip(*(nearest(part, book) for part, book in zip(parts, books)))
            digits = np.ascontiguousarray(hexadecimal[np.stack(codes, axis=1)])
            offsets = np.arange(len(rows) + 1, dtype=np.int32) * 2 * PARTS
            code = pa.Array.from_buffers(pa.string(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(digits)])
            yield pa.RecordBatch.from_arrays([rows.column("key"), rows.column("label"), code, pa.array(np.sum(errors, axis=0))],
                                             names=["key", "label", "code", "error"])

    return encode


def finite(vector: Column) -> Column:
    """Whether a vector is there and all its components are numbers."""
    x = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    return vector.isNotNull() & F.coalesce(x, F.lit(False))


def learn(vectors: DataFrame, size: int) -> np.ndarray:
    """Codebooks by part, entry and place. ``vectors`` has the columns key and vector.

    They start as the parts of the vectors with the smallest keys. In each round, every part of
    all vectors joins its nearest entry, and every entry becomes the mean of its parts. Only sums
    by entry come to the driver.
    """
    # Vectors of equal key go by their components, those without a key come last.
    start = vectors.orderBy(F.col("key").asc_nulls_last(), "vector").limit(ENTRIES).select("vector").toArrow()
    books = np.ascontiguousarray(_whole(start["vector"].combine_chunks(), size).reshape(-1, PARTS, size // PARTS).transpose(1, 0, 2))
    for _ in range(ROUNDS):
        sums = vectors.select("vector").mapInArrow(_sum_parts(books, size), "entry long, sums array<long>")
        total = (sums.select("entry", F.posexplode("sums").alias("place", "sum"))
                     .groupBy("entry", "place").agg(F.sum("sum").alias("sum")).toArrow())
        moved = np.zeros((PARTS * books.shape[1], books.shape[2] + 1), np.int64)
        moved[total["entry"].to_numpy(), total["place"].to_numpy()] = total["sum"].to_numpy()
        moved = moved.reshape(PARTS, books.shape[1], -1)
        count = moved[:, :, -1:]
        books = np.where(count > 0, moved[:, :, :-1] // np.maximum(count, 1), books)
    return books


def compress(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """Each vector's code and its squared distance from what the code stands for.

    Returns key, code (two hexadecimal digits for each part), error, label_error (the errors of all
    rows with this label, nulls together) and codebooks_sha256, which names the codebooks. Vectors
    that are null or hold a null or a number that isn't finite have no row. Vectors of unequal
    length count as filled up with 0 to a common length that parts divide. Components too large for
    squared distances of 64 bits count as the largest that fits. Repeated rows have a row each.
    """
    spark, scratch = rows.sparkSession, Scratch(rows.sparkSession, "codebooks")
    kept = rows.where(finite(F.col(vector))).select(F.col(key).alias("key"), F.col(vector).alias("vector"), F.col(label).alias("label"))
    longest = kept.agg(F.max(F.size("vector"))).first()[0]
    kinds = {f.name: f.dataType.simpleString() for f in kept.schema}
    if longest is None:
        return spark.createDataFrame([], f"`{key}` {kinds['key']}, code string, error long, label_error long, codebooks_sha256 string")
    size = max(1, -(-longest // PARTS)) * PARTS
    books = learn(kept, size)
    name = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    encoded = scratch.save(kept.mapInArrow(_encode(books, size), f"key {kinds['key']}, label {kinds['label']}, code string, error long"))
    # Saved, so that Spark knows its size when it plans the join.
    by_label = scratch.save(encoded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")))
    return encoded.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        F.col("key").alias(key), "code", "error", "label_error", F.lit(name).alias("codebooks_sha256"))


def compress_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of all embeddings, by codebooks learned from all of them."""
    return compress(spark.read.parquet(f"{folder}/embeddings.parquet"))
