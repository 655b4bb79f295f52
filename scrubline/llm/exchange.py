"""Shuffle packed numbers: one row holds all values that a task sends to one part.

Hashes by the hundred million cost little as arrays and much as rows. A task sorts its values
by part and sends one row for each; a part gets all rows for it as one table. Parts are so many
that each holds a bounded number of values.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of text behind one part.
PART_BYTES = 2 << 20


def part_count(docs: DataFrame, text: str = "text") -> int:
    """How many parts the values of these texts need."""
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return max(1, -(-total // PART_BYTES))


def part_of(hashes: np.ndarray, parts: int) -> np.ndarray:
    """The part of each hash, by its upper half."""
    return ((hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def scatter(part: np.ndarray, **values: np.ndarray) -> pa.RecordBatch:
    """One row for each part: its number, and each column's values as bytes. Values of equal
    part keep their order."""
    order = np.argsort(part.astype(np.uint16), kind="stable") if part.max(initial=0) < 65536 else np.argsort(part, kind="stable")
    part = part[order]
    first = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]])) if len(part) else np.zeros(0, np.int64)
    ends = np.append(first, len(part))
    columns = []
    for v in values.values():
        v = np.ascontiguousarray(v[order])
        offsets = (ends * v.itemsize).astype(np.int64)
        columns.append(pa.Array.from_buffers(pa.large_binary(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(v)]).cast(pa.binary()))
    return pa.RecordBatch.from_arrays([pa.array(part[first].astype(np.int32)), *columns], names=["part", *values])


def gather(column: pa.ChunkedArray | pa.Array, kind: type | np.dtype) -> np.ndarray:
    """All values of a packed column in a row."""
    chunks = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    out = []
    for chunk in chunks:
        if len(chunk):
            offsets = np.frombuffer(chunk.buffers()[1], dtype=np.int32)
            data = np.frombuffer(chunk.buffers()[2], dtype=np.uint8) if chunk.buffers()[2] else np.zeros(0, np.uint8)
            out.append(data[offsets[chunk.offset] : offsets[chunk.offset + len(chunk)]])
    return np.concatenate(out).view(kind) if out else np.zeros(0, kind)


def squeeze(values: np.ndarray) -> bytes:
    """An array as compressed bytes. Bytes of equal rank lie together, so small numbers take little room."""
    values = np.ascontiguousarray(values)
    planes = values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()
    return len(values).to_bytes(8, "little") + (pa.compress(planes, codec="zstd", asbytes=True) if planes else b"")


def unsqueeze(data: bytes, kind: type | np.dtype) -> np.ndarray:
    """The array that ``squeeze`` was given."""
    n, item = int.from_bytes(data[:8], "little"), np.dtype(kind).itemsize
    if not n:
        return np.zeros(0, kind)
    planes = np.frombuffer(pa.decompress(data[8:], n * item, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(item, n).T).view(kind).ravel()


def sizes(column: pa.ChunkedArray | pa.Array, item: int) -> np.ndarray:
    """How many values each row of a packed column holds."""
    import pyarrow.compute as pc

    return pc.binary_length(column).to_numpy() // item
