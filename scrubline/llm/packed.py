"""A batch of texts as one array of UTF-8 bytes, cut into words and hashed without loops.

Texts come from Arrow as one buffer with offsets. Everything here works on that buffer with
numpy, so the cost is a few nanoseconds a byte and no Python string is made.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2 << 20


def byte_class(*spans: tuple[int, int]) -> np.ndarray:
    """A table of 256 flags that is true for every byte outside the given closed spans."""
    table = np.ones(256, dtype=bool)
    for low, high in spans:
        table[low : high + 1] = False
    return table


#: Letters a-z, digits and everything beyond ASCII; texts are lower-cased first.
ALPHANUMERIC = byte_class((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))
#: Everything but white space.
NOT_SPACE = byte_class((0x20, 0x20), (0x09, 0x0D))

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row and the n + 1 offsets that part them; nulls are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)
    offsets = offsets[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = column.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def row_blocks(batch: pa.RecordBatch, text: str = "text", limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of whole rows that hold about ``limit`` bytes of text each; a longer text is
    a slice by itself."""
    _, offsets = text_bytes(batch.column(text))
    first = 0
    while first < len(batch):
        end = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        end = min(max(end, first + 1), len(batch))
        yield batch.slice(first, end - first)
        first = end


def lower(data: np.ndarray) -> np.ndarray:
    """Lower-case A-Z only."""
    return _LOWER[data]


def find_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every maximal run of word bytes that stays inside one text, and the
    n + 1 offsets that part the words by text."""
    inside = word_bytes[data]
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begins[edges] = inside[edges]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    last = offsets[1:][offsets[1:] > 0] - 1
    ends[last] = inside[last]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (the finaliser of splitmix64)."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_BASE = 0x9E3779B97F4A7C15 | 5
_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


_KEPT = 1 << 19


def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_kept_powers = lru_cache(maxsize=4)(_powers)


def powers(n: int, inverse: bool = False) -> np.ndarray:
    """The first n powers of the hash's base, or of its inverse, modulo 2^64. Only a small table
    is kept, as a worker would hold a large one for good."""
    base = pow(_BASE, -1, 1 << 64) if inverse else _BASE
    return _kept_powers(base, _KEPT)[:n] if n <= _KEPT else _powers(base, n)


def prefix_hash(data: np.ndarray) -> np.ndarray:
    """n + 1 running sums, from which ``span_hash`` reads the hash of any stretch of bytes."""
    out = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUE[data] * powers(len(data)), out=out[1:])
    return out


def span_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of data[start:end]; equal stretches have equal hashes anywhere."""
    return mix((sums[ends] - sums[starts]) * powers(len(sums), inverse=True)[starts])


def gram_hash(words: np.ndarray, k: int) -> np.ndarray:
    """Hashes of all runs of k words, by first word; the caller drops those that cross texts."""
    n = len(words) - k + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, dtype=np.uint64)
    for i in range(k):
        out = mix(out * np.uint64(3) + words[i : i + n])
    return out


def within_text(word_offsets: np.ndarray, k: int) -> np.ndarray:
    """Flags the runs of k words, by first word, that lie inside one text."""
    n = int(word_offsets[-1]) - k + 1
    if n <= 0:
        return np.zeros(0, bool)
    end = np.repeat(word_offsets[1:], np.diff(word_offsets))[:n]
    return np.arange(n) + k <= end


def text_words(column: pa.Array, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every lower-cased word of the texts, and the n + 1 offsets by text."""
    data, offsets = text_bytes(column)
    data = lower(data)
    starts, ends, by_text = find_words(data, offsets, word_bytes)
    return span_hash(prefix_hash(data), starts, ends), by_text


def list_array(values: np.ndarray, offsets: np.ndarray, kind: pa.DataType | None = None) -> pa.Array:
    """An Arrow list column from flat values and n + 1 offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values, type=kind))


def keep_bytes(column: pa.Array, data: np.ndarray, offsets: np.ndarray, keep: np.ndarray) -> pa.Array:
    """The texts with only the flagged bytes left; nulls stay null."""
    at = np.concatenate([[0], np.cumsum(keep)])[offsets]
    valid = None
    if column.null_count:
        valid = pa.array(column.is_valid().to_numpy(zero_copy_only=False)).buffers()[1]
    out = pa.Array.from_buffers(pa.large_string(), len(column), [valid, pa.py_buffer(at.astype(np.int64)), pa.py_buffer(data[keep])])
    return out.cast(column.type)
