"""Sample several distinct segmentations of a text into the pieces of a SentencePiece model.

All segmentations of a text form a lattice: an edge for every piece that fits. Gumbel noise on
their log-probabilities makes the k best a sample of k without replacement. They are found by
A-star from the top: the best path is drawn edge by edge; what branches off at each edge is a
subtree whose best perturbed value is drawn below its parent's. The highest subtree holds the next
sample.

Pieces never reach over the start of a word, so the lattice is built once for every distinct word
of a block of texts. All texts of a block are drawn at once. The draws depend on a row's key only.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from scrubline.llm import packed

MODEL_FILE = "piece_bpe_32k.model"
SAMPLES = 2
#: Bytes of text drawn at once, for each of which a task needs about 200 bytes of memory.
BLOCK_BYTES = 256 << 10
_SPACE = 0x20
#: Log-probability of spelling a character that has no piece in bytes.
_SPELT = -12.0


class Pieces(NamedTuple):
    """Pieces as bytes, with a space for the word mark, and where to find them by hash."""

    text: list[bytes]
    byte_ids: np.ndarray
    #: By length in bytes: sorted hashes, their ids and log-probabilities, and which upper 16 bits
    #: occur among the hashes.
    by_length: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]


def load_pieces(path: str) -> Pieces:
    """Read a model's pieces. A merge model ranks its pieces; their probabilities follow Zipf's law
    over that rank."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    size = model.get_piece_size()
    text = [b"" if model.is_control(i) or model.is_unknown(i) else bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i)
            else model.id_to_piece(i).replace("▁", " ").encode() for i in range(size)]
    byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
    normal = [i for i in range(size) if text[i] and not model.is_byte(i)]
    weight = {i: 1 / (rank + 10) for rank, i in enumerate(sorted(normal, key=lambda i: -model.get_score(i)))}
    total = sum(weight.values())
    by_length = {}
    for n in sorted({len(text[i]) for i in normal}):
        ids = np.array([i for i in normal if len(text[i]) == n])
        data = np.frombuffer(b"".join(text[i] for i in ids), np.uint8)
        starts = np.arange(len(ids)) * n
        hashes = packed.span_hash(packed.prefix_hash(data), starts, starts + n)
        order = np.argsort(hashes)
        upper = np.zeros(1 << 16, bool)
        upper[hashes >> np.uint64(48)] = True
        by_length[n] = hashes[order], ids[order], np.log([weight[i] / total for i in ids[order]]), upper
    return Pieces(text, byte_ids, by_length)


class Lattice:
    """Edges of all distinct words of a block. A node is a place in the words' joined bytes."""

    def __init__(self, data: np.ndarray, at: np.ndarray, pieces: Pieces) -> None:
        sums = packed.prefix_hash(data)
        end = np.repeat(at[1:], np.diff(at))
        starts = np.flatnonzero((data & 0xC0) != 0x80)
        room = end[starts] - starts
        long = np.ones(len(starts), np.int64)
        for least, n in ((0xC0, 2), (0xE0, 3), (0xF0, 4)):
            long[data[starts] >= least] = n
        whole = np.zeros(len(starts), bool)
        tail, head, piece, chance = [], [], [], []
        for n, (hashes, ids, logs, upper) in sorted(pieces.by_length.items(), reverse=True):
            fit = np.flatnonzero(room >= n)
            if not len(fit):
                continue
            h = packed.span_hash(sums, starts[fit], starts[fit] + n)
            likely = upper[h >> np.uint64(48)]
            fit, h = fit[likely], h[likely]
            found = np.minimum(np.searchsorted(hashes, h), len(hashes) - 1)
            hit = hashes[found] == h
            fit, found = fit[hit], found[hit]
            whole[fit[long[fit] == n]] = True
            tail.append(starts[fit])
            head.append(starts[fit] + n)
            piece.append(ids[found])
            chance.append(logs[found])
        spelt = np.flatnonzero(~whole)
        tail.append(starts[spelt])
        head.append(starts[spelt] + long[spelt])
        piece.append(np.full(len(spelt), -1))
        chance.append(_SPELT * long[spelt])
        tail, self.head, self.piece, chance = (np.concatenate(x) for x in (tail, head, piece, chance))
        # Nodes by their distance to the word's end, so that each only needs earlier ones; their
        # edges from the longest piece, mostly the likeliest, down.
        order = np.argsort(((end[tail] - tail) * len(data) + tail) * 64 + 63 - np.minimum(self.head - tail, 63))
        tail, self.head, self.piece, chance = tail[order], self.head[order], self.piece[order], chance[order]
        first = np.flatnonzero(np.concatenate([[True], tail[1:] != tail[:-1]]))
        self.node = np.full(len(data) + 1, -1)
        self.node[tail[first]] = np.arange(len(first))
        self.first = np.append(first, len(tail))
        self.tail = tail
        distance = (end[tail] - tail)[first]
        steps = np.append(np.flatnonzero(np.concatenate([[True], distance[1:] != distance[:-1]])), len(first))
        mass = np.zeros(len(data) + 1)
        for a, b in zip(steps, steps[1:]):
            low, high = self.first[a], self.first[b]
            values = chance[low:high] + np.where(self.node[self.head[low:high]] >= 0, mass[self.head[low:high]], 0)
            # A word's end is the next word's start, which must count as 0 here.
            values = np.where(self.head[low:high] == end[tail[low:high]], chance[low:high], values)
            own = self.first[a:b] - low
            top = np.maximum.reduceat(values, own)
            total = np.add.reduceat(np.exp(values - np.repeat(top, np.diff(np.append(own, high - low)))), own)
            mass[tail[self.first[a:b]]] = top + np.log(total)
            chance[low:high] = values
        #: Log-probability of each edge, given its node.
        self.log = np.minimum(chance - mass[tail], 0.0)
        sums = np.cumsum(np.exp(self.log))
        before = np.repeat(np.concatenate([[0.0], sums])[first], np.diff(self.first))
        #: Chance of the node's edges so far; its last edge takes what rounding leaves.
        self.upto = sums - before
        self.upto[self.first[1:] - 1] = 2.0
        self.end = end

    def draw(self, place: np.ndarray, uniform: np.ndarray) -> np.ndarray:
        """An edge for each place, by the edges' probabilities."""
        edge = self.first[self.node[place]]
        wrong = np.flatnonzero(self.upto[edge] < uniform)
        while len(wrong):
            edge[wrong] += 1
            wrong = wrong[self.upto[edge[wrong]] < uniform[wrong]]
        return edge


def _uniform(seed: np.ndarray, *numbers: np.ndarray | int) -> np.ndarray:
    """Numbers above 0 and below 1 that depend on the seed and the numbers alone."""
    h = seed
    for n in numbers:
        h = packed.mix(h * np.uint64(5) + np.asarray(n).astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15))
    return ((h >> np.uint64(12)).astype(float) + 0.5) / 2.0**52


def _below(location: np.ndarray, limit: np.ndarray, uniform: np.ndarray) -> np.ndarray:
    """Gumbel draws at the locations, given that they lie below the limits."""
    with np.errstate(divide="ignore", invalid="ignore", over="ignore"):
        drawn = location - np.log(np.exp(location - limit) - np.log(uniform))
    return np.where(np.isfinite(location), np.minimum(drawn, limit), -np.inf)


class Path(NamedTuple):
    """One segmentation of every text: its edges, their offsets by text, and per edge the best
    perturbed value of what branches off there."""

    edges: np.ndarray
    at: np.ndarray
    branch: np.ndarray
    #: Per text: the perturbed value, and the edges ruled out where this path left another.
    value: np.ndarray
    turn: np.ndarray
    ruled_out: list[tuple[int, ...]]


def _walk(lattice: Lattice, place: np.ndarray, stop: np.ndarray, seed: np.ndarray, sample: int) -> tuple[np.ndarray, np.ndarray]:
    """Draw each word's edges from a place to its end: edges word by word, and how many each has."""
    count, steps = np.zeros(len(place), np.int64), []
    live = np.flatnonzero(place < stop)
    place = place.copy()
    while len(live):
        edge = lattice.draw(place[live], _uniform(seed[live], sample, len(steps)))
        steps.append((live, edge))
        count[live] += 1
        place[live] = lattice.head[edge]
        live = live[place[live] < stop[live]]
    at = np.cumsum(count) - count
    edges = np.zeros(count.sum(), np.int64)
    for step, (word, edge) in enumerate(steps):
        edges[at[word] + step] = edge
    return edges, count


def _branches(lattice: Lattice, edges: np.ndarray, at: np.ndarray, seed: np.ndarray, value: np.ndarray, turn: np.ndarray,
              ruled_out: list[tuple[int, ...]], sample: int) -> np.ndarray:
    """The best perturbed value of what leaves a path at each edge from its turn on."""
    n = np.diff(at)
    text, place = np.repeat(np.arange(len(n)), n), np.arange(len(edges)) - np.repeat(at[:-1], n)
    log = lattice.log[edges]
    before = np.concatenate([[0.0], np.cumsum(log)])
    before = before[:-1] - before[at[:-1]][text]
    with np.errstate(divide="ignore"):
        rest = np.log(-np.expm1(log))
        # An edge that is its node's only one leaves nothing; rounding must not say otherwise.
        node = lattice.node[lattice.tail[edges]]
        rest[np.diff(lattice.first)[node] == 1] = -np.inf
        for i in np.flatnonzero([len(r) > 0 for r in ruled_out]):
            e = at[i] + turn[i]
            node = lattice.node[lattice.tail[edges[e]]]
            others = [x for x in range(lattice.first[node], lattice.first[node + 1]) if x != edges[e] and x not in ruled_out[i]]
            rest[e] = np.log(np.exp(lattice.log[others]).sum()) if others else -np.inf
    drawn = _below(before + rest, value[text], _uniform(seed[text], sample, place, 7))
    return np.where(place >= turn[text], drawn, -np.inf)


def sample_block(data: np.ndarray, offsets: np.ndarray, seeds: np.ndarray, pieces: Pieces, k: int) -> Iterator[tuple]:
    """For each sample: texts that have it, ids and offsets, log-probability and perturbed value;
    last, the value that the next sample would have had."""
    n_texts = len(offsets) - 1
    # Every text but an empty one begins with a space, as the model has it.
    full = np.diff(offsets) > 0
    at = np.concatenate([[0], np.cumsum(np.diff(offsets) + full)])
    spaced = np.full(at[-1], _SPACE, np.uint8)
    text = np.repeat(np.arange(n_texts), np.diff(offsets))
    spaced[np.arange(len(data)) + (at[:-1] + full - offsets[:-1])[text]] = data
    begins = spaced == _SPACE
    begins[1:] &= spaced[:-1] != _SPACE
    begins[at[:-1][full]] = True
    words = np.flatnonzero(begins)
    ends = np.append(words[1:], len(spaced))
    words_at = np.searchsorted(words, at)
    _, one, which = np.unique(packed.span_hash(packed.prefix_hash(spaced), words, ends), return_index=True, return_inverse=True)
    size = (ends - words)[one]
    own_at = np.concatenate([[0], np.cumsum(size)])
    own = spaced[np.arange(own_at[-1]) + np.repeat(words[one] - own_at[:-1], size)] if len(one) else spaced[:0]
    if not len(own):
        return
    lattice = Lattice(own, own_at, pieces)
    start, stop = own_at[:-1][which], own_at[1:][which]
    owner = np.repeat(np.arange(n_texts), np.diff(words_at))
    seed = packed.mix(seeds[owner] + (np.arange(len(words)) - words_at[:-1][owner]).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))

    edges, count = _walk(lattice, start, stop, seed, 0)
    path_at = np.concatenate([[0], np.cumsum(count)])[words_at]
    value = -np.log(-np.log(_uniform(seeds, 11)))
    turn, ruled_out = np.zeros(n_texts, np.int64), [()] * n_texts
    live = np.flatnonzero(full)
    paths: list[Path] = []
    for sample in range(k + 1):
        if sample:
            # The highest branch of all paths so far, for each text.
            tops = np.stack([np.where(np.diff(p.at) > 0, np.maximum.reduceat(np.append(p.branch, -np.inf), np.minimum(p.at[:-1], len(p.branch))), -np.inf) for p in paths])
            source, value = tops.argmax(axis=0), tops.max(axis=0)
            if sample == k:
                yield value
                return
            live = np.flatnonzero(value > -np.inf)
            turn, ruled_out = np.zeros(n_texts, np.int64), [()] * n_texts
            place, stops, kept = start.copy(), np.where(np.isin(owner, live), stop, 0), [np.zeros(0, np.int64)] * n_texts
            for i in live:
                p = paths[source[i]]
                low, high = p.at[i], p.at[i + 1]
                t = int(np.argmax(p.branch[low:high]))
                p.branch[low + t] = -np.inf
                edge = p.edges[low + t]
                out = (int(edge), *(p.ruled_out[i] if t == p.turn[i] else ()))
                node = lattice.node[lattice.tail[edge]]
                others = np.array([x for x in range(lattice.first[node], lattice.first[node + 1]) if x not in out])
                chance = np.cumsum(np.exp(lattice.log[others]))
                new = others[min(np.searchsorted(chance, chance[-1] * float(_uniform(seeds[i : i + 1], sample, t)[0])), len(others) - 1)]
                turn[i], ruled_out[i] = t, out
                kept[i] = np.append(p.edges[low : low + t], new)
                # The word of the turn goes on after the new edge; earlier ones are kept.
                word = words_at[i] + int((lattice.head[kept[i][:t]] == lattice.end[lattice.tail[kept[i][:t]]]).sum())
                stops[words_at[i] : word] = 0
                place[word] = lattice.head[new]
            tails, count = _walk(lattice, place, stops, seed, sample)
            tails_at = np.concatenate([[0], np.cumsum(count)])[words_at]
            parts = [x for i in range(n_texts) for x in (kept[i], tails[tails_at[i] : tails_at[i + 1]])]
            edges = np.concatenate(parts)
            path_at = np.concatenate([[0], np.cumsum([len(x) for x in parts])[1::2]])
        branch = _branches(lattice, edges, path_at, seeds, value, turn, ruled_out, sample)
        paths.append(Path(edges, path_at, branch, value, turn, ruled_out))
        sums = np.concatenate([[0.0], np.cumsum(lattice.log[edges])])
        ids, ids_at = _piece_ids(lattice, own, edges, path_at, pieces)
        yield live, ids, ids_at, sums[path_at[1:]] - sums[path_at[:-1]], value


def _piece_ids(lattice: Lattice, own: np.ndarray, edges: np.ndarray, at: np.ndarray, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """Ids of the edges, with bytes for what is spelt out."""
    piece = lattice.piece[edges]
    if (piece >= 0).all():
        return piece, at
    first = lattice.tail[edges]
    n = np.where(piece >= 0, 1, lattice.head[edges] - first)
    out_at = np.concatenate([[0], np.cumsum(n)])
    source = np.arange(out_at[-1]) - np.repeat(out_at[:-1], n) + np.repeat(first, n)
    return np.where(np.repeat(piece, n) >= 0, np.repeat(piece, n), pieces.byte_ids[own[source]]), out_at[at]


def decode(ids: list[int], pieces: Pieces) -> str:
    """The text that ids stand for."""
    return b"".join(pieces.text[i] for i in ids)[1:].decode()


_SAMPLES = "sample int, ids array<int>, log_probability double, inclusion double"


def sample_segmentations(docs: DataFrame, model_file: str, *, key: str = "doc_id", text: str = "text", k: int = SAMPLES) -> DataFrame:
    """Up to k distinct segmentations of each text: key, sample, ids, log_probability, inclusion.

    ``inclusion`` is the chance that a sample of this size holds the segmentation, given the value
    that the next one would have had; 1 if there is no other. A text with fewer segmentations has
    fewer rows. Null and empty texts have one row without ids. Rows of equal key and text are
    sampled alike.
    """
    pieces = load_pieces(model_file)

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in packed.row_blocks(batch, limit=BLOCK_BYTES):
                names, (data, offsets) = rows.column("key"), packed.text_bytes(rows.column("text"))
                key_bytes, key_at = packed.text_bytes(names.cast(pa.string()))
                seeds = packed.span_hash(packed.prefix_hash(key_bytes), key_at[:-1], key_at[1:])
                *found, following = [*sample_block(data, offsets, seeds, pieces, k)] or [None]
                for number, (live, ids, at, log, value) in enumerate(found, 1):
                    with np.errstate(over="ignore"):
                        inclusion = -np.expm1(-np.exp(log - following))
                    lists = packed.list_array(ids.astype(np.int32), at).take(pa.array(live))
                    yield pa.RecordBatch.from_arrays(
                        [names.take(pa.array(live)), pa.array(np.full(len(live), number, np.int32)), lists, pa.array(log[live]), pa.array(inclusion[live])],
                        names=["key", "sample", "ids", "log_probability", "inclusion"])
                empty = np.flatnonzero(np.diff(offsets) == 0)
                if len(empty):
                    yield pa.RecordBatch.from_arrays(
                        [names.take(pa.array(empty)), pa.array(np.ones(len(empty), np.int32)), pa.array([[]] * len(empty), pa.list_(pa.int32())),
                         pa.array(np.zeros(len(empty))), pa.array(np.ones(len(empty)))],
                        names=["key", "sample", "ids", "log_probability", "inclusion"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.selectExpr(f"`{key}` AS key", f"`{text}` AS text").mapInArrow(sample, f"key {kind}, {_SAMPLES}").withColumnRenamed("key", key)


def document_segmentations(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """Two sampled segmentations of every document, with the model in TOKENIZER_DIR by default."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    return sample_segmentations(spark.read.parquet(f"{folder}/documents.parquet"), model_file)
