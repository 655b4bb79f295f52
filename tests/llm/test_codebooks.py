"""Vector codes against plain loops over Python's whole numbers."""

import hashlib
import math
import random

import numpy as np

from scrubline.llm import codebooks


def plain_codes(rows):
    kept = [(key, [math.floor(1024 * float(np.float32(x))) for x in v], label) for key, v, label in rows
            if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    size = -(-max(len(v) for _, v, _ in kept) // 4)
    cut = [[(v + [0] * 4 * size)[p * size:(p + 1) * size] for p in range(4)] for _, v, _ in kept]
    first = sorted(range(len(kept)), key=lambda i: (kept[i][0] is None, kept[i][0] or 0))[:256]
    books = [[cut[i][p] for i in first] for p in range(4)]

    def code(p, part):
        apart = [sum((a - b) ** 2 for a, b in zip(part, entry)) for entry in books[p]]
        return apart.index(min(apart)), min(apart)

    for _ in range(4):
        for p in range(4):
            chosen = {}
            for row in cut:
                chosen.setdefault(code(p, row[p])[0], []).append(row[p])
            for entry, parts in chosen.items():
                books[p][entry] = [sum(x) // len(parts) for x in zip(*parts)]
    out = []
    for (key, _, label), row in zip(kept, cut):
        found = [code(p, row[p]) for p in range(4)]
        out.append((key, "".join(f"{c:02x}" for c, _ in found), sum(e for _, e in found), label))
    name = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    return [(key, c, e, sum(x[2] for x in out if x[3] == label), name) for key, c, e, label in out]


def compressed(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").selectExpr("*", "'x' AS code", "1 AS key")
    return [tuple(r) for r in codebooks.compress(df.repartition(3)).collect()]


def in_order(rows):
    return sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1:]))


def test_codes_equal_a_plain_search(spark):
    draw = random.Random(3)
    rows = [(i, [draw.gauss(0, 0.3) for _ in range(10)], draw.choice([1, 2, None])) for i in range(400)]
    rows += [(900, None, 1), (901, [float("nan")] * 10, 1), (902, [None] + [0.5] * 9, 2), (903, [float("inf")] * 10, 2), (904, [0.25], None),
             (905, rows[7][1], 3), (905, rows[7][1], 3), (None, rows[8][1], 3), (906, [], 4)]
    assert in_order(compressed(spark, rows)) == in_order(plain_codes(rows))


def test_fewer_vectors_than_entries_keep_themselves(spark):
    got = compressed(spark, [(2, [0.5, 1.0, 2.0, -3.0], 0), (1, [100.0, -7.0, 0.0, 0.001], 0)])
    assert sorted(r[:4] for r in got) == [(1, "00000000", 0, 0), (2, "01010101", 0, 0)]


def test_products_of_large_numbers_are_exact():
    draw = np.random.default_rng(1)
    a, b = draw.integers(-2**27, 2**27, (5, 64)), draw.integers(-2**27, 2**27, (7, 64))
    a[0], b[0] = 2**27, -2**27
    assert codebooks.exact_products(a, b).tolist() == (a.astype(object) @ b.astype(object).T).tolist()


def test_no_vectors(spark):
    assert compressed(spark, []) == []
    assert compressed(spark, [(1, None, 1)]) == []
