import math
import random

from pyspark.sql import functions as F

from scrubline.llm import topk


def by_hand(rows, k=5):
    good = {i: [math.floor(256 * x) for x in v] for i, v in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for q in (i for i in good if i % 50 == 0):
        scores = sorted((-sum(a * b for a, b in zip(good[q], v)), i) for i, v in good.items() if i != q)[:k]
        out |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)}
    return out


def test_best_rows_agree_with_all_pairs(spark, monkeypatch):
    for name, size in (("LEAF", 8), ("SHARD", 64), ("BLOCK", 4)):
        monkeypatch.setattr(topk, name, size)
    rng = random.Random(2)
    rows = [(i, [rng.gauss(i % 3, 1) for _ in range(6)]) for i in range(600)]
    rows += [(600 + i, rows[50][1]) for i in range(20)]
    rows += [(1000, None), (1050, [1.0, None]), (1100, [float("nan")] * 6), (1150, [float("inf")]), (1200, []), (1250, [-3.0]), (None, [1.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("score", F.lit("own")).repartition(3)
    exact = [(r.vec_id, r.embedding) for r in df.collect()]
    got = {tuple(r) for r in topk.top_k(df, F.col("vec_id") % 50 == 0).collect()}
    assert got == by_hand(exact)


def test_few_or_no_rows(spark):
    df = spark.createDataFrame([(0, [1.0]), (50, [2.0]), (3, [0.5])], "vec_id long, embedding array<float>")
    assert topk.top_k(df, F.col("vec_id") % 50 == 0).count() == 4
    assert topk.top_k(df.limit(0), F.lit(True)).count() == 0
