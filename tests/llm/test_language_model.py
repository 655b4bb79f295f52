import random
from collections import Counter
from math import isclose, log10

from pyspark.sql import functions as F

from scrubline.llm import language_model


def test_counts_agree_and_word_order_helps_on_unseen_texts(spark, monkeypatch):
    monkeypatch.setattr(language_model, "SHARD_BYTES", 3000)
    monkeypatch.setattr(language_model.exchange, "PART_BYTES", 2000)
    rng = random.Random(3)
    words = [f"w{i}é" for i in range(40)]
    texts = [None, "", " ", "A a", "never seen before"]
    for _ in range(200):
        at, out = rng.randrange(40), []
        for _ in range(rng.randrange(60)):
            at = (at * 7 + rng.choice([1, 2, 3])) % 40
            out.append(words[at])
        texts.append(" ".join(out))
    df = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, score string").repartition(3)
    rows = {r.doc_id: r for r in language_model.score_texts(df, F.col("doc_id") % 5 == 4).collect()}
    tokens = [[*(t or "").lower().split(), None] for t in texts]
    counts = Counter(w for i, t in enumerate(tokens) if i % 5 != 4 for w in t)
    n, v = sum(counts.values()), len(counts)
    assert len(rows) == len(texts)
    for i, t in enumerate(tokens):
        r = rows[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (i % 5 == 4, len(t), sum(w in counts for w in t), n)
        assert isclose(r.base_score, sum(log10((counts[w] + 1) / (n + v + 1)) for w in t), rel_tol=1e-9)
    unseen = [rows[i] for i in range(9, len(texts), 5)]
    assert sum(r.score for r in unseen) > 0.6 * sum(r.base_score for r in unseen)
    assert language_model.score_texts(df.limit(0), F.lit(False)).count() == 0
