import os
from collections import Counter
from math import exp

import pytest

from scrubline.llm import segment

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), segment.MODEL_FILE)
pytestmark = pytest.mark.skipif(not os.path.exists(MODEL), reason="TOKENIZER_DIR does not hold the model")
TEXTS = [None, "", " ", "a", "  hello  world\n x \tyé𝕏 ﬁ Ａ　b", "the ▁ cat\x00", "word " * 4000, "x" * 3000, "same", "same"]


def test_samples_are_distinct_and_decode_to_the_text(spark):
    df = spark.createDataFrame([(i, t, "own") for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string")
    pieces, seen = segment.load_pieces(MODEL), set()
    rows = segment.sample_segmentations(df, MODEL, k=3).collect()
    for r in rows:
        assert segment.decode(r.ids, pieces) == (TEXTS[r.doc_id] or "") and 0 <= r.inclusion <= 1
        assert (r.doc_id, tuple(r.ids)) not in seen
        seen.add((r.doc_id, tuple(r.ids)))
    assert {r.doc_id for r in rows} == set(range(len(TEXTS)))
    again = segment.sample_segmentations(df.repartition(4), MODEL, k=3).collect()
    assert {(r.doc_id, r.sample, tuple(r.ids)) for r in rows} == {(r.doc_id, r.sample, tuple(r.ids)) for r in again}
    assert segment.sample_segmentations(df.limit(0), MODEL).count() == 0


def test_samples_follow_the_lattice(spark):
    df = spark.range(20_000).selectExpr("id AS doc_id", "'in' AS text")
    rows = segment.sample_segmentations(df, MODEL, k=2).collect()
    chance = {tuple(r.ids): exp(r.log_probability) for r in rows}
    assert abs(sum(chance.values()) - 1) < 1e-6
    first = Counter(tuple(r.ids) for r in rows if r.sample == 1)
    assert all(abs(first[ids] / 20_000 - p) < 0.015 for ids, p in chance.items())
