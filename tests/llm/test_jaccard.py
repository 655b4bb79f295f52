import random
import re

import pyarrow as pa

from scrubline.llm import jaccard
from scrubline.llm.components import connected_components
from scrubline.llm.scratch import Scratch


def by_hand(texts, k=4, percent=85):
    sets, root = [], list(range(len(texts)))
    for t in texts:
        w = [x for x in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) if x]
        sets.append({tuple(w[i : i + k]) for i in range(max(1, len(w) - k + 1))} if w else set())

    def find(i):
        return i if root[i] == i else find(root[i])

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                x, y = sorted((find(i), find(j)))
                root[y] = x
    return {i: (len(s), find(i)) for i, s in enumerate(sets)}


def made_up():
    """Groups of copies with words changed, some around the limit, and a line that many share."""
    rng = random.Random(5)
    say = lambda n: [rng.choice("abcdefghijklmnop") + rng.choice("xyzuv") for _ in range(n)]
    line, texts = say(12), [None, "", " \t", "one", "ONE", "One two", "one two", "é É", " "]
    for size in (30, 60, 120):
        for _ in range(4):
            first = say(size)
            for _ in range(12):
                copy = list(first)
                for _ in range(rng.randrange(4)):
                    copy[rng.randrange(size)] = "changed"
                texts.append(" ".join(copy + (line if rng.random() < 0.5 else [])))
    return texts + texts[-5:]


def test_components_agree_with_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "COMMON_TEXTS", 6)
    texts = made_up()
    df = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, component_id int")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.near_copies(df.repartition(5)).collect()}
    assert got == by_hand(texts)
    assert jaccard.near_copies(df.limit(0)).count() == 0


def test_a_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i + 1, i) for i in range(1, 60)] + [(100, 101), (7, 7), (None, 3)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links, Scratch(spark, "chain")).collect()}
    assert got == {i: 1 for i in range(1, 61)} | {100: 100, 101: 100}


def test_very_long_texts_count_all_shingles_they_share():
    text = " ".join(map(str, range(1_400_000)))
    rows = pa.RecordBatch.from_pydict({"id": [1, 2], "text": [text, text + " end"]})
    sent = pa.Table.from_batches(jaccard._send_first(4, 85, 1)(iter([rows])))
    shared = jaccard._sum_shared(jaccard._count_shared(1)(sent))["shared"].to_pylist()
    assert len(shared) == 2 and min(shared) > 1_400_000 * jaccard.MORE_PERCENT // 100
