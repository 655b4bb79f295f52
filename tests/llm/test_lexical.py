"""Ranked search against a plain loop over all documents and items."""

import math
import re
from collections import Counter

import numpy as np

from scrubline.llm import lexical

WORD = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain_ranks(docs, items, k):
    counts = [(key, Counter(words(text))) for key, text in docs]
    lengths = [sum(c.values()) for _, c in counts]
    texts, total = sum(n > 0 for n in lengths), sum(lengths)
    held = Counter(t for _, c in counts for t in c)
    out = []
    merged = {}
    for item, text in items:
        merged.setdefault(item, []).extend(words(text))
    for item, terms in merged.items():
        scores = []
        for (key, have), n in zip(counts, lengths):
            m = 100 - 75 + (75 * n * texts) // max(1, total)
            score = sum(math.floor(1000 * math.log((2 * texts + 2) / (2 * held[t] + 1))) * (10**9 * have[t] // (1000 * have[t] + 8 * m))
                        for t in terms if have[t])
            if score > 0:
                scores.append((-score, key is None, key or 0, key))
        out += [(item, rank, row[3], -row[0]) for rank, row in enumerate(sorted(scores)[:k], 1)]
    return out


def ranked(spark, docs, items, **options):
    docs = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS score", "'x' AS item_id")
    items = spark.createDataFrame(items, "item_id string, text string").selectExpr("*", "2 AS doc_id")
    return [tuple(r) for r in lexical.rank_documents(docs.repartition(3), items, **options).collect()]


def by_item(rows):
    return sorted(rows, key=lambda r: (r[0] or "", r[1]))


def test_ranks_equal_a_plain_search(spark):
    rng = np.random.default_rng(5)
    vocabulary = [f"w{i}" for i in range(30)] + ["Été", "ZOO", "zoo", "a_b"]
    docs = [(i, " ".join(rng.choice(vocabulary, rng.integers(1, 40)))) for i in range(60)]
    docs += [(60, None), (61, ""), (62, "... --"), (63, docs[3][1]), (3, docs[3][1]), (None, docs[3][1]), (None, docs[5][1])]
    items = [(f"i{i}", " ".join(rng.choice(vocabulary, 8))) for i in range(12)]
    items += [("i3", "w1 w1 w1 Zoo"), (None, "w2 été"), ("empty", None), ("blank", " "), ("unknown", "nothing like it"), ("i4", items[4][1])]
    got = ranked(spark, docs, items, k=4)
    assert by_item(got) == by_item(plain_ranks(docs, items, 4))


def test_small_tiles_and_groups_give_the_same(spark, monkeypatch):
    docs = [(i, f"a{i % 7} b{i % 5} c{i % 3} " * (1 + i % 4)) for i in range(40)]
    items = [(f"i{i}", f"a{i % 7} b{i % 5} c0 c1") for i in range(9)]
    whole = ranked(spark, docs, items, k=10)
    assert by_item(whole) == by_item(plain_ranks(docs, items, 10))
    monkeypatch.setattr(lexical, "GROUP_WORDS", 12)
    monkeypatch.setattr(lexical, "ITEM_TILE", 2)
    monkeypatch.setattr(lexical, "WORD_TILE", 3)
    assert by_item(ranked(spark, docs, items, k=10)) == by_item(whole)


def test_large_values_are_multiplied_in_exact_parts():
    import pyarrow as pa

    times = 3_000_001
    items = lexical.Items(pa.array(["x"]), np.zeros(2, np.int64), np.arange(2), np.array([times, 1]))
    impact = np.array([999_999, 999_998])
    got = lexical.tile_scores(items, items.times * 25_000, np.zeros(2, np.int64), np.arange(2), impact, 1)
    assert got[0, 0] == times * 25_000 * 999_999 + 25_000 * 999_998


def test_no_items_or_no_documents(spark):
    assert ranked(spark, [(1, "a")], []) == []
    assert ranked(spark, [], [("i", "a")]) == []
