import random
import re
from hashlib import sha256

import numpy as np
import pytest

from scrubline.llm import decontaminate as dec

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def by_hand(text, items, size=10):
    have, hit, names = WORD.findall((text or "").lower()), set(), set()
    for name, phrase in items:
        words = WORD.findall((phrase or "").lower())
        for w in {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else ():
            at = [i for i in range(len(have) - len(w) + 1) if tuple(have[i : i + len(w)]) == w]
            hit |= {i + j for i in at for j in range(len(w))}
            names |= {name} if at else set()
    return len(have), len(hit), sorted(map(str, names))


def made_up(seed):
    """Texts of few different words, so that windows repeat, overlap and tie."""
    rng = random.Random(seed)
    say = lambda n: " ".join(rng.choice("aa bb cc é dd".split()) for _ in range(n))
    items = [(i, say(rng.choice([0, 1, 4, 9, 10, 11, 25]) if i > 3 else 14)) for i in range(12)] + [(12, None), (13, "?!"), (3, say(12))]
    texts = [None, "", "...", "zz", say(3000)]
    for _ in range(40):
        texts.append(f"{say(rng.randrange(20))} x {rng.choice(items[:4])[1]} {say(rng.randrange(30))}, y. {rng.choice(items)[1]}")
    return texts, items


@pytest.mark.parametrize("block", [dec.PHRASE_BLOCK_BYTES, 60])
def test_words_in_shared_windows_agree_with_a_plain_search(spark, tmp_path, monkeypatch, block):
    monkeypatch.setattr(dec, "PHRASE_BLOCK_BYTES", block)
    texts, items = made_up(block)
    items = [(i, x) for i, x in items if x is None or len(x.split()) != 1]
    spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, phrase_items string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = dec.benchmark_overlap(spark, str(tmp_path)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        n, hit, names = by_hand(texts[r.doc_id], items)
        assert (r.n_words, r.n_hit, r.n_items, r.contaminated) == (n, hit, len(names), hit > 0), r.doc_id
        assert r.items_sha256 == sha256(",".join(names).encode()).hexdigest()


def test_cutting_leaves_the_rest_of_the_text(spark):
    phrase = "one two three four five six seven eight nine ten eleven"
    docs = spark.createDataFrame([(1, f"Intro é: {phrase.upper()}! End.", 5), (2, None, 6), (3, "one two", 7)], "doc_id long, text string, item_id int")
    phrases = spark.createDataFrame([(1, phrase)], "item_id long, text string")
    out = {r.doc_id: r for r in dec.cut_phrases(docs, phrases).collect()}
    assert out[1].text == "Intro é: ! End." and out[2].text is None and out[3].text == "one two" and out[1].item_id == 5
    assert dec.cut_phrases(docs, phrases.limit(0)).where("doc_id = 1").first().text.startswith("Intro é: ONE")
    assert dec.cut_phrases(docs.limit(0), phrases).count() == 0


def test_index_finds_every_place(rng=np.random.default_rng(3)):
    text = np.tile(rng.integers(1, 4, 200), 3)
    index = dec.FMIndex(text, 3)
    patterns = np.array([text[i : i + 4] for i in range(100)])
    low, high = index.search(patterns, np.full(100, 4))
    for p, a, b in zip(patterns, low, high):
        want = [i for i in range(len(text) - 3) if (text[i : i + 4] == p).all()]
        assert sorted(index.locate(np.arange(a, b))) == want
