import random

import pyarrow as pa

from scrubline.llm import paragraphs


def _say(rng, n):
    return [rng.choice("abcdefgh") + rng.choice("stuvwxyz") for _ in range(n)]


def _cuts(texts, whole_line=False):
    """The first words of the lines or pieces of each text."""
    rows = pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], names=["text"])
    found = [p for p in paragraphs.split_paragraphs(rows, 5, pieces=True) if (p.level == 0) == whole_line]
    return [[int(a) for p in found for a in p.first[p.text == i]] for i in range(len(texts))]


def _all_pairs(units, percent):
    """Groups of word lists whose sets of five-word runs overlap enough, by plain comparison."""
    sets = {k: {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} for k, w in units.items()}
    root = {k: k for k in sets}

    def find(k):
        return k if root[k] == k else find(root[k])

    for a in sets:
        for b in sets:
            if a < b and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    heads = {k: find(k) for k in sets}
    return {k: h != k for k, h in heads.items() if list(heads.values()).count(h) > 1}


def test_repeated_lines_and_pieces_agree_with_all_pairs(spark):
    rng = random.Random(9)
    shared = [_say(rng, 28) for _ in range(4)]
    texts = [None, "", "\n\n", " \n", "short line\nshort line", "a b c d e f g h", "a b c d e f g h i", "a b c d e f g", "z y x w v u t", "z y x w v u"]
    for i in range(40):
        copy = list(rng.choice(shared))
        if i % 3:
            copy[-1 - i % 2] = f"new{i}"
        texts.append("\n".join([" ".join(_say(rng, 20)) + ". " + " ".join(copy) + ".", " ".join(copy), "heading"][:: rng.choice([1, -1])]))
    df = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, cluster string")
    rows = paragraphs.repeated_paragraphs(df.repartition(5)).collect()
    for whole_line, percent in ((True, 80), (False, 100)):
        units = {}
        for i, t in enumerate(texts):
            words = (t or "").split()
            first = _cuts([t], whole_line)[0]
            units |= {(i, a): words[a:b] for a, b in zip(first, [*first[1:], len(words)])}
            if whole_line:
                assert [len(units[i, a]) for a in first] == [len(x.split()) for x in (t or "").split("\n") if x.split()]
        got = {(r.doc_id, r.first_word): r.removed for r in rows if r.whole_line == whole_line}
        assert got == _all_pairs(units, percent)
    assert paragraphs.repeated_paragraphs(df.limit(0)).count() == 0


def test_passages_are_found_inside_lines(spark):
    rng = random.Random(4)
    plain, sentences = _say(rng, 60), _say(rng, 60)
    for i in range(9, 60, 10):
        sentences[i] += "."
    rows = [(0, None), (1, ""), (2, " ".join(_say(rng, 80)) + "\nA heading"), (3, "A heading\n" + " ".join(_say(rng, 70)))]
    rows += [(4 + i, " ".join(_say(rng, 37 + i) + passage + _say(rng, 41))) for i, passage in enumerate([plain, sentences] * 2)]
    rows += [(None, rows[2][1]), (3, rows[3][1])]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = sorted(((r.doc_id if r.doc_id is not None else 99, r.n_removed, r.n_short, r.passages) for r in paragraphs.repeated_passages(df).collect()))
    assert [(i, n > 0) for i, n, _, _ in got] == [(0, False), (1, False), (2, False), (3, False), (3, True), (4, False), (5, False), (6, True), (7, True), (99, True)]
    for i, n, short, passages in got:
        assert n == sum(p.n_words for p in passages)
        if i in (6, 7):
            assert 30 <= n <= 60 and 37 + i - 4 <= passages[0].first_word and short == 0
    assert [short for i, _, short, _ in got if i == 3] == [2, 0]
    assert paragraphs.repeated_passages(df.limit(0)).count() == 0


def test_cuts_depend_on_the_line_alone():
    rng = random.Random(2)
    texts = [" ".join(_say(rng, n)) for n in (200, 33, 1, 90)]
    assert _cuts(texts) == [_cuts([t])[0] for t in texts]
    assert max(map(len, _cuts(texts))) > 10
