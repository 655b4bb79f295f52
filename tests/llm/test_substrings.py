import random
from hashlib import sha256

from scrubline.llm import substrings


def by_hand(texts, size=substrings.SIZE):
    seen, out = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        covered = [False] * (len(data) + 1)
        for at in range(len(data) - size + 1):
            piece = data[at : at + size]
            if piece in seen:
                covered[at : at + size] = [True] * size
            seen.add(piece)
        runs = sum(covered[j] and not covered[j - 1] for j in range(len(data)))
        out[i] = len(data), sum(covered), runs, sha256(bytes(b for b, c in zip(data, covered) if not c)).hexdigest()
    return out


def made_up():
    """Texts that share passages of about the limit's length, copy each other and repeat themselves."""
    rng = random.Random(4)
    say = lambda n: "".join(rng.choice("ab é\n") for _ in range(n))
    shared = [say(n) for n in (60, 75, 80, 90, 150, 400)]
    texts = [None, "", "short", "x" * 5000, "xy" * 90, "x" * 99]
    texts += ["".join(rng.choice(shared) if rng.random() < 0.5 else say(rng.randrange(80)) for _ in range(rng.randrange(8))) for _ in range(60)]
    return texts + texts[10:14] + [texts[20] + "tail"]


def test_removed_bytes_agree_with_a_plain_scan(spark, tmp_path, monkeypatch):
    texts = made_up()
    df = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, starts string")
    df.repartition(4).write.parquet(f"{tmp_path}/documents.parquet")
    for part_bytes, frequent in ((4 << 20, 1 << 14), (3000, 1 << 14), (3000, 1), (3000, 8)):
        monkeypatch.setattr(substrings.exchange, "PART_BYTES", part_bytes)
        monkeypatch.setattr(substrings, "FREQUENT", frequent)
        got = {r.doc_id: tuple(r)[1:] for r in substrings.document_repeats(spark, str(tmp_path)).collect()}
        assert got == by_hand(texts)


def test_cut_texts_stay_valid_and_other_columns_stay(spark):
    passage = "é" * 80
    df = spark.createDataFrame([(1, "a" + passage, "p"), (2, "b" + passage + "c", "q"), (3, None, "r")], "doc_id long, text string, _id string")
    rows = {r.doc_id: r for r in substrings.remove_repeats(df).collect()}
    assert rows[1].text == "aé" and rows[2].text == "bc" and rows[3].text is None and rows[2]._id == "q"
    assert substrings.remove_repeats(df.limit(0)).count() == 0


def test_of_repeated_rows_one_keeps_its_text(spark):
    text, other = ("".join(random.Random(i).choices("abcdefgh ", k=300)) for i in range(2))
    df = spark.createDataFrame([(1, text), (1, text), (2, "short"), (2, "short"), (3, other), (3, text + other)], "doc_id long, text string")
    rows = sorted((r.doc_id, r.text) for r in substrings.remove_repeats(df.repartition(3)).collect())
    assert rows[:4] == [(1, ""), (1, text), (2, "short"), (2, "short")]
    assert rows[4:] == [(3, ""), (3, other)]


def test_a_passage_of_all_texts_does_not_fill_one_bucket(spark):
    rng = random.Random(6)
    say = lambda n: "".join(rng.choices("abcdefghijklmnop ", k=n))
    passage = say(300)
    df = spark.createDataFrame([(i, say(120) + passage + say(120)) for i in range(2000)], "id long, text string").repartition(4)
    sent = substrings._candidates(df, 100, 50, 100).selectExpr("part", "coalesce(length(text), 0) + coalesce(length(window), 0) AS n")
    sizes = [r.n for r in sent.groupBy("part").agg({"n": "sum"}).toDF("part", "n").collect()]
    assert len(sizes) == 50 and max(sizes) < 2 * sum(sizes) / 50
