import random

from pyspark.sql import functions as F

from scrubline.llm import toxicity


def made_up(spark, n=1500):
    """Made-up texts; a toxic one holds an invented insult, often inside a longer word."""
    rng = random.Random(1)
    rows = []
    for i in range(n):
        words = ["".join(rng.choice("abcdeéo") for _ in range(rng.randrange(1, 9))) for _ in range(rng.choice([5, 80, 900]))]
        toxic = rng.random() < 0.15
        if toxic:
            words[rng.randrange(len(words))] = rng.choice(["zorkbag", "Grumfool", "plonkhead"]) + rng.choice(["", "s", "ish"])
        rows.append((i, " ".join(words), int(toxic), "own"))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int, toxicity string")


def test_unseen_toxic_texts_are_told_from_clean_ones(spark):
    df = made_up(spark)
    unseen = toxicity.held_out(F.col("doc_id"))
    model = toxicity.fit(df, df.where(~unseen))
    rows = toxicity.score(df, model).where(unseen).collect()
    right = sum((r.toxicity >= 0.5) == bool(r.toxic) for r in rows)
    assert len(rows) > 250 and right >= 0.98 * len(rows)


def test_odd_rows_have_a_score_and_an_unlabelled_table_still_works(spark):
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "a"), (None, "x" * 200_000), (4, "same"), (4, "same")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None), (None, 1), (2, 0)], "doc_id long, toxic int")
    for labelled in (labels, labels.limit(0)):
        scores = [r.toxicity for r in toxicity.score(odd, toxicity.fit(odd, labelled)).collect()]
        assert len(scores) == 6 and all(0 <= s <= 1 for s in scores)
    assert toxicity.score(odd.limit(0), toxicity.fit(odd, labels)).count() == 0


def test_features_are_runs_of_characters():
    import pyarrow as pa

    def slots(texts):
        rows = pa.RecordBatch.from_pydict({"text": texts})
        return [set(zip(row.tolist(), slot.tolist())) for row, slot in toxicity._slots(rows)]

    texts = ["Größe\t🙂 ab", None, "abc", "", "größe 🙂 AB", "éééé"]
    for n, got in zip(toxicity.GRAMS, slots(texts)):
        def slot_of(gram):
            return next(iter(slots([gram])[toxicity.GRAMS.index(n)]))[1]

        assert got == {(i, slot_of(t[j:j + n])) for i, t in enumerate(texts) for j in range(len(t or "") - n + 1)}


def test_counts_do_not_depend_on_how_rows_are_spread(spark):
    df = made_up(spark, 200)
    models = [toxicity.fit(df.repartition(n), df) for n in (1, 7)]
    assert (models[0].places == models[1].places).all()


def test_labels_of_one_kind_leave_their_share_as_the_score(spark):
    df = spark.createDataFrame([(i, f"text {i}", 0) for i in range(3)], "doc_id long, text string, toxic int")
    assert all(r.toxicity < 0.3 for r in toxicity.score(df, toxicity.fit(df, df)).collect())
