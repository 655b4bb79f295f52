"""Rows whose ids repeat or are missing keep results of their own."""

from pyspark.sql import functions as F

from scrubline.llm import decontaminate, language_model, licenses

TEXTS = [(1, "the MIT license"), (1, "no terms here at all"), (None, "under the Apache License and the MIT License"), (None, "five words of plain text"), (None, None), (2, "the MIT license"), (2, "the MIT license")]


def docs(spark):
    return spark.createDataFrame(TEXTS, "doc_id long, text string").repartition(3)


def test_each_row_has_its_own_licenses(spark):
    got = sorted(((r.doc_id, r.n_words, r.base_labels) for r in licenses.license_labels(docs(spark)).collect()), key=repr)
    assert got == sorted([(1, 3, "mit"), (1, 5, ""), (None, 8, "apache,mit"), (None, 5, ""), (None, 0, ""), (2, 3, "mit"), (2, 3, "mit")], key=repr)


def test_each_row_has_its_own_scores(spark):
    got = [(r.doc_id, r.n_tokens) for r in language_model.score_texts(docs(spark), F.lit(False)).collect()]
    assert sorted(got, key=repr) == sorted([(i, len((t or "").split()) + 1) for i, t in TEXTS], key=repr)


def test_an_item_of_several_phrases_counts_once(spark, monkeypatch):
    items = spark.createDataFrame([("a", "mit license"), ("a", "the mit"), ("a", "mit license"), ("b", "license")], "item_id string, text string")
    for block in (8 << 20, 20):
        monkeypatch.setattr(decontaminate, "PHRASE_BLOCK_BYTES", block)
        found = decontaminate.mark_phrases(docs(spark), items).where("doc_id = 2").collect()
        assert [sorted(r.phrase_items) for r in found] == [["a", "b"]] * 2
