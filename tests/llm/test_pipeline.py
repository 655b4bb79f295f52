import os

import pytest

import corpus_pipeline


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the token model")
def test_stages_keep_the_columns_and_clean_documents(spark, tmp_path):
    word = lambda i, j: f"w{i}x{j}"
    clean = [" ".join(word(i, j) for j in range(60)) for i in range(30)]
    item = " ".join(f"item{j}" for j in range(12))
    texts = [*clean, clean[0], clean[1] + " more", clean[2][:200] + " other words " + item, None, ""]
    rows = [(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs, folder = spark.read.parquet(f"{tmp_path}/documents.parquet"), str(tmp_path)
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns, name
    left = {r.doc_id: r.text for r in docs.collect()}
    assert set(left) == {*range(30), 32, 33, 34}
    assert all(left[i] == clean[i] for i in range(30))
    assert left[32].strip().endswith("other words") and left[33] is None and left[34] == ""
    assert {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()} == set(left)


def test_repeated_rows_leave_one_with_its_text(spark, tmp_path):
    texts = [" ".join(f"w{i}x{j}" for j in range(60)) for i in range(4)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(1, texts[1])] * 2, "doc_id long, text string")
    for stage in (corpus_pipeline.drop_near_copies, corpus_pipeline.cut_repeats):
        docs = stage(spark, docs, str(tmp_path))
    assert sorted(map(tuple, docs.collect())) == list(enumerate(texts))


def test_documents_without_id_stay(spark, tmp_path):
    texts = [" ".join(f"w{i}x{j}" for j in range(60)) for i in range(5)]
    docs = spark.createDataFrame([(7, texts[0]), (None, texts[0]), *((None, t) for t in texts[1:]), (None, None)], "doc_id long, text string")
    for stage in (corpus_pipeline.drop_near_copies, corpus_pipeline.cut_repeats):
        docs = stage(spark, docs, str(tmp_path))
    left = [tuple(r) for r in docs.collect()]
    assert len(left) == 6 and set(left) == {(7, texts[0]), *((None, t) for t in texts[1:]), (None, None)}


def test_near_copies_share_four_fifths_of_their_runs_of_five_words(spark, tmp_path):
    words = [f"w{j}" for j in range(96)]
    texts = [" ".join("new" if j in changed else w for j, w in enumerate(words)) for changed in ((), (30, 70), (10, 30, 50, 70, 90))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.drop_near_copies(spark, docs, str(tmp_path)).collect()} == {0, 2}
