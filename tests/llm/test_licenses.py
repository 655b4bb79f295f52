import re

import pytest

from scrubline.llm import licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def by_hand(text):
    found, have = [], words(text)
    for t in licenses.BASE_PHRASES:
        want = t.text.split()
        found += [(i, t.label) for i in range(len(have)) if have[i : i + len(want)] == want]
    at = [i for i, _ in found]
    return len(have), len(at), min(at, default=None), max(at, default=None), ",".join(sorted({x for _, x in found}))


NOTICE = licenses.NOTICES[1].text
TEXTS = [
    None, "", " \n", "x", "GNU General Public License", "gnu general public", "MIT License MIT license, CC BY-NC 4.0",
    "the Apache\nLicense, é Apache 9 License cc  by", "CC", "BY the CC", "ÉMIT license", "a " * 3000 + "mit license " * 500,
    "intro words " + NOTICE.replace("binary forms", "other binary forms") + " and more", NOTICE[:60],
]


@pytest.fixture(scope="module")
def found(spark):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)]
    df = spark.createDataFrame(rows, "doc_id long, text string, template string")
    return {r.doc_id: r for r in licenses.license_labels(df).collect()}


def test_phrases_agree_with_a_plain_scan(found):
    assert len(found) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        r = found[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == by_hand(text), text
        assert set(r.base_labels.split(",")) <= set(r.labels.split(",")) | {""}
        assert 0 <= r.score <= 1


def test_a_notice_with_a_word_put_in_is_found_and_a_piece_of_it_is_not(found):
    assert found[12].labels == "bsd" and found[12].n_base == 0
    assert found[13].labels == ""
    assert found[6].labels == "cc-by,cc-by-nc,mit"


def test_no_texts(spark):
    assert licenses.license_labels(spark.createDataFrame([], "doc_id long, text string")).count() == 0
