"""Round trips of web archives, and archives written by hand. All pages are made up for the tests."""

import base64
import gzip
import hashlib
import re

from scrubline.llm import warc

PAGES = [
    (1, "http://a.example/x?q=1#top", "<p>one</p>\r\n"),
    (2, "https://b.example", "<p>same</p>"),
    (3, None, "<p>same</p>"),
    (4, "http://a.example/é y\r\nInjected: yes", None),
    (5, "", ""),
    (6, "http://c.example/", "A page about WARC/1.0 files\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\nWARC/1." * 3),
    (7, "http://d.example/", "größer 🙂 " * 30_000),
    (8, "http://d.example/", "<p>same</p>"),
]


def digest(text):
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


def archive(spark, tmp_path, rows, **options):
    df = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "'x' AS type", "1 AS bytes")
    warc.write_archives(df.repartition(3), str(tmp_path / "archives"), **options)
    return warc.read_archives(spark, str(tmp_path / "archives"))


def test_pages_come_back_whole(spark, tmp_path):
    records = archive(spark, tmp_path, PAGES, least_bytes=1 << 40)
    captures = {re.search(r"-?\d+", r.metadata.payload.decode()).group(): r for r in warc.assemble_captures(records).collect()}
    assert records.count() == 3 * len(PAGES) and len(captures) == len(PAGES)
    for page, url, html in PAGES:
        r = captures[str(page)]
        assert bytes(r.response.payload).decode() == (html or "")
        assert r.response.target_uri == (url if url is None else re.sub("[\r\n]", "%0A", url))
        assert r.response.complete and r.response.fields["warc-payload-digest"] == "sha1:" + digest(html)
        assert r.response.http.startswith("HTTP/1.1 200 OK") and r.request.http.startswith("GET /")
        assert r.request.concurrent_to == r.response.record_id


def test_equal_payloads_are_held_once(spark, tmp_path):
    rows = PAGES + [(9, "u", "x" * 10), (9, "u", "x" * 10), (None, "u", "x" * 10), (None, None, None)]
    records = archive(spark, tmp_path, rows, least_bytes=1).collect()
    held = [digest(r.payload.decode()) for r in records if r.type == "response"]
    assert sorted(held) == sorted([digest(t) for t in {r[2] for r in rows} if t] + [digest("")] * 3)
    ids = {r.record_id: r for r in records}
    again = [r for r in records if r.type == "revisit"]
    assert len(ids) == len(records) == 3 * len(rows) and len(again) == 4
    for r in again:
        assert ids[r.refers_to].type == "response" and ids[r.refers_to].fields["warc-payload-digest"] == r.fields["warc-payload-digest"]


def test_query_names_the_page_that_holds_a_payload(spark, tmp_path):
    (tmp_path / "in").mkdir()
    spark.createDataFrame(PAGES, "page_id long, url string, html string").write.parquet(str(tmp_path / "in" / "pages.parquet"))
    got = sorted(tuple(r) for r in warc.archived_pages(spark, str(tmp_path / "in")).collect())
    last = {digest(html): page for page, _, html in PAGES}
    assert got == [(page, len((html or "").encode()), digest(html), *(("response", None) if last[digest(html)] == page else ("revisit", last[digest(html)])))
                   for page, _, html in PAGES]


def test_archives_of_other_writers(spark, tmp_path):
    def record(version, fields, block):
        return gzip.compress(f"WARC/{version}\r\n{fields}\r\nContent-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n")

    whole = (record("1.0", "WARC-Type: warcinfo\r\nWARC-Record-ID: <i>", b"software: x")
             + record("1.0", "WARC-Type: request\r\nWARC-Record-ID: <q>", b"raw")
             + record("1.0", "warc-type:response\r\nWARC-Record-ID: <r>\r\nWARC-Concurrent-To: <q>\r\nX-Long: a\r\n b", b"\xff\x00WARC/1.0\r\n\xfe")
             + record("1.0", "WARC-Type: metadata\r\nWARC-Record-ID: <m>\r\nWARC-Concurrent-To: <other>", b""))
    (tmp_path / "one.warc.gz").write_bytes(whole)
    # Made-up damage: the archive ends within a record.
    (tmp_path / "two.warc.gz").write_bytes(gzip.compress(b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <c>\r\nContent-Length: 50\r\n\r\ncut"))
    (tmp_path / "none.warc.gz").write_bytes(gzip.compress(b""))
    records = warc.read_archives(spark, str(tmp_path))
    by_id = {r.record_id: r for r in records.collect()}
    assert sorted(by_id) == ["<c>", "<i>", "<m>", "<q>", "<r>"]
    assert bytes(by_id["<r>"].payload) == b"\xff\x00WARC/1.0\r\n\xfe" and by_id["<r>"].fields["x-long"] == "a b"
    assert bytes(by_id["<c>"].payload) == b"cut" and not by_id["<c>"].complete
    captures = {r.response.record_id: r for r in warc.assemble_captures(records).collect()}
    assert captures["<r>"].request.record_id == "<q>" and captures["<r>"].metadata is None and captures["<c>"].request is None


def test_no_pages(spark, tmp_path):
    assert archive(spark, tmp_path, []).count() == 0
