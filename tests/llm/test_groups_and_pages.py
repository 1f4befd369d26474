"""Near duplicates against comparisons of all pairs, and operators on pages."""

import datetime
import gzip
import random
import time
import zlib
from collections import Counter

import numpy as np

from moodlens.llm import near_copies, url_lists, vectors, warc


def roots(ids, linked):
    root = {i: i for i in ids}
    for _ in ids:
        for a, b in linked:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_near_texts(spark):
    r = random.Random(5)
    texts = [None, "", "a b", "a b", "a b c"]
    for _ in range(6):
        base = [str(r.randint(0, 999)) for _ in range(120)]
        texts += [" ".join(w if r.random() > share else "new" for w in base) for share in (0, 0, .01, .02, .03, .05)]
    bags = [Counter(tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))) if (w := (t or "").split()) else Counter([()])
            for t in texts]
    like = [(i, j) for i in range(len(texts)) for j in range(i)
            if sum((bags[i] & bags[j]).values()) >= .8 * sum((bags[i] | bags[j]).values())]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, bucket string")
    got = {x["doc_id"]: x for x in near_copies.near_copies(docs.union(docs.limit(3))).collect()}
    assert {i: x["class_id"] for i, x in got.items()} == roots(range(len(texts)), like)
    assert near_copies.near_copies(docs.limit(0)).count() == 0


def test_signatures_are_unbiased():
    text = np.zeros(200, np.int64)
    keys = np.arange(1, 201, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    counts = np.random.default_rng(2).integers(1, 9, (2, 200))
    found = []
    for salt in range(40):
        a, b = (near_copies.signatures(1, text, keys + np.uint64(salt), c) for c in counts)
        found.append((a == b).mean())
    assert abs(np.mean(found) - np.minimum(*counts).sum() / np.maximum(*counts).sum()) < 0.02


def test_near_vectors(spark, monkeypatch):
    monkeypatch.setattr(vectors, "TILE", 40)
    r = np.random.default_rng(3)
    base = r.standard_normal((30, 16))
    rows = [(i, [float(x) for x in base[i % 30] + r.standard_normal(16) * .35]) for i in range(150)]
    rows += [(200, None), (201, [0.0] * 16), (202, [float("nan")] * 16), (203, [None] * 16), (204, [1.0, 2.0]), (205, [2.0, 4.0])]
    x = np.array([v for _, v in rows[:150]])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    linked = [(i, j) for i, j in zip(*np.nonzero(x @ x.T >= .9)) if i != j] + [(204, 205), (205, 204)]
    got = {v["vec_id"]: v for v in vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    counts = Counter(i for i, _ in linked)
    assert {i: v["n_links"] for i, v in got.items()} == {i: counts[i] for i, _ in rows}
    assert {i: v["component_id"] for i, v in got.items()} == roots([i for i, _ in rows], linked)
    assert vectors.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>")).count() == 0


def test_repeated_vector_ids(spark):
    rows = [(7, [1.0, 0.0]), (7, [2.0, 0.0]), (7, [0.0, 1.0]), (8, [3.0, 0.0]), (9, [0.0, 5.0]), (None, [1.0, 0.0])]
    got = vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted((v["vec_id"] or 0, v["n_links"], v["component_id"], v["kept"]) for v in got) == [
        (0, 0, None, True), *[(7, 2, 7, True)] * 3, (8, 1, 7, False), (9, 1, 7, False)]


def test_pairs_that_codes_leave_open():
    r = np.random.default_rng(4)
    x = r.standard_normal((60, 32)) * .4 + r.standard_normal(32)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    unsure = np.zeros((60, 60), bool)
    found = {p for i, j in vectors.linked_by_codes(vectors.quantised(x), vectors.quantised(x), .9, unsure) for p in zip(i, j)}
    near = set(zip(*np.nonzero(x @ x.T >= .9)))
    assert unsure.any() and found < near and near - found <= set(zip(*np.nonzero(unsure)))
    assert near == found | {p for i, j in vectors.linked_exactly(x, x, unsure, .9) for p in zip(i, j)}


def test_lists_apply_as_of_the_fetch(spark):
    day = lambda n: datetime.date(2026, 1, n)
    entries = spark.createDataFrame(
        [("Example.com", day(5), True, "spam"), ("example.com", day(10), False, None), ("a.example.com", day(8), True, "adult"),
         (None, day(1), True, "x"), ("b.org", None, True, "x")], "entry string, changed_on date, listed boolean, category string")
    visits = [("http://u:p@www.EXAMPLE.com:80/x", 4), ("http://www.example.com", 5), ("http://example.com./", 9), ("http://example.com", 10),
              ("https://a.example.com?q", 9), ("http://a.example.com", 20), ("http://notexample.com", 6), ("no url", 6), (None, 6)]
    captures = spark.createDataFrame([(i, u, datetime.datetime(2026, 1, d)) for i, (u, d) in enumerate(visits)],
                                     "page_id long, url string, fetched_at timestamp")
    got = {r["page_id"]: r["category"] for r in url_lists.filter_captures(captures, entries).collect()}
    assert [got[i] for i in range(9)] == [None, "spam", "spam", None, "adult", "adult", None, None, None]
    assert url_lists.filter_captures(captures.limit(0), entries).count() == 0


def test_derived_records_read_back(spark):
    page = "<head><title>t</title></head><p>One &amp; two<script>x</script></p><!-- no --><div>three</div>"
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nX-A: b\r\n\r\n{page}".encode()
    rows = [("<urn:1>", "http://a", "2026-01-01T00:00:00Z", None, bytearray(block)), (None, None, None, "sha1:X", None)]
    got = warc.derive_records(spark.createDataFrame(
        rows, "record_id string, target_uri string, date string, payload_digest string, block binary")).collect()
    assert [r["warc_type"] for r in got] == ["metadata", "conversion", "metadata"]
    for record in got:
        head, _, body = bytes(record["record"]).partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        body = body[:int(fields["Content-Length"])]
        assert fields["WARC-Block-Digest"] == warc.digest(body) and fields.get("WARC-Refers-To") == record["refers_to"]
    assert body == b"source-payload-digest: sha1:X\r\nsource-length: 0\r\n"
    assert bytes(got[1]["record"]).endswith(b"\r\n\r\nOne & two\nthree\r\n\r\n")
    assert f"source-payload-digest: {warc.digest(page.encode())}".encode() in bytes(got[0]["record"])


def test_repeated_headers_are_all_kept():
    # Made up for the test: a response that sets two cookies.
    block = b"HTTP/1.1 200 OK\r\nSet-Cookie: a=1\r\nContent-Type: image/png\r\nSet-Cookie: b=2\r\n\r\nx"
    source = {"record_id": "<urn:x>", "target_uri": "http://a.example/", "date": None, "payload_digest": None, "block": block}
    (made,) = warc.derive(source)
    assert b"source-set-cookie: a=1\r\n" in made["record"] and b"source-set-cookie: b=2\r\n" in made["record"]


def test_encoded_bodies_give_their_text():
    # Made up for the test: one page as servers send it, whole or broken.
    page = b"<p>one</p><p>two " + b"x" * 100_000 + b"</p>"
    chunks = lambda body: b"".join(b"%x;a=b\r\n%s\r\n" % (len(body[i:i + 999]), body[i:i + 999]) for i in range(0, len(body), 999))
    members = gzip.compress(page[:50]) + gzip.compress(page[50:])
    raw = zlib.compress(page)[2:-4]
    for fields, body in [
            ("Transfer-Encoding: chunked", chunks(page) + b"0\r\n\r\n"), ("Transfer-Encoding: chunked", page),
            ("Content-Encoding: gzip", members), ("Content-Encoding: gzip", page), ("Content-Encoding: deflate", zlib.compress(page)),
            ("Content-Encoding: deflate", raw),
            ("Content-Encoding: gzip\r\nTransfer-Encoding: chunked", chunks(members) + b"0\r\n\r\n")]:
        headers, payload = warc.parse_http(b"HTTP/1.1 200 OK\r\n" + fields.encode() + b"\r\n\r\n" + body)
        assert warc.content(dict(headers), payload) == page
    assert warc.content({"content-encoding": "br"}, page) is None
    for first in range(32, 127):  # plain text, though its header says otherwise
        assert warc.inflated(text := bytes([first]) + b" plain words, and some more of them") == text
    assert page.startswith(warc.inflated(gzip.compress(page)[:-60])) and warc.inflated(b"") == b""


def test_time_follows_the_length_of_broken_pages():
    # Made up for the test: pages of a megabyte whose parts have no end.
    for part in ("<script ", "<!-- ", "<p", "<x", "<script><!--", "<style>a</style"):
        begin = time.process_time()
        warc.page_text("<b>seen</b>" + part * (1_000_000 // len(part)))
        assert time.process_time() - begin < 2
    assert warc.page_text("a<SCRIPT>x</script >b<!-- <script> -->c<style>d") == "abcd"


def test_derived_records_of_no_responses(spark):
    none = spark.createDataFrame([], "record_id string, target_uri string, date string, payload_digest string, block binary")
    assert warc.derive_records(none).count() == 0
