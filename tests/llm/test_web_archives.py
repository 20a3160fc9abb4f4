"""Web archives: exact round trip, damaged files, and the order of the index.  All pages are made up for the test."""

import gzip
import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from lexigraph.llm import web_archives as W

LONG = "<p>same page</p>\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n" * 3


def test_pages_come_back_whole(spark, tmp_path):
    pages = [
        (4, "http://a.example/x", LONG), (2, "http://b.example/y z\r\n", LONG), (9, None, LONG), (2, "http://c.example", LONG),
        (5, "http://a.example", "short"), (6, "http://a.example", "short"), (7, "http://a.example", None), (8, "http://d.example", "\r\n\r\né"),
        (None, "http://a.example", LONG), (None, "http://a.example", "no id " * 30), (None, "http://a.example", "no id " * 30)]
    df = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, digest string")
    W.write_archives(df.repartition(3), f"{tmp_path}/a")
    found = W.read_archives(spark, f"{tmp_path}/a").withColumn("id", W.record_key(F.col("record_id")).cast("long")).withColumn("of", W.record_key(F.col("refers_to")).cast("long"))
    key = lambda r: (r[0] or 0, r[1], r[2], r[3] or 0)
    got = sorted(((r["id"], r["payload_digest"], r["record_type"], r["of"], r["payload_bytes"]) for r in found.collect()), key=key)
    want = []
    for i, _, html in pages:
        raw = (html or "").encode()
        revisit = html == LONG and i != 2
        want.append((i, sha256(raw).hexdigest(), "revisit" if revisit else "response", 2 if revisit else None, len(raw)))
    assert got == sorted(want, key=key)
    assert {bytes(r["payload"]) for r in found.where("record_type = 'response'").collect()} == {(p[2] or "").encode() for p in pages}
    assert found.where("url like '%b.example%'").first()["url"] == "http://b.example/y%20z%20%20"


def test_one_damaged_record_harms_no_other(spark, tmp_path):
    def record(name, body, length=None):
        block = b"HTTP/1.1 200 OK\r\n\r\n" + body
        return b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <%s>\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (name, length or len(block), block)

    good = [record(b"urn:capture:%d" % i, b"body %d" % i) for i in range(4)]
    info = b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
    (tmp_path / "one.warc").write_bytes(info + good[0] + record(b"urn:capture:bad", b"x", 10_000) + good[1] + record(b"urn:capture:bad", b"x").replace(b"Length", b"Size") + good[2] + good[3][:-9])
    (tmp_path / "two.warc.gz").write_bytes(b"".join(gzip.compress(g) for g in good))
    (tmp_path / "none.warc").write_bytes(b"")
    names = [W._RECORD_NAME + f":{i}" for i in (0, 0, 1, 1, 2, 2, 3)]
    assert sorted(r["record_id"] for r in W.read_archives(spark, str(tmp_path)).collect()) == names


@pytest.mark.parametrize("k", range(9))
def test_runs_merge_in_order(k):
    rng = random.Random(k)
    for _ in range(30):
        runs = [sorted(rng.choices(range(20), k=rng.randrange(9))) for _ in range(k)]
        assert [runs[r][i] for r, i in W.merge_runs(runs)] == sorted(x for run in runs for x in run)


def test_index_is_one_ordered_history(spark, monkeypatch):
    monkeypatch.setattr(W, "RUN_ROWS", 50)
    rng = random.Random(4)
    rows = [(f"f{i % 7}", i, "http://hot.example/" if i % 3 else f"http://h{rng.randrange(20)}.example/", None if i % 50 == 0 else f"2024-01-{rng.randrange(1, 29):02d}") for i in range(900)]
    table = spark.createDataFrame(rows, "archive string, offset long, url string, day string").withColumn("captured_at", F.col("day").cast("timestamp")).repartition(5)
    index = W.capture_index(table, range_rows=200)
    got = [(r["url_key"], r["day"] or "", r["archive"], r["offset"]) for r in index.orderBy("index_part", "index_row").collect()]
    assert got == sorted(got) and len(got) == 900
    assert index.groupBy("index_part").count().agg(F.max("count")).first()[0] < 500
    assert W.capture_index(table.limit(0)).count() == 0


def test_url_keys(spark):
    cases = {
        "HTTP://www.Example.com:80/A?b=1#top": "com,example)/a?b=1", "https://user@m.example.org": "org,example,m)/", "example.net:8080/x": "net,example:8080)/x",
        "//a.b/c": "b,a)/c", None: "", "": ")/", "http://a.b?q": "b,a)/?q"}
    df = spark.createDataFrame([(u,) for u in cases], "url string")
    assert {r[0]: r[1] for r in df.select("url", W.url_key(F.col("url"))).collect()} == cases


def test_empty_table(spark, tmp_path):
    W.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{tmp_path}/none")
    assert W.read_archives(spark, f"{tmp_path}/none").count() == 0
