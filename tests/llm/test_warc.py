"""WARC archives: round trip of made-up pages, order of the index, and the merge of runs."""

from __future__ import annotations

import gzip
import hashlib
import random

import pytest
from pyspark.sql import functions as F

from rinkcast.llm import jobs, warc

SCHEMA = "page_id long, url string, html string, id string, content string, archive string"
BIG = "<p>é</p>" * 400


def test_runs_merge_into_one_order():
    draw = random.Random(2)
    for k in (0, 1, 2, 3, 7, 16):
        runs = [sorted(str(draw.randrange(50)) for _ in range(draw.randrange(20))) for _ in range(k)]
        assert list(warc.merged([iter(r) for r in runs])) == sorted(x for r in runs for x in r)


@pytest.mark.parametrize("url, key", [
    ("https://www.Example.org:443/A?b=1", "org,example)/a?b=1"), ("http://a.b:81", "b,a:81)/"), (None, ""), ("no url", "no%20url"),
    ("http://[bad", "http://[bad"), ("http://x/a b\n", "x)/a%20b")])
def test_url_keys_put_sites_together(url, key):
    assert warc.url_key(url) == key


def test_pages_come_back_from_their_archives(spark, tmp_path):
    rows = [(1, "http://b.org/", BIG), (2, "http://a.org/2", BIG), (3, "http://a.org/1", None), (4, None, ""), (5, "http://a.org/1", "x\r\n\r\ny"),
            (6, "http://a.org/1", "x\r\n\r\ny"), (None, "u\r\nv", BIG), (7, "http://c.org", "z" * 3_000_000), (8, "http://c.org", "z" * 999), (9, "", "z" * 999)]
    pages = spark.createDataFrame([(*r, "x", "x", "x") for r in rows], SCHEMA).repartition(3)
    archives = warc.write_archives(pages, str(tmp_path), captured_at=F.timestamp_seconds(F.lit(86400) - F.col("page_id")))
    index = warc.capture_index(archives).collect()
    got = {r.id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to, r.intact) for r in index}
    for page_id, _, html in rows:
        data = (html or "").encode()
        kind = ("revisit", 2) if html == BIG and page_id != 2 else ("response", None)
        assert got[page_id] == (len(data), hashlib.sha1(data).hexdigest(), *kind, True)
    ordered = sorted(index, key=lambda r: r.place)
    assert len({r.place for r in index}) == len(rows)
    assert [(r.url_key, r.captured_at) for r in ordered] == sorted((r.url_key, r.captured_at or "") for r in index)
    assert [r.id for r in ordered if r.url_key == "org,a)/1"] == [6, 5, 3]
    one = next(r for r in index if r.id == 5)
    with open(one.archive, "rb") as file:
        file.seek(one.offset)
        record = gzip.decompress(file.read(one.length))
    assert record.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n") and record.endswith(b"\r\n\r\nx\r\n\r\ny\r\n\r\n")


def test_many_runs_and_ranges_give_the_same_order(spark, tmp_path, monkeypatch):
    pages = spark.range(900).select(F.col("id").alias("page_id"), F.when(F.col("id") % 3 > 0, F.concat(F.lit("http://h/"), F.col("id") % 50))
                                    .otherwise("http://hot/").alias("url"), F.lit("text").alias("html")).repartition(6)
    archives = warc.write_archives(pages, str(tmp_path), captured_at=F.timestamp_seconds("page_id"))
    whole = [tuple(r)[1:] for r in warc.capture_index(archives).orderBy("place").collect()]
    runs = spark.createDataFrame([(run, 0, sorted(f"{draw:04} {run}" for draw in range(run, 900, 7))) for run in range(7)], warc.BLOCKS)
    monkeypatch.setattr(warc, "RANGE_LINES", 100)
    monkeypatch.setattr(warc, "SAMPLES_PER_RANGE", 1)
    parts = warc._merge_groups(runs, 1, 900, 7)
    lines = [line for r in parts.orderBy("place").collect() for line in r.lines]
    assert parts.select(F.shiftright("place", 32)).distinct().count() > 1
    assert lines == sorted(f"{i:04} {i % 7}" for i in range(900))
    assert [(r[0], r[1]) for r in whole] == sorted((r[0], r[1]) for r in whole) and len(whole) == 900


def test_no_pages_give_no_captures(spark, tmp_path):
    assert warc.capture_index(warc.write_archives(spark.createDataFrame([], SCHEMA), str(tmp_path))).collect() == []


def test_job_returns_every_page(spark, sf001):
    pages = spark.read.parquet(f"{sf001}/pages.parquet")
    made = jobs.archived_pages(spark, sf001)
    joined = made.join(pages, "page_id").where((F.octet_length("html") == F.col("payload_bytes")) & (F.sha1("html") == F.col("payload_digest")))
    assert joined.count() == pages.count() == made.count()
