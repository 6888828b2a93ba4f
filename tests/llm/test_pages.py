"""Page archives and address rules on small made-up pages."""

import base64
import hashlib

import pytest
import zstandard
from pyarrow.fs import FileSystem

from marquee.llm import url_filter, warc
from marquee.session import fresh_dir


@pytest.fixture()
def pages(spark):
    rows = [(3, "http://a.example/x?q=1#t", "<p>é</p>"), (1, "http://a.example/é y", "<p>é</p>"), (2, None, None), (5, "", ""),
            (7, "http://b.example/", "long " * 90_000), (8, "http://b.example/\n", "line\r\n\r\nline"), (None, "u", "<p>é</p>"), (1, "twice", "<p>é</p>")]
    return spark.createDataFrame([(*row, "x") for row in rows], "page_id long, url string, html string, record string").repartition(2)


def test_archives_round_trip(spark, pages, monkeypatch):
    index = warc.write_archives(pages, fresh_dir(spark, "test"), "2025-01-01T00:00:00Z").cache()
    records = warc.read_records(index).collect()
    assert sorted((r.record or "", r.url or "", r.type, r.refers_to or "") for r in records) == sorted([
        ("1", "http://a.example/é y", "response", ""), ("1", "twice", "response", ""), ("", "u", "revisit", "1"),
        ("3", "http://a.example/x?q=1#t", "revisit", "1"), ("2", "", "response", ""), ("5", "", "revisit", "2"),
        ("7", "http://b.example/", "response", ""), ("8", "http://b.example/\n", "response", "")])
    html = {str(row.page_id): (row.html or "").encode() for row in pages.collect() if row.page_id}
    for r in records:
        payload = html[r.record or "1"]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert r.payload is None if r.type == "revisit" else bytes(r.payload) == payload
    one = warc.read_records(index.where("record = '8'")).collect()
    assert [bytes(r.payload) for r in one] == [b"line\r\n\r\nline"]


def test_plain_readers_skip_the_seek_table(spark, pages):
    index = warc.write_archives(pages, fresh_dir(spark, "test"), "2025-01-01T00:00:00Z")
    for row in index.select("archive").distinct().collect():
        files, path = FileSystem.from_uri(row.archive)
        with files.open_input_file(path) as source:
            content = zstandard.ZstdDecompressor().stream_reader(source.read(), read_across_frames=True).read()
        assert content.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo") and content.endswith(b"\r\n\r\n")


RULES = [("com/", "allow"), ("bad.org/", "block"), ("good.bad.org/ok/", "allow"), ("bad.org/x/", "allow"), ("bad.org/x/", "block")]


def test_rules_and_aliases(spark):
    link = '<link href="%s" rel=canonical>'
    rows = [("http://BAD.org/a", ""), ("https://good.bad.org/ok/1?x", None), ("http://sub.bad.org", ""), ("http://bad.org/x/1", ""), (None, None),
            ("no address", ""), ("http://mirror.net/1", link % "http://bad.org/a"), ("http://mirror.net/2#part", '<META HTTP-EQUIV="refresh" content="0; url=/1">'),
            ("http://other.net/1", link % "http://bad.org/b"), ("http://shop.com/", link % "http://other.net/1"), ("http://free.net/", link % "there")]
    pages = spark.createDataFrame([(k, *row) for k, row in enumerate(rows)], "page_id long, url string, html string")
    got = {row.id: (row.host, row.path, row.rule, row.verdict) for row in url_filter.judge(pages, spark.createDataFrame(RULES, "rule string, verdict string")).collect()}
    assert got == {
        0: ("bad.org", "/a", "bad.org/", "block"), 1: ("good.bad.org", "/ok/1", "good.bad.org/ok/", "allow"), 2: ("sub.bad.org", "", None, "allow"),
        3: ("bad.org", "/x/1", "bad.org/x/", "allow"), 4: ("", "", None, "allow"), 5: ("", "", None, "allow"),
        6: ("mirror.net", "/1", None, "block"), 7: ("mirror.net", "/2", None, "block"), 8: ("other.net", "/1", None, "allow"),
        9: ("shop.com", "/", "com/", "allow"), 10: ("free.net", "/", None, "allow")}


def test_redirects_and_empty_pages(spark):
    rules = spark.createDataFrame(RULES, "rule string, verdict string")
    pages = spark.createDataFrame([(1, "http://a.net/", None)], "page_id long, url string, html string")
    moved = spark.createDataFrame([("http://A.net/#x", "http://b.net/"), ("http://b.net/", "http://bad.org/z"), (None, "x")], "source string, target string")
    assert [row.verdict for row in url_filter.judge(pages, rules, moved).collect()] == ["block"]
    assert url_filter.judge(pages.limit(0), rules).count() == 0
    assert warc.read_records(warc.write_archives(pages.limit(0), fresh_dir(spark, "test"), "2025-01-01T00:00:00Z")).count() == 0


@pytest.mark.parametrize(("target", "alias"), [
    ("https://bad.org", "https://bad.org/"), ("https://bad.org?q=1", "https://bad.org/?q=1"), ("../c", "http://a.net/c"), ("./c/.", "http://a.net/d/c/"), ("../../../c", "http://a.net/c"),
    ("?p=2", "http://a.net/d/page?p=2"), ("e/..", "http://a.net/d/"), ("//B.net/x", "http://b.net/x"), ("c?u=/../x", "http://a.net/d/c?u=/../x")])
def test_link_targets(spark, target, alias):
    page = spark.createDataFrame([("http://A.net/d/page?p=1#x", f'<!-- <link rel="canonical" href="/no"> --><link rel="canonical" href="{target}">')], "url string, html string")
    assert [tuple(row) for row in url_filter.alias_links(page).collect()] == [("http://a.net/d/page?p=1", alias)]


def test_an_alias_without_a_path_is_blocked(spark):
    pages = spark.createDataFrame([(1, "http://m.net/1", '<link rel=canonical href="https://bad.org">'), (2, "http://m.net/2", '<!--<link rel=canonical href="https://bad.org/">')],
                                  "page_id long, url string, html string")
    rules = spark.createDataFrame(RULES, "rule string, verdict string")
    assert {row.id: row.verdict for row in url_filter.judge(pages, rules).collect()} == {1: "block", 2: "allow"}


def test_archived_addresses_come_back_unchanged(spark):
    urls = ["http://x.org/a%2Fb%20c", "http://x.org/a b", "http://x.org/é%C3%A9", " \r\nx: y ", "", "%", '"\\u0041"']
    pages = spark.createDataFrame([(k, url, "x") for k, url in enumerate(urls)], "page_id long, url string, html string")
    records = warc.read_records(warc.write_archives(pages, fresh_dir(spark, "test"), "2025-01-01T00:00:00Z")).collect()
    assert {int(r.record): r.url for r in records} == dict(enumerate(urls))
