"""Web archives: written, looked up and read back. All pages are made up."""

import gzip
import hashlib

import pytest

from cardlake.llm import web_archives as web

SCHEMA = "page_id long, url string, html string, key string, digest string"  # with clashing names
LONG = "<p>text that many pages share, é</p>" * 4


def _pages(n):
    pages = [(i, f"https://www.s{i % 7}.example.com/{i}?q=1", LONG if i % 3 == 0 else f"<p>{i}</p>" * (i % 40), "", "") for i in range(n)]
    pages += [(n + i, "http://WWW.hot.example.com/", f"version {i} " * 20, "", "") for i in range(n // 3)]
    return pages


def _want(pages):
    found = []
    for page_id, _, html, *_ in pages:
        payload = (html or "").encode()
        same = [p for p, _, h, *_ in pages if h == html and p is not None]
        is_first = len(payload) < 100 or page_id is None or page_id == min(same)
        found.append((page_id, len(payload), hashlib.sha256(payload).hexdigest(), "response" if is_first else "revisit", None if is_first else min(same)))
    return sorted(found, key=str)


def _read(spark, path, urls):
    places = web.find_captures(spark, path, spark.createDataFrame([(u,) for u in urls], "url string"))
    rows = web.read_captures(path, places).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to").collect()
    return sorted(map(tuple, rows), key=str)


@pytest.fixture()
def small_parts(monkeypatch):
    for name, value in {"BLOCK_RECORDS": 5, "ARCHIVE_BYTES": 2_000, "READ_BYTES": 900, "GAP_BYTES": 50, "KEY_BYTES": 16}.items():
        monkeypatch.setattr(web, name, value)


def test_every_page_comes_back(spark, tmp_path, small_parts):
    pages = _pages(120)
    web.write_web_archives(spark.createDataFrame(pages, SCHEMA), str(tmp_path / "w"))
    assert _read(spark, str(tmp_path / "w"), [p[1] for p in pages]) == _want(pages)
    hot = [p for p in pages if "hot" in p[1]]  # more records than a block holds
    assert _read(spark, str(tmp_path / "w"), ["https://www.hot.example.com/", "http://nowhere.example.com/"]) == _want(hot)


def test_odd_pages(spark, tmp_path):
    pages = [(1, None, None, "", ""), (2, "no host", "", "", ""), (3, "http://a.example.com/x\r\ny: z", LONG, "", ""),
             (None, "http://b.example.com", LONG, "", ""), (5, "http://b.example.com", LONG, "", ""), (3, "http://b.example.com", "short", "", ""),
             (7, "http://u:p@c.example.com:80/é", "\r\n\r\n" * 30, "", ""), (8, "http://a.example.com/long", "é" * 5_000_000, "", "")]
    web.write_web_archives(spark.createDataFrame(pages, SCHEMA), str(tmp_path / "w"))
    assert _read(spark, str(tmp_path / "w"), [p[1] for p in pages]) == _want(pages)


def test_archives_are_plain_warc(spark, tmp_path):
    web.write_web_archives(spark.createDataFrame([(4, "http://a.example.com/", "<p>é</p>", "", "")], SCHEMA), str(tmp_path / "w"))
    (file,) = (tmp_path / "w" / "archives").glob("*.warc.gz")
    head, http, rest = gzip.decompress(file.read_bytes()).decode().split("\r\n\r\n", 2)
    assert head.startswith("WARC/1.1\r\nWARC-Type: response\r\n") and "WARC-Target-URI: http://a.example.com/" in head
    assert http.startswith("HTTP/1.1 200 OK") and rest == "<p>é</p>\r\n\r\n"


def test_no_page(spark, tmp_path):
    web.write_web_archives(spark.createDataFrame([], SCHEMA), str(tmp_path / "w"))
    assert _read(spark, str(tmp_path / "w"), ["http://a.example.com/"]) == []


def test_keys_put_a_site_together(spark):
    urls = ["https://user@WWW.Example.com:8080/a?b#c", "mailto:x", None, "http://example.com"]
    rows = spark.createDataFrame([(u,) for u in urls], "url string").select(web.url_key("url").alias("key")).collect()
    assert [r["key"] for r in rows] == ["com,example,www):8080/a?b#c", "mailto:x", "", "com,example)"]


def test_damage_is_noticed():
    record = web._record("response", 1, None, b"payload", hashlib.sha256(b"another").hexdigest(), None, "")
    with pytest.raises(ValueError, match="page 1"):
        web._parsed(record)
