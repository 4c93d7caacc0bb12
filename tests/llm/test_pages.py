"""Main text, address verdicts and archive records on hand-written pages."""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import time
import zlib

import zstandard

from sweepforge.llm import extraction, urls, warc

PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var a = "</p><p>no";</script></head><body>
<nav><ul><li><a href="/a">Home</a></ul></nav>%s<footer>&copy; 2026 Somebody somewhere</footer></body></html>"""
ARTICLE = """<h1>A &amp; B</h1><p>First <b>bold</b>
  line<br>on.<p>Second &eacute;.<div class="ad">Buy this now</div><p>Last one here</p>"""
TEXT = "A & B\nFirst bold line on.\nSecond é.\nLast one here"


def test_main_text(spark):
    pages = [(i, "u", PAGE % f"<article>{ARTICLE}</article>", "x") for i in range(60)]
    pages += [(100, "u", PAGE % f'<div id="content">{ARTICLE}</div><div class="comments"><p>I disagree with all of this</p></div>', "x"),
              (101, None, None, "x"), (102, "u", "", "x"), (103, "u", "plain words", "x"), (104, "u", PAGE % "", "x"),
              (105, "u", PAGE % ("<article><p>" + "long " * 100_000), "x")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string, text string")
    out = {r.page_id: (r.text, r.n_chars) for r in extraction.main_text_report(table).collect()}
    assert {out[i] for i in range(60)} == {(TEXT, len(TEXT))} and out[100][0] == TEXT
    assert [out[i][0] for i in (101, 102, 103, 104)] == ["", "", "plain words", ""]
    assert out[105][1] == 499_999
    assert extraction.main_text_report(table.limit(0)).count() == 0


def test_names_of_inline_elements_and_parts_of_names():
    page = PAGE % """<div class="page has-sidebar"><div class="post-header"><h1>Title</h1></div><p>One two <span class="advert">Buy <b>this</b> now</span> three
        <a class="link" href="/x">four</a>.</p><div class="ad-box">Buy more</div><div id="user_comments"><p>I disagree</p></div><p>Five six</p></div>
        <div class="cookie-banner">We use them</div><div class="sidebar-left"><p>Other things</p></div>"""
    assert extraction.main_text(page, {}) == "Title\nOne two three four.\nFive six"


def test_broken_pages_take_linear_time():
    pages = ["<a " * 350_000, "<p>Text" + "<a " * 350_000, "<script>" * 130_000, "<!--" * 250_000, "<a \"" * 250_000 + ">", "<head>" * 170_000, "<title " * 150_000, "<" * 1_000_000]
    for page in pages:
        begin = time.process_time()
        extraction.main_text(page, {})
        list(warc.derive("<r>", "u", "d", page.encode()))
        assert time.process_time() - begin < 2


def test_plain_text_keeps_what_is_no_tag():
    assert warc.plain_text("<p>if a < b then stop. More words here</p><p>Next <b>one</b></p>") == "if a < b then stop. More words here\nNext one"
    assert warc.plain_text("<head><title>T</title><body>1 <2 <3") == "1 <2 <3"


def test_encoded_bodies_are_decoded():
    html = ("<p>Grüße " + "and more " * 50).encode()
    chunked = b"".join(b"%x;x=y\r\n%s\r\n" % (len(c), c) for c in (html[:7], html[7:100], html[100:])) + b"0\r\n\r\n"
    raw = zlib.compressobj(wbits=-15)
    cases = [("Content-Encoding: gzip", gzip.compress(html)), ("Content-Encoding: deflate", zlib.compress(html)), ("Content-Encoding: deflate", raw.compress(html) + raw.flush()),
             ("Content-Encoding: zstd", zstandard.compress(html)), ("Transfer-Encoding: chunked", chunked), ("Content-Encoding: gzip", html), ("Transfer-Encoding: chunked", html)]
    for header, body in cases:
        meta, text = warc.derive("<r>", "u", "d", f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n{header}\r\n\r\n".encode() + body)
        assert text[-1] == ("Grüße " + "and more " * 50).strip() and text[6] == meta[6] == warc.digest(body)
    assert len(list(warc.derive("<r>", "u", "d", b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nContent-Encoding: br\r\n\r\n\x01\x02"))) == 1


def test_addresses(spark):
    cases = {
        "http://A.Example.NET/en/1?x=1": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "http://a.example.net/de/1": ("a.example.net", "/de/1", "net/", "block"),
        "http://badexample.com/de/": ("badexample.com", "/de/", None, None),
        "https://example.com/de/1#t": ("example.com", "/de/1", "example.com/de/", "block"),
        "https://x.org/fr/": ("x.org", "/fr/", "org/fr/", "allow"),
        "https://x.net?a=/b": ("x.net", "", None, None),
        "x.net/a": ("", "", None, None), None: ("", "", None, None), "": ("", "", None, None),
    }
    rows = spark.createDataFrame([(i, u, "x") for i, u in enumerate([*cases] * 3)], "page_id long, url string, host string")
    out = urls.judge(rows).collect()
    assert len(out) == 3 * len(cases)
    for r in out:
        host, path, rule, verdict = [*cases.values()][r.page_id % len(cases)]
        assert (r.host, r.path, r.rule) == (host, path, rule) and r.verdict in ([verdict] if verdict else ["allow", "block"])
    assert urls.judge(rows.limit(0)).count() == 0
    assert {r.verdict for r in urls.judge(rows.where("page_id = 2")).collect()} == {"allow"}


def test_addresses_without_a_rule_are_judged_by_their_look(spark):
    # Made-up addresses.
    word = lambda i: "".join("abcdefghij"[int(d)] for d in str(1000 + i))
    spam = [f"http://win-777-{i}.s{word(i)}.biz/a" for i in range(200)]
    alike = [f"http://win-777-{i}.s{word(i)}.zib/a" for i in range(0, 200, 20)]
    plain = [f"http://{word(i)}.t{word(i)}.zib/a" for i in range(200)]
    domain = [f"http://{word(i)}.example.com/{'de' if i % 5 == 0 else 'en'}/a" for i in range(200)]
    addresses = [*spam, *alike, *plain, *domain]
    table = spark.createDataFrame([*enumerate(addresses)], "page_id long, url string")
    out = {addresses[r.page_id]: r.verdict for r in urls.judge(table, rules={"biz/": "block", "example.com/de/": "block"}).collect()}
    assert {out[u] for u in [*spam, *alike]} == {"block"} and {out[u] for u in plain} == {"allow"}
    assert all(out[u] == ("block" if "/de/" in u else "allow") for u in domain)


def test_archive_records(spark):
    body = "<html><title>Ü &lt;1&gt;</title><a href='/x?a&amp;b'>Go</a><p>Grüße".encode("latin-1")
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html;\r\n charset=latin-1\r\nX: y\r\n\r\n" + body
    image = b"HTTP/1.1 200 OK\r\nContent-Type: image/png\r\n\r\n\x89PNG"
    rows = [("<r1>", "http://a/", "2026-01-01T00:00:00Z", http, 1), ("<r2>", "http://b/", None, image, 1), ("<r3>", None, None, None, 1)]
    table = spark.createDataFrame(rows, "record_id string, target_uri string, date string, http binary, block int")
    out = {(r.refers_to, r.record_type): r for r in warc.derive_records(table).collect()}
    assert set(out) == {("<r1>", "metadata"), ("<r1>", "conversion"), ("<r2>", "metadata"), ("<r3>", "metadata"), ("<r3>", "conversion")}
    text, meta = out["<r1>", "conversion"], json.loads(out["<r1>", "metadata"].block)
    assert text.block == "Ü <1>Go\nGrüße" and text.headers["WARC-Concurrent-To"] == out["<r1>", "metadata"].record_id
    assert meta["title"] == "Ü <1>" and meta["links"] == ["/x?a&b"] and ["X", "y"] in meta["headers"]
    sha = lambda b: "sha1:" + base64.b32encode(hashlib.sha1(b).digest()).decode()
    assert text.payload_digest == meta["payload-digest"] == sha(body) and text.block_digest == sha(text.block.encode())
    assert warc.derive_records(table.limit(0)).count() == 0
