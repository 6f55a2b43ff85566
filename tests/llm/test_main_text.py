"""Main text of made-up pages."""

from __future__ import annotations

import numpy as np

from admart.llm import main_text
from admart.llm.main_text import Stream, blocks_of, extract_main_text, repeated_words

FURNITURE = ('<head><title>T</title><style>p{}</style><script>var t="</p><article>";</script></head><body><nav><ul><li><a href="/x>">Menu</a>'
             '</li></ul></nav><!-- <article> --><div class="ad">Buy</div><header>Site</header>')


def text(page):
    return " ".join(b.text for b in blocks_of(page))


def test_articles():
    page = FURNITURE + ("<article><h1>A &amp; B</h1><p><b>bo</b>ld\n  text<br>next<p>un&quot;closed <div class='comments'><p>me too</p></div>"
                        "<aside>see also</aside>end &am</article><footer>&copy; x")
    assert text(page) == 'A & B bold text next un"closed end &am'
    assert all(b.article for b in blocks_of(page))
    assert text('<div class="ad">never closed<article>kept</article>') == "kept"
    assert text("") == "" and text("plain > text < 3") == "plain > text < 3"


def test_repeated_passages():
    rng = np.random.default_rng(4)
    streams = [Stream([f"w{w}" for w in rng.integers(0, 4, n)], rng.random(n) < 0.9) for n in rng.integers(0, 40, 12)]
    known = ["w0 w0 w0 w0", "w3 w2 w1 w0"]
    for (s, _), got in zip(streams, repeated_words(streams, 4, 3, known), strict=True):
        want = np.zeros(len(s), bool)
        for k in range(len(s) - 3):
            if " ".join(s[k:k + 4]) in known or sum(any(o[j:j + 4] == s[k:k + 4] and out[j:j + 4].all() for j in range(len(o))) for o, out in streams) >= 3:
                want[k:k + 4] = True
        assert got.tolist() == want.tolist()


def test_notices_go_from_articles_too(spark):
    """What stands around three articles goes everywhere on that host; what only articles share stays."""
    notice, shared = "we value your privacy and use cookies", "the council met on monday to vote again"
    page = lambda k, inside: f"<div>{notice}</div><article><p>start{k} {inside}</p><p>{shared}</p></article>"
    rows = [(k, "http://a.com", page(k, notice if k == 1 else "plain")) for k in range(4)] + [(9, "http://b.com", page(9, notice))]
    out = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert out == {0: f"start0 plain {shared}", 1: f"start1 {shared}", 2: f"start2 plain {shared}", 3: f"start3 plain {shared}", 9: f"start9 {notice} {shared}"}


def test_hosts(spark):
    line = "this site uses cookies to serve you better every day"
    rows = [(k, f"http://a.com/{k}", f"<body><div>{line}</div><div>page{k} tells{k} its{k} own{k} story{k}</div></body>") for k in range(5)]
    rows += [(9, "http://b.com/", f"<div>{line}</div>"), (10, None, None), (11, "http://a.com/x", ""),
             (12, "http://d.com/y", f"{FURNITURE}<article>{line}</article>"), (13, "http://c.com", "<p>" + "long " * 50_000)]
    df = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, text string")
    out = {r.page_id: r.text for r in extract_main_text(df).collect()}
    assert out == {**{k: f"page{k} tells{k} its{k} own{k} story{k}" for k in range(5)}, 9: line, 10: "", 11: "", 12: line, 13: ("long " * 50_000).strip()}
    assert extract_main_text(df.limit(0)).collect() == []


def test_large_hosts_count_passages_over_all_pages(spark, monkeypatch):
    rng = np.random.default_rng(6)
    lines = [" ".join(f"Line{k}w{j}" for j in range(8)) for k in range(30)]
    rows = [(k, f"http://{'ab'[k % 2]}.com/{k}", f"<div>{lines[rng.integers(30)]}</div><div>own{k} words{k}</div><div>{lines[rng.integers(30)]}</div>")
            for k in range(120)] + [(200, "http://a.com/", None), (201, "http://a.com/z", f"<article>{lines[0]}</article>")]
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    whole = sorted(map(tuple, extract_main_text(df).collect()))
    monkeypatch.setattr(main_text, "GROUP_PAGES", 5)
    assert sorted(map(tuple, extract_main_text(df).collect())) == whole
    assert 0 < sum(r[3] > 0 for r in whole)
