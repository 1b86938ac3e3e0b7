"""Archives, text extraction and vector search on small made-up rows."""

import hashlib
import re

import numpy as np
import pytest

from reelflow.llm.extract import main_text
from reelflow.llm.queries import revisits
from reelflow.llm.topk import search, whole_vectors
from reelflow.llm.warc import read_archives, write_archives


def test_archives_round_trip_with_revisits(spark, scratch):
    long, other = b"<p>" + b"same " * 40, b"\r\n\r\nWARC/1.1\r\n" * 2000
    rows = [(1, "http://a/\r\nx: y", long), (2, "http://b/é", long), (3, None, b""), (4, "", b"short"), (5, "", b"short"),
            (6, "u", other), (None, "u", long)]
    pages = spark.createDataFrame(rows, "page_id long, url string, payload binary")
    write_archives(revisits(pages), scratch)
    found = {r.record_id: r for r in read_archives(spark, scratch).collect()}
    assert len(found) == 7
    for page_id, _, payload in rows[:-1]:
        r = found[f"urn:page:{page_id}"]
        assert (r.payload_digest, r.payload_bytes) == (hashlib.sha256(payload).hexdigest(), len(payload))
        assert (r.record_type, r.refers_to) == (("revisit", "urn:page:1") if page_id == 2 else ("response", None))
        assert r.payload == (None if page_id == 2 else payload)
    only = read_archives(spark, scratch, "record_id string, record_type string").where("record_type = 'revisit'")
    assert only.count() == 2


def test_empty_archives(spark, scratch):
    write_archives(revisits(spark.createDataFrame([], "page_id long, url string, payload binary")), scratch)
    assert read_archives(spark, scratch).count() == 0


LONG = "A long paragraph, with many words in it, that goes on and on. " * 5 + "End."


@pytest.mark.parametrize("page, text", [
    (None, ""), ("", ""), ("plain &amp;amp; text", "plain &amp; text"),
    ("<title>T</title><nav>Menu, with. marks!</nav><article><header><h1>Head</h1></header><p>One,\n two.<br>x<p>Three"
     "<ul><li>a<li>b</ul><div class='comments'>me first</div></article><footer>f</footer>", "Head\nOne, two. x\nThree\na\nb"),
    ("<body><div id=menu><ul><li><a href=x>Home</a><li><a href=y>More</a></ul></div><div class=text><p>A long text, with marks."
     " It goes on, and on.</p><p>Short.</p></div><div class='cookie-notice'>We use cookies, you know.</div></body>",
     "A long text, with marks. It goes on, and on.\nShort."),
    ("<p>a <b>bold<p>next</b> 1 < 2 <!-- no --> <script>var t='</p>';</script>end", "a bold\nnext 1 < 2 end"),
    *((f"<body>{a}<article><p>{LONG}</p><table><tr><td>Cell<td>7</table><ul><li>One<ul><li>Two</ul></ul></article>{b}",
       f"{LONG}\nCell\n7\nOne\nTwo") for a, b in (("", ""), ("<div class='content has-sidebar'>", "</div>"), ("<form>", "</form>"))),
    (f"<form id=f><div class=menu>Home, more</div><div class='widget-page'><p>{LONG}</p></div></form>", LONG),
    ("<article><form><input value='x'>name</form><aside>ad</aside></article>", ""),
])
def test_main_text(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize("name, stays", [
    *((x, True) for x in ("social-history", "related-work", "share-prices", "search-results", "hidden-gems", "alert", "intro")),
    *((x, False) for x in ("comments", "reader-comments", "menu", "cookie-notice", "google-ads", "sidebar left")),
])
def test_class_names_drop_no_article_text(name, stays):
    page = f"<article><p>{LONG}</p><section class='{name}'><h2>Head</h2><p>{LONG}</p></section></article>"
    assert main_text(page) == (f"{LONG}\nHead\n{LONG}" if stays else LONG)


@pytest.mark.parametrize("name", ["social", "related-posts", "share", "search", "alert", "widget"])
def test_short_parts_beside_the_article_go(name):
    beside = f"<div class='{name}'><p>Tell your friends.</p><a href=x>One of many other articles, with a long title</a></div>"
    assert main_text(f"<body><div><p>{LONG}</p><p>{LONG}</p></div>{beside}</body>") == f"{LONG}\n{LONG}"


def test_later_archives_join_the_earlier_ones(spark, scratch):
    for page_id in (1, 2):
        write_archives(revisits(spark.createDataFrame([(page_id, "u", b"x")], "page_id long, url string, payload binary")), scratch)
    found = read_archives(spark, scratch).collect()
    assert sorted(r.record_id for r in found) == ["urn:page:1", "urn:page:2"]
    assert all(re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", r.warc_date) for r in found)


def test_equal_rows_become_one_response(spark):
    rows = [(1, "u", b"x" * 100)] * 3 + [(2, "v", b"x" * 100)]
    found = revisits(spark.createDataFrame(rows, "page_id long, url string, payload binary")).collect()
    assert sorted((r.record_id, r.record_type) for r in found) == [("urn:page:1", "response")] * 3 + [("urn:page:2", "revisit")]


def test_search_equals_all_products(spark):
    rng = np.random.default_rng(9)
    vectors = np.where(rng.random((300, 12)) < 0.5, 0, rng.normal(0, 0.1, (300, 12)))
    rows = [(i, [float(np.float32(x)) for x in v]) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [None] * 12), (902, [float("nan")] * 12), (903, [float("inf")] * 12), (None, rows[0][1])]
    table = whole_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>"))
    found = search(table.where("vec_id % 20 = 0"), table.repartition(4), 20).collect()
    whole = np.floor(64 * np.array([v for _, v in rows])).astype(int)
    expected = []
    for q in range(0, 300, 20):
        scores = whole @ whole[q]
        best = sorted((-s, i) for i, s in enumerate(scores.tolist()) if i != q)[:20]
        expected += [(q, k, i, -s) for k, (s, i) in enumerate(best, 1)]
    assert sorted(tuple(r) for r in found) == expected
    assert search(table.limit(0), table).count() == 0
