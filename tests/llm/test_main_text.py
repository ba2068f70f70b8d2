"""Main text of pages that the tests make up."""

from __future__ import annotations

from martkit.llm.main_text import extract_main_text, main_text

LONG = "A sentence with quite a few words that tells something about the matter at hand. " * 2
FRAME = (
    "<!DOCTYPE html><html><head><title>Title</title><style>p{{}}</style><script>var t='</p>';</script></head><body>"
    '<header>Site name</header><nav><ul><li><a href="/a">Menu</a></li></ul></nav><!-- note --><div class="ad">Buy</div>'
    '{}<aside>Elsewhere</aside><section id="comments"><p>I agree with all of it, and more. {}</p></section>'
    '<form><label>Mail</label></form><div class="cookie-notice">We store things.</div><footer>&copy; us</footer>'
)


def test_marked_article_is_kept_whole():
    article = f"<article><h1>On &lt;b&gt;</h1><p><b>Short.<br><p>{LONG}</p><div class=ad>Buy</div><p>End\n &amp; out.</article>"
    assert main_text(FRAME.format(article, LONG)).split("\n") == ["On <b>", "Short.", LONG.strip(), "End & out."]


def test_article_is_found_by_its_lines_where_nothing_marks_it():
    page = f"<div>Unmarked advert</div><div class='has-sidebar'><h2>Head</h2><p>{LONG}</p><p>So.</p></div><div>Imprint</div>"
    assert main_text(FRAME.format(page, LONG)).split("\n") == ["Head", LONG.strip(), "So."]


def test_unmarked_menus_are_flat():
    menu = "<div><ul>" + "<li><a href='/x'>A long enough name of a page</a></li>" * 9 + "</ul></div>"
    assert main_text(f"{menu}<div><p>{LONG}</p></div>{menu}") == LONG.strip()


def test_odd_pages():
    assert [main_text(t) for t in (None, "", " ", "<div>", "<!-- open", "<script>x")] == [""] * 6
    assert main_text("only text, 1 < 2") == "only text, 1 < 2"
    assert main_text("<p>" + "word " * 50_000) == ("word " * 50_000).strip()


def test_one_row_per_page(spark):
    schema = "page_id long, url string, html string, text string, _html int"
    rows = [(1, "u", "<p>é one</p><p>two", "x", 1), (1, "u", "<p>é one</p><p>two", "x", 1), (None, None, None, None, None)]
    got = extract_main_text(spark.createDataFrame(rows, schema))
    assert got.columns == ["page_id", "url", "text", "n_chars"]
    assert sorted(map(tuple, got.collect()), key=str) == [(1, "u", "é one\ntwo", 9)] * 2 + [(None, None, "", 0)]
    assert extract_main_text(spark.createDataFrame([], schema)).count() == 0
