"""Main text of pages in layouts that were not trained on, and of broken pages."""

import os
import time

import pytest

from pulsefold.llm.main_text import labelled_pages, main_text, page_blocks, train


def test_held_out_layouts():
    pages = labelled_pages(480)[400:]
    right = total = 0
    for html, main in pages:
        blocks = page_blocks(html)
        right += sum((b.text in main) == bool(k) for b, k in zip(blocks, train().decode(blocks), strict=True))
        total += len(blocks)
    assert right / total > 0.97


def test_odd_pages(spark):
    page = ("<nav><a href=x>Menu</a></nav><article><h1>A &amp; B</h1><p><b>One\n two<br>three.<p>Caf&eacute; &#8364;5 is fine.</p>"
            "<script>var t='<p>no</p>'</script></article><footer>&copy; me")
    rows = [(1, None), (2, ""), (3, "<<<>"), (4, page), (4, page)]
    found = [(r["id"], r["text"]) for r in main_text(spark.createDataFrame(rows, "id long, html string")).collect()]
    assert found[:2] == [(1, ""), (2, "")] and found[3] == found[4] == (4, "A & B\nOne two three.\nCafé €5 is fine.")


@pytest.mark.parametrize("around", ["<body class='right-sidebar'>{}<aside><p>Other things.</p></aside>", "<body><div class='content has-sidebar'>{}<div class='sidebar'><p>Other things.</p></div></div>",
                                    "<body><article class='comments-open'>{}</article><div class='comments'><p>I agree.</p></div>", "<body class='comments-open no-sidebar'><article>{}</article>",
                                    "<div id='page' class='has-footer'><main>{}</main><div class='site-footer'><p>Contact</p></div></div>"])
def test_names_of_layouts_do_not_hide_the_article(around):
    inner = "<h1>A title</h1>" + "".join(f"<p>The {n} paragraph says a few plain things about the weather.</p>" for n in ("first", "second", "third"))
    if "<article" not in around and "<main" not in around:
        inner = f"<article>{inner}</article>"
    blocks = page_blocks(around.format(inner), frozenset(train().weights))
    kept = [b.text for b, keep in zip(blocks, train().decode(blocks), strict=True) if keep]
    assert kept == [b.text for b in page_blocks(inner)]


def test_deep_pages_take_linear_time():
    start = time.process_time()
    for html in ("<div>" * 100_000 + "x", "<div class=a>" * 100_000 + "</span>" * 100_000 + "x", "".join(f"<div class=w{chr(97 + n % 26) * (n % 90)}>" for n in range(100_000)) + "x"):
        assert len(page_blocks(html, frozenset(train().weights))) == 1
    assert time.process_time() - start < 30


@pytest.mark.parametrize("table", ["odd", "sf0.01"])
def test_pages_keep_their_article(spark, table):
    """The article element without what is put into it: notices, adverts, forms and menus."""
    pages = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], table, "pages.parquet"))
    rows = main_text(pages).collect()
    beside = {"<aside>", "<nav>", "<form>", "<footer>", "<header>", "ad", "ads", "promo", "share", "comments"}
    expected = {r["page_id"]: "\n".join(b.text for b in page_blocks(r["html"] or "") if "<article>" in b.ancestors and not b.ancestors & beside) for r in rows}
    assert {r["page_id"]: r["text"] for r in rows} == expected and any(expected.values())
