"""Main text of pages in known layouts, and held-out accuracy on labelled pages."""

import time

import pytest

from ecotable.llm.html_text import Page, TreeModel, example_pages, main_text


@pytest.fixture(scope="module")
def model():
    return TreeModel().fit(example_pages())


PROSE = "The river rose for three days &amp; nobody slept.  It fell on the fourth, and the town came out to look at the mud."
PAGES = {
    f'<html><head><title>t</title><script>var a="</p>";</script></head><body><nav><ul><li><a href="/">Home</a></li><li><a href="/x">News</a></li></ul></nav>'
    f'<div class="ad">Buy two boats today.</div><article><h1>The &eacute;tude</h1><p><b>{PROSE}<br><p>Short.</p>\n<ul><li>one <i>t</i>wo</li><li>three</li></ul></article>'
    f'<section class="comments"><h3>Comments</h3><div class="comment"><p>{PROSE}</p></div></section><footer>&copy; town</footer>':
        "The étude\n" + PROSE.replace("&amp;", "&").replace("  ", " ") + "\nShort.\none two\nthree",
    f'<header>Town paper</header><main><h1>Flood</h1><p>{PROSE}</p><aside><p>More news about boats.</p></aside></main>'
    f'<div class="cookie notice"><p>We use cookies.</p></div><form><p>Your name</p><input></form>':
        "Flood\n" + PROSE.replace("&amp;", "&").replace("  ", " "),
    None: "", "": "", "<nav><a href=x>only a menu</a></nav>": "", "<<<>": "", "<div" * 3000: "",
}


def test_known_layouts(spark, model):
    rows = [(i, p, "clash", 1) for i, p in enumerate(PAGES)]
    got = {r["id"]: r["text"] for r in main_text(spark.createDataFrame(rows, "id long, html string, text string, n int"), model).collect()}
    assert {k: v for k, v in got.items() if k != 5} == {k: v for k, v in enumerate(PAGES.values()) if k != 5}


def test_held_out_pages(model):
    right = total = 0
    for source in example_pages(60, seed=2):
        page = Page(source, {})
        belief, _ = model.marginals(page)
        right += sum((p > 0.5) == k for p, k in zip(belief, page.kept))
        total += len(belief)
    assert right / total > 0.97


def test_deep_and_broken_pages_end(model):
    for source in ("<div>" * 3000 + "text", "<a" + "b" * 100_000, '<a b="' * 3000, "<script>" * 3000):
        assert isinstance(model.text(source, {}), str)


def test_many_end_tags_without_start():
    source = "<div>" + "<b>x" * 60_000 + "</i></u>" * 60_000 + "</div><p>text</p>"
    started = time.monotonic()
    page = Page(source, {})
    assert time.monotonic() - started < 5 and len(page.parent) == 3
