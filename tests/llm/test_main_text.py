"""Text extraction: exact blocks of hand-written pages, and labelling of pages the tagger hasn't seen."""

import pytest

from flowlens.llm import main_text
from flowlens.llm.labelled_pages import labelled_pages
from flowlens.llm.page_blocks import blocks_of


@pytest.fixture(scope="module")
def tagger():
    return main_text.train(labelled_pages())


def test_blocks_close_open_paragraphs_and_decode_references():
    page = "<p>one&amp;two <b>three<br>four<p>five\n\n six<ul><li>a<li>b&nbsp;c</ul><script>no</script><!-- no --><td>7"
    assert [b.text for b in blocks_of(page)] == ["one&two three four", "five six", "a", "b c", "7"]


def test_main_text_only(tagger):
    page = """<html><head><title>no</title><style>p{}</style></head><body><div class="cookie-notice"><p>We use cookies.</p></div>
    <nav><ul><li><a href="/">Home</a></li></ul></nav><article><h1>Title &copy;</h1><p>First   paragraph
    here.</p><p>To.</p><ul><li>A point</li></ul></article><aside class="sidebar"><p>Read more.</p></aside>
    <section id="comments"><p>Great text, thanks for writing it!</p></section><form><label>Mail</label></form><footer>Imprint</footer></body></html>"""
    assert tagger.extract(page) == "Title ©\nFirst paragraph here.\nTo.\nA point"


def test_held_out_pages(tagger):
    right = total = 0
    for page in labelled_pages(100, seed=77):
        blocks = blocks_of(page)
        marks = [any(element.endswith(" 1") for element in block.path) for block in blocks]
        right += sum(a == b for a, b in zip(marks, tagger.tag(blocks)))
        total += len(blocks)
    assert right / total > 0.98


def test_odd_pages(spark, tagger):
    rows = [(1, None, "x"), (2, "", "x"), (3, "<div><![if x]><p", "x"), (4, "<article><p>" + "word " * 50_000, "x"), (4, "<<<>&#xFFFFFFF;", "x")]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    found = main_text.extract_pages(pages, tagger).collect()
    assert len(found) == 5 and all(r.text is not None and r.n_chars == len(r.text) for r in found)
    assert [r.text for r in found[:2]] == ["", ""] and found[3].n_chars == 249_999
    assert main_text.extract_pages(pages.limit(0), tagger).count() == 0
    assert main_text.train([]).extract("<p>text</p>") == ""
