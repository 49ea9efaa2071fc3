"""Held-out accuracy of the block labeller, and odd pages."""

import random

from termjury.llm.webtext import blocks, made_up_page, main_text, trained_labeller


def test_blocks():
    page = "<p>a <b>b</b>\n c&amp;d<p>e<br>f<script>var t='</p>'</script><ul><li>g<li><a href='x'>h</a></ul><!-- no --> i < j"
    found = blocks(page)
    assert [b.text for b in found] == ["a b c&d", "e f", "g", "h", "i < j"]
    assert [b.linked for b in found] == [0, 0, 0, 1, 0]
    for icon in ("<svg class='x'/>", "<svg-icon name=x></svg-icon>", "<svg><path d='M0 0'/><text>no</text></svg>", "<object>", "<select>" * 50_000):
        assert [b.text for b in blocks(f"<h1>a</h1>{icon}<p>b</p><svg>no</svg><p>c</p>")] == ["a", "b", "c"], icon[:20]
    assert [b.text for b in blocks("<p>a</p><SCRIPT>no <p>no</p>")] == ["a"]
    assert blocks(None) == blocks("") == blocks("<div></div>") == []


def test_held_out_pages():
    draw, right, total = random.Random(1234), 0, 0
    for _ in range(150):  # pages made up for this test, other than those the labeller is trained on
        html, wanted = made_up_page(draw)
        page = blocks(html)
        kept = trained_labeller().keep([page])[0]
        right += sum((b.text in wanted) == k for b, k in zip(page, kept))
        total += len(page)
    assert right / total > 0.98


def test_column(spark):
    page = "<body><nav><a href=x>Menu</a></nav><article><h1>Title here</h1><p>Some text of it, long enough.</p></article><footer>&copy; us</footer>"
    rows = [(1, page), (2, None), (3, ""), (3, ""), (4, "<p>" * 5000), (5, page.replace("long", "word " * 50_000))]
    got = [r.t for r in spark.createDataFrame(rows, "page_id long, html string").select(main_text("html").alias("t")).collect()]
    assert got[0] == "Title here\n\nSome text of it, long enough." and got[1:5] == [""] * 4 and len(got[5]) > 250_000


def test_every_block_of_the_article_and_no_other():
    """Pages that mark their article with its own element show what the labeller should find."""
    import os

    import pyarrow.parquet as pq

    from termjury.llm.webtext import trained_labeller

    pages = pq.read_table(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "pages.parquet"), columns=["html"])
    parsed = [blocks(html) for html in pages["html"].to_pylist()]
    for page, kept in zip(parsed, trained_labeller().keep(parsed)):
        assert [b.text for b, k in zip(page, kept) if k] == [b.text for b in page if "article" in b.path]


def test_stray_quotes_lose_nothing():
    html = """<a title=it's>b</a><p>c</p><p>it's d</p><img alt="foo""><p title="x>y">e</p><p title = 'f>'>g</p>"""
    assert [b.text for b in blocks(html)] == ["b", "c", "it's d", "e", "g"]
    assert [b.text for b in blocks("<p>a</p><p " + 'x="1" ' * 5000)][0] == "a"
