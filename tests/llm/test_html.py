"""Main texts of small made-up pages."""

import pytest

from gridwork.llm.html import extract_text, main_text

LONG = "A paragraph with enough words to be part of an article, and some more."


@pytest.mark.parametrize(("page", "text"), [
    (None, ""), ("", ""), ("   ", ""), ("<html><body></body></html>", ""), ("plain &amp; simple", "plain & simple"),
    (f"<body><nav><a href=x>Home</a></nav><article><h1>Ti<b>t</b>le</h1><p>{LONG}<br>a&nbsp;b\n c<p>{LONG}</article><footer>f</footer>",
     f"Title {LONG} a b c {LONG}"),
    (f"<div class='main'><div><p>{LONG}</p><p>{LONG}</p></div></div><div class=\"side-bar sidebar\">{LONG}</div>"
     f"<div id='comments'><p>{LONG}</p></div><form>{LONG}</form><script>if (a<b) '</p>'</script>", f"{LONG} {LONG}"),
    (f"<header>Site</header><main><article><header><h1>Head</h1></header><p>{LONG}</p></article><aside>{LONG}</aside></main>",
     f"Head {LONG}"),
    (f"<article><p>{LONG}</p><!-- <p>no</p> --><ul><li>one<li>two</ul><p>1 < 2 & 3 > 2</p></article>", f"{LONG} one two 1 < 2 & 3 > 2"),
    ("<p>unclosed <a href='x", "unclosed <a href='x"),
    # Wrappers named after what else they hold, or after the tool that made them.
    (f"<div class='layout has-sidebar'><article><p>{LONG}</p></article><div class=sidebar>{LONG}</div></div>", LONG),
    (f"<div class='elementor-widget-container'><article><p>{LONG}</p></article></div>", LONG),
    (f"<div class='page no-sidebar'><div><p>{LONG}</p><p>{LONG}</p></div></div>", f"{LONG} {LONG}"),
    # Short blocks of an article stand beside its text.
    (f"<article><h1>Head</h1><p>Short.</p><div><p>{LONG}</p><p>{LONG}</p></div><p class='share-price'>Up 3 %.</p></article>",
     f"Head Short. {LONG} {LONG} Up 3 %."),
    (f"<div><h1>Head</h1><div><p>{LONG}</p><p>{LONG}</p></div></div><ul><li><a href=x>More</a></ul>", f"Head {LONG} {LONG}"),
    # Reader comments, with or without a telling name.
    (f"<article><p>{LONG}</p><p>{LONG}</p></article><div class='reply'><p>{LONG}</p></div><div><p>{LONG}</p></div>", f"{LONG} {LONG}"),
    (f"<article><p>{LONG}</p><p>{LONG}</p><ol><li><article class='comment-body'><p>{LONG}</p></article></ol></article>", f"{LONG} {LONG}"),
])
def test_main_text(page, text):
    assert main_text(page) == text


def test_long_and_deep_pages_and_columns(spark):
    deep = "<div>" * 3000 + LONG
    rows = [(1, "u", deep, "x"), (2, None, None, "x"), (2, None, None, "x"), (3, "v", "<p>" + "é " * 200_000, "x")]
    got = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()
    assert sorted((r.page_id, r.n_chars) for r in got) == [(1, len(LONG)), (2, 0), (2, 0), (3, 399_999)]


def test_an_empty_table_gives_no_rows(spark):
    assert extract_text(spark.createDataFrame([], "page_id long, url string, html string")).collect() == []
