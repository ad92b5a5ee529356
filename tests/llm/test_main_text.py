import time

from html import escape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tendero.llm.main_text import main_text, run_main_text

# Made-up pages.
LONG = "A paragraph long enough to stand out from the menus and links around it, as articles do. " * 3
BODY = "\n".join([LONG.strip(), "Short.", LONG.strip()])
PARAGRAPHS = f"<p>{LONG}</p><p>Short.</p><p>{LONG}"


@pytest.mark.parametrize(
    "html, text",
    [
        (None, ""),
        ("", ""),
        ("plain words", "plain words"),
        ("<nav><a href=x>menu</a></nav>", ""),
        (f"<nav><ul><li><a>Home</a><li><a>News</a></ul></nav><article>{PARAGRAPHS}</article><footer>&copy; us", BODY),
        (f"<div id=menu><a>Home</a></div><div class='text'>{PARAGRAPHS}</div><div><a>a</a><a>b</a></div>", BODY),
        (f"<main><h1>Ti<b>tle</b></h1>{PARAGRAPHS}<div class='comments'><p>{LONG}</div></main>", "Title\n" + BODY),
        (f"<article><p class=notice>We use cookies<p>{LONG}<aside>{LONG}</aside><form>{LONG}</form></article>", LONG.strip()),
        ("<article><p>a&nbsp; b\n\tc<br>d &lt;p&gt; &#233;&amp</article>", "a b c d <p> é&"),
        ("<article><p>x<script>var t='</p>';</script>y<style>p{}</style>z<!-- no --></p></article>", None),
        (f"<body class='has sidebar'><div class='sidebar'>{LONG}</div><article>one<p>two</article>", "one\ntwo"),
        ("<article><p>in <span class='ad'>buy</span> text <b>unclosed<p>next</article><div class=ad>no</div>", "in\ntext unclosed\nnext"),
        (f"<div class='content-sidebar-wrap'><article>{PARAGRAPHS}</article><div class=sidebar>{LONG}</div></div>", BODY),
        (f"<main><div class='page has-sidebar'><p>{LONG}</p><article>{PARAGRAPHS}</article></div></main>", BODY),
        (f"<article>one</article><div class=comments><article>{LONG}</article></div><aside><article>{LONG}</article></aside>", "one"),
        (f"<html><head><title>t</title><meta name=a><body><p>{LONG}</p></body></html>", LONG.strip()),
        (f"<head><title>t</title><noscript><img src=x></noscript><style>p{{}}</style><div><p>{LONG}</p></div>", LONG.strip()),
        (f"<head><title>t</title>\n{LONG}", LONG.strip()),
    ],
)
def test_pages(html, text):
    if text is None:
        assert "var t" not in main_text(html) and "p{}" not in main_text(html) and "no" not in main_text(html)
    else:
        assert main_text(html) == text


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(st.characters(blacklist_categories=["Cs"], blacklist_characters="\r\0"), max_size=30), min_size=1, max_size=8))
def test_no_paragraph_of_an_article_is_lost(paragraphs):
    page = "<header>top</header><article>" + "".join(f"<p>{escape(p)}</p>" for p in paragraphs) + "</article><footer>end</footer>"
    assert main_text(page) == "\n".join(" ".join(p.split()) for p in paragraphs if p.split())


@settings(max_examples=200, deadline=None)
@given(st.text(alphabet="<>/&;!-ap\"'= divnav#x", max_size=80))
def test_broken_markup_is_read(page):
    main_text(page)


def test_query_returns_every_page(spark, tmp_path):
    rows = [(1, "u", f"<article>{PARAGRAPHS}</article>"), (1, "u", f"<article>{PARAGRAPHS}</article>"), (None, None, None)]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    got = sorted(map(tuple, run_main_text(spark, str(tmp_path)).collect()), key=str)
    assert got == sorted([(1, "u", BODY, len(BODY))] * 2 + [(None, None, "", 0)], key=str)


LONG = "This is a long sentence of the article, with enough words in it to count as running text. " * 3


@pytest.mark.parametrize(
    "html, want",
    [
        # Comments and teasers that are articles themselves.
        (f"<article><p>{LONG}</p></article><section><article class='comment'><p>{LONG}</p></article></section>", LONG.strip()),
        (f"<main><p>{LONG}</p></main><section><article class='related-post'><p>{LONG}</p></article></section>", LONG.strip()),
        # Names on headings and paragraphs that mean something else there.
        (f"<article><h1 class='header'>Title</h1><p>{LONG}</p><p class='share-price'>The share price rose.</p></article>", f"Title\n{LONG.strip()}\nThe share price rose."),
        (f"<article><p>{LONG}</p><p class='cookie notice'>We use cookies.</p></article>", LONG.strip()),
    ],
)
def test_names_inside_and_on_articles(html, want):
    assert main_text(f"<html><body>{html}</body></html>") == want


@pytest.mark.parametrize("tags", ["<div>", "<h1>", "<b>", "<li>", "<div></p></x>"])
def test_unclosed_tags_take_linear_time(tags):
    start = time.process_time()
    assert main_text(f"{tags}word " * 100_000).startswith("word")
    assert time.process_time() - start < 10
