import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    assert_passed_through,
    assert_same,
    conflicting_columns,
    documents,
    prose,
    read_table,
)
from viewledger.llm import queries
from viewledger.llm.main_text import extract_main_text, parse_main_text

FIRST = prose(40, 1)
SECOND = prose(32, 2)
CHATTER = prose(40, 3)
MENU = (
    "<ul>" + "".join(f"<li><a href='/{n}'>Section {n}</a>" for n in range(6)) + "</ul>"
)
BODY = f"<p>{FIRST}</p><h2>A part</h2><ul><li>one<li>two</ul><p>{SECOND}"
ARTICLE = ["Title", FIRST, "A part", "one", "two", SECOND]

LAYOUTS = {
    "semantic": f"""<title>Site</title><style>p {{}}</style><header><h1>Site</h1><p>Our motto.</p></header>
        <nav>{MENU}</nav><main><article><header><h1>Title</h1><p>By someone</p></header><div class=text>{BODY}</div>
        <aside>{CHATTER}</aside><footer>Filed under things.</footer></article>
        <section id=comments><article><p>{CHATTER * 5}</p></article></section></main>
        <form><label>Your name.</label><button>Send</button></form><footer>{CHATTER}</footer>""",
    "named boxes": f"""<body class="has-sidebar"><div class=cookieNotice>We bake. Accept, or leave.</div>
        <div id=page><div class="post tag-social"><h1>Title</h1><div class=ad-slot>Buy now, pay later.</div>{BODY}</div>
        <div class=side_sidebar><p>{CHATTER}</p></div></div>""",
    "nameless boxes": f"""<div>{MENU}</div><div>Welcome, visitor.</div><div><h1>Title</h1><div>{BODY}</div></div>
        <div><span>Made by us, 2026.</span></div>""",
    "table": f"<table><tr><td>{MENU}<td class=c><h1>Title</h1>{BODY}<td>Weather: fine</table>",
    "flat": f"""<body><div>{MENU}</div><div>Special offer!</div><h1>Title</h1><script>say("<p>no</p>")</script>
        {BODY}</p>
        <p hidden>{CHATTER}</p><div style="display: none">{CHATTER}</div><!-- <p>{CHATTER}</p> --><div>Imprint</div>""",
    "one form around all": f"<form><div>{MENU}</div><div><h1>Title</h1>{BODY}</div><input name=q></form>",
    "a form around all but a line": f"<div>Skip this</div><form><div><h1>Title</h1>{BODY}</div></form>",
    "a wrapper named after a part": f"""<div>Welcome</div><div class=content-sidebar-wrap><div><h1>Title</h1>{BODY}
        </div><div class=sidebar><p>{CHATTER}</div><div id=comments><p>{CHATTER * 5}</div></div>""",
    "an article named after its state": f"""<div class=masthead><h1>Site</h1><p>Our motto.</div>
        <article class="post comments-open"><h1>Title</h1>{BODY}<div class=comment>{CHATTER}</div></article>""",
    "inline furniture": f"""<article><h1>Title</h1><span class=ad><b>Buy</b> now, pay later.</span>{BODY}
        <p><a class=share href=/s>Pass it on.</a> <span class=copyright>Ours, 2026.</span></article>""",
    "comments marked by type": f"""<article><h1>Title</h1>{BODY}</p><div itemprop=comment><p>{CHATTER}</div>
        <div role=comment>{CHATTER}</div></article>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert parse_main_text(LAYOUTS[layout]).split("\n\n") == ARTICLE


def test_keeps_mid_sentence_text_with_boilerplate_class():
    assert (
        parse_main_text("<p>See <a class=related href=x>this</a> first.")
        == "See this first."
    )


@pytest.mark.parametrize("article", ["<h1>Short.</h1>", "<article>Short.</article>"])
def test_prefers_short_article_over_long_sidebar_with_heading(article):
    assert (
        parse_main_text(f"<div class=sidebar><h1>More</h1><p>{CHATTER}</div>{article}")
        == "Short."
    )


def test_masthead_only_page_returns_empty_text():
    assert parse_main_text("<div class=masthead><h1>Site</h1><p>Our motto.</div>") == ""


@pytest.mark.parametrize("unfinished", ["<a href='/x", "<a ", "<!--", "</p", "<?"])
@pytest.mark.parametrize("times", [1, 100_000])
def test_ignores_truncated_markup(unfinished, times):
    assert (
        parse_main_text("<p>Fish <!-->& chips, 1 < 2. " + unfinished * times)
        == "Fish & chips, 1 < 2."
    )


def test_handles_inline_markup_html_entities_and_whitespace():
    page = "<p> Fish&nbsp;&amp;\n <b>ch</b>ips, <a href=x>&#8364;5</a>.<br>Or &lt;less&gt;.<br> <br>"
    page += "Next <i>one.<p>Last</i> one."
    assert (
        parse_main_text(page)
        == "Fish & chips, €5. Or <less>.\n\nNext one.\n\nLast one."
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            "< </ > <p> </p> <li> <td> <svg> </div> <div> <![ <!-- <? &# &#x ; a . = ' <a href".split()
        )
    )
)
def test_tolerates_malformed_markup(fragments):
    assert "\n\n\n" not in parse_main_text("".join(fragments))


def test_handles_edge_case_pages(spark):
    expected = [
        (None, ""),
        ("", ""),
        (f"<nav>{MENU}</nav>", ""),
        ("Just text.", "Just text."),
        ("Just text.", "Just text."),
        (f"<p>Too big: &#{'9' * 5000};", "Too big: \ufffd"),
        ("<div>" * 20_000 + "Deep.", "Deep."),
        (f"<p>{FIRST}" * 5000, "\n\n".join([FIRST] * 5000)),
    ]
    pages = documents(
        spark, [(None, page) for page, _ in expected], **conflicting_columns()
    ).selectExpr("*", "text AS html")
    result = extract_main_text(pages).collect()
    assert_same([(row.html, row.text) for row in result], expected)
    assert_passed_through(result)
    assert extract_main_text(pages.limit(0)).collect() == []


def test_ratio_heuristics_find_articles_without_semantic_hints(sample_dir):
    def strip_semantic_hints(page):
        page = re.sub(
            "<(nav|article|footer)>",
            lambda tag: f"<div class=x{len(tag[1])}>",
            page.replace('"ad"', "x"),
        )
        return re.sub("</(nav|article|footer)>", "</div>", page)

    pages = [page["html"] for page in read_table(sample_dir, "pages")]
    assert sum(
        parse_main_text(strip_semantic_hints(page)) == parse_main_text(page)
        for page in pages
    ) >= 0.9 * len(pages)


def test_query_returns_exact_article_text(spark, sample_dir):
    def build_expected_row(page):
        blocks = re.split(
            "</?(?:p|h1)>",
            re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1],
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        text = "\n\n".join(filter(None, texts))
        return page["page_id"], page["url"], text, len(text)

    assert_same(
        queries.page_main_texts(spark, sample_dir).collect(),
        map(build_expected_row, read_table(sample_dir, "pages")),
    )
