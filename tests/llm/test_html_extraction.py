"""Tests for HTML main text extraction. All pages are synthetic."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from regsnap.llm import jobs
from regsnap.llm.html_extraction import extract_main_text, html_to_main_text
from tests.comparison import fetch_rows
from tests.llm.corpora import CONFLICTING_COLUMNS, random_text, with_conflicting_columns
from tests.made_up import make_df, count_values


def random_sentences(seed: object, count: int) -> str:
    return " ".join(
        f"{random_text((seed, n), 6)}, {random_text((n, seed), 5)}."
        for n in range(count)
    )


def render_each(template: str, values) -> str:
    return "".join(template.format(value) for value in values)


PARAGRAPHS = [
    random_sentences(1, 4),
    "Short",
    random_sentences(2, 5),
    random_sentences(3, 3),
]
ARTICLE_HTML = "<h1>Title</h1>" + render_each("<p>{}</p>", PARAGRAPHS)
LINKS = (
    "<ul>"
    + render_each("<li><a href='/'>{}</a>", [random_text(n, 4) for n in range(9)])
    + "</ul>"
)
COMMENTS = [random_sentences(n, 2) for n in range(10, 18)]
BLURB = random_sentences("blurb", 2)

LAYOUTS = {
    "semantic": f"<header>{BLURB}<nav>{LINKS}</nav></header><main><article>{ARTICLE_HTML}</article>"
    f"<section>{render_each('<article><p>{}</p></article>', COMMENTS)}</section></main>"
    f"<aside><p>{BLURB}</aside><footer><p>{BLURB}</p></footer>",
    "named": f"<div id=cookieBar>{BLURB}</div><div class='page with-sidebar'>"
    f"<div class=body>{ARTICLE_HTML}"
    f"<div class='ad-slot'>{BLURB}</div></div><div class=sidebar><p>{random_sentences(9, 3)}</p></div>"
    f"</div><div id=comments>{render_each('<p>{}</p>', COMMENTS * 3)}</div>",
    "obscure names": f"<div class=x1>{LINKS}</div><div class=x2><div class=x3>{ARTICLE_HTML}</div>"
    f"<div class=x4><p>{BLURB}</p></div><div class=x5>"
    f"{render_each('<div class=x6><b>someone</b><p>{}</p></div>', COMMENTS)}</div></div>"
    f"<div class=x7>{BLURB}</div>",
    "no names": f"<div>{BLURB}</div><div><div>{LINKS}</div><div>{ARTICLE_HTML}</div>"
    f"<div><p>{BLURB}</p></div>"
    f"<div>{render_each('<div><p>{}</p></div>', COMMENTS)}</div></div><div><p>{BLURB}</p></div>",
    "table": f"<table><tr><td>{LINKS}<td><b>Title</b>{render_each('<br><br>{}', PARAGRAPHS)}<td>{BLURB}"
    f"<tr><td colspan=3>{BLURB}</table>",
    "furniture within": f"<article><header><h1>Title</h1></header><p>{PARAGRAPHS[0]}"
    f"<div class=share>{BLURB}</div><ul><li>Short</ul><form><p>{BLURB}</p></form><section><p>"
    f"{PARAGRAPHS[2]}</section>{LINKS}<blockquote>{PARAGRAPHS[3]}</blockquote>"
    f"<p hidden>{BLURB}</p><footer>{BLURB}</footer></article>",
    "inside a form": f"<form><div>{LINKS}</div><div id=main>{ARTICLE_HTML}</div><div>{BLURB}</div></form>",
    "teasers": f"<article>{ARTICLE_HTML}</article>"
    + render_each(
        "<article><h2><a href=/>More</a></h2><p>{}</p></article>", COMMENTS[:3]
    ),
    "comments within": f"<div class=x1>{ARTICLE_HTML}<div class=x2>"
    f"{render_each('<div class=x3><b>someone</b><p>{}</p></div>', COMMENTS)}</div></div>",
    "straight in the body": f"<div class=x1>{BLURB}</div>{ARTICLE_HTML}<div class=x2><p>{BLURB}</p></div>",
    "introduction apart": f"<div class=x1><h1>Title</h1><p>{PARAGRAPHS[0]}</p><div class=x2>"
    f"{render_each('<p>{}</p>', PARAGRAPHS[1:])}</div></div><div class=x3>{BLURB}</div>",
    "paragraphs as divisions": f"<div class=a>{LINKS}</div><div class=b><h1>Title</h1>"
    f"{render_each('<div class=c>{}</div>', PARAGRAPHS)}</div><div class=d>{BLURB}</div>",
}


@pytest.mark.parametrize("layout", list(LAYOUTS))
def test_extracts_only_main_content(layout):
    page = f"<!doctype html><html><head><title>Site</title><body>{LAYOUTS[layout]}"
    assert html_to_main_text(page).split("\n") == ["Title", *PARAGRAPHS]


def test_title_tag_distinguishes_headline_from_site_name():
    page = (
        f"<title>Fish &amp; chips | Site</title><div class=x1><h1>Site</h1><p>{BLURB}</p></div>"
        f"<div class=x2><div class=x3><h2>Fish &amp; chips</h2></div><div class=x4><p>{COMMENTS[0]}"
        f"</div></div><div class=x5><p>{PARAGRAPHS[0]}</p></div>"
    )
    assert html_to_main_text(page) == f"Fish & chips\n{COMMENTS[0]}"


def test_prefers_content_without_headline_over_site_name():
    page = f"<div class=x1><h1>Site</h1><p>{BLURB}</p></div><div>{render_each('<p>{}', PARAGRAPHS)}</div>"
    assert html_to_main_text(page).split("\n") == PARAGRAPHS


def test_prefers_article_element_regardless_of_length():
    page = f"<div><p>{random_sentences(1, 9)}</p></div><article><p>Yes</p></article><footer>{BLURB}"
    assert html_to_main_text(page) == "Yes"


@pytest.mark.parametrize(
    ("story", "teaser", "headline"),
    [
        ("class=content", "class=card", ["Title"]),
        ("", "", ["Title"]),
        ("class=content", "", []),
        ("", "class=card", []),
    ],
)
def test_prefers_content_div_over_single_teaser(story, teaser, headline):
    page = (
        f"<body><div {story}>{render_each('<h1>{}</h1>', headline)}{render_each('<p>{}</p>', PARAGRAPHS)}</div>"
        f"<article {teaser}><h2><a href=/>More</a></h2><p>{BLURB}</p></article>"
    )
    assert html_to_main_text(page).split("\n") == [*headline, *PARAGRAPHS]


@pytest.mark.parametrize(
    ("inside", "expected"),
    [
        ("a &amp;lt; &#233;&#xE9;&eacute; &bogus; 1 < 2", "a &lt; ééé &bogus; 1 < 2"),
        (" \tun<b>bro</b>ken \r\n <a href=x>link</a> here ", "unbroken link here"),
        (
            "a<script>x = '</p><p>'</script>b<style>p {}</style><!-- <p>no</p> -->c",
            "abc",
        ),
        ("<IMG alt='a > b'>one<BR>two</span></div><p>&nbsp;</p>", "one\ntwo"),
        ("a <span style='display: none'>no <span>x</span></span>b", "a b"),
        ("a <svg/>b<button>no</button>", "a b"),
        ("kept<!-- never closed <p>lost", "kept"),
    ],
)
def test_strips_markup_and_decodes_entities(inside, expected):
    assert html_to_main_text(f"<article><p>{inside}</p></article>") == expected


HTML_FRAGMENTS = "< > </ <p> <a href <div> </div> <td> <!-- = ' & x <svg <h1> <li> <article> <br>".split()


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_handles_malformed_html(fragments):
    assert isinstance(html_to_main_text(" ".join(fragments)), str)


def test_edge_case_rows(spark):
    paragraphs = [random_sentences(n, 1) for n in range(20_000)]
    rows = [
        (1, None),
        (2, ""),
        (3, f"<nav>{LINKS}</nav>"),
        (None, "plain"),
        *[(4, "<p>twice")] * 2,
    ]
    rows += [
        (5, render_each("<p>{}", paragraphs)),
        (6, "<div>" * 20_000 + "deep"),
        (7, "<p>&#" + "9" * 9999),
    ]
    pages_df = with_conflicting_columns(
        make_df(spark, "page_id long, html string", rows)
    )
    result_df = extract_main_text(pages_df.selectExpr("*", "'old' AS text"))
    expected = {(1, ""): 1, (2, ""): 1, (3, ""): 1, (None, "plain"): 1, (4, "twice"): 2}
    expected |= {(5, "\n".join(paragraphs)): 1, (6, "deep"): 1, (7, "�"): 1}
    assert count_values(result_df, "page_id", "text") == expected
    assert result_df.columns == ["page_id", *CONFLICTING_COLUMNS, "text"]
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_job_extracts_article_text_blocks(spark, sample_dir):
    def extract_article_text(page: str) -> str:
        blocks = re.split(
            "<[^>]*>", page[page.index("<article>") : page.index("</article>")]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )

    pages = fetch_rows("SELECT page_id, html FROM pages", sample_dir)
    results = jobs.page_texts(spark, sample_dir).collect()
    assert {row.page_id: row.text for row in results} == {
        n: extract_article_text(page) for n, page in pages
    }
    assert all(row.n_chars == len(row.text) for row in results)
