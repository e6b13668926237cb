"""Tests for main-text extraction from synthetic HTML pages."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.builders import collect_sorted_rows
from tests.llm.corpora import stored
from tierwise.llm import jobs
from tierwise.llm.html_text import extract_page_text

ENGLISH_PARAGRAPH = (
    "The mill stands at the bend of the river, and it was there for as long as " * 2
    + "ever."
)
GERMAN_PARAGRAPH = (
    "Die Mühle steht an der Biegung des Flusses und ist auch von der Straße aus " * 2
    + "da."
)
NAV_LINKS_HTML = "<div><a href='/'>Home</a> | <a href='/about'>About us</a></div>"
KEYWORD_SPAM_HTML = (
    "<div>" + "cheap mills, best mills, buy mills online, " * 5 + "</div>"
)


def test_extracts_article_text_from_sample_pages(spark, medium_dir):
    expected = []
    for page_id, page in stored(medium_dir, "pages", "page_id", "html").items():
        article = re.sub(
            "<[^>]*>", " ", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        text = " ".join(html.unescape(article).split())
        expected.append((page_id, text, len(text)))
    assert collect_sorted_rows(
        jobs.page_texts(spark, medium_dir).drop("url")
    ) == sorted(expected)


@pytest.mark.parametrize(
    "clutter",
    [
        f"<nav>{GERMAN_PARAGRAPH}</nav>",
        f"<header><p>{GERMAN_PARAGRAPH}</header>",
        f"<footer>{GERMAN_PARAGRAPH}</footer>",
        f"<aside><article>{GERMAN_PARAGRAPH}</article></aside>",
        f"<form><label>{GERMAN_PARAGRAPH}</label><input></form>",
        f"<div id='cookieNotice'><p>{GERMAN_PARAGRAPH}</div>",
        f"<div class='box ad-slot'>{GERMAN_PARAGRAPH}</div>",
        f"<section class='post_comments'><h2>Replies</h2><article>{GERMAN_PARAGRAPH}</article></section>",
        f"<p style='display: none'>{GERMAN_PARAGRAPH}</p>",
        f"<script>write('</p><p>{GERMAN_PARAGRAPH}')</script><style>p {{}}</style><!-- <p>{GERMAN_PARAGRAPH} -->",
        NAV_LINKS_HTML,
    ],
)
@pytest.mark.parametrize("holder", ["article", "div"])
def test_removes_boilerplate_around_and_inside_article(clutter, holder):
    body = f"<{holder}><p>{ENGLISH_PARAGRAPH}</p>{clutter}<p>Short.</p><p>{ENGLISH_PARAGRAPH}</p></{holder}>"
    assert (
        extract_page_text(f"<body>{clutter}{body}{clutter}")
        == f"{ENGLISH_PARAGRAPH} Short. {ENGLISH_PARAGRAPH}"
    )


def test_short_blocks_inherit_nearest_classification_without_markup_hints():
    page = (
        f"<body><div>Mill Times</div><div><div>Sections</div>{NAV_LINKS_HTML}</div>"
        f"<div><h1>The mill</h1><p>Listen.<p>{ENGLISH_PARAGRAPH}<p>Yes.<p>{GERMAN_PARAGRAPH}<ul><li>One<li>Two</ul></div>"
        f"<div><div>Popular</div>{KEYWORD_SPAM_HTML}</div><div>© 2024 Mill Times</div></body>"
    )
    assert (
        extract_page_text(page)
        == f"The mill Listen. {ENGLISH_PARAGRAPH} Yes. {GERMAN_PARAGRAPH} One Two"
    )


def test_tagged_article_keeps_headline_and_text_without_stop_words():
    code = "x1 = f(x0); " * 20
    page = (
        f"<body class='sidebar'><form><main class='has-sidebar'><header><h1>Title</h1>By A. Writer"
        f"</header><pre>{code}</pre></main></form><p>{ENGLISH_PARAGRAPH}"
    )
    assert extract_page_text(page) == f"Title {code.strip()}"


def test_headline_wrappers_are_not_boilerplate_when_page_has_no_other_prose():
    page = f"<form><div class='content-sidebar'><div><h1>Title</h1><p>{ENGLISH_PARAGRAPH}</div><aside>{GERMAN_PARAGRAPH}"
    assert extract_page_text(page) == f"Title {ENGLISH_PARAGRAPH}"
    assert (
        extract_page_text(
            f"<div id=header><h1>Mill Times</h1></div><p>{ENGLISH_PARAGRAPH}"
        )
        == ENGLISH_PARAGRAPH
    )


@pytest.mark.parametrize(
    "layout",
    [
        "<div class='content-sidebar-wrap'>{teaser}<article>{story}</article>{comments}</div>",
        "{teaser}<article class='post comments-open'>{story}</article>{comments}",
    ],
)
def test_finds_tagged_article_despite_boilerplate_class_names(layout):
    page = layout.format(
        teaser=f"<aside><article><h2>Also</h2><p>{GERMAN_PARAGRAPH}</article></aside>",
        story=f"<h2>Title</h2><p>{ENGLISH_PARAGRAPH}",
        comments=f"<div id=comments><article><h2>Re</h2><p>{GERMAN_PARAGRAPH} {GERMAN_PARAGRAPH}</article></div>",
    )
    assert extract_page_text(page) == f"Title {ENGLISH_PARAGRAPH}"


def test_prefers_article_inside_boilerplate_only_with_headline_and_more_text():
    def build_page(heading, body):
        return f"<div class=sidebar-right><article>{heading}<p>{body}</article></div><p>{GERMAN_PARAGRAPH}"

    assert (
        extract_page_text(build_page("<h1>Title</h1>", ENGLISH_PARAGRAPH * 2))
        == f"Title {ENGLISH_PARAGRAPH * 2}"
    )
    assert (
        extract_page_text(build_page("<h1>Title</h1>", "Read on.")) == GERMAN_PARAGRAPH
    )
    assert (
        extract_page_text(build_page("<h2>Title</h2>", ENGLISH_PARAGRAPH * 2))
        == GERMAN_PARAGRAPH
    )


def test_teasers_in_article_tags_do_not_override_untagged_main_content():
    teaser = (
        "<article><h3><a href='/next'>Another mill</a></h3><p>Read on.</p></article>"
    )
    main_content = f"<div><h1>Title</h1><p>{ENGLISH_PARAGRAPH}</p></div>"
    assert (
        extract_page_text(f"<body>{main_content}<div>{teaser * 3}</div>")
        == f"Title {ENGLISH_PARAGRAPH}"
    )
    assert (
        extract_page_text(
            f"<article><p>Brief.</p></article><div>{GERMAN_PARAGRAPH}</div>"
        )
        == "Brief."
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("", ""),
        ("plain text", "plain text"),
        ("<p> a&amp;lt;b\n&#233;&eacute;&#x41;\t c<br>d </p>", "a&lt;b ééA c d"),
        (
            "<p>un<b>bro</b>ken <a href=x title='>'>link</a> in a line",
            "unbroken link in a line",
        ),
        ("<article></article><div>Imprint</div>", ""),
        (NAV_LINKS_HTML, ""),
        ("<![weird]>kept</i></div>", "kept"),
        ("&#" + "9" * 5000 + ";", "�"),
        ("<div>" * 50_000 + "deep", "deep"),
    ],
    ids=range(9),
)
def test_handles_html_entities_inline_markup_and_edge_cases(page, text):
    assert extract_page_text(page) == text


def test_long_page_is_not_truncated():
    assert extract_page_text(f"<p><b>{ENGLISH_PARAGRAPH}" * 20_000) == " ".join(
        [ENGLISH_PARAGRAPH] * 20_000
    )


@given(
    st.lists(
        st.sampled_from([*"<>/!&[-'x ", "<p>", "</p>", "<li>", "<main>", "<a href>"])
    )
)
def test_normalises_whitespace_for_arbitrary_markup(fragments):
    text = extract_page_text("".join(fragments))
    assert text == " ".join(text.split())
