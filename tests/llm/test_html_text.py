"""Tests for HTML main-text extraction. All pages and reader comments are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.comparison import values
from tests.llm.corpus import make_df
from tillstar.llm.html_blocks import split_into_blocks
from tillstar.llm.html_text import (
    BAD,
    GOOD,
    NEAR_GOOD,
    SHORT,
    MainTextExtractor,
    extract_main_text,
)

EXTRACTOR = MainTextExtractor()
SENTENCE = (
    "The river rose in the night, and by morning it was over the road to the old mill."
)
LONG_PARAGRAPH = " ".join([SENTENCE] * 3)
COMMENT_TEXT = LONG_PARAGRAPH.replace("river", "price")
KEYWORDS = (
    "cheap flights hotels cruises insurance loans mortgages phones laptops cameras"
)
NAV_LINKS_HTML = "<ul><li><a href=/>Home</a><li><a href=/news>News</a></ul>"


def extract_paragraphs(html: str) -> list[str]:
    return EXTRACTOR(html).split("\n\n")


def test_first_pass_classifies_by_length_stop_words_and_link_density():
    html = f"<p>{LONG_PARAGRAPH}<p>{SENTENCE}<p>Short.<p>{KEYWORDS}<p><a href=/>{LONG_PARAGRAPH}</a>"
    labels = [EXTRACTOR.judge_alone(block) for block in split_into_blocks(html)]
    assert labels == [GOOD, NEAR_GOOD, SHORT, BAD, BAD]


def test_classifies_short_blocks_by_neighbours_without_semantic_markup():
    html = f"""<div><div>Daily Paper</div>{NAV_LINKS_HTML}<div>Menu ends</div></div>
        <div><h1>Flood</h1><p>It began.<p>{LONG_PARAGRAPH}<p>Then this.<p>{LONG_PARAGRAPH}<p>The end.</div>
        <div><h3>More</h3>{NAV_LINKS_HTML}<p>Follow us<p>{KEYWORDS}</div><div>© Daily Paper</div>"""
    assert extract_paragraphs(html) == [
        "Flood",
        "It began.",
        LONG_PARAGRAPH,
        "Then this.",
        LONG_PARAGRAPH,
        "The end.",
    ]


def test_falls_back_to_neighbouring_blocks_on_unstructured_page():
    html = f"""{NAV_LINKS_HTML}<p>Sections{NAV_LINKS_HTML}<h2>Flood</h2><p>{LONG_PARAGRAPH}<p>Then this.<p>{SENTENCE}<p>{LONG_PARAGRAPH}
        {NAV_LINKS_HTML}<p>Follow us<p>{SENTENCE}<p>{KEYWORDS}"""
    assert extract_paragraphs(html) == [
        "Flood",
        LONG_PARAGRAPH,
        "Then this.",
        SENTENCE,
        LONG_PARAGRAPH,
    ]


@pytest.mark.parametrize("title", ["", "<h1>Daily Paper</h1>"])
def test_site_name_is_not_treated_as_title(title):
    html = f"""<div>{title}{NAV_LINKS_HTML}{NAV_LINKS_HTML}<p>Menu ends</div>
        <div><p>It began.<p>{LONG_PARAGRAPH}<h2>Later</h2><p>{SENTENCE}<p>{LONG_PARAGRAPH}<p>The end.</div>
        <div>{NAV_LINKS_HTML}<p>Follow us<p>{SENTENCE}<p>{KEYWORDS}</div>"""
    assert extract_paragraphs(html) == [
        "It began.",
        LONG_PARAGRAPH,
        "Later",
        SENTENCE,
        LONG_PARAGRAPH,
        "The end.",
    ]


@pytest.mark.parametrize("outer, inner", [("main", "article"), ("div", "div")])
def test_removes_teasers_for_other_articles(outer, inner):
    teaser = f"<article><h3><a href=/>Drought</a></h3><p>{COMMENT_TEXT}</article>"
    html = f"<{outer}><{inner}><h1>Flood</h1><p>{LONG_PARAGRAPH}</{inner}>{teaser * 2}</{outer}>"
    assert extract_paragraphs(html) == ["Flood", LONG_PARAGRAPH]


def test_title_distinguishes_untagged_article_from_notices_and_comments():
    html = f"""<div class=x1><p>{COMMENT_TEXT}</div>{NAV_LINKS_HTML}
        <div class=x2><div><h1>Flood</h1><p>It began.</div><p>{LONG_PARAGRAPH}<p>{KEYWORDS}<p>{LONG_PARAGRAPH}
          <div><h3>2 Comments</h3><p>{COMMENT_TEXT}</div></div>
        <div class=x3><div><b>Ana</b><p>{COMMENT_TEXT}</div></div>"""
    assert extract_paragraphs(html) == [
        "Flood",
        "It began.",
        LONG_PARAGRAPH,
        KEYWORDS,
        LONG_PARAGRAPH,
    ]


@pytest.mark.parametrize(
    "between", ["", NAV_LINKS_HTML, f"<div class=ad>{COMMENT_TEXT}</div>"]
)
@pytest.mark.parametrize(
    "text", [LONG_PARAGRAPH, SENTENCE, "川は夜のうちに増水した。" * 20], ids=len
)
def test_keeps_all_sibling_sections_of_untagged_article(text, between):
    headings = ["<h1>Flood</h1>", "<h2>Later</h2>", "<h2>Today</h2>"]
    html = between.join(
        f"<section>{heading}<p>{text}</section>" for heading in headings
    )
    expected = ["Flood", text, "Later", text, "Today", text]
    assert extract_paragraphs(html) == expected
    assert (
        extract_paragraphs(
            f"{NAV_LINKS_HTML}<div>{html}</div><div><h3>More</h3>{NAV_LINKS_HTML}<p>Follow us"
        )
        == expected
    )


@pytest.mark.parametrize("counter", ["", "<div><h4>3 comments</h4></div>"])
def test_keeps_body_after_long_lead_paragraph(counter):
    html = f"""{NAV_LINKS_HTML}<div><h1>Flood</h1><p>{LONG_PARAGRAPH}{counter}</div>
        <div><p>{LONG_PARAGRAPH}<p>{KEYWORDS}<p>{LONG_PARAGRAPH}<p>The end.</div>{NAV_LINKS_HTML}"""
    assert extract_paragraphs(html) == [
        "Flood",
        LONG_PARAGRAPH,
        LONG_PARAGRAPH,
        KEYWORDS,
        LONG_PARAGRAPH,
        "The end.",
    ]


def test_keeps_sections_before_longest_section():
    html = f"<div><p>{LONG_PARAGRAPH}</div>{NAV_LINKS_HTML}<div><h2>Later</h2><p>{LONG_PARAGRAPH}<p>{LONG_PARAGRAPH}</div>"
    assert extract_paragraphs(html) == [
        LONG_PARAGRAPH,
        "Later",
        LONG_PARAGRAPH,
        LONG_PARAGRAPH,
    ]


def test_keeps_prose_in_link_heavy_sibling_section():
    html = f"<div><h1>Flood</h1><p>{SENTENCE}<p>{SENTENCE}</div><div><p>{LONG_PARAGRAPH}{NAV_LINKS_HTML * 20}</div>"
    assert extract_paragraphs(html) == ["Flood", SENTENCE, SENTENCE, LONG_PARAGRAPH]


def test_untagged_article_continues_after_embedded_comments():
    html = f"""<div><h1>Flood</h1><p>{LONG_PARAGRAPH}</div><div><h2>Comments</h2><p>{COMMENT_TEXT}</div>
        <div><h2>Later</h2><p>{LONG_PARAGRAPH}</div>"""
    assert extract_paragraphs(html) == [
        "Flood",
        LONG_PARAGRAPH,
        "Later",
        LONG_PARAGRAPH,
    ]


@pytest.mark.parametrize("wrapper", ["article", "main", "div"])
def test_removes_boilerplate_that_resembles_prose(wrapper):
    html = f"""<title>{COMMENT_TEXT}</title><style>p {{}}</style><body class="has-sidebar">
        <header><p>{COMMENT_TEXT}</header><div id=cookieNotice>{COMMENT_TEXT}</div><nav>{NAV_LINKS_HTML}</nav>
        <{wrapper}><h1>Flood</h1><p>{LONG_PARAGRAPH}<div class="ad slot">{COMMENT_TEXT}</div><p>{LONG_PARAGRAPH}
          <script>write("<p>{COMMENT_TEXT}</p>")</script><!-- {COMMENT_TEXT} --><p hidden>{COMMENT_TEXT}
          <p>The end.<form><p>{COMMENT_TEXT}<button>Send</button></form>
          <section class=comments><article><p>{COMMENT_TEXT}</article></section></{wrapper}>
        <aside><p>{COMMENT_TEXT}</aside><footer>{COMMENT_TEXT}"""
    assert extract_paragraphs(html) == [
        "Flood",
        LONG_PARAGRAPH,
        LONG_PARAGRAPH,
        "The end.",
    ]


def test_extracts_full_tagged_article_and_nothing_else():
    html = f"""<article><header><h1><a href=/flood>Flood</a></h1><p>By a reporter</header>
        <p>{
            KEYWORDS
        }<p>See <a href=/>the map</a> too.{NAV_LINKS_HTML}<p>短い段落。</article><div>{COMMENT_TEXT}</div>"""
    assert extract_paragraphs(html) == [
        "Flood",
        KEYWORDS,
        "See the map too.",
        "短い段落。",
    ]


def test_form_wrapping_entire_page_is_not_boilerplate():
    assert extract_paragraphs(
        f"<form>{NAV_LINKS_HTML}<div><h1>Flood</h1><p>{LONG_PARAGRAPH}</div></form>"
    ) == ["Flood", LONG_PARAGRAPH]


def test_handles_entities_whitespace_and_unclosed_tags():
    html = "<main><p><b> A&amp;amp;B\n\t&lt;i&gt;&nbsp;&#233;<br>un<i>cut</i><p>Two<br> <br>Three"
    assert extract_paragraphs(html) == ["A&amp;B <i> é uncut", "Two", "Three"]


def test_truncated_page_keeps_text_without_leaking_markup():
    assert EXTRACTOR("<article><p>Fish &amp") == "Fish &"
    assert (
        EXTRACTOR("<article><p>Fish" + "<a " * 50_000)
        == EXTRACTOR("<main>Fish<!-- note")
        == "Fish"
    )


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            '< </ > <! <![ <!-- ]]> <? &# &#x ; " = <p> </p> <a>'.split()
            + "<h1> <h2> comments <article> <script> <svg> <br> x".split()
            + ["9" * 5000, "<div>" * 600]
        )
    )
)
def test_malformed_markup_never_raises(fragments):
    assert all(
        block == " ".join(block.split())
        for block in extract_paragraphs("".join(fragments))
    )


def test_handles_edge_case_rows_and_very_long_page(spark):
    long_html = "<article>" + f"<p>{LONG_PARAGRAPH}" * 5000
    rows = [(None, None), (1, ""), (2, NAV_LINKS_HTML), (3, long_html), (3, long_html)]
    pages = make_df(spark, rows, "page_id long, html string").withColumn(
        "text", F.lit(0)
    )
    expected_text = "\n\n".join([LONG_PARAGRAPH] * 5000)
    texts = values(extract_main_text(pages), "page_id", "text")
    assert texts == [
        (None, ""),
        (1, ""),
        (2, ""),
        (3, expected_text),
        (3, expected_text),
    ]
    assert extract_main_text(make_df(spark, [], "html string")).isEmpty()
