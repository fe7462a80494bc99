"""Tests for main-text extraction. All pages are synthetic, and some are deliberately malformed."""

import re
from html import unescape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starwright.llm import extraction
from starwright.llm.queries import page_texts
from tests.builders import make_df, collect_sorted, write_parquet
from tests.llm.corpora import random_text

PAGES_SCHEMA = "page_id long, url string, html string, text string"
FIRST = random_text(1, 60)
SECOND = random_text(2, 50)
ASIDE = random_text(3, 40)
MENU = (
    "<ul>"
    + "".join(
        f'<li><a href="/{word}">{word}</a></li>' for word in random_text(4, 8).split()
    )
    + "</ul>"
)
BODY = f"<h1>The title</h1><p>{FIRST}</p><p>{SECOND}</p>"
LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1></header><nav>{MENU}</nav><main><article><header><h1>The title</h1></header>
        <p>{FIRST}<aside>{ASIDE}</aside><p>{SECOND}<form><p>{ASIDE}</form><article><p>{ASIDE}</article></article>
        <div><p>{ASIDE * 9}</p></div></main><footer>{ASIDE}</footer>""",
    "named": f"""<div class="page has-sidebar"><div id="cookie-notice">{ASIDE}</div><div class="post"><h1>The title</h1>
        <p>{FIRST}</p><div class="ad"><p>{ASIDE}</p></div><p>{SECOND}</p></div>
        <div class="comments"><p>{ASIDE * 9}</p></div></div>""",
    "nameless": f"<div>{MENU}</div><div><div>{BODY}</div></div><div>{MENU}</div><div><p>All rights kept</p></div>",
    "one form": f"<form><div>{MENU}</div><div>{BODY}</div><p hidden>{ASIDE}</p></form>",
}


@pytest.fixture(scope="module")
def weights(spark, data_dir):
    return extraction.train_weights(
        spark.read.parquet(str(data_dir / "sf0.01" / "pages.parquet")), max_pages=100
    )


@given(st.lists(st.integers(-9, 9), max_size=25))
def test_max_score_region_matches_brute_force(scores):
    max_score = max(
        sum(scores[start:end])
        for end in range(len(scores) + 1)
        for start in range(end + 1)
    )
    assert (
        sum(scores[index] for index in extraction.find_max_score_region(scores))
        == max_score
    )


def test_only_tags_have_negative_weights(weights):
    assert weights
    assert all(
        (weight < 0) == (kind == "tag") for (kind, _, _), weight in weights.items()
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_unseen_layouts(weights, layout):
    page = (
        f"<html><head><title>Site</title></head><body>{LAYOUTS[layout]}</body></html>"
    )
    assert (
        extraction.extract_main_text(page, weights) == f"The title\n{FIRST}\n{SECOND}"
    )


@pytest.mark.parametrize(
    "story",
    [
        f"<article><h1>The title</h1></article><div><p>{ASIDE}</p><p>{FIRST}</p><p>{SECOND}</p></div>",
        f"<article><h1>The title</h1><p>{ASIDE}</p></article><div><p>{FIRST}</p><p>{SECOND}</p></div>",
        f"<article><h1>The title</h1><p>{ASIDE}</p><p>{FIRST}</p></article><article><p>{SECOND}</p></article>",
    ],
    ids=["headline", "lead", "siblings"],
)
def test_includes_content_continuing_after_titled_article(weights, story):
    page = f"<body><div>{MENU}</div>{story}<div>{MENU}</div><div><p>All rights kept</p></div></body>"
    assert (
        extraction.extract_main_text(page, weights)
        == f"The title\n{ASIDE}\n{FIRST}\n{SECOND}"
    )
    assert extraction._find_labelled_region(extraction.parse_page(page), None) is None


def test_excludes_teaser_next_to_article(weights):
    page = f'<article>{BODY}</article><article><h2><a href="/next">Next</a></h2><p>{ASIDE}</p></article>'
    assert (
        extraction.extract_main_text(page, weights) == f"The title\n{FIRST}\n{SECOND}"
    )


def test_decodes_entities_and_normalizes_whitespace_without_losing_text(weights):
    page = """<article><P title="a > b"> Fish &amp;\n chips,&nbsp;<b>ve</b>ry <a href=x>hot</a> &#233;&lt;p&gt;
        <script>var end = "</article>";</script><!-- <p>no --> 1 < 2<ul><li>One<li>Two</ul><p>End.</article>"""
    assert (
        extraction.extract_main_text(page, weights)
        == "Fish & chips, very hot é<p> 1 < 2\nOne\nTwo\nEnd."
    )


@pytest.mark.parametrize(
    ("digit", "end", "character"),
    [("9", "", "\ufffd"), ("0", "65", "A"), ("0", "", "\ufffd")],
)
def test_decodes_numeric_character_references_of_any_length(digit, end, character):
    assert (
        extraction.extract_main_text(f"<p>a &#{digit * 5000}{end}; b</p>", {})
        == f"a {character} b"
    )


def test_slash_self_closes_tag_unless_in_unquoted_attribute():
    page = f'<article><p>{FIRST}</p><form action=/search/><p>{ASIDE}</p></form><svg id="x"/><svg/><p>{SECOND}</article>'
    assert extraction.extract_main_text(page, {}) == f"{FIRST}\n{SECOND}"


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/=\"' &x",
                "<p",
                "<nav>",
                "</nav>",
                "<article>",
                "</article>",
                "<!--",
                "<h1>",
            ]
        )
    )
)
def test_handles_arbitrary_markup(fragments):
    text = extraction.extract_main_text("".join(fragments), {})
    assert text == text.strip()


def test_learns_site_layout_from_labelled_pages(spark):
    def make_page(seed):
        first = random_text(seed, 9)
        second = random_text(seed + 500, 9)
        boilerplate = random_text(seed + 900, 30)
        return (
            seed,
            None,
            f"<div>{first}</div><div>{second}</div><table><td>{boilerplate}</table>",
            f"{first}\n{second}",
        )

    trained_weights = extraction.train_weights(
        make_df(spark, [make_page(seed) for seed in range(100)], PAGES_SCHEMA),
        F.col("text"),
    )
    _, _, html, text = make_page(200)
    assert (
        extraction.extract_main_text(html, trained_weights)
        == text
        != extraction.extract_main_text(html, {})
    )


def test_extracts_articles_from_sample_pages(spark, data_dir):
    tables_dir = str(data_dir / "sf0.1")
    expected = []
    for page_id, url, html in collect_sorted(
        spark.read.parquet(f"{tables_dir}/pages.parquet")
    ):
        parts = re.split(
            "<[^>]*>", html[html.index("<article>") : html.index("</article>")]
        )
        text = "\n".join(
            filter(None, (" ".join(unescape(part).split()) for part in parts))
        )
        expected.append((page_id, url, text, len(text)))
    assert collect_sorted(page_texts(spark, tables_dir)) == expected


@pytest.mark.parametrize("with_rows", [True, False])
def test_handles_edge_case_pages(spark, tmp_path, with_rows):
    rows = [
        (None, None, "bare", "bare"),
        (1, "u", None, ""),
        (2, "u", "<p></p>", ""),
        (2, "u", "<p></p>", ""),
    ]
    rows.append(
        (
            3,
            "u",
            "<article>" + "<div><b>deep</i>" * 20_000,
            "\n".join(["deep"] * 20_000),
        )
    )
    rows = rows if with_rows else []
    actual = page_texts(
        spark, write_parquet(tmp_path / "pages.parquet", rows, PAGES_SCHEMA)
    )
    assert collect_sorted(actual) == [
        (page_id, url, text, len(text)) for page_id, url, _, text in rows
    ]
