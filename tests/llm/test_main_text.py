"""Tests for main text extraction. All HTML pages are synthetic, and some are deliberately malformed."""

from __future__ import annotations

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_same_rows
from tests.llm.texts import generate_text, read_sample_table, with_extra_columns
from tidemark.llm import main_text, queries
from tidemark.llm.page_tokens import TAG, UNMARKED, WORDS
from tidemark.operators.frames import small_frame
from tidemark.schemas import build_schema

PAGES_SCHEMA = build_schema(page_id="bigint", html="string")


def make_site_page(seed: int, marked: bool) -> tuple[str, str]:
    """Return the HTML and expected main text of a page whose navigation and footer have no semantic markup."""
    links = "".join(
        f'<li><a href="/{n}">{generate_text(n, 2)}</a></li>' for n in range(8)
    )
    blocks = [generate_text(seed * 10 + n, 4 if n == 0 else 25) for n in range(3)]
    body = f"<h1>{blocks[0]}</h1>" + "".join(f"<p>{block}</p>" for block in blocks[1:])
    wrapper = "article" if marked else "div"
    page = f"<body><ul>{links}</ul><{wrapper}>{body}</{wrapper}><table><tr><td>{generate_text(-seed, 30)}</td></tr></table>"
    return page, " ".join(blocks)


@given(st.lists(st.integers(-5, 5), max_size=12))
def test_find_best_region_returns_maximum_subarray(scores):
    sums = [
        sum(scores[start:end])
        for end in range(len(scores) + 1)
        for start in range(end + 1)
    ]
    assert sum(scores[main_text.find_best_region(scores)]) == max(sums)


def test_find_best_region_returns_first_on_tie():
    assert main_text.find_best_region([2, -9, 2]) == slice(0, 1)


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (
            "<article><p>un<b>believ</b>able<br>next&nbsp; &amp;&#10;&lt;p&gt;</article>",
            "unbelievable next & <p>",
        ),
        (
            "<article><h1>Title</h1><div class='x ad-slot'><p>Buy<a>now</a></p></div><p>End</article>",
            "Title End",
        ),
        (
            "<main><p>Story</p><form><p>Sign up</p></form></main><footer>Long small print here</footer>",
            "Story",
        ),
        (
            "<article>Story</article><section id=comments><article>a much longer reply</article></section>",
            "Story",
        ),
        (
            "<body class=sidebar><div class='has-sidebar'><article>Story</article><p>We use cookies here</div>",
            "Story",
        ),
        ("<form><header>Site</header><main>Story</main></form>", "Story"),
        (
            "<title>No</title><p>Yes<SCRIPT>var t = '</p><p>no';</SCRIPT><style>p {}</style><!-- <p>no -->",
            "Yes",
        ),
        ('<p title="a > b">1 < 2 and 3 > 2</p></span></div>', "1 < 2 and 3 > 2"),
        ("<article>cut off<script>never closed", "cut off"),
        ("<article>cut off<a href='/x", "cut off"),
        ("<nav>only furniture</nav>", ""),
        ("no markup at all", "no markup at all"),
        (f"&#{'0' * 5000}65; &#{'9' * 5000};", "A �"),
    ],
    ids=lambda value: value[:30],
)
def test_strips_markup_and_boilerplate(page, expected):
    assert main_text.extract_main_text(page, {}) == expected


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/=\"' &#;!-",
                "p",
                "a",
                "nav",
                "script",
                "<article>",
                "</article>",
                "<!--",
            ]
        )
    )
)
def test_malformed_html_does_not_raise(fragments):
    text = main_text.extract_main_text("".join(fragments), {})
    assert text == " ".join(text.split())


def test_deep_and_unclosed_markup_takes_linear_time():
    assert (
        main_text.extract_main_text(
            "<div>" * 50_000 + "deep" + "</span>" * 50_000 + "<a x='" * 50_000, {}
        )
        == "deep"
    )


def test_weights_fitted_on_labelled_pages_generalise_to_unlabelled_pages(spark):
    token_counts = main_text.fit_token_counts(
        small_frame(
            spark,
            [(n, make_site_page(n, marked=True)[0]) for n in range(20)],
            PAGES_SCHEMA,
        )
    )
    assert all(
        (main_text.compute_token_weight(token_counts, *feature) < 0)
        == (feature[0] == TAG)
        for feature in token_counts
    )
    assert (
        main_text.compute_token_weight(token_counts, WORDS, "td", UNMARKED)
        < 0.1
        < main_text.compute_token_weight(token_counts, WORDS, "p", UNMARKED)
    )
    for page, expected in (
        make_site_page(seed, marked=False) for seed in range(100, 110)
    ):
        assert (
            main_text.extract_main_text(page, token_counts)
            == expected
            != main_text.extract_main_text(page, {})
        )


def test_handles_edge_case_rows_and_empty_table(spark):
    long_text = generate_text(2, 60_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "<p>😀"),
        (3, "<p>😀"),
        (None, f"<article><p>{long_text}"),
    ]
    pages = with_extra_columns(
        small_frame(spark, rows, PAGES_SCHEMA), "text", "n_chars"
    )
    result_df = main_text.extract(pages, main_text.fit_token_counts(pages)).select(
        "page_id", "text", "n_chars"
    )
    assert_same_rows(
        result_df,
        [
            (1, "", 0),
            (2, "", 0),
            (3, "😀", 1),
            (3, "😀", 1),
            (None, long_text, len(long_text)),
        ],
    )
    empty_df = small_frame(spark, [], PAGES_SCHEMA)
    assert (
        main_text.extract(empty_df, main_text.fit_token_counts(empty_df)).collect()
        == []
    )


def test_query_extracts_article_text_from_sample_pages(spark, sample_folder):
    def extract_article(page: str) -> str:
        inner_html = re.search("<article>(.*)</article>", page, re.S)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = read_sample_table(sample_folder, "pages", "page_id", "url", "html")
    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in pages
    ]
    assert_same_rows(queries.page_texts(spark, sample_folder), expected)
