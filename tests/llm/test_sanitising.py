"""Tests for PII detection and redaction. All addresses, numbers and names are synthetic."""

from __future__ import annotations

import hashlib
import math
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_same_rows
from tests.llm.texts import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    read_sample_table,
    with_extra_columns,
)
from tidemark.llm import disclosure, queries, sanitising
from tidemark.llm.disclosure import RedactionPolicy
from tidemark.llm.identifiers import IDENTIFIER_KINDS, IdentifierKind, find_mentions


def passes_luhn(digits: str) -> bool:
    weighted_digits = (
        str(int(digit) * (1 + i % 2)) for i, digit in enumerate(reversed(digits))
    )
    return sum(map(int, "".join(weighted_digits))) % 10 == 0


def reference_spans(text: str | None) -> list[tuple[str, int, int]]:
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value, digits: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value, digits: 14 <= len(digits) <= 19 and passes_luhn(digits),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value, digits: 10 <= len(digits) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.sub(r"\D", "", match[0]))
    ]
    return sorted(spans, key=lambda span: span[1])


def find_mention_spans(text: str | None) -> list[tuple[str, int, int]]:
    return [
        (m.kind, m.start, m.end)
        for m in find_mentions(pa.array([text], pa.string())).get(0, [])
    ]


_TEXT_FRAGMENTS = [
    *"a_@.+- (😀",
    "0",
    "25",
    "256",
    "b@c.d",
    "1.2.3.4",
    "4111 1111 1111 1111",
    "+1 (555) 010-0199",
]


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(_TEXT_FRAGMENTS), max_size=14).map("".join))
def test_identifier_spans_match_reference_regexes(text):
    assert find_mention_spans(text) == reference_spans(text)


def test_long_character_runs_take_linear_time():
    text = f"{'a' * 10**6} {'7' * 10**6} {'0' * 5000}1.2.3.4 x@y.z"
    assert [kind for kind, _, _ in find_mention_spans(text)] == ["ip", "email"]


@pytest.fixture(scope="module")
def corpus() -> list[tuple[int, str]]:
    """Corpus of terms that co-occur with an email address: two revealing, one common and one only in duplicates."""
    mentions = [
        f"{generate_text(n, 30)} „Overmoor“ Qyx, nurse w{n} Kim@example.org v{n} {generate_text(-n, 30)}"
        for n in range(12)
    ]
    duplicates = ["the shop at Yondwick: shop@example.org is closed"] * 20
    background_texts = [f"{generate_text(100 + n, 40)} nurse over" for n in range(200)]
    return list(
        enumerate([*mentions, "She lives in overmoor.", *duplicates, *background_texts])
    )


@pytest.mark.parametrize(
    "policy",
    [RedactionPolicy(), RedactionPolicy(broadcast_terms=0)],
    ids=["broadcast", "joined"],
)
def test_generalises_or_redacts_revealing_terms_and_preserves_other_text(
    spark, corpus, policy
):
    docs = make_documents_df(spark, corpus)
    terms = disclosure.find_revealing_terms(docs, policy)
    disclosure_score = math.log(len(corpus) / 13) / math.log(len(corpus) / 12)
    assert_same_rows(
        terms, [("overmoor", disclosure_score, "ove*"), ("qyx", 1.0, "[REDACTED]")]
    )

    def mask_text(text: str) -> str:
        return re.sub(
            r"\w+@example.org", "[EMAIL]", re.sub("[Oo]vermoor", "ove*", text)
        ).replace("Qyx", "[REDACTED]")

    assert_same_rows(
        sanitising.sanitise(docs, terms, policy),
        [(doc_id, mask_text(text)) for doc_id, text in corpus],
    )


def test_repeated_context_counts_in_distinct_documents_but_not_near_duplicates(spark):
    footer = generate_text(7, 15)
    templates = [
        "{0} Overmoor <kim@example.org> {1}",
        "{0} Zandrel {1} lee@example.org",
        "{0} {1} {footer} Quillby Tel. +1 555 010 0199 {footer}",
    ]
    distinct_texts = [
        template.format(
            *(
                " ".join(
                    f"{prefix}{template_index}n{n}w{word_index}"
                    for word_index in range(9)
                )
                for prefix in "ab"
            ),
            footer=footer,
        )
        for template_index, template in enumerate(templates)
        for n in range(3)
    ]
    near_duplicates = [
        f"{generate_text(1, 80)} Yondwick w{n} shop@example.org v{n}" for n in range(8)
    ]
    background_texts = [f"Tel. {footer} {n}" for n in range(40)]
    terms = disclosure.find_revealing_terms(
        make_documents_df(
            spark, enumerate([*distinct_texts, *near_duplicates, *background_texts])
        )
    )
    assert_same_rows(
        terms,
        [(term, 1.0, "[REDACTED]") for term in ("overmoor", "zandrel", "quillby")],
    )


def test_co_occurrence_is_document_level_and_excludes_terms_inside_identifiers(
    scattered,
):
    body = generate_text(3, 40)

    def make_message(n: int) -> str:
        """Place Overmoor far from the email address, and Zandrel too for odd ``n``. Kim is also part of the address."""
        unique_text = " ".join(f"n{n}w{word_index}" for word_index in range(30))
        distant_terms, nearby_terms = ("Zandrel", "") if n % 2 else ("", "Kim Zandrel")
        return f"Overmoor {distant_terms} {body} {unique_text} {nearby_terms} w{n} kim@example.org v{n}"

    messages = [make_message(n) for n in range(6)]
    background_texts = [f"{body} desk{n}@zandrel.example" for n in range(40)]
    docs = make_documents_df(scattered, enumerate([*messages, *background_texts]))
    terms = disclosure.find_revealing_terms(docs)
    assert_same_rows(
        terms, [(term, 1.0, "[REDACTED]") for term in ("overmoor", "zandrel", "kim")]
    )
    expected_texts = [
        re.sub(
            "Overmoor|Zandrel|Kim", "[REDACTED]", re.sub(r"\S+@\S+", "[EMAIL]", text)
        )
        for text in messages + background_texts
    ]
    assert_same_rows(sanitising.sanitise(docs, terms), list(enumerate(expected_texts)))


def test_supports_custom_identifier_kinds(spark):
    diagnosis = IdentifierKind("diagnosis", r"(?i)\bflimsitis\b", str.lower)
    texts = [f"takes zorbex w{n} Flimsitis v{n}" for n in range(4)] + [
        f"takes {generate_text(n, 5)}" for n in range(40)
    ]
    docs = make_documents_df(spark, enumerate(texts))
    policy = RedactionPolicy(kinds=(*IDENTIFIER_KINDS, diagnosis))
    masked_df = sanitising.sanitise(
        docs, disclosure.find_revealing_terms(docs, policy), policy
    )
    assert (
        masked_df.filter("doc_id = 0").first().text
        == "takes [REDACTED] w0 [DIAGNOSIS] v0"
    )


def test_handles_edge_case_rows_overlapping_spans_and_column_name_collisions(spark):
    pii_rows = [
        (20, "😀 1.2.3.4@example.org, +4111 1111 1111 1111"),
        (None, "+1 555 010 0199"),
    ]
    docs = with_extra_columns(
        make_documents_df(spark, [*make_edge_case_rows(), *pii_rows]), "spans", "term"
    )
    terms = disclosure.find_revealing_terms(docs)
    expected = [*make_edge_case_rows(), (20, "😀 [EMAIL], +[CARD]"), (None, "[PHONE]")]
    assert_same_rows(
        sanitising.sanitise(docs, terms),
        [(*row, "mine", "mine", "mine") for row in expected],
    )
    for row in sanitising.with_spans(docs, terms).collect():
        assert [span[:3] for span in row.spans] == reference_spans(row.text)


@pytest.mark.parametrize(
    "texts", [[], [f"w{n} all@example.org v{n} signed" for n in range(5)]]
)
def test_no_revealing_terms_when_corpus_is_empty_or_entity_is_in_every_row(
    spark, texts
):
    docs = make_documents_df(spark, enumerate(texts))
    terms = disclosure.find_revealing_terms(docs)
    assert terms.collect() == [] and sanitising.sanitise(docs, terms).count() == len(
        texts
    )


def test_query_spans_match_reference_regexes(spark, sample_folder):
    texts = dict(read_sample_table(sample_folder, "documents", "doc_id", "text"))
    rows = queries.personal_data_spans(spark, sample_folder).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        spans = reference_spans(texts[row.doc_id])
        formatted_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert list(row[1:5]) == [
            sum(span[0] == kind.name for span in spans) for kind in IDENTIFIER_KINDS
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert set(formatted_spans) <= set(row.spans.split(","))
