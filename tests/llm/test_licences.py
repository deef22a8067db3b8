"""Tests for licence detection. All notices and SPDX tags are synthetic and do not apply to this repository."""

from __future__ import annotations

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.compare import assert_same_rows
from tests.llm.texts import (
    make_documents_df,
    make_edge_case_rows,
    reference_words,
    generate_text,
    read_sample_table,
    with_extra_columns,
)
from tidemark.llm import licence_terms, licences, queries
from tidemark.llm.licence_terms import (
    COPYLEFT,
    NO_GRANT,
    PERMISSIVE,
    PUBLIC_DOMAIN,
    RESTRICTED,
    WEAK_COPYLEFT,
)

SPDX_TAG = "-".join(licences.TAG.upper().split())


def reference_findings(
    text: str | None, notices: dict[str, str]
) -> list[tuple[str, int, str]]:
    words = reference_words(text)
    phrases = [(phrase, phrase.split()) for phrase in sorted(notices)]
    return [
        (phrase, position, notices[phrase])
        for position, word in enumerate(words)
        for phrase, phrase_words in phrases
        if word == phrase_words[0]
        and words[position : position + len(phrase_words)] == phrase_words
    ]


@pytest.mark.parametrize(
    ("expression", "labels", "freedom"),
    [
        ("MIT", {"mit"}, PERMISSIVE),
        (
            "MIT OR GPL-3.0-only AND CC-BY-NC-4.0",
            {"mit", "gpl-3", "cc-by-nc"},
            PERMISSIVE,
        ),
        (
            "(MIT or GPL-3.0-or-later) and CC-BY-NC-SA-4.0",
            {"mit", "gpl-3+", "cc-by-nc-sa"},
            RESTRICTED,
        ),
        (
            "CC0-1.0 AND GPL-2.0+ WITH Bison-exception-2.2",
            {"cc0", "gpl-2+-with-bison-exception-2.2"},
            WEAK_COPYLEFT,
        ),
        ("Apache-2.0 AND LicenseRef-Own", {"apache-2", "licenseref-own"}, NO_GRANT),
        ("LGPL-2.1 */ int x; OR MIT", {"lgpl-2.1"}, WEAK_COPYLEFT),
        ("Unlicense) was its tag", {"unlicense"}, PUBLIC_DOMAIN),
        ("GPL-2.0.\nOR MIT", {"gpl-2"}, COPYLEFT),
    ],
)
def test_evaluates_spdx_expressions(expression, labels, freedom):
    assert licence_terms.evaluate(expression) == (labels, freedom)


@pytest.mark.parametrize(
    "expression",
    ["", "MIT OR", "(MIT", "()", "AND MIT", "(a OR b) WITH c", "a WITH b WITH c"],
)
def test_rejects_malformed_expressions(expression):
    with pytest.raises(ValueError):
        licence_terms.evaluate(expression)


def _build_or_expression(
    alternatives: list[list[tuple[str, float]]],
) -> tuple[str, float]:
    expression = " OR ".join(
        " AND ".join(operand for operand, _ in and_terms) for and_terms in alternatives
    )
    return f"({expression})", max(
        min(score for _, score in and_terms) for and_terms in alternatives
    )


@given(
    st.recursive(
        st.sampled_from(
            [
                ("MIT", PERMISSIVE),
                ("GPL-3.0", COPYLEFT),
                ("GPL-2.0 WITH x", WEAK_COPYLEFT),
                ("y", 0.0),
            ]
        ),
        lambda children: st.lists(
            st.lists(children, min_size=1, max_size=3), min_size=1, max_size=3
        ).map(_build_or_expression),
    )
)
def test_nested_expressions_evaluate_to_expected_score(case):
    assert licence_terms.evaluate(case[0]).freedom == case[1]


def test_deep_nesting_does_not_exceed_recursion_limit():
    assert (
        licence_terms.evaluate("(" * 50_000 + "MIT" + ")" * 50_000).freedom
        == PERMISSIVE
    )


def test_tags_and_notices_set_labels_and_score(spark):
    cases = [
        (f"é😀 // {SPDX_TAG}: MIT OR GPL-3.0\ncode", ["gpl-3", "mit"], PERMISSIVE),
        (
            "All rights reserved. Released under the\nMIT-License.",
            ["all-rights-reserved", "mit"],
            PERMISSIVE,
        ),
        (
            f"{SPDX_TAG}: MIT\nThe pictures are CC BY-NC.",
            ["cc-by-nc", "mit"],
            RESTRICTED,
        ),
        (
            f"Under the MIT license. {SPDX_TAG}: (MIT OR",
            ["malformed-tag", "mit"],
            NO_GRANT,
        ),
        (
            f"Every file needs an {SPDX_TAG} line. Thunder the mit license.",
            [],
            NO_GRANT,
        ),
    ]
    result_df = licences.scan(
        make_documents_df(spark, enumerate(text for text, _, _ in cases))
    )
    assert_same_rows(result_df.select("text", "labels", "score"), cases)


def test_scan_matches_brute_force_on_edge_cases_and_overlapping_phrases(spark):
    notices = {**licences.NOTICES, "la la": "song", "für alle frei": "free"}
    rows = [
        *make_edge_case_rows(),
        (30, "la la LA, Für alle frei"),
        (31, f"cc by nc {generate_text(4, 50_000)} cc_by_nc"),
    ]
    results = licences.scan(
        with_extra_columns(make_documents_df(spark, rows), "labels", "score"), notices
    ).collect()
    assert len(results) == len(rows)
    for row in results:
        assert (row.n_words, row.findings) == (
            len(reference_words(row.text)),
            reference_findings(row.text, notices),
        )
    assert licences.scan(make_documents_df(spark, [])).collect() == []


def test_query_matches_brute_force(spark, sample_folder):
    expected = []
    for doc_id, text in read_sample_table(sample_folder, "documents", "doc_id", "text"):
        findings = reference_findings(text, licences.CORE_NOTICES)
        positions = [position for _, position, _ in findings]
        labels = ",".join(sorted({label for _, _, label in findings}))
        position_bounds = min(positions, default=None), max(positions, default=None)
        expected.append(
            (
                doc_id,
                len(reference_words(text)),
                len(findings),
                *position_bounds,
                labels,
            )
        )
    assert any(row[2] for row in expected)
    assert_same_rows(
        queries.licence_findings(spark, sample_folder).drop("labels", "score"), expected
    )
