"""Tests for the toxicity classifier. All abusive texts and invented-language slurs are synthetic test data."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from tests.compare import assert_same_rows
from tests.llm.texts import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    read_sample_table,
    with_extra_columns,
)
from tidemark.llm import queries, toxicity
from tidemark.llm.toxicity_features import FEATURES, QUANTIZATION_LEVELS, feature_matrix
from tidemark.operators.frames import small_frame
from tidemark.schemas import build_schema

LABELS_SCHEMA = build_schema(doc_id="bigint", toxic="int")
FAST_TRAINING_CONFIG = toxicity.TrainingConfig(trees=4)


def make_toxic_text(seed: int, toxic_words: list[str], n_words: int = 100) -> str:
    rng = random.Random(seed)
    return " ".join(
        f"{generate_text(seed * 1000 + offset, 30)} {rng.choice(toxic_words)}"
        for offset in range(0, n_words, 30)
    )


def get_active_features(text: str | None, lexicon: tuple[str, ...] = ()) -> set[str]:
    matrix = feature_matrix(pa.array(["you", text, "you"], pa.string()), lexicon)
    assert matrix.max() < QUANTIZATION_LEVELS
    return {name for name, level in zip(FEATURES, matrix[1], strict=True) if level}


@pytest.fixture(scope="module")
def model(spark) -> toxicity.ToxicityModel:
    toxic_texts = [
        make_toxic_text(
            n, ["idiot", "scum"] if n % 2 else ["zwurgel", "zwurgat", "zwurgin"]
        )
        for n in range(60)
    ]
    texts = [
        *toxic_texts,
        *(generate_text(seed, 100) for seed in range(10**6, 10**6 + 240)),
    ]
    near_duplicates = [
        (1000 + n, f"{make_toxic_text(77, ['idiot'], 600)} harmless w{n}")
        for n in range(20)
    ]
    labels = [
        (doc_id, int(doc_id < len(toxic_texts))) for doc_id in range(len(texts))
    ] + [(doc_id, 1) for doc_id, _ in near_duplicates]
    docs_df = with_extra_columns(
        make_documents_df(
            spark, [*enumerate(texts), *near_duplicates, (None, "idiot"), (2000, None)]
        ),
        "label",
        "fold",
    )
    return toxicity.fit(
        docs_df,
        small_frame(
            spark, [*labels, (0, 0), (1, None), (None, 0), (2000, 0)], LABELS_SCHEMA
        ),
        FAST_TRAINING_CONFIG,
    )


def test_each_signal_activates_expected_features():
    abuse_features = {"abuse_density", "abuse_variety"}
    assert (
        get_active_features(None)
        == get_active_features("")
        == get_active_features("a quiet day")
        == set()
    )
    assert get_active_features("idiot") == abuse_features | {"insult_density"}
    assert get_active_features("damn") == abuse_features | {"profanity_density"}
    assert get_active_features("zwurgel", ("zwurgel",)) == abuse_features | {
        "learned_word_density"
    }
    assert get_active_features("zwurgos", ("zwur-",)) == abuse_features | {
        "learned_stem_density"
    }
    assert get_active_features("kill you") == {
        "threat_density",
        "second_person_density",
        "addressed_abuse_density",
    }
    assert "addressed_abuse_density" not in get_active_features("you a b c d idiot")
    assert get_active_features("STOP!") == {
        "capitals_rate",
        "shouting_rate",
        "punctuation_rate",
        "exclamation_rate",
    }


@pytest.mark.parametrize(
    "disguise", ["1d10t", "stuuupid", "m.o.r.o.n", "$cum", "l0ser!!!"]
)
def test_detects_obfuscated_insults(disguise):
    assert {
        "insult_density",
        "obfuscation_rate",
        "disguised_abuse_density",
    } <= get_active_features(disguise)


def test_model_generalizes_to_unseen_texts_and_inflections(spark, model):
    toxic_texts = [
        make_toxic_text(500 + n, [word], 400)
        for n, word in enumerate(["moron", "1d10t", "zwurgel", "zwurgos"])
    ]
    docs_df = make_documents_df(
        spark,
        enumerate(
            [*toxic_texts, *(generate_text(seed, 300) for seed in range(900, 920))]
        ),
    )
    assert sorted(
        row.doc_id for row in toxicity.drop_toxic(docs_df, model).collect()
    ) == list(range(4, 24))


def test_toxic_near_duplicates_do_not_add_words_to_lexicon(model):
    assert {"zwurgel", "zwur-"} <= set(
        model.lexicon
    ) and "harmless" not in model.lexicon


def test_detects_toxicity_at_end_of_long_text(spark, model):
    docs_df = make_documents_df(
        spark, [(1, f"{generate_text(3, 30_000)} {'idiot ' * 1000}")]
    )
    assert toxicity.score(docs_df, model).first().score >= toxicity.THRESHOLD


def test_edge_case_rows_are_scored_and_kept_with_all_columns(spark, model):
    docs_df = with_extra_columns(
        make_documents_df(spark, make_edge_case_rows()),
        "score",
        "features",
        "prediction",
        "probability",
        "label",
    )
    assert_same_rows(toxicity.drop_toxic(docs_df, model), docs_df)
    scores = {row.text: row.score for row in toxicity.score(docs_df, model).collect()}
    assert scores[None] == scores[""] and all(
        0 <= score < toxicity.THRESHOLD for score in scores.values()
    )
    assert toxicity.score(make_documents_df(spark, []), model).collect() == []


@pytest.mark.parametrize(
    ("labels", "expected"),
    [([], 0.0), ([(1, 0), (2, None)], 0.0), ([(1, 1), (1, 0)], 1.0)],
)
def test_falls_back_to_base_rate_when_a_class_is_missing(spark, labels, expected):
    docs_df = make_documents_df(spark, [(1, "idiot"), (2, None)])
    model = toxicity.fit(docs_df, small_frame(spark, labels, LABELS_SCHEMA))
    assert [row.score for row in toxicity.score(docs_df, model).collect()] == [
        expected
    ] * 2


def test_fits_with_one_example_per_class(spark):
    docs_df = make_documents_df(spark, [(1, "you idiot"), (2, "good morning")])
    model = toxicity.fit(
        docs_df,
        small_frame(spark, [(1, 1), (2, 0)], LABELS_SCHEMA),
        FAST_TRAINING_CONFIG,
    )
    assert toxicity.drop_toxic(docs_df, model).collect() == [(2, "good morning")]


def test_toxicity_query_meets_minimum_f1_on_held_out_labels(spark, sample_folder):
    labels = dict(read_sample_table(sample_folder, "labels", "doc_id", "toxic"))
    rows = queries.toxicity_scores(spark, sample_folder).collect()
    assert len(rows) == len(read_sample_table(sample_folder, "documents", "doc_id"))
    assert all(row.predicted == (row.score >= 0.5) for row in rows)
    outcomes = [
        (row.predicted, labels[row.doc_id])
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    true_positives, false_negatives, false_positives = (
        outcomes.count(outcome) for outcome in [(1, 1), (0, 1), (1, 0)]
    )
    assert (
        2 * true_positives / (2 * true_positives + false_negatives + false_positives)
        >= 0.75
    )
