from __future__ import annotations

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.texts import (
    edge_case_texts,
    make_documents_df,
    make_edge_case_rows,
    reference_words,
)
from tidemark.llm.arrays import to_list_array
from tidemark.llm.batches import split_batches, with_computed_columns
from tidemark.llm.words import normalize_text, split_words, word_array


@settings(deadline=None)
@given(st.lists(st.none() | edge_case_texts, max_size=6))
def test_split_words_matches_reference_regex(texts):
    words = split_words(pa.array(["cut off", *texts], pa.string())[1:])
    assert to_list_array(words.values, words.offsets).to_pylist() == [
        reference_words(text) for text in texts
    ]


def test_word_array_matches_reference_regex(spark):
    for text, words in (
        make_documents_df(spark, make_edge_case_rows())
        .select("text", word_array(F.col("text")))
        .collect()
    ):
        assert words == reference_words(text)


def test_normalization_preserves_code_point_offsets():
    all_chars = "".join(
        chr(code_point)
        for code_point in range(0x20000)
        if not 0xD800 <= code_point < 0xE000
    )
    assert len(normalize_text(pa.array([all_chars]))[0].as_py()) == len(all_chars)
    assert normalize_text(pa.array(["„Ärger“, SIR"]))[0].as_py() == " ärger , sir"


def test_chunks_respect_size_limit_except_for_oversized_rows():
    batch = pa.record_batch({"text": ["aa", None, "bb", "c" * 9, "d", "", "eeee"]})
    chunks = [
        chunk["text"].to_pylist()
        for chunk in split_batches([batch, batch[:0]], "text", 4)
    ]
    assert chunks == [["aa", None, "bb"], ["c" * 9], ["d", ""], ["eeee"]]


def test_filter_on_computed_columns_evaluates_udf_once(spark, capsys):
    df = with_computed_columns(
        make_documents_df(spark, [(1, "a")]),
        "text",
        "one string, other string",
        lambda texts: [texts, texts],
    )
    df.filter("one = other").explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
