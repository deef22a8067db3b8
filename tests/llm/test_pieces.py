from __future__ import annotations

import hashlib
import random
import string
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import sentencepiece_model_pb2 as model_format

from tests.compare import assert_same_rows
from tests.llm.texts import (
    edge_case_texts,
    make_documents_df,
    make_edge_case_rows,
    read_sample_table,
    with_extra_columns,
)
from tidemark.llm import pieces, queries
from tidemark.llm.piece_model import MAX_VECTORIZED_WORD_LENGTH, PieceModel
from tidemark.llm.tables import SENTENCEPIECE_MODEL, get_tokenizer_path


@pytest.fixture(scope="module")
def model() -> PieceModel:
    return PieceModel(get_tokenizer_path(SENTENCEPIECE_MODEL))


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@settings(deadline=None)
@given(
    texts=st.lists(edge_case_texts, min_size=1, max_size=8),
    begin=st.booleans(),
    end=st.booleans(),
)
def test_encode_matches_library(model, library_pieces, texts, begin, end):
    encoded = model.encode(pa.array(texts), begin, end).to_pylist()
    assert encoded == library_pieces.encode(
        texts, add_bos=begin, add_eos=end, num_threads=1
    )


def test_encode_matches_library_on_full_vocabulary_and_random_concatenations(
    model, library_pieces
):
    vocab = [library_pieces.id_to_piece(piece_id) for piece_id in range(model.size)]
    rng = random.Random(0)
    texts = vocab + ["".join(rng.choices(vocab, k=5)) for _ in range(5000)]
    assert model.encode(pa.array(texts)).to_pylist() == library_pieces.encode(
        texts, num_threads=1
    )


@pytest.mark.parametrize(
    "length",
    [*range(MAX_VECTORIZED_WORD_LENGTH - 2, MAX_VECTORIZED_WORD_LENGTH + 2), 20_000],
)
def test_encode_matches_library_on_long_words_and_tied_merges(
    model, library_pieces, length
):
    random_text = "".join(
        random.Random(length).choices(string.ascii_lowercase + "梦😀", k=length)
    )
    texts = [" " * length, "a" * length, ("in" * length)[:length], random_text]
    assert model.encode(pa.array(texts)).to_pylist() == library_pieces.encode(
        texts, num_threads=1
    )


@settings(deadline=None)
@given(
    id_lists=st.lists(
        st.lists(st.integers(0, 275) | st.integers(0, 31_999) | st.just(28_705)),
        max_size=5,
    )
)
def test_decode_matches_library_on_arbitrary_ids(model, library_pieces, id_lists):
    decoded = model.decode(pa.array(id_lists, pa.list_(pa.int32())))
    assert decoded == [library_pieces.decode(ids) for ids in id_lists]


def test_rejects_model_with_unsupported_whitespace_normalisation(tmp_path):
    model_proto = model_format.ModelProto.FromString(
        Path(get_tokenizer_path(SENTENCEPIECE_MODEL)).read_bytes()
    )
    model_proto.normalizer_spec.remove_extra_whitespaces = True
    (tmp_path / "altered.model").write_bytes(model_proto.SerializeToString())
    with pytest.raises(ValueError, match="keep all white space"):
        PieceModel(str(tmp_path / "altered.model"))


def test_edge_case_rows_round_trip(spark, model, library_pieces):
    docs = with_extra_columns(
        make_documents_df(spark, make_edge_case_rows()), "ids", "decoded"
    )
    assert_same_rows(
        pieces.decode(pieces.encode(docs, model), model),
        [
            (
                doc_id,
                text,
                library_pieces.encode(text or "", add_eos=True),
                text or "",
                "mine",
            )
            for doc_id, text in make_edge_case_rows()
        ],
    )


def test_handles_null_ids_and_empty_table(spark, model):
    assert (
        pieces.decode(spark.sql("SELECT CAST(NULL AS array<int>) AS ids"), model)
        .first()
        .decoded
        == ""
    )
    assert (
        pieces.encode_with_checksums(make_documents_df(spark, []), model).collect()
        == []
    )


def test_query_token_counts_and_checksums_match_library(
    spark, sample_folder, library_pieces
):
    encoded = [
        (doc_id, library_pieces.encode(text or "", add_eos=True))
        for doc_id, text in read_sample_table(
            sample_folder, "documents", "doc_id", "text"
        )
    ]
    assert_same_rows(
        queries.piece_round_trip(spark, sample_folder),
        [
            (
                doc_id,
                len(ids),
                sha256(" ".join(map(str, ids))),
                sha256(library_pieces.decode(ids)),
            )
            for doc_id, ids in encoded
        ],
    )
