from __future__ import annotations

import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.compare import assert_same_rows
from tests.llm.texts import (
    edge_case_texts,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    read_sample_table,
    with_extra_columns,
)
from tidemark.llm import queries, stream_vbyte, token_files
from tidemark.llm.arrays import flatten_bytes
from tidemark.llm.batches import map_chunks, cache_per_worker
from tidemark.llm.byte_pairs import BytePairTokenizer
from tidemark.llm.tables import BYTE_PAIR_TOKENIZER, get_tokenizer_path

EOS_TOKEN_ID = 2


def test_stream_vbyte_encodes_expected_bytes():
    control, data = stream_vbyte.encode(
        np.array([1, 0x0302, 0x060504, 0x0A090807, 11]), np.array([5])
    )
    assert (control.to_pylist(), data.to_pylist()) == (
        [bytes([0b11100100, 0])],
        [bytes(range(1, 12))],
    )


@settings(deadline=None)
@given(
    st.lists(
        st.lists(
            st.integers(0, 2**32 - 1)
            | st.sampled_from([0, 255, 256, 65_535, 65_536, 2**24])
        )
    )
)
def test_stream_vbyte_round_trips_reordered_rows(rows):
    counts = np.array([len(row) for row in rows], np.int64)
    encoded = stream_vbyte.encode(
        np.array([value for row in rows for value in row], np.uint32), counts
    )
    control, data = (
        flatten_bytes(stream.take(np.arange(len(rows))[::-1]))[0] for stream in encoded
    )
    assert stream_vbyte.decode(control, data, counts[::-1]).tolist() == [
        n for row in rows[::-1] for n in row
    ]


@settings(deadline=None, max_examples=300)
@given(texts=st.lists(st.none() | edge_case_texts, max_size=8))
@example(texts=["end\n\n", "next", "a\n\n<|endoftext|>", "a\n\n\nb", "×. é."])
@example(
    texts=[
        "it's",
        "o'clock'll",
        "we'd've!?",
        "a1b2",
        "Straße###x",
        "a|b>c<|endoftext|>d",
        "ɏ'S",
    ]
)
def test_per_word_encoding_matches_library_tokenizer(
    tokenizer, library_tokenizer, texts
):
    expected = [
        library_tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in texts
    ]
    assert tokenizer.encode(pa.array(texts, pa.string())).to_pylist() == expected


def test_supports_other_tokenizer_types_and_literal_special_tokens():
    text = "It's  TWO words. <|endoftext|>"
    path = get_tokenizer_path("word_bpe_49k.json")
    expected = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert BytePairTokenizer(path).encode(pa.array([text])).to_pylist() == [expected]
    literal_tokenizer = BytePairTokenizer(
        get_tokenizer_path(BYTE_PAIR_TOKENIZER), literal_specials=True
    )
    assert (
        literal_tokenizer.size - 1
        not in literal_tokenizer.encode(pa.array([text]))[0].as_py()
    )


def test_added_token_with_punctuation_and_digits_is_not_split(tmp_path):
    reference_tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_PAIR_TOKENIZER))
    text = "a_b.c1<turn_1.x>d <turn_1"
    reference_tokenizer.add_special_tokens(["<turn_1.x>"])
    reference_tokenizer.save(str(tmp_path / "tokenizer.json"))
    ids = (
        BytePairTokenizer(str(tmp_path / "tokenizer.json"))
        .encode(pa.array([text]))[0]
        .as_py()
    )
    assert (
        ids == reference_tokenizer.encode(text, add_special_tokens=False).ids
        and reference_tokenizer.token_to_id("<turn_1.x>") in ids
    )


def test_worker_cache_is_shared_across_tasks(spark):
    get_call_log = cache_per_worker(spark, [])

    def record_call(chunk: pa.RecordBatch):
        get_call_log().append(len(chunk))
        return [[len(get_call_log())]]

    df = spark.range(100, numPartitions=100)
    assert max(map_chunks(df, "id", "visits long", record_call).collect()).visits > 1


@pytest.fixture(scope="module")
def written(scattered, tokenizer, tmp_path_factory):
    """Write unsorted regular and edge-case rows as many small blocks. Return the rows and the output folder."""
    rows = [
        *[(i * 37 % 101 + 10, generate_text(i, 40)) for i in range(100)],
        *make_edge_case_rows(),
        (-(2**63), "least id"),
    ]
    folder = tmp_path_factory.mktemp("with space") / "tokens"
    tokenized_df = token_files.tokenize(
        with_extra_columns(make_documents_df(scattered, rows), "ids", "row"),
        tokenizer,
        EOS_TOKEN_ID,
    )
    token_files.write(tokenized_df, str(folder), block_tokens=500)
    return rows, folder


def test_round_trip_returns_all_rows_in_id_order_with_contiguous_offsets(
    spark, written, library_tokenizer
):
    rows, folder = written
    (folder / "blocks" / "left-by-a-lost-executor.tok").write_bytes(
        b"made-up rest of a failed attempt"
    )
    stored_rows = sorted(
        token_files.read(spark, str(folder)).collect(), key=lambda row: row.start
    )
    actual = [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in stored_rows
    ]
    expected = [
        (
            doc_id,
            [
                *library_tokenizer.encode(text or "", add_special_tokens=False).ids,
                EOS_TOKEN_ID,
            ],
        )
        for doc_id, text in rows
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert [doc_id for doc_id, _ in actual] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    assert [row.start for row in stored_rows] == list(
        accumulate((len(ids) for _, ids in actual[:-1]), initial=0)
    )


def test_files_are_readable_without_spark_and_rank_tokens_by_frequency(written):
    _, folder = written
    tokens_by_rank = pq.read_table(folder / "ranks").sort_by("rank")["token"].to_numpy()
    index = pq.read_table(folder / "index").sort_by("start")
    contents = [
        (folder / "blocks" / name).read_bytes() for name in index["file"].to_pylist()
    ]
    blocks = [
        token_files.read_block(content, tokens_by_rank)[2] for content in contents
    ]
    assert (
        len(blocks) > 10
        and [len(block) for block in blocks] == index["n_tokens"].to_pylist()
    )
    assert (np.diff(np.bincount(np.concatenate(blocks))[tokens_by_rank]) <= 0).all()
    assert sum(map(len, contents)) < 1.5 * sum(map(len, blocks))
    # A truncated block must be rejected.
    with pytest.raises(ValueError, match="intact"):
        token_files.read_block(contents[0][:-1], tokens_by_rank)


def test_write_balances_partitions_with_skewed_ids(spark, tokenizer, tmp_path):
    docs_df = spark.range(800, numPartitions=1).selectExpr(
        "greatest(id, 600) AS doc_id", "string(id) AS text"
    )
    token_files.write(
        token_files.tokenize(docs_df, tokenizer, EOS_TOKEN_ID), str(tmp_path / "tokens")
    )
    block_sizes = pq.read_table(tmp_path / "tokens" / "index")["n_tokens"].to_pylist()
    assert len(block_sizes) == int(
        spark.conf.get("spark.sql.shuffle.partitions")
    ) and max(block_sizes) < 2 * min(block_sizes)


def test_empty_input_produces_empty_token_stream(spark, tokenizer, tmp_path):
    token_files.write(
        token_files.tokenize(make_documents_df(spark, []), tokenizer, EOS_TOKEN_ID),
        str(tmp_path / "tokens"),
    )
    assert token_files.read(spark, str(tmp_path / "tokens")).collect() == []


def test_round_trip_query_matches_library_tokenizer(
    spark, smallest_folder, library_tokenizer
):
    expected, offset = [], 0
    for doc_id, text in sorted(
        read_sample_table(smallest_folder, "documents", "doc_id", "text")
    ):
        ids = np.array(
            [
                *library_tokenizer.encode(text or "", add_special_tokens=False).ids,
                EOS_TOKEN_ID,
            ],
            "<u4",
        )
        expected.append((doc_id, offset, len(ids), zlib.crc32(ids.tobytes())))
        offset += len(ids)
    assert_same_rows(queries.token_file_round_trip(spark, smallest_folder), expected)
