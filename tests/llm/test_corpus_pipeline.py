"""End-to-end pipeline tests on a synthetic corpus with known cases for each stage to detect."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.compare import assert_same_rows
from tests.llm.texts import generate_text
from tidemark import scratch
from tidemark.llm import tables

BENCHMARK_QUESTION = " ".join(f"q{n}" for n in range(20))
CLEAN_DOCS = {doc_id: generate_text(doc_id, 150) for doc_id in range(120)} | {
    120: None,
    121: generate_text(121, 30_000),
}
TOXIC_DOCS = {
    doc_id: f"{generate_text(doc_id, 40)} you idiot {generate_text(-doc_id, 40)} scum"
    for doc_id in range(200, 240)
}
DUPLICATE_DOCS = {
    300: CLEAN_DOCS[1],
    301: CLEAN_DOCS[2].replace("an", "AN"),
    302: f"{CLEAN_DOCS[121]} end",
    303: "",
}
CONTAMINATED_DOCS = {
    400: f"{generate_text(400, 100)} {BENCHMARK_QUESTION}",
    401: f"{generate_text(401, 900)} {BENCHMARK_QUESTION}",
}
PII_DOCS = {500: f"{generate_text(500, 60)} kim@example.org {generate_text(501, 60)}"}


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    texts = CLEAN_DOCS | TOXIC_DOCS | DUPLICATE_DOCS | CONTAMINATED_DOCS | PII_DOCS
    corpus_dir = tmp_path_factory.mktemp("corpus")
    rows = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": "xx" if doc_id % 2 else None,
            "source": "a",
            "n_chars": 0,
            "score": "mine",
        }
        for doc_id, text in texts.items()
    ]
    labels = [
        {"doc_id": doc_id, "toxic": int(doc_id in TOXIC_DOCS)}
        for doc_id in (*range(100), *range(200, 230))
    ]
    rows_by_table = {
        "documents": [*rows, rows[5]],
        "labels": labels,
        "benchmark": [{"item_id": 1, "text": BENCHMARK_QUESTION}],
    }
    for name, table_rows in rows_by_table.items():
        pq.write_table(pa.Table.from_pylist(table_rows), corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def test_pipeline_filters_and_masks_known_cases_and_encodes_clean_documents_unchanged(
    spark, folder, library_pieces
):
    expected_texts = CLEAN_DOCS | {
        401: CONTAMINATED_DOCS[401],
        500: PII_DOCS[500].replace("kim@example.org", "[EMAIL]"),
    }
    expected = [
        (doc_id, "mine", library_pieces.encode(text or "", add_eos=True))
        for doc_id, text in expected_texts.items()
    ]
    assert_same_rows(
        corpus_pipeline.run(spark, folder).select("doc_id", "score", "ids"), expected
    )


def test_all_stages_handle_empty_input_and_cleaning_stages_preserve_schema(
    spark, folder
):
    empty_df = scratch.materialize(tables.read(spark, folder, "documents").limit(0))
    results = [stage(spark, empty_df, folder) for _, stage in corpus_pipeline.STAGES]
    assert all(result.collect() == [] for result in results)
    assert all(result.dtypes == empty_df.dtypes for result in results[:-1])
