"""Text data and helpers for tests. All prose, names, addresses and numbers are synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.frames import small_frame
from tidemark.schemas import build_schema

DOCUMENTS_SCHEMA = build_schema(doc_id="bigint", text="string")

_SYLLABLES = "an ber co dil en fo gü ha ié jo ka lu mi ño or pa ri so tu ve".split()
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Hypothesis strategy biased toward the boundaries where tokenizers and regexes split text.
edge_case_texts = st.lists(
    st.sampled_from(
        [*"aZé×÷梦😀1 \n\t\r.,'_▁\0\xa0　", "  ", "the", "'s", "<|endoftext|>", "<s>"]
    )
    | st.characters(codec="utf-8"),
    max_size=30,
).map("".join)


def generate_text(seed: int, n_words: int) -> str:
    """Generate text from synthetic words, a few of them frequent and most of them rare."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.choice((1, 1, 2, 3))))
        for _ in range(n_words)
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering null IDs and texts, empty and very long texts, a duplicate row, and an ID shared by two texts."""
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "TWO words",
        "İstanbul ÄÖ K 梦\xa0😀 a\0b",
        generate_text(1, 60_000),
        "x" * 50_000,
    ]
    return [
        *enumerate(texts),
        (3, "One"),
        (4, "another text"),
        (None, "no id"),
        (None, None),
    ]


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return small_frame(spark, rows, DOCUMENTS_SCHEMA)


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add user columns to test for name collisions with an operator's internal columns."""
    return df.withColumns({name: F.lit("mine") for name in (*names, "odd.name")})


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER)


def reference_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def read_sample_table(folder: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(Path(folder, f"{table_name}.parquet"), columns=list(columns))
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def run_sql(statement: str, folder: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_name in ("documents", "benchmark"):
            connection.register(
                table_name, pq.read_table(Path(folder, f"{table_name}.parquet"))
            )
        return connection.sql(statement).to_arrow_table()
