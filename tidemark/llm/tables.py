"""Helpers for reading corpus tables and locating tokenizer files."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
BYTE_PAIR_TOKENIZER = "byte_bpe_50k.json"


def read(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read ``<folder>/<table_name>.parquet``, which may be a single file or a directory."""
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def held_out() -> Column:
    """Return whether a document is in the 20% holdout set, whose labels are reserved for model evaluation."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``). Executors need no access to it."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
