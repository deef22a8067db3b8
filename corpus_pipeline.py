"""Clean and tokenise a document corpus for LLM training.

    spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT

The folder contains the ``documents``, ``labels`` and ``benchmark`` tables. Each stage reads the previous stage's output
and checkpoints its own to ``spark.checkpoint.dir``, so losing an executor only reruns tasks of the current stage.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import scratch
from tidemark.llm import (
    contamination,
    disclosure,
    pieces,
    sanitising,
    simhash,
    tables,
    toxicity,
)
from tidemark.llm.piece_model import PieceModel
from tidemark.session import build_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a classifier on the labelled training split and drop documents with a toxicity probability above 0.5."""
    train_labels = tables.read(spark, sf_dir, "labels").filter(~tables.held_out())
    return toxicity.drop_toxic(
        docs, toxicity.fit(tables.read(spark, sf_dir, "documents"), train_labels)
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the document with the lowest ID in each cluster."""
    return simhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark passages."""
    return contamination.drop_contaminated(
        docs, tables.read(spark, sf_dir, "benchmark")
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and the terms that could reveal it, then recompute ``n_chars``. No documents are dropped."""
    masked_df = sanitising.sanitise(docs, disclosure.find_revealing_terms(docs))
    return masked_df.withColumn("n_chars", F.length("text").cast("long"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with SentencePiece ``ids``, a token count, and checksums of the IDs and the decoded text."""
    return pieces.encode_with_checksums(
        docs, PieceModel(tables.get_tokenizer_path(tables.SENTENCEPIECE_MODEL))
    ).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("pii", mask_personal_data),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order on ``documents``. Only the final output remains in the checkpoint directory."""
    *cleaning_stages, (_, final_stage) = STAGES
    docs = tables.read(spark, sf_dir, "documents")
    with scratch.workspace(spark) as checkpoint:
        for _, stage in cleaning_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return scratch.materialize(final_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean and tokenise a corpus for training."
    )
    parser.add_argument(
        "corpus",
        help="the folder of documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the result, as Parquet")
    arguments = parser.parse_args()
    run(build_session(), arguments.corpus).write.parquet(arguments.output)
