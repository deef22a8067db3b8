"""Queries that run each operator on a corpus folder and return per-row results that are easy to compare.

The folder contains the ``documents``, ``labels``, ``benchmark``, ``pages`` and ``conversations`` tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import scratch
from tidemark.llm import (
    chat_trees,
    contamination,
    disclosure,
    licences,
    main_text,
    pieces,
    sanitising,
    search,
    simhash,
    token_files,
    toxicity,
)
from tidemark.llm.byte_pairs import BytePairTokenizer
from tidemark.llm.identifiers import IDENTIFIER_KINDS
from tidemark.llm.piece_model import PieceModel
from tidemark.llm.tables import (
    BYTE_PAIR_TOKENIZER,
    SENTENCEPIECE_MODEL,
    held_out,
    read,
    get_tokenizer_path,
)

EOS_TOKEN_ID = 2


def piece_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count and checksums of its token ids and decoded text."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    encoded = pieces.encode_with_checksums(
        docs, PieceModel(get_tokenizer_path(SENTENCEPIECE_MODEL, tokenizer_dir))
    )
    return encoded.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability from a model trained without the 20% holdout set's labels."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.fit(docs, read(spark, folder, "labels").filter(~held_out()))
    predicted = (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    return toxicity.score(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", predicted
    )


def token_file_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files, read them back, and return each document's offset, length and checksum."""
    tokenizer = BytePairTokenizer(
        get_tokenizer_path(BYTE_PAIR_TOKENIZER, tokenizer_dir)
    )
    output_dir = scratch.new_folder(spark, "tokens")
    token_files.write(
        token_files.tokenize(read(spark, folder, "documents"), tokenizer, EOS_TOKEN_ID),
        output_dir,
    )
    n_tokens = (F.octet_length("ids") / 4).cast("long").alias("n_tokens")
    return token_files.read(spark, output_dir).select(
        "doc_id", "start", n_tokens, F.crc32("ids").alias("ids_crc32")
    )


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(read(spark, folder, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's identifier counts by kind and all spans that would be redacted."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    docs = read(spark, folder, "documents").select("doc_id", "text")
    identifiers = F.filter("spans", lambda span: span.kind != sanitising.REVEALING_KIND)
    return sanitising.with_spans(docs, disclosure.find_revealing_terms(docs)).select(
        "doc_id",
        *(count_spans(kind.name) for kind in IDENTIFIER_KINDS),
        F.sha2(format_spans(identifiers), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every page, using weights learned from the pages with article markup."""
    pages = read(spark, folder, "pages")
    return main_text.extract(pages, main_text.fit_token_counts(pages)).select(
        "page_id", "url", "text", "n_chars"
    )


def licence_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's core notice positions, detected licences and permissiveness score."""
    scanned = licences.scan(read(spark, folder, "documents").select("doc_id", "text"))
    core_findings = F.filter(
        "findings", lambda finding: finding.phrase.isin(*licences.CORE_NOTICES)
    )
    return scanned.withColumn("core", core_findings).select(
        "doc_id",
        "n_words",
        F.size("core").cast("long").alias("n_base"),
        F.array_min("core.word").alias("first_word"),
        F.array_max("core.word").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct("core.label")), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def chat_digests(
    conversations: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack conversations into prefix trees, unpack them, and return digests of their turns and training text."""
    tokenizer = BytePairTokenizer(
        get_tokenizer_path(BYTE_PAIR_TOKENIZER, tokenizer_dir)
    )
    return chat_trees.compute_digests(
        chat_trees.unpack(chat_trees.pack(conversations, tokenizer), tokenizer)
    )


def similar_documents(
    spark: SparkSession, folder: str, k: int = 10, query_every: int = 100
) -> DataFrame:
    """Return the top ``k`` BM25 matches for the full text of each document whose id is divisible by ``query_every``."""
    docs = read(spark, folder, "documents")
    queries = docs.filter(F.col("doc_id") % query_every == 0).select(
        F.col("doc_id").alias("query_id"), "text"
    )
    return search.search_documents(docs, queries, k)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's benchmark overlap in words, a summary of the matched items and a contamination flag."""
    metrics = contamination.measure_contamination(
        read(spark, folder, "documents"), read(spark, folder, "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return metrics.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )
