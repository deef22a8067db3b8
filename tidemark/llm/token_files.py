"""Export a corpus as binary token id files that a trainer can read with only NumPy.

Token ids are mapped to their frequency rank in the corpus, so that most fit in one byte, and then encoded with
``stream_vbyte``. Output directory layout:

- ``ranks``: Parquet table mapping each ``rank`` to its ``token``.
- ``blocks/*.tok``: the documents in ascending id order, split into independently readable blocks.
- ``index``: Parquet table with each block's ``file``, ``start`` offset in the global token stream and ``n_tokens``.

Block format (little-endian): the ``_HEADER``, document ids (8 bytes each), token counts (4 bytes each), null flags
(1 byte each, set to 1 for a null id), control bytes and data bytes.

Each task attempt writes blocks under unique file names. The index is written last and lists only blocks from committed
attempts, so executor loss can leave orphaned files but never adds a corrupt or duplicate block to the index.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark import scratch
from tidemark.llm import stream_vbyte
from tidemark.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    flatten_lists,
    sizes_to_offsets,
)
from tidemark.llm.batches import (
    ddl_to_arrow_schema,
    map_chunks,
    cache_per_worker,
    to_arrow_arrays,
    with_computed_columns,
)
from tidemark.llm.byte_pairs import BytePairTokenizer
from tidemark.operators.ranking import ROW_BITS
from tidemark.sources.files import Files

BLOCK_TOKENS = 4 << 20

# Magic bytes, document count, control byte count, and the CRC-32 of everything after the header.
_HEADER = "<4sIQI"
_MAGIC = b"TOK1"

# Each distinct word is encoded only once, so larger chunks save more work on repeated words.
_CHUNK_BYTES = 8 << 20
_BLOCKS_PER_TASK = 8


def tokenize(docs: DataFrame, tokenizer: BytePairTokenizer, eos_id: int) -> DataFrame:
    """Return ``doc_id`` and ``ids``: the full text's token ids followed by ``eos_id``, packed as little-endian uint32.

    Null or empty text yields only the EOS token.
    """
    get_tokenizer = cache_per_worker(docs.sparkSession, tokenizer)

    def encode(texts: pa.Array):
        ids, offsets = flatten_lists(get_tokenizer().encode(texts))
        ids_with_eos = np.insert(ids.view("<u4"), offsets[1:], eos_id)
        return [to_binary_array(ids_with_eos, 4 * (offsets + np.arange(len(offsets))))]

    return with_computed_columns(
        docs, "text", "ids binary", encode, _CHUNK_BYTES
    ).select(F.col("doc_id").cast("long"), "ids")


def write(
    tokenized: DataFrame, output_dir: str, block_tokens: int = BLOCK_TOKENS
) -> None:
    """Write the output of ``tokenize`` to a new ``output_dir``, which must be accessible to PyArrow on the executors.

    A block holds up to ``block_tokens`` tokens, or one oversized document. All rows are written, including duplicates.
    Null ids sort first, and ties on id are broken by a hash of the tokens. Empty input produces an empty index.
    """
    spark = tokenized.sparkSession
    with scratch.temporary_folder(spark) as staging_dir:
        keyed = tokenized.select("doc_id", F.xxhash64("ids").alias("tie"), "ids")
        keyed.write.parquet(f"{staging_dir}/ids", compression="zstd")
        staged_docs = _read_parquet(
            spark, f"{staging_dir}/ids", "doc_id long, tie long, ids binary"
        )
        tokens_by_rank = _tokens_by_frequency(staged_docs)
        ranks = pa.table(
            {"rank": np.arange(len(tokens_by_rank)), "token": tokens_by_rank}
        )
        spark.createDataFrame(ranks).coalesce(1).write.parquet(f"{output_dir}/ranks")

        sorted_docs = _encode_and_sort(staged_docs, tokens_by_rank).withColumn(
            "row", F.monotonically_increasing_id()
        )
        _write_blocks(
            sorted_docs, _get_blocks_uri(spark, output_dir), block_tokens
        ).write.parquet(f"{staging_dir}/blocks")
        blocks = _read_parquet(
            spark, f"{staging_dir}/blocks", "file string, row long, n_tokens long"
        )
        _with_start_offsets(blocks).write.parquet(f"{output_dir}/index")


def read(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read token files into ``doc_id``, ``start`` (global token offset) and ``ids`` (packed as in ``tokenize``)."""
    ranks = (
        _read_parquet(spark, f"{input_dir}/ranks", "rank long, token long")
        .toArrow()
        .sort_by("rank")
    )
    tokens_by_rank = ranks["token"].to_numpy().astype("<u4")
    blocks_uri = _get_blocks_uri(spark, input_dir)
    schema_ddl = "doc_id long, start long, ids binary"
    schema = ddl_to_arrow_schema(schema_ddl)

    def read_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(blocks_uri)
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with fs.open_input_stream(f"{root}/{entry['file']}") as stream:
                doc_ids, offsets, ids = read_block(stream.read(), tokens_by_rank)
            columns = (
                doc_ids,
                entry["start"] + offsets[:-1],
                to_binary_array(ids, 4 * offsets),
            )
            yield pa.record_batch(to_arrow_arrays(columns, schema), schema=schema)

    index = _read_parquet(
        spark, f"{input_dir}/index", "file string, start long, n_tokens long"
    )
    n_partitions = max(
        spark.sparkContext.defaultParallelism, index.count() // _BLOCKS_PER_TASK
    )
    return index.repartition(n_partitions).mapInArrow(read_documents, schema_ddl)


def read_block(
    content: bytes, tokens_by_rank: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Decode a block into document ids, token offsets and token ids. Raise ValueError if the block is corrupt."""
    header_size = struct.calcsize(_HEADER)
    magic, n_docs, n_control, checksum = struct.unpack_from(
        _HEADER, content.ljust(header_size)
    )
    body = np.frombuffer(content, np.uint8)[header_size:]
    if magic != _MAGIC or zlib.crc32(body) != checksum:
        raise ValueError("not an intact block of tokens")
    doc_ids, counts, null_mask, control, data = np.split(
        body, np.cumsum([8 * n_docs, 4 * n_docs, n_docs, n_control])
    )
    counts = counts.view("<u4").astype(np.int64)
    tokens = tokens_by_rank.take(stream_vbyte.decode(control, data, counts))
    return (
        pa.array(doc_ids.copy().view("<i8"), mask=null_mask.view(bool)),
        sizes_to_offsets(counts),
        tokens,
    )


def _read_parquet(spark: SparkSession, path: str, schema_ddl: str) -> DataFrame:
    return spark.read.schema(schema_ddl).parquet(path)


def _get_blocks_uri(spark: SparkSession, base_dir: str) -> str:
    return Files(spark, base_dir).uri(f"{base_dir}/blocks")


def _tokens_by_frequency(docs: DataFrame) -> np.ndarray:
    """Return the distinct tokens by descending frequency, then id. The result is bounded by the vocabulary size."""

    def count_tokens(chunk: pa.RecordBatch):
        counts = np.bincount(flatten_bytes(chunk["ids"])[0].view("<u4"))
        return np.flatnonzero(counts), counts[counts > 0]

    counts = map_chunks(
        docs.select("ids"), "ids", "token long, n long", count_tokens, 4 * BLOCK_TOKENS
    )
    totals = counts.groupBy("token").agg(F.sum("n").alias("n")).toArrow()
    return totals.sort_by([("n", "descending"), ("token", "ascending")])[
        "token"
    ].to_numpy()


def _sort_keys(rows: pa.RecordBatch | pa.Table) -> list[tuple[bool, int, int]]:
    pairs = zip(rows["doc_id"].to_pylist(), rows["tie"].to_pylist())
    return [
        (doc_id is not None, doc_id or 0, tiebreaker) for doc_id, tiebreaker in pairs
    ]


def _compute_range_bounds(docs: DataFrame) -> list[tuple[bool, int, int]]:
    """Return the lower bound of every range partition but the first, using one range per shuffle partition.

    The partition count is explicit because Spark would otherwise coalesce based on key size, ignoring the token data.
    """
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned_keys = docs.select("doc_id", "tie").repartitionByRange(
        n_partitions, "doc_id", "tie"
    )
    min_keys = partitioned_keys.groupBy(F.spark_partition_id()).agg(
        F.min(F.struct("doc_id", "tie")).alias("first")
    )
    return sorted(_sort_keys(min_keys.select("first.*").toArrow()))[1:]


def _encode_and_sort(docs: DataFrame, tokens_by_rank: np.ndarray) -> DataFrame:
    """Encode each document into ``control`` and ``data`` bytes, then sort by ``doc_id`` and ``tie``.

    Encoding first reduces the shuffle size. ``orderBy`` would encode everything a second time just to sample the keys,
    so the range bounds are computed from the keys alone.
    """
    range_bounds = _compute_range_bounds(docs)
    rank_by_token = np.zeros(tokens_by_rank.max(initial=0) + 1, np.uint32)
    rank_by_token[tokens_by_rank] = np.arange(len(tokens_by_rank))

    def encode_chunk(chunk: pa.RecordBatch):
        ids, offsets = flatten_bytes(chunk["ids"])
        control, data = stream_vbyte.encode(
            rank_by_token.take(ids.view("<u4")), np.diff(offsets) // 4
        )
        partition_ids = [bisect_right(range_bounds, key) for key in _sort_keys(chunk)]
        return (
            partition_ids,
            chunk["doc_id"],
            chunk["tie"],
            np.diff(offsets) // 4,
            control,
            data,
        )

    schema_ddl = (
        "range int, doc_id long, tie long, n_tokens long, control binary, data binary"
    )
    encoded = map_chunks(docs, "ids", schema_ddl, encode_chunk)
    return encoded.repartitionById(len(range_bounds) + 1, "range").sortWithinPartitions(
        "doc_id", "tie"
    )


def _write_blocks(
    sorted_docs: DataFrame, blocks_uri: str, block_tokens: int
) -> DataFrame:
    """Write the block files and return each block's ``file``, first ``row`` and ``n_tokens``."""

    def write_block(chunk: pa.RecordBatch):
        doc_ids = chunk["doc_id"]
        counts = chunk["n_tokens"].to_numpy()
        parts = [
            doc_ids.fill_null(0).to_numpy().astype("<i8"),
            counts.astype("<u4"),
            doc_ids.is_null().to_numpy(zero_copy_only=False),
            flatten_bytes(chunk["control"])[0],
            flatten_bytes(chunk["data"])[0],
        ]
        body = b"".join(part.tobytes() for part in parts)
        first_row = chunk["row"][0].as_py()
        filename = f"{first_row:019d}-{uuid.uuid4().hex}.tok"
        fs, root = FileSystem.from_uri(blocks_uri)
        fs.create_dir(root)
        with fs.open_output_stream(f"{root}/{filename}") as stream:
            stream.write(
                struct.pack(
                    _HEADER, _MAGIC, len(counts), len(parts[3]), zlib.crc32(body)
                )
                + body
            )
        return [filename], [first_row], [counts.sum()]

    return map_chunks(
        sorted_docs,
        "control",
        "file string, row long, n_tokens long",
        write_block,
        block_tokens // 4,
    )


def _with_start_offsets(blocks: DataFrame) -> DataFrame:
    """Compute ``start`` offsets with a two-level prefix sum: within sorted partitions and across partition totals."""
    blocks = blocks.withColumn("partition", F.shiftright("row", ROW_BITS))

    def exclusive_prefix_sum(window) -> Column:
        return F.sum("n_tokens").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - F.col("n_tokens")

    totals = blocks.groupBy("partition").agg(F.sum("n_tokens").alias("n_tokens"))
    partition_offsets = totals.select(
        "partition", exclusive_prefix_sum(Window.orderBy("partition")).alias("base")
    )
    start = F.col("base") + exclusive_prefix_sum(
        Window.partitionBy("partition").orderBy("row")
    )
    return blocks.join(partition_offsets, "partition").select(
        "file", start.alias("start"), "n_tokens"
    )
