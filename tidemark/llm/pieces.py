"""SentencePiece encoding and decoding for DataFrames, matching the output of the sentencepiece library.

Neither operation shuffles. The model is loaded on the driver and serialized with the tasks; its size scales with the
vocabulary. Rows are processed independently, so duplicate rows are preserved and ids may be null or absent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import with_computed_columns
from tidemark.llm.piece_model import PieceModel

# Each distinct word is encoded once per chunk, so larger chunks avoid more repeated work.
_CHUNK_BYTES = 4 << 20


def encode(
    docs_df: DataFrame, model: PieceModel, add_begin: bool = False, add_end: bool = True
) -> DataFrame:
    """Add ``ids``, the piece ids of each full ``text``. A null or empty text gets only the requested BOS/EOS ids."""
    return with_computed_columns(
        docs_df,
        "text",
        "ids array<int>",
        lambda texts: [model.encode(texts, add_begin, add_end)],
        _CHUNK_BYTES,
    )


def decode(encoded_df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` column. A null list is treated as empty; an out-of-range id raises an error."""
    return with_computed_columns(
        encoded_df, "ids", "decoded string", lambda ids: [model.decode(ids)]
    )


def encode_with_checksums(docs_df: DataFrame, model: PieceModel) -> DataFrame:
    """Add EOS-terminated ``ids``, ``n_tokens`` and checksums for downstream validation, in a single pass.

    ``ids_sha256`` hashes the space-separated decimal ids, and ``decoded_sha256`` hashes the decoded text.
    """

    def encode_and_decode(texts):
        ids = model.encode(texts, add_end=True)
        return ids, model.decode(ids)

    encoded_df = with_computed_columns(
        docs_df,
        "text",
        "ids array<int>, decoded_sha256 string",
        encode_and_decode,
        _CHUNK_BYTES,
    )
    return encoded_df.withColumns(
        {
            "n_tokens": F.size("ids").cast("long"),
            "ids_sha256": F.sha2(
                F.concat_ws(" ", F.col("ids").cast("array<string>")), 256
            ),
            "decoded_sha256": F.sha2("decoded_sha256", 256),
        }
    )
