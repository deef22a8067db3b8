"""Pack conversations into prefix trees for training, deduplicating shared leading turns.

Conversations are sorted by turn sequence, which is the depth-first order of their prefix tree, so each adds only the
turns after its common prefix with the previous one. The sort is range-partitioned, so even a prefix shared by a third
of all conversations is spread across many tasks. It is repeated once per pack because packs must be self-contained.

A pack is one training sequence:

- ``input_ids``: token ids, with the first two ids beyond the vocabulary marking the start and end of a turn;
- ``position_ids``: positions along each path from the root, as if each conversation were a separate sequence;
- ``loss_mask``: true for the tokens of the assistant's text;
- ``nodes``: one per turn, with its token range from ``start`` to ``end`` and the ``ancestors`` intervals it attends to
  in addition to its own earlier tokens;
- ``members``: each conversation's ``conv_id``, ``part``, ``whole`` (true if it was not split) and last ``node``.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice, takewhile
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark import scratch
from tidemark.llm.arrays import flatten_lists
from tidemark.llm.batches import map_chunks, map_partition_rows, split_batches
from tidemark.llm.byte_pairs import BytePairTokenizer
from tidemark.llm.chat_template import (
    TURN_END,
    TURN_START,
    escape,
    parse,
    role_line,
    unescape,
)
from tidemark.operators.ranking import with_global_row_number
from tidemark.operators.skew import with_group_totals

MAX_PACK_TOKENS = 8192
MAX_TURNS_PER_PART = 1024
TARGET_ROLE = "assistant"

# Duplicate conversations add no tokens, so the token limit alone would not bound a pack's size.
_MAX_PACK_MEMBERS = 10_000

PACK_SCHEMA = """
    input_ids array<int>, position_ids array<int>, loss_mask array<boolean>,
    nodes array<struct<start int, end int, ancestors array<struct<start int, end int>>>>,
    members array<struct<conv_id long, part long, whole boolean, node int>>
"""


class _Turn(NamedTuple):
    said: tuple[str, str]
    ids: np.ndarray
    learned: slice


class _Node(NamedTuple):
    start: int
    end: int
    ancestors: list[tuple[int, int]]

    def visible(self) -> list[tuple[int, int]]:
        """Return the attention intervals from the root through this node, merging adjacent intervals into one."""
        if self.ancestors and self.ancestors[-1][1] == self.start:
            return [*self.ancestors[:-1], (self.ancestors[-1][0], self.end)]
        return [*self.ancestors, (self.start, self.end)]


class _PrefixTree:
    """Builder for a single pack. ``path`` holds the node indices of the most recently added conversation."""

    def __init__(self) -> None:
        self.turns: list[_Turn] = []
        self.nodes: list[_Node] = []
        self.members: list[tuple[int | None, int, bool, int]] = []
        self.path: list[int] = []
        self.size = 0

    def new_turns(self, turns: list[_Turn]) -> list[_Turn]:
        common_prefix = takewhile(
            lambda pair: self.turns[pair[0]].said == pair[1].said, zip(self.path, turns)
        )
        return turns[sum(1 for _ in common_prefix) :]

    def add(
        self, conv_id: int | None, part: int, is_whole: bool, turns: list[_Turn]
    ) -> None:
        suffix = self.new_turns(turns)
        del self.path[len(turns) - len(suffix) :]
        for turn in suffix:
            ancestors = self.nodes[self.path[-1]].visible() if self.path else []
            self.path.append(len(self.nodes))
            self.nodes.append(_Node(self.size, self.size + len(turn.ids), ancestors))
            self.turns.append(turn)
            self.size += len(turn.ids)
        self.members.append((conv_id, part, is_whole, self.path[-1]))

    def row(self) -> tuple:
        position_ids = np.arange(self.size, dtype=np.int32)
        loss_mask = np.zeros(self.size, bool)
        for node, turn in zip(self.nodes, self.turns):
            position_ids[node.start : node.end] += (
                sum(end - start for start, end in node.ancestors) - node.start
            )
            loss_mask[node.start : node.end][turn.learned] = True
        return (
            np.concatenate([turn.ids for turn in self.turns]),
            position_ids,
            loss_mask,
            self.nodes,
            self.members,
        )


def build_turn_sequences(
    conversations_df: DataFrame, part_turns: int = MAX_TURNS_PER_PART
) -> DataFrame:
    """Group rows of ``conv_id``, ``turn``, ``role`` and ``text`` into ordered ``turns`` per ``conv_id`` and ``part``.

    Every row is a turn, including duplicates. Rows are ordered by ``turn`` with nulls last, then by role and text. Null
    roles and texts become empty strings, rows with a null ``conv_id`` form one conversation, and other columns are
    ignored.

    Conversations with more than ``part_turns`` turns are too long for a model to attend over and are split into parts.
    Their rows are numbered with a range-partitioned sort, so no task holds more than one part at a time. All other
    conversations are flagged as ``whole``.
    """
    message_cols = [
        F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")
    ]
    entry = F.struct(F.isnull("turn").alias("unnumbered"), "turn", *message_cols)
    turns_df = conversations_df.select(
        F.col("conv_id").cast("long"), entry.alias("entry")
    )
    overlong_df = (
        turns_df.groupBy("conv_id").count().filter(F.col("count") > part_turns)
    )
    overlong_df = scratch.materialize(
        overlong_df.select(F.col("conv_id").alias("overlong_id"))
    )
    parts_df = turns_df.withColumns(
        {"part": F.lit(0).cast("long"), "whole": F.lit(True)}
    )
    if not overlong_df.isEmpty():
        join_cond = F.col("conv_id").eqNullSafe(F.col("overlong_id"))
        to_split_df = turns_df.join(overlong_df, join_cond, "left_semi").withColumn(
            "row", F.monotonically_increasing_id()
        )
        numbered_df = with_global_row_number(
            scratch.materialize(to_split_df), "conv_id", "entry", "row"
        )
        numbered_df = with_group_totals(
            numbered_df, ["conv_id"], "position", first=(F.min, "position")
        )
        split_df = numbered_df.select(
            "conv_id",
            "entry",
            F.floor((F.col("position") - F.col("first")) / part_turns),
        )
        parts_df = parts_df.join(overlong_df, join_cond, "left_anti").union(
            split_df.withColumn("whole", F.lit(False))
        )
    turns = F.transform(
        F.sort_array(F.collect_list("entry")),
        lambda turn: turn.dropFields("unnumbered", "turn"),
    )
    return parts_df.groupBy("conv_id", "part", "whole").agg(turns.alias("turns"))


def pack(
    conversations_df: DataFrame,
    tokenizer: BytePairTokenizer,
    pack_tokens: int = MAX_PACK_TOKENS,
    part_turns: int = MAX_TURNS_PER_PART,
    learn_turn_end: bool = False,
) -> DataFrame:
    """Pack conversations into training sequences. See ``build_turn_sequences`` for the input format.

    A pack has at most ``pack_tokens`` tokens unless a single conversation exceeds that limit; nothing is truncated.
    Empty input produces no packs. If ``learn_turn_end`` is set, the loss mask also covers the assistant's end-of-turn
    token.
    """
    path = F.transform("turns", lambda turn: F.xxhash64(turn))
    size = F.aggregate(
        "turns",
        F.lit(0).cast("long"),
        lambda acc, turn: acc + F.octet_length(turn.text) + 16,
    )
    sorted_df = (
        build_turn_sequences(conversations_df, part_turns)
        .withColumn("path", path)
        .orderBy("path", "conv_id", "part")
    )

    def build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[_PrefixTree]:
        tree = _PrefixTree()
        for chunk in split_batches(batches, "size"):
            turns = _tokenize_turns(chunk["turns"].flatten(), tokenizer, learn_turn_end)
            columns = (
                chunk["conv_id"],
                chunk["part"],
                chunk["whole"],
                chunk["turns"].value_lengths(),
            )
            for conv_id, part, is_whole, n_turns in zip(
                *(column.to_pylist() for column in columns)
            ):
                conv_turns = list(islice(turns, n_turns))
                n_new_tokens = sum(len(turn.ids) for turn in tree.new_turns(conv_turns))
                if tree.size and (
                    n_new_tokens
                    and tree.size + n_new_tokens > pack_tokens
                    or len(tree.members) == _MAX_PACK_MEMBERS
                ):
                    yield tree
                    tree = _PrefixTree()
                tree.add(conv_id, part, is_whole, conv_turns)
        if tree.size:
            yield tree

    sized_df = sorted_df.select("conv_id", "part", "whole", "turns", size.alias("size"))
    return map_partition_rows(
        sized_df,
        PACK_SCHEMA,
        lambda batches: map(_PrefixTree.row, build_trees(batches)),
        batch_rows=32,
    )


def _tokenize_turns(
    turns: pa.StructArray, tokenizer: BytePairTokenizer, learn_turn_end: bool
) -> Iterator[_Turn]:
    """Tokenize each turn's role and text separately, so that no token spans the loss mask boundary."""

    def encode(texts: Iterable[str]) -> list[np.ndarray]:
        ids, offsets = flatten_lists(tokenizer.encode(pa.array(texts, pa.string())))
        return np.split(ids, offsets[1:-1])

    roles = turns.field("role").to_pylist()
    texts = turns.field("text").to_pylist()
    start_ids = np.array([tokenizer.size], np.int32)
    end_ids = np.concatenate([start_ids + 1, *encode(["\n"])])
    for role, text, role_ids, text_ids in zip(
        roles, texts, encode(map(role_line, roles)), encode(map(escape, texts))
    ):
        text_start = 1 + len(role_ids)
        loss_span = (
            slice(text_start, text_start + len(text_ids) + learn_turn_end)
            if role == TARGET_ROLE
            else slice(0)
        )
        yield _Turn(
            (role, text),
            np.concatenate([start_ids, role_ids, text_ids, end_ids]),
            loss_span,
        )


def unpack(packs_df: DataFrame, tokenizer: BytePairTokenizer) -> DataFrame:
    """Reconstruct each conversation as the model sees it, using the attention intervals of its last node.

    Returns ``conv_id``, ``part``, ``whole``, the ``formatted`` text, the ``turns`` parsed from it, and the unescaped
    ``loss_text``.
    """
    decode = tokenizer.decoder(TURN_START, TURN_END)
    first_control_id = tokenizer.size

    def decode_path(
        node: dict, ids: np.ndarray, loss_mask: np.ndarray
    ) -> tuple[str, list[tuple[str, str]], str]:
        indices = np.concatenate(
            [
                np.arange(span["start"], span["end"])
                for span in (*node["ancestors"], node)
            ]
        )
        ids, mask_boundaries = ids[indices], np.flatnonzero(
            np.diff(loss_mask[indices], prepend=False, append=False)
        )
        formatted = decode(ids)
        loss_texts = (
            unescape(decode(span[span < first_control_id]))
            for span in np.split(ids, mask_boundaries)[1::2]
        )
        return formatted, parse(formatted), "".join(loss_texts)

    def unpack_chunk(chunk: pa.RecordBatch):
        rows = []
        for ids, loss_mask, nodes, members in zip(*chunk.columns):
            ids_and_mask = ids.values.to_numpy(), loss_mask.values.to_numpy(
                zero_copy_only=False
            )
            for node_index, node_members in groupby(
                members.as_py(), lambda member: member.pop("node")
            ):
                rows.append(
                    (
                        list(node_members),
                        *decode_path(nodes[node_index].as_py(), *ids_and_mask),
                    )
                )
        return list(zip(*rows))

    output_schema = """members array<struct<conv_id long, part long, whole boolean>>,
        formatted string, turns array<struct<role string, text string>>, loss_text string"""
    input_df = packs_df.select("input_ids", "loss_mask", "nodes", "members")
    paths_df = map_chunks(
        input_df, "input_ids", output_schema, unpack_chunk, size=32 * MAX_PACK_TOKENS
    )
    return paths_df.select(F.inline("members"), "formatted", "turns", "loss_text")


def compute_digests(unpacked_df: DataFrame) -> DataFrame:
    """Compute the sizes and SHA-256 digests of the turns and loss text of each conversation returned by ``unpack``.

    ``turns_sha256`` covers each turn's role and text, both followed by a newline. Single-part conversations are hashed
    within their partition, so only the text of multipart conversations is shuffled.
    """
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    is_whole = F.col("whole")
    transcript = F.array_join(lines, "")
    size_cols = F.size("turns").cast("long").alias("n_turns"), F.length(
        "formatted"
    ).cast("long").alias("formatted_chars")
    digests = F.struct(
        F.sha2(transcript, 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
    )
    texts = F.struct("part", transcript.alias("transcript"), "loss_text")
    payload_cols = F.when(is_whole, digests).alias("finished"), F.when(
        ~is_whole, texts
    ).alias("texts")
    materialized_df = scratch.materialize(
        unpacked_df.select("conv_id", "whole", *size_cols, *payload_cols)
    )
    common_cols = "conv_id", "n_turns", "formatted_chars"
    multipart_df = _compute_multipart_digests(
        materialized_df.filter(~is_whole).select(*common_cols, "texts.*")
    )
    return multipart_df.unionByName(
        materialized_df.filter(is_whole).select(*common_cols, "finished.*")
    )


def _compute_multipart_digests(parts_df: DataFrame) -> DataFrame:
    """Hash each conversation incrementally in ``part`` order, since the digest depends on input order."""
    output_schema = """conv_id long, n_turns long, turns_sha256 string,
        loss_chars long, loss_sha256 string, formatted_chars long"""

    def hash_conversation(conv_id: int | None, parts: Iterable[dict]) -> tuple:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = 0
        loss_chars = 0
        formatted_chars = 0
        for part in parts:
            turns_hash.update(part["transcript"].encode())
            loss_hash.update(part["loss_text"].encode())
            n_turns += part["n_turns"]
            loss_chars += len(part["loss_text"])
            formatted_chars += part["formatted_chars"]
        return (
            conv_id,
            n_turns,
            turns_hash.hexdigest(),
            loss_chars,
            loss_hash.hexdigest(),
            formatted_chars,
        )

    def hash_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        rows = (row for batch in batches for row in batch.to_pylist())
        return (
            hash_conversation(*conversation)
            for conversation in groupby(rows, lambda row: row["conv_id"])
        )

    return map_partition_rows(
        parts_df.repartition("conv_id").sortWithinPartitions("conv_id", "part"),
        output_schema,
        hash_conversations,
    )
