"""Lookup tables for a SentencePiece BPE model, with vectorized encoding and decoding of text arrays.

Encoding runs merge rounds over a flat symbol array holding all distinct words in a chunk. Each round finds every word's
lowest-ranked pair with a segmented minimum (leftmost on ties), merges those pairs in all words at once, and compacts
the array. Words with no mergeable pair are removed from the working set until it is empty.
"""

from __future__ import annotations

import heapq
import re
import sys
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import sentencepiece_model_pb2 as model_format

from tidemark.llm.arrays import (
    to_list_array,
    to_string_array,
    flatten_bytes,
    flatten_lists,
    factorize,
    sizes_to_offsets,
)

SPACE_MARKER = "▁"

# Vectorized encoding takes one round per merge, so words with more symbols than this use a heap instead.
MAX_VECTORIZED_WORD_LENGTH = 256

_NO_PAIR = np.iinfo(np.int32).max
_INVALID_BYTE_PATTERN = re.compile(r"[\udc80-\udcff]")


class PieceModel:
    """A BPE model with byte fallback and no input normalisation. Other models raise a ValueError.

    Symbols are piece ids. An out-of-vocabulary character is represented as ``size + code point`` until byte fallback
    is applied.
    """

    def __init__(self, path: str) -> None:
        model = model_format.ModelProto.FromString(Path(path).read_bytes())
        piece_types = model_format.ModelProto.SentencePiece
        piece_to_id = {
            p.piece.replace(SPACE_MARKER, " "): i
            for i, p in enumerate(model.pieces)
            if p.type == piece_types.NORMAL
        }
        _validate_model(model, piece_to_id)
        self.size = len(model.pieces)
        self.begin_id = model.trainer_spec.bos_id
        self.end_id = model.trainer_spec.eos_id
        self._prefix = " " if model.normalizer_spec.add_dummy_prefix else ""
        self._characters = {
            ord(piece): piece_id
            for piece, piece_id in piece_to_id.items()
            if len(piece) == 1
        }
        self._read_merges(
            piece_to_id,
            np.unique([-piece.score for piece in model.pieces], return_inverse=True)[1],
        )

        byte_ids = {
            int(p.piece[1:-1], 16): i
            for i, p in enumerate(model.pieces)
            if p.type == piece_types.BYTE
        }
        self._byte_ids = np.array([byte_ids[byte] for byte in range(256)], np.int32)
        surfaces = {piece_id: piece.encode() for piece, piece_id in piece_to_id.items()}
        self._drops_prefix = np.zeros(self.size, bool)
        self._drops_prefix[
            [
                piece_id
                for piece, piece_id in piece_to_id.items()
                if piece[0] == self._prefix
            ]
        ] = True
        surfaces |= {piece_id: bytes([byte]) for byte, piece_id in byte_ids.items()}
        surfaces[model.trainer_spec.unk_id] = model.trainer_spec.unk_surface.encode()
        self._surfaces = pa.array(
            [surfaces.get(piece_id, b"") for piece_id in range(self.size)],
            pa.large_binary(),
        )

    def _read_merges(self, piece_to_id: dict[str, int], ranks: np.ndarray) -> None:
        """Build merge tables from all symbol pairs that concatenate to a piece. Equal scores share a rank."""
        symbols = {
            character: self.size + ord(character)
            for piece in piece_to_id
            for character in piece
        } | piece_to_id
        merges = sorted(
            (
                symbols[piece[:split]] << 32 | symbols[piece[split:]],
                ranks[piece_id],
                piece_id,
            )
            for piece, piece_id in piece_to_id.items()
            for split in range(1, len(piece))
            if piece[:split] in symbols and piece[split:] in symbols
        )
        merges.append((np.iinfo(np.int64).max, _NO_PAIR, 0))
        self._pairs, self._ranks, self._merged = (
            np.array(column, np.int64) for column in zip(*merges)
        )

    def encode(
        self, texts: pa.Array, add_begin: bool = False, add_end: bool = False
    ) -> pa.Array:
        """Encode each text as a list of piece ids."""
        words, word_offsets = self._words(texts)
        unique_words, word_codes = factorize(words)
        ids, id_offsets = flatten_lists(
            self._encode_words(unique_words).take(word_codes)
        )
        offsets = id_offsets[word_offsets]
        if add_begin:
            ids = np.insert(ids, offsets[:-1], self.begin_id)
            offsets = offsets + np.arange(len(offsets))
        if add_end:
            ids = np.insert(ids, offsets[1:], self.end_id)
            offsets = offsets + np.arange(len(offsets))
        return to_list_array(ids, offsets)

    def _words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Pre-tokenize texts by splitting before each run of spaces, since no piece spans that boundary."""
        texts = pc.replace_substring(texts.cast(pa.string()), SPACE_MARKER, " ")
        prefixed = pc.binary_join_element_wise(self._prefix, texts, "")
        data, text_offsets = flatten_bytes(
            pc.if_else(pc.equal(texts, ""), texts, prefixed)
        )
        is_space = data == ord(" ")
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return to_string_array(data, boundaries), np.searchsorted(
            boundaries, text_offsets
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        code_points = np.frombuffer(
            flatten_bytes(words)[0].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        symbol_lookup = np.arange(self.size, self.size + sys.maxunicode + 1)
        symbol_lookup[list(self._characters)] = list(self._characters.values())
        symbols = symbol_lookup[code_points]
        sizes = pc.utf8_length(words).to_numpy()
        offsets = sizes_to_offsets(sizes)

        is_short = sizes <= MAX_VECTORIZED_WORD_LENGTH
        in_short_word = np.repeat(is_short, sizes)
        symbols[in_short_word] = self._merge_in_rounds(
            symbols[in_short_word], sizes[is_short]
        )
        for start, end in zip(offsets[:-1][~is_short], offsets[1:][~is_short]):
            symbols[start:end] = self._merge_by_heap(symbols[start:end])
        return self._with_bytes(
            symbols[symbols >= 0], sizes_to_offsets(symbols >= 0)[offsets]
        )

    def _merge_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each symbol pair's index in the merge tables, or -1 (the sentinel row) if it cannot be merged."""
        pairs = left << 32 | right
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(self._pairs[indices] == pairs, indices, -1)

    def _merge_in_rounds(self, symbols: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Apply BPE merges to all words. Return each final symbol at its first character's index, and -1 elsewhere."""
        result = np.full(len(symbols), -1)
        original_indices = np.arange(len(symbols))
        merges = self._merge_of(symbols, np.roll(symbols, -1))
        merges[np.cumsum(sizes) - 1] = -1
        while len(sizes):
            starts = np.cumsum(sizes) - sizes
            best = np.minimum.reduceat(
                self._ranks[merges] << 32 | np.arange(len(symbols)), starts
            )
            has_merge = best >> 32 != _NO_PAIR
            is_active = np.repeat(has_merge, sizes)
            result[original_indices[~is_active]] = symbols[~is_active]

            positions = best[has_merge] & 0xFFFFFFFF
            symbols[positions] = self._merged[merges[positions]]
            merges[positions] = -1
            is_active[positions + 1] = False
            pos_in_word = positions - starts[has_merge]
            sizes = sizes[has_merge] - 1
            active_indices = np.flatnonzero(is_active)
            symbols = symbols[active_indices]
            merges = merges[active_indices]
            original_indices = original_indices[active_indices]

            positions = np.cumsum(sizes) - sizes + pos_in_word
            changed = np.concatenate(
                [positions[pos_in_word > 0] - 1, positions[pos_in_word < sizes - 1]]
            )
            merges[changed] = self._merge_of(symbols[changed], symbols[changed + 1])
        return result

    def _merge_by_heap(self, word: np.ndarray) -> list[int]:
        """Apply BPE merges to one word in O(n log n) time, with the same result as ``_merge_in_rounds``."""
        merges = self._merge_of(word[:-1], word[1:])
        positions = np.flatnonzero(merges >= 0)
        heap = sorted(
            zip(
                self._ranks[merges[positions]].tolist(),
                positions.tolist(),
                merges[positions].tolist(),
            )
        )
        symbols = [*word.tolist(), -1]
        prev_pos = list(range(-1, len(word)))
        next_pos = list(range(1, len(word) + 1))
        while heap:
            _, pos, merge = heapq.heappop(heap)
            if symbols[pos] << 32 | symbols[next_pos[pos]] != self._pairs[merge]:
                continue
            symbols[pos], symbols[next_pos[pos]] = int(self._merged[merge]), -1
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            for left, right in ((prev_pos[pos], pos), (pos, next_pos[pos])):
                pair = symbols[left] << 32 | symbols[right]
                merge = int(self._pairs.searchsorted(pair))
                if self._pairs[merge] == pair:
                    heapq.heappush(heap, (int(self._ranks[merge]), left, merge))
        return symbols[:-1]

    def _with_bytes(self, symbols: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Apply byte fallback, replacing out-of-vocabulary characters with the ids of their UTF-8 bytes."""
        is_unknown = symbols >= self.size
        utf8_bytes, byte_offsets = flatten_bytes(
            pa.array(map(chr, symbols[is_unknown] - self.size), pa.string())
        )
        widths = np.ones(len(symbols), np.int64)
        widths[is_unknown] = np.diff(byte_offsets)
        ids = np.repeat(symbols.astype(np.int32), widths)
        ids[ids >= self.size] = self._byte_ids[utf8_bytes]
        return to_list_array(ids, sizes_to_offsets(widths)[offsets])

    def decode(self, id_lists: pa.Array) -> list[str]:
        """Decode each list of ids to text. Control ids are skipped, and each invalid UTF-8 byte becomes U+FFFD."""
        ids, offsets = flatten_lists(id_lists)
        data, byte_offsets = flatten_bytes(self._surfaces.take(ids))
        starts = byte_offsets[offsets[:-1]]
        ends = byte_offsets[offsets[1:]]
        non_empty = starts < ends
        starts[non_empty] += self._drops_prefix[
            ids[np.searchsorted(byte_offsets, starts[non_empty], "right") - 1]
        ]
        return [
            _decode_utf8(data[start:end].tobytes()) for start, end in zip(starts, ends)
        ]


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _INVALID_BYTE_PATTERN.sub("�", data.decode(errors="surrogateescape"))


def _validate_model(
    model: model_format.ModelProto, piece_to_id: dict[str, int]
) -> None:
    trainer = model.trainer_spec
    normalizer = model.normalizer_spec
    piece_types = model.SentencePiece
    requirements = {
        "be of the BPE type": trainer.model_type == trainer.BPE,
        "fall back to bytes": trainer.byte_fallback,
        "not normalise": not (
            normalizer.precompiled_charsmap
            or model.denormalizer_spec.precompiled_charsmap
        ),
        "keep all white space": normalizer.escape_whitespaces
        and not normalizer.remove_extra_whitespaces,
        "have spaces only at the start of pieces": not any(
            " " in piece.lstrip(" ") for piece in piece_to_id
        ),
        "have no user-defined or unused pieces": all(
            piece.type not in (piece_types.USER_DEFINED, piece_types.UNUSED)
            for piece in model.pieces
        ),
    }
    if unmet := [
        requirement for requirement, is_met in requirements.items() if not is_met
    ]:
        raise ValueError(f"the SentencePiece model must {' and '.join(unmet)}")
