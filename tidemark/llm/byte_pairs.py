"""Batch text encoding with a Hugging Face ``tokenizers`` tokenizer file."""

from __future__ import annotations

import json
from collections.abc import Callable
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tidemark.llm.arrays import (
    to_list_array,
    to_string_array,
    flatten_bytes,
    flatten_lists,
    factorize,
)

# Latin letters with an optional leading space, which the byte-level pre-tokenizer never splits.
_PLAIN_WORD_PATTERN = r"^ ?[A-Za-zÀ-ÖØ-öø-ɏ]+$"

# Maximum bytes of words in a tokenizer's id cache. Frequent words appear early, so later ones need not be cached.
_MAX_CACHE_BYTES = 8 << 20


class BytePairTokenizer:
    """A batch tokenizer whose ids exactly match ``Tokenizer.encode(text, add_special_tokens=False)``.

    The file is read on the driver and its content is serialised with the tasks. A plain byte-level tokenizer encodes
    words independently of their context, so a task encodes each distinct word only once, which is several times
    faster. Other tokenizers fall back to encoding whole texts.

    If ``literal_specials`` is set, special token strings in the input are encoded as ordinary text.
    """

    def __init__(self, path: str, literal_specials: bool = False) -> None:
        self._definition = Path(path).read_text(encoding="utf-8")
        self._literal_specials = literal_specials
        definition = json.loads(self._definition)
        self._word_by_word = _is_plain_byte_level(definition)
        added_token_chars = "".join(
            token["content"] for token in definition["added_tokens"]
        )
        self._special_marks = "".join(
            {
                char
                for char in added_token_chars
                if char.isascii() and not char.isalpha()
            }
        )
        self._spelt_in_bytes = (definition["decoder"] or {}).get("type") == "ByteLevel"
        self._loaded: Tokenizer | None = None
        self._known_words = pa.array([], pa.large_string())
        self._known_ids = pa.array([], pa.list_(pa.int32()))
        self.size = self._tokenizer().get_vocab_size()

    def __getstate__(self) -> dict:
        return {**vars(self), "_loaded": None}

    def _tokenizer(self) -> Tokenizer:
        if self._loaded is None:
            self._loaded = Tokenizer.from_str(self._definition)
            self._loaded.no_truncation()
            self._loaded.no_padding()
            self._loaded.encode_special_tokens = self._literal_specials
        return self._loaded

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return a list of token ids for each text. Null texts produce empty lists."""
        data, text_offsets = flatten_bytes(texts)
        if not self._word_by_word:
            return self._encode_each(to_string_array(data, text_offsets))
        word_starts = _find_word_starts(data, text_offsets, self._special_marks)
        words, word_indices = factorize(to_string_array(data, word_starts))
        ids, token_offsets = flatten_lists(
            self._encode_distinct(words).take(word_indices)
        )
        return to_list_array(
            ids, token_offsets[np.searchsorted(word_starts, text_offsets)]
        )

    def _encode_distinct(self, words: pa.Array) -> pa.Array:
        indices = pc.index_in(words, self._known_words).fill_null(-1).to_numpy().copy()
        misses = np.flatnonzero(indices < 0)
        is_plain = pc.match_substring_regex(
            words.take(misses), _PLAIN_WORD_PATTERN
        ).to_numpy(zero_copy_only=False)
        plain = words.take(misses[is_plain])
        other = words.take(misses[~is_plain])
        indices[np.concatenate([misses[is_plain], misses[~is_plain]])] = len(
            self._known_words
        ) + np.arange(len(misses))
        id_lists = pa.concat_arrays(
            [self._known_ids, self._encode_plain(plain), self._encode_each(other)]
        )
        if self._known_words.nbytes < _MAX_CACHE_BYTES:
            self._known_words, self._known_ids = (
                pa.concat_arrays([self._known_words, plain, other]),
                id_lists,
            )
        return id_lists.take(indices)

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        encode = self._tokenizer().encode
        id_lists = [
            encode(text, add_special_tokens=False).ids
            for text in texts.to_numpy(zero_copy_only=False)
        ]
        return pa.array(id_lists, pa.list_(pa.int32()))

    def _encode_plain(self, words: pa.Array) -> pa.Array:
        """Map words that need no pre-tokenization to the byte-level alphabet and pass them directly to the model."""
        tokenize, (data, word_offsets) = (
            self._tokenizer().model.tokenize,
            flatten_bytes(words),
        )
        byte_level_text = (
            _build_byte_alphabet().take(data).tobytes().decode("utf-16-le")
        )
        ids, token_offsets = [], [0]
        for start, end in pairwise(word_offsets.tolist()):
            ids += [token.id for token in tokenize(byte_level_text[start:end])]
            token_offsets.append(len(ids))
        return to_list_array(np.array(ids, np.int32), np.array(token_offsets))

    def decode(self, ids: list[int]) -> str:
        return self._tokenizer().decode(ids, skip_special_tokens=False)

    def decoder(self, *control_tokens: str) -> Callable[[np.ndarray], str]:
        """Return a function that decodes id arrays, mapping ids beyond the vocabulary to ``control_tokens``.

        Byte-level tokens are fixed byte strings, so tasks decode them from a lookup table without loading the tokenizer.
        """

        def decode_segments(ids: np.ndarray) -> str:
            prefix, *segments = np.split(ids, np.flatnonzero(ids >= self.size))
            texts = (
                control_tokens[segment[0] - self.size]
                + self.decode(segment[1:].tolist())
                for segment in segments
            )
            return self.decode(prefix.tolist()) + "".join(texts)

        if not self._spelt_in_bytes:
            return decode_segments
        tokens = [
            self._tokenizer().id_to_token(token_id) or ""
            for token_id in range(self.size)
        ]
        token_bytes = np.array(
            [*_tokens_to_bytes(tokens), *map(str.encode, control_tokens)], object
        )
        return lambda ids: b"".join(token_bytes[ids].tolist()).decode(errors="replace")


def _build_byte_alphabet() -> np.ndarray:
    """Map each byte to a code point. Printable bytes map to themselves, and the rest to code points after Latin-1."""
    code_points = np.arange(256, dtype="<u2")
    non_printable = ~np.isin(code_points, list(map(ord, ByteLevel.alphabet())))
    code_points[non_printable] = 256 + np.arange(non_printable.sum())
    return code_points


def _tokens_to_bytes(tokens: list[str]) -> list[bytes]:
    """Convert byte-level tokens to raw bytes. Added tokens may be plain text."""
    alphabet = set(ByteLevel.alphabet())
    byte_decoder = dict(zip(_build_byte_alphabet().tolist(), range(256)))
    return [
        (
            token.translate(byte_decoder).encode("latin-1")
            if alphabet.issuperset(token)
            else token.encode()
        )
        for token in tokens
    ]


def _find_word_starts(
    data: np.ndarray, text_offsets: np.ndarray, special_chars: str
) -> np.ndarray:
    """Return byte offsets where the byte-level pre-tokenizer always splits, regardless of context.

    Splits occur before a space or newline adjacent to a visible character, after a newline followed by one, and
    between a letter and a digit or punctuation. Visible characters are detected in ASCII and Latin-1. To keep special
    tokens intact, a ``<`` after whitespace does not trigger a split, nor do the ``special_chars`` those tokens contain.
    """
    accented = np.flatnonzero(data == 0xC3)
    accented = accented[data[accented + 1] | 0x20 != "÷".encode()[1]]
    is_visible = (data > 0x20) & (data < 0x7F)
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    is_newline = data == ord("\n")
    is_delimiter = is_visible & ~is_letter
    for char in special_chars:
        is_delimiter &= data != ord(char)
    is_visible[accented] = is_visible[accented + 1] = is_letter[accented + 1] = True
    is_space = is_newline | (data == ord(" "))
    is_word_char = is_visible & (data != ord("<"))
    is_word_char[text_offsets[text_offsets < len(data)]] = False
    splits = np.zeros(len(data) + 1, bool)
    splits[1:-1] = (
        is_visible[:-1] & is_space[1:]
        | is_newline[:-1] & is_word_char[1:]
        | is_letter[:-1] & is_delimiter[1:]
    )
    splits[:-2] |= is_space[:-1] & is_word_char[1:]
    splits[text_offsets] = True
    return np.flatnonzero(splits)


def _is_plain_byte_level(definition: dict) -> bool:
    """Return whether texts are split only by the byte-level regex and no added token can span a word boundary."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    return (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and all(
            token["content"][0] == "<"
            and not set(token["content"]) & set(" \n")
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            for token in definition["added_tokens"]
        )
    )
