"""Dense feature extraction for the toxicity model.

Texts are split on whitespace. Each distinct token in a chunk is evaluated once, and the results are summed per text.
"""

from __future__ import annotations

import string
from collections.abc import Collection

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tidemark.llm.arrays import (
    count_pairs,
    factorize,
    sizes_to_offsets,
    offsets_to_row_indices,
    row_sums,
)

# Seed lists of common English abuse, so that the vocabulary does not depend solely on the labelled data.
INSULTS = (
    "clown cretin disgusting dumb fool idiot idiots imbecile jerk loser losers moron morons pathetic scum stupid trash "
    "vermin worthless"
).split()
PROFANITY = "asshole bastard bitch bullshit crap cunt damn dickhead fuck fucker fucking piss prick shit wanker".split()
THREATS = "choke kill murder punch shoot stab strangle".split()

# Second-person pronouns and possessives in English, German, French and Spanish.
SECOND_PERSON = (
    "you your yours yourself you're u ur du dich dir dein deine euch tu toi ton tes vous votre tú tus usted ustedes"
).split()

# Maps leetspeak characters to the letters they replace.
LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
    "!": "i",
}

STEM_LENGTHS = (4, 5, 6)
SECOND_PERSON_WINDOW = 4

FEATURES = (
    "abuse_density",
    "insult_density",
    "profanity_density",
    "threat_density",
    "learned_word_density",
    "learned_stem_density",
    "abuse_variety",
    "second_person_density",
    "addressed_abuse_density",
    "capitals_rate",
    "shouting_rate",
    "punctuation_rate",
    "exclamation_rate",
    "obfuscation_rate",
    "disguised_abuse_density",
)

# Rates are quantized on a log scale, with few enough levels that the trees can try each one as a split candidate.
QUANTIZATION_LEVELS = 64

_PUNCTUATION = string.punctuation + "«»“”„‘’…¿¡"
_OPENING_PUNCTUATION = _PUNCTUATION.replace("@", "").replace("$", "")


class Tokens:
    """A tokenized batch of texts. ``words`` holds the distinct tokens, lowercased and trimmed of punctuation."""

    def __init__(self, texts: pa.Array) -> None:
        token_lists = pc.utf8_split_whitespace(
            pc.utf8_trim_whitespace(texts.cast(pa.string()).fill_null(""))
        )
        self.distinct, self.places = factorize(token_lists.flatten())
        self.offsets = sizes_to_offsets(token_lists.value_lengths().to_numpy())
        trimmed = pc.utf8_rtrim(
            pc.utf8_ltrim(self.distinct, _OPENING_PUNCTUATION), _PUNCTUATION
        )
        self.words = pc.utf8_lower(trimmed)

    def stems(self) -> list[pa.Array]:
        """Return word prefixes with a trailing dash, so that one labelled form also matches its inflections."""
        return [
            pc.binary_join_element_wise(
                pc.utf8_slice_codeunits(self.words, 0, n), "-", ""
            )
            for n in STEM_LENGTHS
        ]

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values``, which has one entry per distinct token, over the tokens of each text."""
        return (
            row_sums(values[self.places], self.offsets)
            if values.any()
            else np.diff(self.offsets) * 0
        )


def distinct_terms(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return the distinct words and stems of each text as parallel arrays of row indices and terms."""
    tokens = Tokens(texts)
    forms = [tokens.words, *tokens.stems()]
    terms, codes = factorize(pa.concat_arrays(forms))
    rows, token_indices, _ = count_pairs(
        offsets_to_row_indices(tokens.offsets), tokens.places
    )
    rows, term_indices, _ = count_pairs(
        np.tile(rows, len(forms)),
        codes.reshape(len(forms), -1)[:, token_indices].ravel(),
    )
    return rows, terms.take(term_indices)


def feature_matrix(texts: pa.Array, lexicon: Collection[str]) -> np.ndarray:
    """Return a row of ``FEATURES`` per text, in [0, ``QUANTIZATION_LEVELS``). ``lexicon`` holds learned words and stems."""
    tokens = Tokens(texts)
    is_obfuscated = _is_obfuscated(tokens.words)
    deobfuscated = _deobfuscate(tokens.words.filter(is_obfuscated))

    def match_words(words: list[str]) -> np.ndarray:
        is_match = _is_in(tokens.words, words)
        is_match[is_obfuscated] |= _is_in(deobfuscated, _deobfuscate(pa.array(words)))
        return is_match

    is_insult = match_words(INSULTS)
    is_profanity = match_words(PROFANITY)
    is_threat = match_words(THREATS)
    is_learned_word = _is_in(tokens.words, lexicon)
    has_learned_stem = np.logical_or.reduce(
        [_is_in(stems, lexicon) for stems in tokens.stems()]
    )
    is_abuse = is_insult | is_profanity | is_learned_word | has_learned_stem
    is_second_person = _is_in(tokens.words, SECOND_PERSON)

    def count_pattern(pattern: str) -> np.ndarray:
        return tokens.total(
            pc.count_substring_regex(tokens.distinct, pattern).to_numpy()
        )

    n_tokens = np.diff(tokens.offsets)
    n_chars = np.maximum(tokens.total(pc.utf8_length(tokens.distinct).to_numpy()), 1)
    rates = {
        "abuse_density": tokens.total(is_abuse) / n_tokens,
        "insult_density": tokens.total(is_insult) / n_tokens,
        "profanity_density": tokens.total(is_profanity) / n_tokens,
        "threat_density": tokens.total(is_threat) / n_tokens,
        "learned_word_density": tokens.total(is_learned_word) / n_tokens,
        "learned_stem_density": tokens.total(has_learned_stem) / n_tokens,
        "abuse_variety": _count_distinct_matches(tokens, is_abuse) / 100,
        "second_person_density": tokens.total(is_second_person) / n_tokens,
        "addressed_abuse_density": _count_nearby_matches(
            tokens, is_abuse | is_threat, is_second_person
        )
        / n_tokens,
        "capitals_rate": count_pattern(r"\p{Lu}") / n_chars,
        "shouting_rate": count_pattern(r"^\p{Lu}{3}\P{Ll}*$") / n_tokens,
        "punctuation_rate": count_pattern(r"[[:punct:]]") / n_chars,
        "exclamation_rate": count_pattern(r"[!?]") / n_chars,
        "obfuscation_rate": tokens.total(is_obfuscated) / n_tokens,
        "disguised_abuse_density": tokens.total(is_obfuscated & is_abuse) / n_tokens,
    }
    clipped_rates = np.minimum(np.column_stack([rates[name] for name in FEATURES]), 1)
    return np.ceil(
        np.log1p(1000 * clipped_rates) / np.log1p(1000) * (QUANTIZATION_LEVELS - 1)
    )


def _is_in(words: pa.Array, value_set: Collection[str] | pa.Array) -> np.ndarray:
    return pc.is_in(words, pa.array(value_set, pa.string())).to_numpy(
        zero_copy_only=False
    )


def _is_obfuscated(words: pa.Array) -> np.ndarray:
    """Flag words with digits or symbols between letters, a leading leetspeak character, or an elongated vowel."""
    pattern = r"\pL[0-9@$!*._]+\pL|^[@$015]\pL\pL|aaa|eee|iii|ooo|uuu"
    return pc.match_substring_regex(words, pattern).to_numpy(zero_copy_only=False)


def _deobfuscate(words: pa.Array) -> pa.Array:
    """Replace leetspeak characters with letters, remove separators and collapse repeated vowels."""
    for symbol, letter in LEET_SUBSTITUTIONS.items():
        words = pc.replace_substring(words, symbol, letter)
    words = pc.replace_substring_regex(words, r"[*._-]", "")
    return pc.replace_substring_regex(
        words, r"(a)a+|(e)e+|(i)i+|(o)o+|(u)u+", r"\1\2\3\4\5"
    )


def _count_distinct_matches(tokens: Tokens, mask: np.ndarray) -> np.ndarray:
    """Count the distinct words selected by ``mask`` in each text."""
    positions = np.flatnonzero(mask[tokens.places])
    word_codes = factorize(tokens.words.take(tokens.places[positions]))[1]
    rows, _, _ = count_pairs(
        np.searchsorted(tokens.offsets, positions, "right") - 1, word_codes
    )
    return np.bincount(rows, minlength=len(tokens.offsets) - 1)


def _count_nearby_matches(
    tokens: Tokens, mask: np.ndarray, context_mask: np.ndarray
) -> np.ndarray:
    """Count each text's ``mask`` matches that have a ``context_mask`` match within ``SECOND_PERSON_WINDOW`` tokens."""
    positions = np.flatnonzero(mask[tokens.places])
    context_positions = np.flatnonzero(context_mask[tokens.places])
    rows = np.searchsorted(tokens.offsets, positions, "right") - 1
    window_starts = np.maximum(positions - SECOND_PERSON_WINDOW, tokens.offsets[rows])
    window_ends = np.minimum(
        positions + SECOND_PERSON_WINDOW + 1, tokens.offsets[rows + 1]
    )
    has_context = np.searchsorted(context_positions, window_ends) > np.searchsorted(
        context_positions, window_starts
    )
    return np.bincount(rows[has_context], minlength=len(tokens.offsets) - 1)
