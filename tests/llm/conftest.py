from __future__ import annotations

import os

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tidemark.llm.byte_pairs import BytePairTokenizer
from tidemark.llm.tables import (
    BYTE_PAIR_TOKENIZER,
    SENTENCEPIECE_MODEL,
    get_tokenizer_path,
)


@pytest.fixture(scope="session")
def smallest_folder() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def tokenizer() -> BytePairTokenizer:
    return BytePairTokenizer(get_tokenizer_path(BYTE_PAIR_TOKENIZER))


@pytest.fixture(scope="session")
def library_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(BYTE_PAIR_TOKENIZER))


@pytest.fixture(scope="session")
def library_pieces() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=get_tokenizer_path(SENTENCEPIECE_MODEL))
