"""Shared fixtures for the corpus operator tests."""

import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from ledgerloom.llm.bpe import DEFAULT_VOCABULARY, BytePairCodec
from ledgerloom.llm.corpus import Corpus
from ledgerloom.llm.tasks import prepare_session


@pytest.fixture(scope="session")
def spark(spark):
    prepare_session(spark)
    return spark


@pytest.fixture(scope="session")
def corpus(spark, archives) -> Corpus:
    """Return a sample corpus of 1,000 documents."""
    return Corpus(spark, archives["medium"])


@pytest.fixture(scope="session")
def large_corpus(spark, archives) -> Corpus:
    """Return a sample corpus of 10,000 documents."""
    return Corpus(spark, archives["large"])


@pytest.fixture(scope="session")
def codec() -> BytePairCodec:
    return BytePairCodec()


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    """Return the reference tokenizer whose output ``codec`` must match."""
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    )
