"""Fixtures for the public reference tokenizer used to validate the encoder."""

import os

import pytest
from tokenizers import Tokenizer

from tenderlake.llm.queries import VOCABULARY_FILE
from tenderlake.llm.vocabulary import load_vocabulary


@pytest.fixture(scope="session")
def vocabulary_path() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            f"Set TOKENIZER_DIR to the folder that holds {VOCABULARY_FILE}",
            pytrace=False,
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


@pytest.fixture(scope="session")
def vocabulary(vocabulary_path):
    return load_vocabulary(vocabulary_path)


@pytest.fixture(scope="session")
def tokenizer(vocabulary_path):
    return Tokenizer.from_file(vocabulary_path)
