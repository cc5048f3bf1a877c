"""Fixtures that load the tokenizer with both matchframe and the `tokenizers` library."""

import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from matchframe.llm.vocabulary import DEFAULT_FILE, Vocabulary


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.load()


@pytest.fixture(scope="session")
def library(tokenizer_dir) -> Tokenizer:
    return Tokenizer.from_file(str(tokenizer_dir / DEFAULT_FILE))
