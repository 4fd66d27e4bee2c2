"""Fixtures for the vocabulary, the reference tokenizer and the corpus directory."""

import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from clusterwatch.llm.vocabulary import DEFAULT_FILE, Vocabulary


@pytest.fixture(scope="session")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)))


@pytest.fixture(scope="session")
def corpus_dir(stored_tables):
    return str(stored_tables / "sf0.01")
