"""Shared fixtures for the corpus tests."""

from collections.abc import Callable

import pytest

from gaugecast.llm.encoding import Encoder, Vocabulary, load_tokenizer
from gaugecast.llm.queries import load_training_vocabulary


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    """Load the vocabulary used to tokenize the training data."""
    return load_training_vocabulary()


@pytest.fixture(scope="session")
def encoder(vocabulary: Vocabulary) -> Encoder:
    """Return a shared encoder whose word cache persists across test examples."""
    return Encoder(vocabulary)


@pytest.fixture(scope="session")
def plain_ids(vocabulary: Vocabulary) -> Callable[[str | None], list[int]]:
    """Return a reference encoder that calls the tokenizer on the full text and appends the end token ID."""
    tokenizer = load_tokenizer(vocabulary.definition)
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        vocabulary.end_id,
    ]
