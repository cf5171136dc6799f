"""Shared tokenizer fixtures for the corpus tests."""

from collections.abc import Callable

import pytest
from tokenizers import Tokenizer

from twinshelf.llm.tokenization import WORD_TOKENIZER, get_tokenizer_path


@pytest.fixture(scope="session")
def tokenizer_path() -> str:
    return get_tokenizer_path(WORD_TOKENIZER)


@pytest.fixture(scope="session")
def library_ids(tokenizer_path) -> Callable[[str | None], list[int]]:
    """Return a reference encoder that converts a full text to token ids with the `tokenizers` library."""
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
