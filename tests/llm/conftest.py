import pytest

from ratelake.llm.pieces import tokenizer_path
from ratelake.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER


@pytest.fixture(scope="session")
def byte_tokenizer() -> str:
    return tokenizer_path(BYTE_TOKENIZER)


@pytest.fixture(scope="session")
def word_tokenizer() -> str:
    return tokenizer_path(WORD_TOKENIZER)
