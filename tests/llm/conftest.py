import pytest

from chartledger.llm.queries import multilingual_tokenizer


@pytest.fixture(scope="session")
def tokenizer():
    return multilingual_tokenizer()
