"""Fixtures for the corpus tests."""

import os

import pytest
from tokenizers import Tokenizer


@pytest.fixture(scope="session")
def corpus(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def library_ids():
    """Return a reference encoder that calls ``tokenizers`` directly and appends the EOS ID."""
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
