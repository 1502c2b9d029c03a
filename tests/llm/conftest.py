"""Fixtures for the sample corpus and tokenizers."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
import tokenizers

from tests.llm.corpora import normalize_rows
from trailweave.llm.bpe import Tokenizer


@pytest.fixture(scope="session")
def sample(data_dir: Path) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def sample_rows(sample: str) -> list[tuple[int, str]]:
    columns = pq.read_table(f"{sample}/documents.parquet").to_pydict()
    return normalize_rows(zip(columns["doc_id"], columns["text"]))


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "set TOKENIZER_DIR to the folder with word_bpe_49k.json and byte_bpe_50k.json"
        )
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def tokenizer(tokenizer_dir: Path) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_dir / "word_bpe_49k.json")


@pytest.fixture(scope="session")
def library(tokenizer: Tokenizer) -> tokenizers.Tokenizer:
    return tokenizers.Tokenizer.from_str(tokenizer.definition)
