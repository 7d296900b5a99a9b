import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer


@pytest.fixture(scope="session")
def vocabularies() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def tokenizer(vocabularies) -> Tokenizer:
    return Tokenizer.from_file(str(vocabularies / "word_bpe_49k.json"))


@pytest.fixture(scope="session")
def sample_texts(sample_dir) -> dict[int, str]:
    columns = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    return dict(
        sorted(zip(columns["doc_id"], (text or "" for text in columns["text"])))
    )
