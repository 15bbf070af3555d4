import os
from pathlib import Path

import pytest
import tokenizers

from scorewatch.llm import bpe
from tests.llm import corpus


@pytest.fixture(scope="session")
def odd_docs(spark):
    return corpus.create_edge_case_documents(spark)


@pytest.fixture(scope="session")
def no_docs(spark):
    return corpus.documents(spark, {})


@pytest.fixture(scope="session")
def vocabulary_file() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_VOCABULARY)


@pytest.fixture(scope="session")
def tokenizer():
    return bpe.load_tokenizer()


@pytest.fixture(scope="session")
def library(vocabulary_file):
    return tokenizers.Tokenizer.from_file(str(vocabulary_file))


@pytest.fixture(scope="session")
def library_ids(library):
    return lambda text: library.encode(text or "", add_special_tokens=False).ids
