import os

import pytest

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="session")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from texts; ids count from 0."""
    def build(texts, sources=None, ids=None):
        rows = [(i if ids is None else ids[i], t, None, sources[i] if sources else "a", len(t or ""))
                for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, DOCS)
    return build
