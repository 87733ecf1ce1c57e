import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="session")
def documents(spark):
    """Makes a documents table from (doc_id, text) rows; extra columns clash with result names."""
    def make(rows, lang=None):
        return spark.createDataFrame(
            [(i, t, lang, "here", len(t or ""), "x") for i, t in rows],
            "doc_id long, text string, lang string, source string, n_chars long, ids string")
    return make
