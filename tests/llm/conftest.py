"""Fixtures for the tests of text operations."""

import os

import pytest


@pytest.fixture(scope="session")
def bpe_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from texts, with columns that clash with result names."""

    def build(texts, first_id=0):
        rows = [(first_id + i, t, "en", "web", None if t is None else len(t), "extra") for i, t in enumerate(texts)]
        return spark.createDataFrame(
            rows, "doc_id long, text string, lang string, source string, n_chars long, score string")

    return build
