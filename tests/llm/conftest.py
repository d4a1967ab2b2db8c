"""Fixtures for the text operators: the session and tables of the other tests, and a tokenizer folder."""

from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def tokenizers_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


#: Made-up texts with the cases that every text operator must take: null, empty, blank, repeated and long ones.
ODD_TEXTS = [None, "", " \n\t", "a", "A", "one two three", "One two Three", "é É 中文 <|endoftext|> don't", "word " * 30_000, "x" * 50_000]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Rows with null and repeated ids, the odd texts twice, and more columns whose names the operators use inside."""
    rows = [(k if k % 7 else None, text, None, k, "x") for k, text in enumerate(ODD_TEXTS * 2)] + [(3, "a", "en", 1, "y")] * 2
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, id long, run string")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
