"""Fixtures of the corpus operators' tests."""

from __future__ import annotations

import os

import pytest

# Made-up texts: null, empty, white space, no letters, repeats, long words and lines.
ODD_TEXTS = [None, "", "  \n\t ", "...", "one", "One two three four", "one two three four", "x" * 5000, "a b\n" * 300]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """The odd texts with a column name that operators also use, one document repeated."""
    rows = [(i, t, None, i) for i, t in enumerate(ODD_TEXTS)] + [(5, ODD_TEXTS[5], None, 5)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, n_words long")


@pytest.fixture(scope="session")
def word_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="session")
def piece_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
