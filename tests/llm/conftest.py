"""A folder with a small ``documents`` table and friends, made up for the tests."""

from __future__ import annotations

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars int, score string, row string, words string"


@pytest.fixture()
def make_docs(spark):
    """Rows of ``(doc_id, text)`` as documents with columns whose names clash with those that operators add."""

    def make(*rows):
        filled = [(i, text, "en", "s", len(text or ""), "own", "own", "own") for i, text in rows]
        return spark.createDataFrame(filled, DOCS)

    return make
