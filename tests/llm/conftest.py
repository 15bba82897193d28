"""Small tables of documents for the corpus operators."""

from __future__ import annotations

import pytest


@pytest.fixture
def documents(spark):
    """Makes a table of documents from (doc_id, text) pairs, with the other columns of the real one."""

    def make(rows):
        return spark.createDataFrame(
            [(i, text, "en", "s", len(text) if text is not None else None) for i, text in rows],
            "doc_id long, text string, lang string, source string, n_chars long")

    return make
