"""Helpers for tests of the training-data operators."""

from __future__ import annotations

import pytest


@pytest.fixture
def documents(spark):
    """Build a documents table from (doc_id, text, lang, source) tuples, with an extra column."""
    def build(rows):
        rows = [(*r, *[None] * (4 - len(r)), 1) for r in rows]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    return build
