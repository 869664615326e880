"""Helpers for the tests of the training-data jobs."""

from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from (doc_id, text, lang, source) rows; missing fields are null."""
    def build(rows):
        full = [tuple(r) + (None,) * (4 - len(r)) for r in rows]
        return spark.createDataFrame([(*r, len(r[1] or "")) for r in full],
                                     "doc_id bigint, text string, lang string, source string, n_chars int")
    return build
