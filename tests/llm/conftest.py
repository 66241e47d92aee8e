"""Table builders for the operators on text."""

import pytest


@pytest.fixture
def documents(spark):
    """Build a documents table from (doc_id, text) pairs."""

    def build(rows):
        rows = [(i, t, "en", "s", None if t is None else len(t)) for i, t in rows]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")

    return build
