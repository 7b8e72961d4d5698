"""Small tables for the corpus operations."""

import pytest


@pytest.fixture()
def docs(spark):
    """Make documents from (doc_id, text, lang, source) rows, with a clashing extra column."""
    kinds = "doc_id long, text string, lang string, source string, size string"
    return lambda rows: spark.createDataFrame([(*row, "own") for row in rows], kinds)
