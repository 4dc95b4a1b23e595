"""Small frames for the text operators."""

from __future__ import annotations

import pytest

DOCS = "doc_id long, text string, lang string, source string, N_WORDS string, score string"


@pytest.fixture(scope="session")
def docs_of(spark):
    """A documents table of (doc_id, text) pairs, with other columns whose names clash with results."""
    def make(rows):
        return spark.createDataFrame([(i, text, "en", "s", "x", "y") for i, text in rows], DOCS)
    return make


@pytest.fixture(scope="session")
def odd_rows():
    """Made-up texts: null, empty, blank, repeated, very long, and with unusual characters."""
    return [(None, "no id"), (1, None), (2, ""), (3, " \n\t "), (4, "same words here"), (4, "same words here"), (5, "same words here"),
            (6, "long " * 60_000), (7, "Ünïcode  — \u3000 text\x00\x1c <|endoftext|> 🙂\r\n"), (8, "x")]
