"""Small document tables with odd rows and columns that share names with results."""

from __future__ import annotations

import os

import pytest

EXTRA = ("id long, kept string, class_id string, score string, offset string, content string, "
         "row string, language string, verdict string, _row string")


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from (doc_id, text) pairs or (doc_id, text, lang) rows."""
    def make(rows, partitions=3):
        full = [(row[0], row[1], row[2] if len(row) > 2 else None, None, None, 5, "x", None, "y", "z", "c", "r", "l", "v", "_")
                for row in rows]
        schema = f"doc_id long, text string, lang string, source string, n_chars long, {EXTRA}"
        return spark.createDataFrame(full, schema).repartition(partitions)
    return make


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]
