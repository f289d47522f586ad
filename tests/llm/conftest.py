"""Fixtures of the corpus operators' tests."""

from __future__ import annotations

import os

import pytest

DOCUMENT = "doc_id long, text string, source string, component_id string, size string"


@pytest.fixture(scope="session")
def vocabulary():
    """Path of a public vocabulary file by its name."""
    return lambda name: os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="session")
def documents(spark):
    """Documents from (doc_id, text) pairs, with extra columns whose names clash with results."""
    return lambda rows, source="a": spark.createDataFrame(
        [(i, text, source, "other", "other") for i, text in rows], DOCUMENT)
