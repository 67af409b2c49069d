"""Data directory fixtures for the corpus tests."""

import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, make_document_rows, stored, write_corpus


@pytest.fixture
def corpus(tmp_path_factory):
    """Return a factory that writes the given tables to a new data directory; omitted tables are empty."""
    return lambda **tables: write_corpus(tmp_path_factory.mktemp("corpus"), **tables)


@pytest.fixture(scope="session")
def mixed_texts(small_dir):
    """Return the edge-case texts followed by realistic ones."""
    return EDGE_CASE_TEXTS + [row["text"] for row in stored(small_dir, "documents")]


@pytest.fixture(scope="session")
def mixed_dir(tmp_path_factory, mixed_texts):
    return write_corpus(
        tmp_path_factory.mktemp("mixed"), documents=make_document_rows(mixed_texts)
    )
