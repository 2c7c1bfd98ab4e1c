"""Dataset fixtures for the corpus tests."""

import pytest

from tests.llm import corpus


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory) -> str:
    """A corpus with nulls, duplicates, long texts and conflicting column names, at a path containing a space."""
    return corpus.write_tables(
        tmp_path_factory.mktemp("odd corpus"), corpus.build_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory) -> str:
    """A corpus in which every table is empty."""
    return corpus.write_tables(tmp_path_factory.mktemp("empty_corpus"), {})
