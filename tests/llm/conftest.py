"""Shared fixtures for the sample corpus."""

import pytest

from tests.support.tables import read_rows, get_sample_data_dir


@pytest.fixture(scope="session")
def corpus():
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def texts(corpus):
    return {row["doc_id"]: row["text"] for row in read_rows(corpus, "documents")}
