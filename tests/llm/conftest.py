"""Shared fixtures for the corpus operator tests."""

import pytest

from orderlake.llm.tokenizer import Encoding
from orderlake.sources.datasets import read_snapshot
from tests.llm.corpora import make_edge_case_documents


@pytest.fixture(scope="session")
def odd_docs(spark):
    return make_edge_case_documents(spark).cache()


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)


@pytest.fixture(scope="session")
def sample_rows(spark, sample_tables):
    return read_snapshot(spark, sample_tables, "documents").orderBy("doc_id").collect()


@pytest.fixture(scope="session")
def encoding():
    return Encoding.load(end_id=1)
