"""Corpus fixtures shared by all operator tests."""

import pytest
from pyspark.sql import DataFrame

from fieldledger.llm.documents import read_table
from tests.llm.corpora import Document, make_edge_case_documents, write_documents


@pytest.fixture(scope="session")
def awkward_rows() -> list[Document]:
    return make_edge_case_documents()


@pytest.fixture(scope="session")
def awkward_corpus(tmp_path_factory, awkward_rows) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    for part in range(3):
        write_documents(corpus_dir, awkward_rows[part::3], f"part-{part}")
    return str(corpus_dir)


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return write_documents(tmp_path_factory.mktemp("no_corpus"), [])


@pytest.fixture
def awkward_docs(spark, awkward_corpus) -> DataFrame:
    return read_table(spark, awkward_corpus, "documents")


@pytest.fixture
def no_docs(spark, empty_corpus) -> DataFrame:
    return read_table(spark, empty_corpus, "documents")
