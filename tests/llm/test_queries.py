"""Tests that each corpus query with a SQL definition returns the same rows as that SQL."""

from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

from fieldledger.definitions import get_sql_definition
from fieldledger.llm import queries
from tests.comparing import assert_same_rows

SQL_QUERIES = [
    getattr(queries, path.stem)
    for path in sorted(Path(queries.__file__).parent.glob("*.sql"))
]


@pytest.mark.parametrize("corpus", ["small_tables", "awkward_corpus", "empty_corpus"])
@pytest.mark.parametrize("query", SQL_QUERIES, ids=lambda query: query.__name__)
def test_query_matches_sql_definition(request, spark, query, corpus):
    corpus_dir = request.getfixturevalue(corpus)
    connection = duckdb.connect()
    connection.register("documents", pq.read_table(f"{corpus_dir}/documents.parquet"))
    result_df = query(spark, corpus_dir)
    expected = connection.sql(get_sql_definition(query))
    assert result_df.columns == expected.columns
    assert_same_rows(result_df, expected.fetchall())
