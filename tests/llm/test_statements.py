"""Tests that corpus queries match their SQL equivalents run in DuckDB."""

import duckdb
import pyarrow.parquet as pq
import pytest

from fleetpulse.llm import queries
from fleetpulse.plans.statements import statement_for
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.samples import EDGE_CASE_TEXTS, make_corpus

QUERIES_WITH_SQL = [
    queries.boilerplate_free_documents,
    queries.near_duplicate_classes,
    queries.quality_verdicts,
]


@pytest.fixture(scope="module")
def data_dir(spark, generated_documents, tmp_path_factory) -> str:
    """Write the generated documents and edge-case texts to Parquet and return the directory."""
    generated_rows = [
        (doc["doc_id"], doc["text"], doc["lang"], doc["source"])
        for doc in generated_documents
    ]
    edge_cases = [
        (-1 - n, text, None, None) for n, text in enumerate(EDGE_CASE_TEXTS[:-1])
    ]
    corpus_dir = tmp_path_factory.mktemp("corpus")
    pq.write_table(
        make_corpus(spark, generated_rows + edge_cases).toArrow(),
        corpus_dir / "documents.parquet",
    )
    return str(corpus_dir)


@pytest.mark.parametrize("query", QUERIES_WITH_SQL, ids=lambda query: query.__name__)
def test_query_matches_duckdb_sql(spark, data_dir, query):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(statement_for(query)).to_arrow_table()
    result = query(spark, data_dir)
    assert result.columns == expected.column_names
    assert_same_rows(result, collect_rows(expected))
