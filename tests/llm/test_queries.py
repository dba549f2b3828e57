"""Tests for the built-in corpus queries on sample, edge-case and empty datasets."""

import pytest

from tests.llm.support import run_sql
from tests.support import assert_tables_equal, get_executed_plan, values
from vanehouse.llm import queries, queries_sql

DATASETS = ["sf0.01", "odd", "empty"]
SQL_BY_QUERY = {
    queries.near_duplicate_components: queries_sql.NEAR_DUPLICATE_COMPONENTS,
    queries.deduplicated_lines: queries_sql.DEDUPLICATED_LINES,
    queries.benchmark_contamination: queries_sql.BENCHMARK_CONTAMINATION,
    queries.rule_verdicts: queries_sql.RULE_COUNTS,
}
JVM_ONLY_QUERIES = {queries.deduplicated_lines, queries.rule_verdicts}
QUERIES_WITHOUT_SQL = [
    queries.toxicity_scores,
    queries.quality_scores,
    queries.repeated_passages,
    queries.piece_digests,
]


@pytest.mark.parametrize("tables", DATASETS)
@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_sql(spark, corpora, query, tables):
    expected = run_sql(SQL_BY_QUERY[query], corpora[tables])
    result = query(spark, corpora[tables])
    assert_tables_equal(result.toArrow().select(expected.schema.names), expected)
    if query in JVM_ONLY_QUERIES:
        assert not any(
            keyword in get_executed_plan(result)
            for keyword in ("Python", "Arrow", "Pandas")
        )


@pytest.mark.parametrize("tables", DATASETS[1:])
@pytest.mark.parametrize("query", QUERIES_WITHOUT_SQL)
def test_returns_one_non_null_row_per_edge_case_document(spark, corpora, query, tables):
    result = query(spark, corpora[tables]).toArrow()
    documents_df = queries.read_table(spark, corpora[tables], "documents")
    assert sorted(result.drop_null()["doc_id"].to_pylist()) == values(
        documents_df, "doc_id"
    )
