"""Per-stage and end-to-end tests for the corpus pipeline."""

import pytest

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    RandomTextGenerator,
    collect_by_doc_id,
    corpus,
    sha256_hex,
    conflicting_columns_preserved,
    run_sql,
    with_conflicting_columns,
)
from tests.support import values
from vanehouse.llm import queries, queries_sql
from vanehouse.session import written


def test_each_stage_applies_its_rule_to_previous_stage_output(spark, corpora, tmp_path):
    sf_dir = corpora["sf0.01"]
    docs = queries.read_table(spark, sf_dir, "documents")
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == queries.read_table(spark, sf_dir, "documents").dtypes
        docs.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        (tmp_path / name / "benchmark.parquet").symlink_to(
            f"{sf_dir}/benchmark.parquet"
        )
        docs = written(stage(spark, docs, sf_dir))
        outputs[name] = collect_by_doc_id(docs)

    def run_reference_query(sql, stage_name):
        return run_sql(sql, tmp_path / stage_name).to_pandas().set_index("doc_id")

    accepted_ids = values(
        queries.quality_scores(spark, sf_dir).where("predicted = 1"), "doc_id"
    )
    assert sorted(outputs["quality_classifier"]) == accepted_ids

    text_hashes = run_reference_query(
        queries_sql.DEDUPLICATED_LINES, "line_dedup"
    ).kept_sha256
    assert {
        i: sha256_hex(row.text) for i, row in outputs["line_dedup"].items()
    } == text_hashes.to_dict()
    assert all(row.n_chars == len(row.text) for row in outputs["line_dedup"].values())

    components = run_reference_query(
        queries_sql.NEAR_DUPLICATE_COMPONENTS, "jaccard_join"
    ).component_id
    assert set(outputs["jaccard_join"]) == set(components)

    is_contaminated = run_reference_query(
        queries_sql.BENCHMARK_CONTAMINATION, "decontamination"
    ).contaminated
    assert (
        set(outputs["decontamination"])
        == set(outputs["sentencepiece"])
        == set(is_contaminated.index[~is_contaminated])
    )
    assert len({len(rows) for rows in outputs.values()}) == 3


def test_preserves_extra_columns_for_edge_case_duplicate_and_null_id_rows(
    spark, corpora
):
    texts = [*EDGE_CASE_TEXTS, RandomTextGenerator().text(80)] * 3
    ids = [*range(13), *range(13), *[None] * 13]
    docs = with_conflicting_columns(corpus(spark, texts, ids)).selectExpr(
        "*", "1 score", "2 n_lines"
    )
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = written(stage(spark, docs, corpora["empty"]))
        assert docs.columns == columns
    rows = docs.collect()
    assert conflicting_columns_preserved(rows) and {
        (row.score, row.n_lines) for row in rows
    } == {(1, 2)}
    assert [row.doc_id for row in rows if row.text == texts[-1]] == [12]
    assert len(
        corpus_pipeline.tokenize(spark, docs, corpora["empty"]).collect()
    ) == len(rows)


@pytest.mark.parametrize("tables", ["odd", "empty"])
def test_pipeline_runs_end_to_end_on_edge_case_and_empty_tables(spark, corpora, tables):
    token_rows = corpus_pipeline.run(spark, corpora[tables]).collect()
    assert all(
        row.n_tokens == len(row.ids) == len(row.boundaries) - 1 for row in token_rows
    )
    assert bool(token_rows) == (tables == "odd")
