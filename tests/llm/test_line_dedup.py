"""Tests for boilerplate line removal and the incremental line index."""

import pytest

from tests.llm.support import (
    RandomTextGenerator,
    collect_by_doc_id,
    corpus,
    conflicting_columns_preserved,
    with_conflicting_columns,
)
from tests.support import get_executed_plan, values
from vanehouse.llm.line_dedup import (
    LineIndex,
    LineRule,
    deduplicate_lines,
    extract_line_occurrences,
)

TWENTY = "é" * 20
NINETEEN = "é" * 19
FOOTER = "Every page ends with this line"


def test_line_removal_requires_three_documents_and_twenty_code_points(spark):
    rare_line = "only two documents have this line"
    texts = [
        f"{TWENTY}\n{NINETEEN}\n{rare_line}\n{rare_line}\n \t{FOOTER.upper()}\r\n",
        f"{TWENTY}\n{TWENTY.upper()}\n{NINETEEN}\n{rare_line}",
        f"{FOOTER}\n{FOOTER}",
        f"{TWENTY}\n{NINETEEN}\n{FOOTER}\n{FOOTER}",
        None,
    ]
    rows = collect_by_doc_id(
        deduplicate_lines(with_conflicting_columns(corpus(spark, texts)), n_batches=2)
    )
    assert [(rows[i].text, rows[i].n_lines, rows[i].n_dropped) for i in range(5)] == [
        (f"{NINETEEN}\n{rare_line}\n{rare_line}\n", 6, 2),
        (f"{TWENTY.upper()}\n{NINETEEN}\n{rare_line}", 4, 1),
        ("", 2, 2),
        (texts[3], 4, 0),
        (None, 1, 0),
    ]
    assert conflicting_columns_preserved(rows.values())


def test_duplicate_ids_count_as_one_document_and_null_id_rows_are_unchanged(spark):
    base_text = f"{FOOTER}\n{TWENTY}"
    shifted_text = f"first\n{TWENTY}\n{FOOTER}"
    documents = corpus(
        spark,
        [base_text, base_text, shifted_text, base_text, FOOTER, base_text],
        [1, 1, 1, 2, 3, None],
    )
    assert values(deduplicate_lines(documents, n_batches=1), "doc_id", "text") == [
        (None, base_text),
        (1, f"first\n{TWENTY}"),
        *[(1, TWENTY), (1, TWENTY), (2, TWENTY), (3, FOOTER)],
    ]


def test_index_appends_only_new_entries_and_compacts_levels(spark, tmp_path):
    text_gen = RandomTextGenerator()
    path = str(tmp_path / "it's an index")
    texts = {doc_id: f"{text_gen.text(8)}\n{FOOTER}" for doc_id in range(10)}

    def add_batch(*ids):
        index = LineIndex(spark, path, runs_per_level=2, n_buckets=2)
        index.add(
            extract_line_occurrences(corpus(spark, [texts[i] for i in ids], list(ids)))
        )
        return index

    def get_run_sizes(index):
        runs = index.levels.items()
        return sorted(
            (level, spark.read.parquet(f"{path}/{run}").count()) for run, level in runs
        )

    add_batch(5)
    two_doc_index = add_batch(5, 4)
    assert (
        get_run_sizes(two_doc_index) == [(1, 3)]
        and two_doc_index.boilerplate().isEmpty()
    )
    assert values(add_batch(1).boilerplate(), "keeper") == [5]
    assert get_run_sizes(add_batch(7)) == [(2, 5)]
    index = add_batch(2, 7)
    assert get_run_sizes(index) == [(0, 1), (2, 5)]
    assert values(index.boilerplate(), "keeper") == [7]
    assert not spark.catalog.listTables(pattern="line_run_*")
    with pytest.raises(ValueError, match="rule"):
        LineIndex(spark, path, LineRule(min_documents=2))


def test_index_respects_session_max_buckets(spark, settings):
    settings("spark.sql.sources.bucketing.maxBuckets", "3")
    stripped_df = deduplicate_lines(corpus(spark, [FOOTER] * 3), n_batches=1)
    assert values(stripped_df, "n_dropped") == [0, 1, 1]


def test_join_does_not_shuffle_bucketed_run(spark, tmp_path):
    index = LineIndex(spark, str(tmp_path))
    occurrences_df = extract_line_occurrences(corpus(spark, [FOOTER]))
    index.add(occurrences_df)
    run_df = index._read_run(*index.levels).hint("merge")
    plan = get_executed_plan(occurrences_df.join(run_df, ["high", "low"], "left_anti"))
    assert "SortMergeJoin" in plan and plan.count("Exchange hashpartitioning") == 1
