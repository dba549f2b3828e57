"""Tests for text metric boundary values and per-group thresholds. All texts are synthetic."""

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    RandomTextGenerator,
    collect_by_doc_id,
    corpus,
    conflicting_columns_preserved,
    with_conflicting_columns,
)
from tests.support import values
from vanehouse.llm import queries
from vanehouse.llm.quality_rules import (
    apply_thresholds,
    add_text_metrics,
    build_sketches,
    compute_thresholds,
)


def test_base_rules_fail_below_ten_words_or_above_twenty_percent_repetition(spark):
    text_gen = RandomTextGenerator()
    repeat_template = "a b c d e {} a b c d e"
    texts = [
        text_gen.text(9),
        text_gen.text(10),
        *(repeat_template.format(text_gen.text(n)) for n in (40, 39)),
    ]
    texts += ["x x x x x x y", "a b c d e A b c d e", "é# <b>\n \n \né# <b>\né# <b>\r"]
    rows = collect_by_doc_id(add_text_metrics(corpus(spark, texts)))
    assert [rows[i].base_failed for i in range(4)] == [True, False, False, True]
    assert [rows[i].n_repeat_words for i in range(2, 6)] == [10, 10, 6, 0]
    assert (rows[6].word_chars, rows[6].n_symbols, rows[6].n_dup_lines) == (15, 9, 1)


def test_outlier_thresholds_are_computed_per_group(spark, settings):
    text_gen = RandomTextGenerator()

    def make_hashtag_text():
        return " ".join(f"#{word}" for word in text_gen.words(40))

    baseline_rows = [("en", "news", text_gen.text(40)) for _ in range(500)]
    baseline_rows += [
        (*group, make_hashtag_text())
        for group in (("en", "forum"), (None, None))
        for _ in range(60)
    ]
    groups = [("en", "news"), ("en", "forum"), (None, None)]
    groups += [(None, "new"), ("en", "new"), ("xx", "new")]
    langs, sources, texts = zip(
        *[(*group, make_hashtag_text()) for group in groups],
        *baseline_rows,
        strict=True,
    )
    metrics_df = add_text_metrics(
        corpus(spark, texts, lang=list(langs), source=list(sources))
    )

    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    partial_sketches = [
        build_sketches(metrics_df.where(predicate))
        for predicate in ("doc_id < 540", "doc_id >= 540")
    ]
    merged_df = compute_thresholds(partial_sketches[0].union(partial_sketches[1]))
    single_pass_df = compute_thresholds(build_sketches(metrics_df))
    assert values(merged_df, *merged_df.columns) == values(
        single_pass_df, *merged_df.columns
    )
    rejected_df = apply_thresholds(metrics_df, merged_df).where("NOT kept")
    assert values(rejected_df, "doc_id", "outliers") == [
        (i, ["symbols"]) for i in (0, 4, 5)
    ]


def test_evaluates_edge_case_and_duplicate_rows_and_preserves_columns(spark):
    texts = [*EDGE_CASE_TEXTS, RandomTextGenerator().text(30)] * 2
    metrics_df = add_text_metrics(
        with_conflicting_columns(corpus(spark, texts, ids=[None] * len(texts)))
    )
    rows = apply_thresholds(
        metrics_df, compute_thresholds(build_sketches(metrics_df))
    ).collect()
    assert len(rows) == len(texts) and conflicting_columns_preserved(rows)
    assert [row.text for row in rows if row.kept is not False] == texts[-1:] * 2


def test_rule_results_agree_with_quality_labels(spark, corpora):
    labels_df = queries.read_table(spark, corpora["sf0.01"], "labels")
    results_df = queries.rule_verdicts(spark, corpora["sf0.01"]).where(
        "NOT base_failed"
    )
    labelled_df = results_df.join(labels_df, "doc_id").selectExpr(
        "quality", "int(kept) AS kept"
    )
    pass_rates = dict(labelled_df.groupBy("quality").avg("kept").collect())
    assert pass_rates[1] >= 0.99 and pass_rates[0] <= 0.1
