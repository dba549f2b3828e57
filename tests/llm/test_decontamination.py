"""Tests for detecting benchmark n-grams in documents. All benchmark items are synthetic."""

from tests.llm.support import (
    RandomTextGenerator,
    collect_by_doc_id,
    corpus,
    conflicting_columns_preserved,
    run_sql,
    with_conflicting_columns,
)
from tests.support import assert_tables_equal
from vanehouse.llm import decontamination, queries, queries_sql
from vanehouse.llm.decontamination import (
    ContaminationRule,
    contamination,
    drop_contaminated,
)


def benchmark(spark, *items):
    return spark.createDataFrame(list(items), "item_id long, text string")


def test_matches_13_grams_and_flags_contamination_at_five_percent(spark):
    text_gen = RandomTextGenerator()
    item_words = text_gen.words(30)
    excerpt = " ".join(item_words[5:18])
    texts = [
        f"{text_gen.text(247)} {excerpt}",
        f"{excerpt} {text_gen.text(248)}",
        " ".join(item_words[5:17]),
        ", ".join(item_words[:15]).upper(),
        " ".join(item_words[:8] + ["changed"] + item_words[9:20]),
        "say Short-Item twice: short item",
    ]
    benchmark_df = benchmark(
        spark, (7, " ".join(item_words)), (2, excerpt), (None, "short item")
    )
    rows = collect_by_doc_id(contamination(corpus(spark, texts), benchmark_df))
    assert [
        (rows[i].n_hit, rows[i].item_ids, rows[i].contaminated) for i in range(6)
    ] == [
        (13, [2, 7], True),
        (13, [2, 7], False),
        (0, [], False),
        (15, [7], True),
        (0, [], False),
        (4, [], True),
    ]
    assert rows[0].hit_words == list(range(247, 260)) and rows[5].hit_words == [
        1,
        2,
        4,
        5,
    ]


def test_lower_containment_threshold_matches_edited_excerpts(spark):
    item_words = RandomTextGenerator().words(13)
    texts = [" ".join([*["changed"] * n, *item_words[n:]]) for n in range(5)] + [
        " ".join(item_words[1:])
    ]
    rule = ContaminationRule(containment_percent=75)
    rows = collect_by_doc_id(
        contamination(
            corpus(spark, texts), benchmark(spark, (1, " ".join(item_words))), rule
        )
    )
    assert [rows[i].n_hit for i in range(6)] == [13, 13, 13, 0, 0, 0]


def test_saturated_prefilter_does_not_change_results(spark, corpora, monkeypatch):
    monkeypatch.setattr(decontamination, "MAX_SIEVE_BITS", 64)
    result = queries.benchmark_contamination(spark, corpora["odd"]).toArrow()
    assert_tables_equal(
        result, run_sql(queries_sql.BENCHMARK_CONTAMINATION, corpora["odd"])
    )


def test_rows_with_duplicate_or_null_ids_are_filtered_independently(spark):
    text_gen = RandomTextGenerator()
    leaked = text_gen.text(20)
    clean = text_gen.text(20)
    ids = [1, 1, 1, None, None, 2, 2]
    texts = [leaked, leaked, clean, leaked, None, clean, clean]
    documents = with_conflicting_columns(corpus(spark, texts, ids))
    decontaminated_df = drop_contaminated(documents, benchmark(spark, (1, leaked)))
    rows = decontaminated_df.orderBy("doc_id").collect()
    assert [(r.doc_id, r.text) for r in rows] == [
        (None, None),
        (1, clean),
        (2, clean),
        (2, clean),
    ]
    assert (
        decontaminated_df.columns == documents.columns
        and conflicting_columns_preserved(rows)
    )
