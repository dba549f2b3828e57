"""Quality rules with adaptive thresholds per language and source.

Fixed cutoffs tuned for English prose reject German for its long words and forum posts for their
symbols. This module builds a quantile sketch of each signal per language and source, and flags a
document only if it lies far outside its own group's quartiles. Unlike a percentile cutoff, this
removes nothing from a group without outliers.

    metrics_df = add_text_metrics(documents)
    results_df = apply_thresholds(metrics_df, compute_thresholds(build_sketches(metrics_df)))

Sketches are ordinary binary columns. Store them and pass the union of several batches' sketches to
``compute_thresholds`` to avoid recomputing metrics for old documents. Everything runs in the JVM.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    get,
    greatest,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from vanehouse.llm.columns import indexes, let, null_to_empty, with_fields
from vanehouse.operators.joins import join_lookup
from vanehouse.session import written

GROUP_COLUMNS = ("lang", "source")
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_REPEAT_WINDOW_WORDS = 5
# A KLL sketch is exact up to this many values, with a rank error of about 0.15% beyond that.
_SKETCH_SIZE = 2048


@dataclass(frozen=True)
class Signal:
    """A ratio of two count columns. ``min_spread`` is a floor on its interquartile range (IQR)."""

    count: str
    per: str
    min_spread: float
    fails_low: bool = False

    def value(self) -> Column:
        """Return the ratio, or null for a document without words."""
        return try_divide(self.count, self.per)


SIGNALS = {
    "word_length": Signal("word_chars", "n_words", 0.4, fails_low=True),
    "symbols": Signal("n_symbols", "n_words", 0.03),
    "capitals": Signal("n_capitals", "word_chars", 0.06),
    "duplicate_lines": Signal("n_dup_lines", "n_lines", 0.12),
}


def add_text_metrics(documents: DataFrame) -> DataFrame:
    """Add counts over the full text (all 0 for null or empty text) and the ``base_failed`` flag.

    - ``n_words``, ``word_chars``: words split on ASCII whitespace, and their total code points.
    - ``n_symbols``, ``n_capitals``: characters in ``#*$%&|<>`` and A-Z, respectively.
    - ``n_lines``, ``n_dup_lines``: non-blank lines, and those that duplicate an earlier line.
    - ``n_repeat_words``: words covered by 5-grams that occur more than once in the text.
    - ``base_failed``: fewer than 10 words, or over 20% of them repeated, regardless of group.
    """
    text = null_to_empty("text")

    def build_metrics(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
            "n_capitals": regexp_count(text, lit("[A-Z]")),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    all_words = regexp_extract_all(text, lit(_WORD_PATTERN), 0)
    all_lines = F.filter(split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN))
    metrics = let(
        all_words,
        lambda words: let(all_lines, lambda lines: build_metrics(words, lines)),
    )
    n_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    return with_fields(documents, metrics).withColumn(
        "base_failed", (n_words < MIN_WORDS) | is_repetitive
    )


def build_sketches(metrics_df: DataFrame) -> DataFrame:
    """Build KLL sketches of word count and each signal per language and source, null keys included."""
    values = {
        "n_words": col("n_words"),
        **{n: signal.value() for n, signal in SIGNALS.items()},
    }
    sketches = [
        kll_sketch_agg_double(value.cast("double"), _SKETCH_SIZE).alias(name)
        for name, value in values.items()
    ]
    return metrics_df.where(col("n_words") > 0).groupBy(*GROUP_COLUMNS).agg(*sketches)


def compute_thresholds(sketches: DataFrame, min_documents: int = 50) -> DataFrame:
    """Merge ``sketches`` and return the ``quartiles`` for each language and source.

    Groups smaller than ``min_documents`` fall back to their language, then to the whole corpus.
    """
    sketches = written(sketches)

    def quartiles_by(*keys: Column | str, min_count: int = min_documents) -> DataFrame:
        merged = {
            n: kll_merge_agg_double(n, _SKETCH_SIZE) for n in ("n_words", *SIGNALS)
        }
        ranks = array(lit(0.25), lit(0.5), lit(0.75))
        quartiles = [
            kll_sketch_get_quantile_double(s, ranks).alias(n) for n, s in merged.items()
        ]
        has_min_count = kll_sketch_get_n_double(merged["n_words"]) >= min_count
        return sketches.groupBy(*keys).agg(
            when(has_min_count, struct(*quartiles)).alias("quartiles")
        )

    corpus_quartiles = (
        quartiles_by(lit("all"), min_count=1).select("quartiles").scalar()
    )
    language_df = quartiles_by("lang").withColumnRenamed("quartiles", "of_language")
    joined = join_lookup(
        quartiles_by(*GROUP_COLUMNS), language_df, ["lang"], ["source"], null_safe=True
    )
    effective_quartiles = coalesce("quartiles", "of_language", corpus_quartiles)
    return written(
        joined.select(*GROUP_COLUMNS, effective_quartiles.alias("quartiles"))
    )


def apply_thresholds(
    metrics_df: DataFrame, group_thresholds: DataFrame, iqr_multiplier: float = 3.0
) -> DataFrame:
    """Add ``outliers`` (out-of-bounds signals) and ``kept`` (no outliers and no base failure).

    The bounds are Tukey fences, ``iqr_multiplier`` IQRs outside the quartiles. Ratios are noisier
    in short texts, so below the group's median length the margin scales by sqrt(median / n_words).
    Documents without words or group thresholds have no outliers, and the bounds are inclusive.
    All input rows, including duplicates, are preserved along with their other columns.
    """
    quartiles = col("quartiles")
    length_ratio = try_divide(quartiles["n_words"][1], col("row.n_words"))
    margin_scale = sqrt(greatest(length_ratio, lit(1.0)))

    def flag_outlier(name: str, signal: Signal) -> Column:
        q1, q3 = quartiles[name][0], quartiles[name][2]
        margin = (
            iqr_multiplier * margin_scale * greatest(q3 - q1, lit(signal.min_spread))
        )
        is_low = (col(name) < q1 - margin) & lit(signal.fails_low)
        return when(is_low | (col(name) > q3 + margin), lit(name))

    values = [signal.value().alias(name) for name, signal in SIGNALS.items()]
    signals_df = metrics_df.select(
        struct("*").alias("row"), "doc_id", *GROUP_COLUMNS, *values
    )
    joined = join_lookup(
        signals_df, group_thresholds, GROUP_COLUMNS, ["doc_id"], "left", null_safe=True
    )
    outliers = array_compact(array(*(flag_outlier(*item) for item in SIGNALS.items())))
    new_fields = {
        "kept": ~col("row.base_failed") & (size(outliers) == 0),
        "outliers": outliers,
    }
    result_row = reduce(
        lambda row, field: row.withField(*field), new_fields.items(), col("row")
    )
    return joined.select(result_row.alias("row")).select("row.*")


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by n-grams that occur more than once."""

    def hash_ngram(start: Column) -> Column:
        return xxhash64(
            *(words[start + offset] for offset in range(_REPEAT_WINDOW_WORDS))
        )

    def find_duplicate_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            prev_hash, next_hash = (
                get(sorted_entries, i + offset)["window"] for offset in (-1, 1)
            )
            return (entry["window"] == prev_hash) | (entry["window"] == next_hash)

        return sort_array(F.filter(sorted_entries, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(
                start - get(starts, i - 1), lit(_REPEAT_WINDOW_WORDS)
            ),
        )
        return aggregate(increments, lit(0), lambda total, n: total + n)

    def count_from_hashes(hashes: Column) -> Column:
        entries = transform(
            hashes, lambda h, i: struct(h.alias("window"), i.alias("start"))
        )
        n_covered = let(
            let(sort_array(entries), find_duplicate_starts), count_covered_words
        )
        return when(size(array_distinct(hashes)) < size(hashes), n_covered).otherwise(0)

    return let(
        transform(indexes(size(words) - _REPEAT_WINDOW_WORDS + 1), hash_ngram),
        count_from_hashes,
    )
