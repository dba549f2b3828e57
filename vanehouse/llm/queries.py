"""Predefined queries over a folder of ``documents``, ``labels`` and ``benchmark`` Parquet tables.

Each query applies one operator to all documents and returns one row per document. Texts and token
lists are reported as SHA-256 digests, which makes runs cheap to compare.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    element_at,
    flatten,
    length,
    lit,
    octet_length,
    size,
    sort_array,
    struct,
    transform,
)

from vanehouse.llm import chat, line_dedup, pieces, quality_rules
from vanehouse.llm.columns import null_to_empty, sha256
from vanehouse.llm.decontamination import contamination
from vanehouse.llm.examples import assign_fold
from vanehouse.llm.jaccard import JaccardJoin
from vanehouse.llm.piece_model import PieceModel
from vanehouse.llm.quality_classifier import QualityModel, fit_quality
from vanehouse.llm.revisits import resolve_revisits
from vanehouse.llm.substring_dedup import remove_repeated_passages
from vanehouse.llm.toxicity import fit_toxicity
from vanehouse.llm.warc import parse_warc
from vanehouse.session import written

PIECE_MODEL = "piece_bpe_32k.model"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def load_piece_model(tokenizer_dir: str | None = None) -> PieceModel:
    """Load the corpus tokenizer from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    return PieceModel.load(
        f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{PIECE_MODEL}"
    )


def fit_quality_model(documents: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit the quality classifier on the training split (two thirds of the labels)."""
    return fit_quality(
        documents, _training_labels(labels, "quality", _quality_held_out())
    )


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Find connected components of near duplicates (five-word shingle Jaccard similarity >= 0.8)."""
    return JaccardJoin(read_table(spark, folder, "documents")).components()


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Count the boilerplate lines removed from each document and hash the remaining text."""
    deduplicated = line_dedup.deduplicate_lines(read_table(spark, folder, "documents"))
    text_digest = sha256(null_to_empty("text")).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_lines", "n_dropped", text_digest)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams and summarize the matched items."""
    tables = (read_table(spark, folder, name) for name in ("documents", "benchmark"))
    sorted_item_ids = sort_array(col("item_ids").cast("array<string>"))
    return contamination(*tables).select(
        *("doc_id", "n_words", "n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha256(array_join(sorted_item_ids, ",")).alias("items_sha256"),
        "contaminated",
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document for toxicity, holding out a fifth of the labels for evaluation."""
    documents = read_table(spark, folder, "documents")
    held_out = assign_fold(5) == 0
    labels = _training_labels(read_table(spark, folder, "labels"), "toxic", held_out)
    return _select_predictions(
        fit_toxicity(documents, labels).score(documents), held_out
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Report the passages each document repeats from earlier ones and hash the remaining text.

    ``shares_passage`` is also true for source documents, which retain the first occurrence.
    """
    deduplicated = remove_repeated_passages(read_table(spark, folder, "documents"))
    source_ids = sort_array(array_distinct("passages.source_id")).alias(
        "source_doc_ids"
    )
    text_digest = sha256(null_to_empty("text")).alias("kept_sha256")
    report = written(
        deduplicated.select(
            "doc_id", "n_words", "n_removed", source_ids, "passages", text_digest
        )
    )
    sources = report.selectExpr("explode(source_doc_ids) AS doc_id", "true AS quoted")
    shares_passage = coalesce("quoted", col("n_removed") > 0).alias("shares_passage")
    return report.join(sources.distinct(), "doc_id", "left").select(
        *report.columns, shares_passage
    )


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's metrics and whether it passes the rules for its language and source."""
    documents = read_table(spark, folder, "documents").select(
        "doc_id", "text", "lang", "source"
    )
    metrics_df = written(quality_rules.add_text_metrics(documents).drop("text"))
    thresholds = quality_rules.compute_thresholds(
        quality_rules.build_sketches(metrics_df)
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    results_df = quality_rules.apply_thresholds(metrics_df, thresholds)
    return results_df.select(
        "doc_id", *count_columns, "base_failed", "kept", "outliers"
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document for quality, holding out a third of the labels for evaluation."""
    documents = read_table(spark, folder, "documents")
    model = fit_quality_model(documents, read_table(spark, folder, "labels"))
    return _select_predictions(model.score(documents), _quality_held_out())


def piece_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and digests of its token IDs and decoded text."""
    tokens = token_table(read_table(spark, folder, "documents"), load_piece_model())
    n_source_bytes = element_at("boundaries", -1) - element_at("boundaries", 1)
    return tokens.withColumn("n_source_bytes", n_source_bytes.cast("long")).drop(
        "ids", "boundaries"
    )


def token_table(documents: DataFrame, model: PieceModel) -> DataFrame:
    """Tokenize each document and return token IDs, byte offsets and digests for verification."""
    return pieces.round_trip(documents, model).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha256(concat_ws(",", col("ids").cast("array<string>"))).alias("ids_sha256"),
        sha256("decoded").alias("decoded_sha256"),
        "ids",
        "boundaries",
    )


def revisit_report(archives: DataFrame) -> DataFrame:
    """Resolve not-modified revisits in the WARC ``content`` column to their original responses."""
    payload_columns = {
        "payload_bytes": octet_length("payload").cast("long"),
        "payload_sha256": sha256("payload"),
    }
    return (
        resolve_revisits(parse_warc(archives))
        .withColumns(payload_columns)
        .drop("payload")
    )


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format plain ``text`` turns, parse them back, and hash each round-tripped conversation.

    SHA-256 digests of segments cannot be merged, so this audit, unlike the formatting, requires
    each conversation to fit in one row.
    """
    segments = chat.format_conversations(
        conversations.withColumn("parts", chat.text_parts("text"))
    )
    text = col("text")
    parsed_segment = struct(
        "segment",
        chat.parse_turns(text).alias("turns"),
        chat.extract_loss_text(text, col("loss_spans")).alias("masked"),
    )
    aggregated = segments.groupBy("conv_id").agg(
        sort_array(collect_list(parsed_segment)).alias("segments"),
        F.sum(length(text)).alias("formatted_chars"),
    )
    turns = flatten("segments.turns")
    loss_text = array_join("segments.masked", "")
    lines = transform(
        turns, lambda t: concat(t["role"], lit("\n"), t["text"], lit("\n"))
    )
    return aggregated.select(
        "conv_id",
        size(turns).cast("long").alias("n_turns"),
        sha256(array_join(lines, "")).alias("turns_sha256"),
        length(loss_text).cast("long").alias("loss_chars"),
        sha256(loss_text).alias("loss_sha256"),
        "formatted_chars",
    )


def _quality_held_out() -> Column:
    return assign_fold(3) == 1


def _training_labels(
    labels: DataFrame, label_column: str, held_out: Column
) -> DataFrame:
    return labels.where(~held_out).select("doc_id", col(label_column).alias("label"))


def _select_predictions(scored: DataFrame, held_out: Column) -> DataFrame:
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)
