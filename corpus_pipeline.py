"""From raw documents to token ids: filter, deduplicate, decontaminate, tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the
``labels`` and ``benchmark`` tables. Every stage except the last preserves its input columns,
regardless of their names. Null text is treated as empty, long text is never truncated, and empty
input produces empty output.

    python corpus_pipeline.py FOLDER OUTPUT
"""

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, struct, when

from vanehouse.llm.columns import unique_column_name
from vanehouse.llm.decontamination import drop_contaminated
from vanehouse.llm.jaccard import JaccardJoin
from vanehouse.llm.line_dedup import deduplicate_lines
from vanehouse.llm.queries import (
    load_piece_model,
    fit_quality_model,
    read_table,
    token_table,
)
from vanehouse.session import build_session, written


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Keep all rows if there are no labels."""
    score_col = unique_column_name(docs, "score")
    model = fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return model.score(docs, score_col).where(col(score_col) >= 0.5).drop(score_col)


def strip_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines and update ``n_chars`` for modified texts. No rows are dropped."""
    stripped_df = deduplicate_lines(docs.select("doc_id", "text", _row_without_text()))
    row = col("others").withField("text", col("text"))
    if "n_chars" in docs.columns:
        updated_length = when(col("n_dropped") > 0, length("text"))
        n_chars = coalesce(updated_length, "others.n_chars")
        row = row.withField("n_chars", n_chars)
    return stripped_df.select(row.alias("row")).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates.

    Rows with the same id and text are deduplicated. Texts without words never count as duplicates.
    """
    return JaccardJoin(docs).drop_duplicates()


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which at least 5% of the words are covered by benchmark n-grams."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece token ids with their byte boundaries and digests."""
    return token_table(docs, load_piece_model())


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", strip_shared_lines),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "folder", help="folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="new folder for the tokens")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.folder).write.parquet(args.output)


def _row_without_text() -> Column:
    """Pack the row into a struct with empty text, avoiding collisions with columns a stage adds."""
    return struct("*").withField("text", lit("")).alias("others")


if __name__ == "__main__":
    main()
