"""Column expressions and joins shared by the text operators. All run in the JVM."""

import string
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    length,
    lit,
    lower,
    octet_length,
    sequence,
    sha2,
    transform,
    translate,
    when,
    xxhash64,
)

WHITE_SPACE = " \t\n\v\f\r"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def sha256(text: Column | str) -> Column:
    """Return the lowercase hex SHA-256 digest of UTF-8 text or binary data."""
    return sha2(text, 256)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Otherwise Spark inlines the expression into lambdas and re-evaluates it for every element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def indexes(n: Column) -> Column:
    """Return the array 0 to ``n - 1``, or an empty array if ``n`` is not positive."""
    return when(n > 0, sequence(lit(0), n - 1)).otherwise(array())


def text_hash() -> Column:
    """Hash ``text`` to distinguish rows with a duplicate or null ``doc_id`` but different text."""
    return xxhash64(null_to_empty("text")).alias("text_hash")


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def with_derived(
    df: DataFrame, value: Column, derive: Callable[[Column], Mapping[str, Column]]
) -> DataFrame:
    """Evaluate an expensive ``value`` once per row and add the columns from ``derive(value)``."""
    temp_col = unique_column_name(df, "value")
    return (
        df.withColumn(temp_col, value)
        .withColumns(dict(derive(col(temp_col))))
        .drop(temp_col)
    )


def with_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a column."""
    field_names = df.select(struct).schema[0].dataType.names
    return with_derived(
        df, struct, lambda value: {name: value[name] for name in field_names}
    )


def join_document_results(
    documents: DataFrame,
    results: DataFrame,
    derive: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left join ``results`` to ``documents`` and add the columns returned by ``derive``.

    ``derive`` receives each document's result as a struct, or null if there is no match.
    ``results`` must have at most one row per ``doc_id`` and ``text_hash``.
    """
    temp_col = unique_column_name(documents, "finding")
    result = col(temp_col)
    join_cond = [
        result["doc_id"].eqNullSafe(col("doc_id")),
        result["text_hash"] == text_hash(),
    ]
    # A shuffle hash join on the narrow results avoids sorting the document text.
    packed_df = results.select(F.struct("*").alias(temp_col)).hint("shuffle_hash")
    return (
        documents.join(packed_df, join_cond, "left")
        .withColumns(dict(derive(result)))
        .drop(temp_col)
    )
