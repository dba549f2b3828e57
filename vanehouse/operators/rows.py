"""General-purpose DataFrame helpers."""

import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    from_json,
    inline,
    lit,
    min_by,
    struct,
)
from pyspark.sql.types import ArrayType, StructType


def create_literal_df(
    spark: SparkSession, schema: StructType, rows: Iterable[Sequence] = ()
) -> DataFrame:
    """Create a small or empty DataFrame in the JVM, without starting a Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    json_literal = lit(json.dumps(records, default=datetime.isoformat))
    parsed = from_json(json_literal, ArrayType(schema), {"mode": "FAILFAST"})
    df = spark.range(1, numPartitions=1).select(inline(parsed))
    # The optimiser prunes a DataFrame from unions and joins only if it can prove it is empty.
    return df if records else df.limit(0)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def add_missing_columns(df: DataFrame, defaults: Mapping[str, Column]) -> DataFrame:
    """Add columns missing from ``df`` with their default values. Existing nulls are preserved."""
    missing = [
        value.alias(name) for name, value in defaults.items() if name not in df.columns
    ]
    return df.select("*", *missing)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Column | str, *aggregates: Column
) -> DataFrame:
    """Return the full row with the lowest ``order_by`` value per key, plus any ``aggregates``.

    Uses an aggregation rather than a window, so duplicates are combined before the shuffle.
    """
    value_struct = struct(*(name for name in df.columns if name not in keys))
    deduped = df.groupBy(*keys).agg(
        min_by(value_struct, order_by).alias("_winner"), *aggregates
    )
    return deduped.select(*keys, "_winner.*", *deduped.columns[len(keys) + 1 :])


def global_max(df: DataFrame, column: str) -> Column:
    """Return the maximum of ``column`` across ``df`` as a scalar subquery."""
    return df.agg(F.max(column)).scalar()


def collect_distinct_dates(df: DataFrame, column: str) -> list[date]:
    """Collect the sorted distinct dates in ``column``, for selecting a table's date partitions."""
    dates = df.agg(collect_set(col(column).cast("date"))).first()[0]
    return sorted(dates)


def sum_or_zero(column: Column | str) -> Column:
    """Sum ``column``, returning 0 instead of null when there are no values."""
    return coalesce(F.sum(column), lit(0))
