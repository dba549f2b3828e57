"""Exact statistics for groups of any size.

Statistics are computed from *value counts*: rows of group keys, a ``value`` and ``n_rows``.
Weather readings have low cardinality, so these are tiny compared with the lake. Even so, no task
ever receives a whole group, as Spark's built-in ``percentile`` would require.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    floor,
    greatest,
    least,
    lit,
    percentile_approx,
    size,
    sqrt,
    try_divide,
    when,
)

from vanehouse.operators.joins import join_lookup
from vanehouse.operators.rows import create_literal_df, sum_or_zero
from vanehouse.operators.series import OrderedSeries, running_sum, total
from vanehouse.schemas import DOUBLE, INT, struct_of
from vanehouse.session import checkpoint_dataframe

# Box-plot fences lie this many interquartile ranges beyond the box.
IQR_MULTIPLIER = 1.5

# Values this close to a bound count as in range, so floating-point error does not affect results.
TOLERANCE = 1e-9

_QUARTILES = {"q1": 0.25, "median_value": 0.5, "q3": 0.75}
_BIN_SCHEMA = struct_of(bin_index=INT, bin_lo=DOUBLE, bin_hi=DOUBLE)


def value_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count occurrences of each ``value`` per group and checkpoint the result for reuse."""
    return checkpoint_dataframe(
        df.groupBy(*keys, "value").agg(count("*").alias("n_rows"))
    )


def reaggregate_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Roll up value counts to a coarser grouping."""
    return counts.groupBy(*keys, "value").agg(F.sum("n_rows").alias("n_rows"))


def add_cumulative_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add each value's inclusive cumulative row count and its group's size, sum and mean."""
    n_rows = col("n_rows")
    cumulative = OrderedSeries(counts, keys, ["value"]).annotate(
        counts,
        rows_through=running_sum(n_rows),
        group_rows=total(n_rows),
        group_sum=total(col("value") * n_rows),
    )
    return cumulative.withColumn("group_mean", col("group_sum") / col("group_rows"))


def quantile(probability: float) -> Column:
    """Aggregate ``add_cumulative_counts`` rows to a quantile, interpolated at (n-1) * probability."""
    position = (col("group_rows") - 1) * probability
    lower, upper = (
        F.min(when(col("rows_through") > round_fn(position), col("value")))
        for round_fn in (floor, ceil)
    )
    fraction = F.max(when(col("value").isNotNull(), position - floor(position)))
    return lower + (upper - lower) * fraction


def summarise(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each group's count, min, max, mean, exact median and sample standard deviation."""
    n_values = F.sum("n_rows")
    sum_squares = F.sum(col("n_rows") * (col("value") - col("group_mean")) ** 2)
    return (
        add_cumulative_counts(counts, keys)
        .groupBy(*keys)
        .agg(
            n_values.alias("n_values"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.max("group_mean").alias("mean_value"),
            quantile(0.5).alias("median_value"),
            sqrt(try_divide(sum_squares, n_values - 1)).alias("stddev_value"),
        )
    )


def histogram(counts: DataFrame, n_bins: int = 30) -> DataFrame:
    """Compute an equal-width histogram from the minimum to the maximum, including empty bins.

    Each bin includes its lower edge, and the last also includes its upper edge. Values are binned
    against exactly the edges reported. A single distinct value gets a range of width 1 around it.
    """
    low, high = counts.agg(F.min("value"), F.max("value")).first()
    edges = []
    if low is not None:
        low, high = (low - 0.5, high + 0.5) if low == high else (low, high)
        edges = [low + index * ((high - low) / n_bins) for index in range(n_bins)] + [
            high
        ]
    bins = create_literal_df(
        counts.sparkSession, _BIN_SCHEMA, zip(range(n_bins), edges, edges[1:])
    )

    inner_edges = lit(edges[1:-1]).cast("array<double>")
    bin_index = size(F.filter(inner_edges, lambda edge: edge <= col("value")))
    bin_counts = counts.groupBy(bin_index.alias("bin_index")).agg(
        F.sum("n_rows").alias("n_values")
    )
    return bins.join(bin_counts, "bin_index", "left").fillna(0, "n_values")


def quartiles(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute and checkpoint the exact ``q1``, ``median_value`` and ``q3`` of each group."""
    by_group = add_cumulative_counts(counts, keys).groupBy(*keys)
    return checkpoint_dataframe(
        by_group.agg(*(quantile(p).alias(name) for name, p in _QUARTILES.items()))
    )


def box_stats(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute box-plot statistics for each group.

    A whisker ends at the most extreme value within its fence, but never inside the box.
    """
    with_quartiles = _with_quartiles(counts, keys)
    inlier_value = when(_outlier_side().isNull(), col("value"))
    return with_quartiles.groupBy(*keys).agg(
        F.sum("n_rows").alias("n_values"),
        *(F.max(name).alias(name) for name in _QUARTILES),
        F.min(least(inlier_value, "q1")).alias("whisker_lo"),
        F.max(greatest(inlier_value, "q3")).alias("whisker_hi"),
        sum_or_zero(when(inlier_value.isNull(), col("n_rows"))).alias("n_outliers"),
    )


def find_box_outliers(
    df: DataFrame, keys: Sequence[str], spread_by: Sequence[str]
) -> DataFrame:
    """Return rows outside their group's IQR fences, with ``side`` set to "low" or "high"."""
    group_quartiles = quartiles(value_counts(df, keys), keys)
    with_quartiles = join_lookup(df, group_quartiles, keys, spread_by, null_safe=True)
    return with_quartiles.select(*df.columns, _outlier_side().alias("side")).dropna(
        subset="side"
    )


def approx_quartiles(
    df: DataFrame, keys: Sequence[str], accuracy: int = 1_000
) -> DataFrame:
    """Estimate quartiles in one pass, with a relative rank error of up to about ``1 / accuracy``."""
    estimates = percentile_approx("value", [0.25, 0.5, 0.75], accuracy)
    return df.groupBy(*keys).agg(
        count("value").alias("n_values"),
        F.min("value").alias("min_value"),
        *(
            estimates[index].alias(name)
            for index, name in enumerate(["q1", "median_value", "q3"])
        ),
        F.max("value").alias("max_value"),
    )


def _with_quartiles(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the group's ``quartiles`` to each row, using a second window that reuses the shuffle."""
    series = OrderedSeries(counts, keys, ["value"])
    n_rows = col("n_rows")
    cumulative_rows = col("through")
    cumulative = series.annotate(
        counts, through=running_sum(n_rows), group_rows=total(n_rows)
    )
    bounds, interpolated = {}, {}
    for name, probability in _QUARTILES.items():
        position = (col("group_rows") - 1) * probability
        for side, rank in (("below", floor(position)), ("above", ceil(position))):
            contains_rank = rank.between(cumulative_rows - n_rows, cumulative_rows - 1)
            bounds[f"{name}_{side}"] = total(when(contains_rank, col("value")))
        lower = col(f"{name}_below")
        upper = col(f"{name}_above")
        interpolated[name] = lower + (upper - lower) * (position - floor(position))
    return series.annotate(cumulative, **bounds).withColumns(interpolated)


def _outlier_side() -> Column:
    fence_offset = IQR_MULTIPLIER * (col("q3") - col("q1"))
    return when(col("value") < col("q1") - fence_offset - TOLERANCE, "low").when(
        col("value") > col("q3") + fence_offset + TOLERANCE, "high"
    )
