"""Sigma clipping: iteratively remove values far from the mean until no outliers remain.

Only a group's lowest and highest values can be outliers. A task therefore receives those two
*tails* plus the count, mean and sum of squared deviations of the *core* between them, and runs
every round that leaves the core intact. If a round would clip the core, Spark selects new tails
from the remaining values and clipping continues.

Each round recomputes its moments from the remaining values, so a huge outlier leaves no residual
rounding error. The tail size affects only the number of Spark passes, never the result.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    lit,
    pandas_udf,
    sort_array,
    struct,
    when,
)

from vanehouse.operators.distributions import TOLERANCE
from vanehouse.operators.joins import join_lookup
from vanehouse.operators.rows import sum_or_zero, union_all
from vanehouse.operators.series import OrderedSeries, series_row_number, total
from vanehouse.schemas import DOUBLE, BOOLEAN, INT, LONG, struct_of
from vanehouse.session import written

TAIL_VALUES = 10_000

_STATISTICS = dict.fromkeys(
    ("mean_value", "stddev_value", "min_value", "max_value"), DOUBLE
)
_CLIP_RESULT_SCHEMA = struct_of(
    finished=BOOLEAN, n_kept=LONG, n_rounds=INT, **_STATISTICS
)


def compute_sigma_clipped_stats(
    counts: DataFrame,
    keys: Sequence[str],
    sigmas: float = 3.0,
    tail_values: int = TAIL_VALUES,
) -> DataFrame:
    """Compute per-group statistics from value counts after clipping at ``sigmas``.

    ``n_rounds`` counts the rounds that removed at least one value. There is no iteration limit.
    """
    if sigmas < 1:
        raise ValueError("clipping at less than one deviation could remove every value")
    threshold = sigmas * col("stddev_value") + TOLERANCE
    is_outlier = F.abs(col("value") - col("mean_value")) > threshold
    remaining = counts.withColumns(
        {"n_values": lit(None).cast(LONG), "n_rounds": lit(0)}
    )
    results, n_unfinished = [], None
    while True:
        group_stats = written(_clip_tails(remaining, keys, sigmas, tail_values))
        n_groups, n_finished = group_stats.agg(count("*"), count_if("finished")).first()
        if n_unfinished not in (None, n_groups):
            raise ArithmeticError("clipping removed all the values of a group")
        results.append(group_stats.where("finished").drop("finished"))
        if not (n_unfinished := n_groups - n_finished):
            return union_all(results)
        values = remaining.select(*keys, "value", "n_rows")
        with_stats = join_lookup(
            values, group_stats.where("NOT finished"), keys, ["value"], null_safe=True
        )
        remaining = written(with_stats.where(~is_outlier).select(*remaining.columns))


def _clip_tails(
    counts: DataFrame, keys: Sequence[str], sigmas: float, tail_values: int
) -> DataFrame:
    """Return each group's statistics at convergence (``finished``) or when clipping hits its core."""
    by_value = OrderedSeries(counts, keys, ["value"])
    ranked = by_value.annotate(counts, place=series_row_number(), last=total(lit(1)))
    in_core = col("place").between(tail_values + 1, col("last") - tail_values)
    ranked = written(ranked.withColumn("in_core", in_core).drop("place", "last"))
    value, n_rows = col("value"), col("n_rows")
    core_mean = (F.sum(value * n_rows) / F.sum(n_rows)).alias("core_mean")
    core_means = ranked.where("in_core").groupBy(*keys).agg(core_mean)

    def mask_tails(column: Column) -> Column:
        return when(col("in_core"), column)

    tails = sort_array(collect_list(when(~col("in_core"), struct(value, n_rows))))
    core_stats = array(
        sum_or_zero(mask_tails(n_rows)),
        sum_or_zero(mask_tails(n_rows * (value - col("core_mean")) ** 2)),
        *(F.min(mask_tails(value)), F.max("core_mean"), F.max(mask_tails(value))),
    )
    groups = (
        join_lookup(ranked, core_means, keys, ["value"], "left", null_safe=True)
        .groupBy(*keys)
        .agg(
            coalesce(F.max("n_values"), F.sum(n_rows)).alias("n_values"),
            *(
                F.max("n_rounds").alias("n_rounds"),
                tails.alias("tails"),
                core_stats.alias("core"),
            ),
        )
    )
    clip_result = _make_clipping_function(sigmas)(
        "tails.value", "tails.n_rows", "core", "n_rounds"
    )
    return groups.withColumn("outcome", clip_result).select(
        *keys, "n_values", "outcome.*"
    )


def _make_clipping_function(sigmas: float):
    """Build a pandas UDF that sigma-clips one group per input row."""
    result_cols = _CLIP_RESULT_SCHEMA.names
    tolerance = TOLERANCE

    def clip_group(
        values: np.ndarray, weights: np.ndarray, core_stats: np.ndarray, n_rounds: int
    ) -> tuple:
        core_rows, core_sum_squares, *core_min_mean_max = core_stats
        n_core_points = 3 if core_rows else 0
        values = np.append(core_min_mean_max[:n_core_points], values)
        weights = np.append([0, core_rows, 0][:n_core_points], weights)
        while True:
            n_kept = int(weights.sum())
            shift = values[weights.argmax()]
            mean = shift + np.average(values - shift, weights=weights)
            sum_squares = core_sum_squares + weights @ (values - mean) ** 2
            stddev = np.sqrt(sum_squares / (n_kept - 1)) if n_kept > 1 else np.nan
            is_outlier = np.abs(values - mean) > sigmas * stddev + tolerance
            n_rounds += int(is_outlier.any())
            if not is_outlier.any() or is_outlier[:n_core_points].any():
                return (
                    not is_outlier.any(),
                    n_kept,
                    n_rounds,
                    mean,
                    stddev,
                    values.min(),
                    values.max(),
                )
            values = values[~is_outlier]
            weights = weights[~is_outlier]

    @pandas_udf(_CLIP_RESULT_SCHEMA)
    def clip_groups(*columns: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(clip_group, *columns), columns=result_cols)

    return clip_groups
