"""Skew-resistant window functions for series of any length.

A plain window sorts each series in one task, which fails when one city or exporter holds a large
share of the rows. ``OrderedSeries`` splits long series into slices of about equal size, runs the
window within each slice, and adjusts the result with a one-row summary of the other slices. The
rows are still shuffled only once, and if no series needs splitting the plan is a plain window.

Slice boundaries are chosen by sampling, which affects load balancing but never the result.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    expr,
    first,
    from_json,
    get,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType

from vanehouse.functions.json_text import MICROSECOND_TIMESTAMP_OPTIONS
from vanehouse.session import get_shuffle_partitions

MIN_SLICE_ROWS = 50_000
MAX_SLICES = 16_384
_SLICES_PER_TASK = 16
_SAMPLES_PER_SLICE = 16

_START = Window.unboundedPreceding
_END = Window.unboundedFollowing


@dataclass(frozen=True)
class WindowFunction:
    """A window function decomposed into four steps so that it can be evaluated per slice."""

    within_slice: Callable[[WindowSpec], Column]
    slice_summary: Callable[[Column], Column]
    across_slices: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column) -> WindowFunction:
    """Return the cumulative sum of a non-null ``value``, including the current row."""
    return WindowFunction(
        lambda window: F.sum(value).over(window.rowsBetween(_START, 0)),
        lambda sort_key: F.sum(value),
        lambda summary, window: F.sum(summary).over(window.rowsBetween(_START, -1)),
        lambda local, carry: local + coalesce(carry, lit(0)),
    )


def series_row_number() -> WindowFunction:
    """Return the 1-based row number within the series."""
    return running_sum(lit(1))


def total(value: Column) -> WindowFunction:
    """Return the sum of ``value`` over the whole series."""
    return WindowFunction(
        lambda window: F.sum(value).over(window.rowsBetween(_START, _END)),
        lambda sort_key: F.sum(value),
        lambda summary, window: F.sum(summary).over(window.rowsBetween(_START, _END)),
        lambda local, carry: coalesce(carry, local),
    )


def previous_row(*columns: str) -> WindowFunction:
    """Return a struct of ``columns`` from the previous row, or null for the first row."""
    row = struct(*columns)
    return WindowFunction(
        lambda window: lag(row).over(window),
        lambda sort_key: max_by(row, sort_key),
        lambda summary, window: lag(summary).over(window),
        coalesce,
    )


def next_row(*columns: str) -> WindowFunction:
    """Return a struct of ``columns`` from the next row, or null for the last row."""
    row = struct(*columns)
    return WindowFunction(
        lambda window: lead(row).over(window),
        lambda sort_key: min_by(row, sort_key),
        lambda summary, window: lead(summary).over(window),
        coalesce,
    )


def first_row(*columns: str) -> WindowFunction:
    """Return a struct of ``columns`` from the first row of the series."""
    row = struct(*columns)
    return WindowFunction(
        lambda window: first(row).over(window.rowsBetween(_START, 0)),
        lambda sort_key: min_by(row, sort_key),
        lambda summary, window: first(summary).over(window.rowsBetween(_START, 0)),
        lambda local, carry: coalesce(carry, local),
    )


def last_row(*columns: str) -> WindowFunction:
    """Return a struct of ``columns`` from the last row of the series."""
    row = struct(*columns)
    return WindowFunction(
        lambda window: last(row).over(window.rowsBetween(_START, _END)),
        lambda sort_key: max_by(row, sort_key),
        lambda summary, window: last(summary).over(window.rowsBetween(_START, _END)),
        lambda local, carry: coalesce(carry, local),
    )


class OrderedSeries:
    """Rows partitioned by ``keys`` (null-safe) and sorted by ``order_by`` (ascending, nulls first).

    ``reference_df`` is only used to choose slice boundaries, so it may be a cheaper approximation
    of the rows to annotate, such as those rows before deduplication. If ``keys`` is empty, all rows
    form one series.
    """

    def __init__(
        self,
        reference_df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        min_slice_rows: int | None = None,
    ):
        self.keys = list(keys)
        self.order = list(order_by)
        self._series_hash = f"xxhash64({', '.join(['0', *keys])})"
        self._point = struct(expr(self._series_hash).alias("_series"), *order_by)
        self._cuts = self._choose_cuts(reference_df, min_slice_rows or MIN_SLICE_ROWS)

    def annotate(self, df: DataFrame, **window_funcs: WindowFunction) -> DataFrame:
        """Add one column per named window function. The sort key must be unique within a series."""
        partition_keys = [*self.keys, "_slice"] if self._cuts else self.keys
        sliced = self._with_slice(df) if self._cuts else df
        window = Window.partitionBy(*partition_keys).orderBy(*self.order)
        annotated = sliced.withColumns(
            {n: f.within_slice(window) for n, f in window_funcs.items()}
        )
        if not self._cuts:
            return annotated

        # Safe to broadcast: only split series have carry rows, about 2 * MAX_SLICES at most.
        carries = broadcast(self._carries(df, partition_keys, window_funcs))
        join_condition = [
            col(name).eqNullSafe(col(f"_carry_{name}")) for name in partition_keys
        ]
        return annotated.join(carries, join_condition, "left").select(
            *df.columns,
            *(
                f.combine(col(n), col(f"_carry_{n}")).alias(n)
                for n, f in window_funcs.items()
            ),
        )

    def _choose_cuts(self, reference_df: DataFrame, min_slice_rows: int) -> list[str]:
        """Return sorted slice boundaries, as JSON, for series that span a full slice of the sample."""
        n_rows = reference_df.count()
        n_partitions = get_shuffle_partitions(reference_df.sparkSession)
        n_slices = min(
            n_rows // min_slice_rows, _SLICES_PER_TASK * n_partitions, MAX_SLICES
        )
        if n_slices < 2:
            return []

        step = min(_SAMPLES_PER_SLICE, n_rows // n_slices)
        sample = reference_df.select(self._point.alias("point")).sample(
            step * n_slices / n_rows, seed=1
        )
        points = sample.agg(sort_array(collect_list("point")).alias("points"))

        def is_slice_boundary(point: Column, index: Column) -> Column:
            slice_start = get("points", index - step)
            return (index % step == 0) & (slice_start["_series"] == point["_series"])

        boundaries = F.filter("points", is_slice_boundary)
        return points.select(
            transform(boundaries, lambda x: to_json(x, MICROSECOND_TIMESTAMP_OPTIONS))
        ).first()[0]

    def _is_cut(self) -> Column:
        hashes = sorted({json.loads(boundary)["_series"] for boundary in self._cuts})
        return expr(f"{self._series_hash} IN ({', '.join(map(str, hashes))})")

    def _with_slice(self, df: DataFrame) -> DataFrame:
        """Add ``_slice``, the number of boundaries at or before each row of a split series.

        Uses a binary search in which each level is a projection that holds only its own boundaries
        and adds one bit. Do not filter on the result: predicate pushdown would double the size of
        the filter expression at each level.
        """
        slice_index = col("_slice")
        df = df.withColumns(
            {"_point": when(self._is_cut(), self._point), "_slice": lit(0)}
        )
        points_type = ArrayType(df.schema["_point"].dataType)
        for bit in reversed(range(len(self._cuts).bit_length())):
            level_json = ",".join(self._cuts[2**bit - 1 :: 2 ** (bit + 1)])
            boundary = get(
                from_json(
                    lit(f"[{level_json}]"), points_type, MICROSECOND_TIMESTAMP_OPTIONS
                ),
                slice_index,
            )
            next_bit = when(boundary <= col("_point"), 1).otherwise(0)
            df = df.withColumn("_slice", 2 * slice_index + next_bit)
        return df.drop("_point")

    def _carries(
        self,
        df: DataFrame,
        partition_keys: list[str],
        window_funcs: dict[str, WindowFunction],
    ) -> DataFrame:
        """Compute the values carried into each slice from the other slices of its series."""
        sort_key = struct(*self.order)
        sliced = self._with_slice(df.where(self._is_cut()))
        summaries = sliced.groupBy(*partition_keys).agg(
            *(
                func.slice_summary(sort_key).alias(name)
                for name, func in window_funcs.items()
            )
        )
        window = Window.partitionBy(*self.keys).orderBy("_slice")
        return summaries.select(
            *(col(name).alias(f"_carry_{name}") for name in partition_keys),
            *(
                f.across_slices(col(n), window).alias(f"_carry_{n}")
                for n, f in window_funcs.items()
            ),
        )


def assign_ids(
    df: DataFrame, order_by: Sequence[str], after: int, name: str
) -> DataFrame:
    """Add a column ``name`` of consecutive ids, starting at ``after + 1`` in ``order_by`` order."""
    numbered = OrderedSeries(df, [], order_by, min_slice_rows=2_000).annotate(
        df, **{name: series_row_number()}
    )
    return numbered.withColumn(name, col(name) + after)


def changes(
    series: OrderedSeries,
    df: DataFrame,
    state_columns: Sequence[str],
    **window_funcs: WindowFunction,
) -> DataFrame:
    """Return the first row of each series and every row where ``state_columns`` change.

    The ``before`` column holds the state and sort columns of the previous row.
    """
    annotated = series.annotate(
        df, before=previous_row(*state_columns, *series.order), **window_funcs
    )
    previous_state = struct(
        *(col("before")[name].alias(name) for name in state_columns)
    )
    return annotated.where(
        col("before").isNull() | (struct(*state_columns) != previous_state)
    )


def runs(
    series: OrderedSeries, df: DataFrame, state_columns: Sequence[str]
) -> DataFrame:
    """Collapse consecutive rows with equal ``state_columns`` (null-safe) into one row per run.

    The series must be ordered by one column. Each run has the keys, the state, ``run_first`` and
    ``run_last`` (that column in its first and last row), ``run_rows``, ``next_first`` (the start
    of the next run, if any) and ``before``, as in ``changes``.
    """
    (time_column,) = series.order
    run_starts = changes(
        series,
        df,
        state_columns,
        _place=series_row_number(),
        _length=total(lit(1)),
        _last=last_row(time_column),
    )
    with_next_run = series.annotate(
        run_starts, _next=next_row(time_column, "_place", "before")
    )
    next_run = col("_next")
    return with_next_run.select(
        *series.keys,
        *state_columns,
        col(time_column).alias("run_first"),
        coalesce(next_run["before"][time_column], col("_last")[time_column]).alias(
            "run_last"
        ),
        (coalesce(next_run["_place"], col("_length") + 1) - col("_place")).alias(
            "run_rows"
        ),
        next_run[time_column].alias("next_first"),
        "before",
    )
