"""Volume metrics and error counters, updated incrementally without rescanning their sources."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, bool_or, coalesce, col, lit

from vanehouse.functions.times import SECONDS_PER_HOUR, floor_time, utc_now
from vanehouse.operators.flatten import hourly_list
from vanehouse.operators.gauges import lake_gauges, warehouse_gauges
from vanehouse.operators.polls import SOURCE_KEYS, merge_poll_counts, to_poll_counts
from vanehouse.operators.rows import collect_distinct_dates, union_all
from vanehouse.plans.cadence import METRICS_SECONDS
from vanehouse.plans.monitoring import take_snapshot
from vanehouse.schemas import LONG
from vanehouse.sources.metrics import MetricStore
from vanehouse.sources.table import Table
from vanehouse.sources.warehouse import Warehouse
from vanehouse.streaming.journal import Journal, IncrementalTableJob, StreamJob, add_up

_POLL_KEY = (*SOURCE_KEYS, "poll_time")


def gauge_stream(
    documents: DataFrame,
    staging: DataFrame,
    facts: DataFrame,
    cities: DataFrame,
    store: MetricStore,
    interval_seconds: float = METRICS_SECONDS,
) -> IncrementalTableJob:
    """Count the rows of three streams and append all volume gauges to the history each interval.

    The streams share one query and checkpoint, so snapshots are consistent across them. Streams do
    not reflect later row updates; to track promotions, use ``warehouse_gauge_stream``.
    """
    one = lit(1).cast(LONG)
    is_pending = col("processed").eqNullSafe(False).cast(LONG)
    increments = union_all(
        [
            documents.select("city", one.alias("n_documents")),
            facts.select("city_id", one.alias("fact_rows")),
            staging.select(
                one.alias("total_rows"), is_pending.alias("unprocessed_rows")
            ),
        ]
    )

    def write_snapshot(table: Table) -> None:
        counts = table.read().join(cities, "city_id", "left")
        store.append_snapshot(
            union_all([lake_gauges(counts), warehouse_gauges(counts)]), utc_now()
        )

    keys = ["city", "city_id"]
    path = f"{store.path}/levels"
    return IncrementalTableJob(
        increments, keys, add_up, path, interval_seconds, after_each=write_snapshot
    )


def warehouse_gauge_stream(
    documents: DataFrame,
    warehouse: Warehouse,
    store: MetricStore,
    interval_seconds: float = METRICS_SECONDS,
) -> IncrementalTableJob:
    """Count incoming documents and track warehouse commits, writing a snapshot each interval.

    Staging increases the backlog and promotion reduces it. If the warehouse is unreachable, its
    gauges keep their previous values and a failed poll is recorded.
    """

    def write_snapshot(table: Table) -> None:
        take_snapshot(table, table.create, warehouse, store, utc_now())

    increments = documents.select("city", lit(1).cast(LONG).alias("n_documents"))
    path = f"{store.path}/streamed_lake"
    return IncrementalTableJob(
        increments, ["city"], add_up, path, interval_seconds, after_each=write_snapshot
    )


def document_volume_stream(
    documents: DataFrame, path: str, interval_seconds: float = METRICS_SECONDS
) -> IncrementalTableJob:
    """Maintain document and forecast-hour counts per city and ingestion hour."""
    n_positions = coalesce(array_size(hourly_list("time")), lit(0)).cast(LONG)
    increments = documents.where(col("ingestion_timestamp").isNotNull()).select(
        "city",
        floor_time(col("ingestion_timestamp"), SECONDS_PER_HOUR).alias("hour_start"),
        lit(1).cast(LONG).alias("n_documents"),
        n_positions.alias("n_positions"),
        (n_positions == 0).cast(LONG).alias("empty_documents"),
    )
    keys = ["city", "hour_start"]
    return IncrementalTableJob(
        increments, keys, add_up, path, interval_seconds, dated_by="hour_start"
    )


class ErrorStatusStream(StreamJob):
    """Maintains each source's error counter and health status in a materialized ``table``.

    Counted poll keys are partitioned by date, and each interval reads only the partitions it needs.
    This detects duplicates however late they arrive, without unbounded streaming state.
    """

    def __init__(
        self, polls: DataFrame, path: str, interval_seconds: float = METRICS_SECONDS
    ):
        spark = polls.sparkSession
        schema = merge_poll_counts(to_poll_counts(polls)).schema
        self.table = Table(spark, f"{path}/table", schema, optional=True)
        self._journal = Journal(polls, f"{path}/journal")
        key_schema = polls.select(*_POLL_KEY).schema
        self._counted = Table(
            spark, f"{path}/counted", key_schema, dated_by="poll_time", optional=True
        )
        super().__init__(
            [self._journal.writer], interval_seconds, self._count_new_polls
        )

    def _count_new_polls(self) -> None:
        # Record keys only after the counters commit, so a crash cannot drop an uncounted poll.
        if committed := self._journal.unsettled(self._counted, as_far_as=self.table):
            poll_keys = self._uncounted(committed.rows).dropna(subset="poll_time")
            self._counted.append(poll_keys, committed.base, marks=committed.marks)
        if pending := self._journal.unsettled(self.table):
            increments = to_poll_counts(self._uncounted(pending.rows))
            counts = union_all([self.table.read(pending.base), increments])
            self.table.replace(
                merge_poll_counts(counts), pending.base, marks=pending.marks
            )

    def _uncounted(self, polls: DataFrame) -> DataFrame:
        deduplicated = polls.groupBy(*_POLL_KEY).agg(bool_or("ok").alias("ok"))
        counted_keys = self._counted.read(
            days=collect_distinct_dates(polls, "poll_time")
        )
        return deduplicated.join(counted_keys, list(_POLL_KEY), "left_anti")
