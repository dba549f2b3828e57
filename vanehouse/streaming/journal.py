"""Exactly-once incremental table updates without streaming state.

A streaming query applies row-level transformations and appends its output to a *journal*, Spark's
built-in exactly-once file sink. After each interval, new micro-batches are committed to the target
table atomically with the journal offset. A failure between any two steps causes neither data loss
nor duplicates.

Progress is tracked by batch rather than by event or processing time, so late data is never dropped.
"""

import json
import logging
import math
import time
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from vanehouse.operators.rows import collect_distinct_dates
from vanehouse.sources.files import SINK_METADATA_DIR, ControlFiles
from vanehouse.sources.table import CommitMetadata, Table, TableVersion

# Reduces rows to one row per key, preserving the columns. It must be
# associative, because it is applied to both input rows and its own earlier results.
MergeFunction = Callable[[DataFrame, Sequence[str]], DataFrame]

_LOG_HEADER = "v1"
_log = logging.getLogger(__name__)


def add_up(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge rows by ``keys``, summing all other columns."""
    return rows.groupBy(*keys).agg(
        *(F.sum(c).alias(c) for c in rows.columns if c not in keys)
    )


@dataclass(frozen=True)
class PendingBatch:
    """The ``rows`` not yet in table version ``base``, and the offset to commit (``marks``)."""

    rows: DataFrame
    base: TableVersion
    marks: CommitMetadata


class Journal:
    """The file sink and checkpoint of one streaming query, stored under ``path``.

    Journals that commit to the same table must have distinct final path components.
    """

    def __init__(self, stream: DataFrame, path: str):
        self.schema = stream.schema
        self._stream = stream
        self._path = path
        self._mark = f"settled_{path.rsplit('/', 1)[-1]}"
        self._sink_log = ControlFiles(
            stream.sparkSession, f"{path}/entries/{SINK_METADATA_DIR}"
        )

    def writer(self) -> DataStreamWriter:
        """Return the stream writer for the journal's Parquet sink."""
        return self._stream.writeStream.format("parquet").options(
            path=f"{self._path}/entries", checkpointLocation=f"{self._path}/checkpoint"
        )

    def unsettled(
        self, table: Table, as_far_as: Table | None = None
    ) -> PendingBatch | None:
        """Return any completed batches not in ``table``, up to ``as_far_as``'s offset if given."""
        base = table.version()
        n_batches, n_bytes = base.marks.get(self._mark, (0, 0))
        entries, n_batches = self._entries_after(n_batches, n_bytes)
        end_offset = [n_batches, n_bytes + len(entries)]
        if as_far_as:
            end_offset = as_far_as.version().marks.get(self._mark, [0, 0])
        lines = entries[: end_offset[1] - n_bytes].split(b"\n")[1:]
        if not lines:
            return None
        files = [unquote(json.loads(line)["path"]) for line in lines]
        rows = self._stream.sparkSession.read.schema(self.schema).parquet(*files)
        return PendingBatch(rows, base, {self._mark: end_offset})

    def _entries_after(self, n_batches: int, n_bytes: int) -> tuple[bytes, int]:
        """Return sink log entries after the given batch and byte offsets, and the new batch count.

        The log has one file per batch, with one line per data file. Spark periodically writes a
        compact file that starts with all earlier entries. Those are skipped without being read.
        """
        entries = b""
        while True:
            filename, skip_bytes = str(n_batches), 0
            if not self._sink_log.exists(filename):
                compact_ids = [
                    int(f.split(".")[0]) for f in self._sink_log.names("*.compact")
                ]
                if max(compact_ids, default=-1) < n_batches:
                    return entries, n_batches
                n_batches = max(compact_ids)
                filename = f"{n_batches}.compact"
                skip_bytes = n_bytes + len(entries)
            new_entries = self._sink_log.read(
                filename, skip=len(_LOG_HEADER) + skip_bytes
            ).encode()
            if new_entries and not new_entries.startswith(b"\n{"):
                raise ValueError(
                    f"the log of {self._path} does not continue what was settled"
                )
            entries = entries + new_entries
            n_batches = n_batches + 1


class StreamJob:
    """Runs streaming queries, with a commit (``settle``) and hook (``after_each``) per interval."""

    def __init__(
        self,
        writers: Sequence[Callable[[], DataStreamWriter]],
        interval_seconds: float,
        commit_fn: Callable[[], object] = lambda: None,
        after_each: Callable[[], object] = lambda: None,
    ):
        self.interval_seconds = interval_seconds
        self._writers = writers
        self._settle = commit_fn
        self._after_each = after_each

    def catch_up(self) -> None:
        """Process all input since the last run, commit it together, and stop."""
        with self._started(availableNow=True) as queries:
            for query in queries:
                query.awaitTermination()
            self._end_interval()

    def run(self, seconds: float = math.inf) -> None:
        """Process and commit new input at every interval until ``seconds`` have elapsed.

        A failed commit is logged, and its batches are retried in the next interval.
        """
        deadline = time.monotonic() + seconds
        interval = f"{round(self.interval_seconds * 1000)} milliseconds"
        with self._started(processingTime=interval) as queries:
            terminated, timeout = False, self.interval_seconds / len(queries)
            while not terminated and time.monotonic() < deadline:
                terminated = any(query.awaitTermination(timeout) for query in queries)
                try:
                    self._end_interval()
                except Exception:
                    _log.exception("an interval failed, and is made up for in the next")

    @contextmanager
    def _started(self, **trigger: object) -> Iterator[list[StreamingQuery]]:
        # Commit pending batches from the previous run before processing new input.
        self._settle()
        queries = []
        try:
            for writer in self._writers:
                queries.append(writer().trigger(**trigger).start())
            yield queries
        finally:
            for query in queries:
                query.stop()

    def _end_interval(self) -> None:
        self._settle()
        self._after_each()


class IncrementalTableJob(StreamJob):
    """Incrementally merges a stream into a materialized ``table`` using ``merge_fn``.

    With ``dated_by``, each interval overwrites only the affected date partitions.
    """

    def __init__(
        self,
        stream: DataFrame,
        keys: Sequence[str],
        merge_fn: MergeFunction,
        path: str,
        interval_seconds: float,
        dated_by: str | None = None,
        after_each: Callable[[Table], object] = lambda table: None,
    ):
        self.journal = Journal(stream, f"{path}/journal")
        self.table = Table(
            stream.sparkSession,
            f"{path}/table",
            stream.schema,
            dated_by=dated_by,
            optional=True,
        )

        def merge_pending() -> None:
            if pending := self.journal.unsettled(self.table):
                days = (
                    collect_distinct_dates(pending.rows, dated_by) if dated_by else None
                )
                merged = merge_fn(
                    self.table.read(pending.base, days).unionByName(pending.rows), keys
                )
                self.table.replace(merged, pending.base, days=days, marks=pending.marks)

        callback = partial(after_each, self.table)
        super().__init__(
            [self.journal.writer], interval_seconds, merge_pending, callback
        )
