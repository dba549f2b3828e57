"""Parquet tables with atomic writes.

Spark writes each batch to a new directory that is not yet visible to readers. A small manifest then
commits the next table version: its data directories and commit metadata (``marks``), such as the
maximum id or stream offsets. A failed job leaves the previous version intact, and data always stays
consistent with its metadata. Files are never modified or deleted.

Each table assumes a single writer at a time. Committing against a stale version fails.
"""

import hashlib
import itertools
import json
import logging
import math
import uuid
from collections import Counter, defaultdict
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from functools import cached_property

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from vanehouse.operators.rows import create_literal_df
from vanehouse.session import footer_session
from vanehouse.sources.files import ControlFiles

CommitMetadata = Mapping[str, object]

_WRITERS_PER_DAY = 8
_SMALL_FOLDER_ROWS = 1_000_000
_FOLDERS_PER_MERGE = 16

_log = logging.getLogger(__name__)


class MissingTableError(LookupError):
    """The table has never been created."""


class ConcurrentWriteError(RuntimeError):
    """Another writer committed first. This write had no effect; retry the job."""


@dataclass(frozen=True)
class DataDirectory:
    """The Parquet files of one batch, limited to one ``day`` in a date-partitioned table.

    The path is relative to the table unless the files are external (``borrowed``). Only the
    staging table uses ``promoted``.
    """

    path: str
    day: str | None = None
    n_rows: int | None = None
    batch: str | None = None
    borrowed: bool = False
    promoted: bool = False


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot. Version 0 means the table has not been created yet."""

    number: int = 0
    folders: tuple[DataDirectory, ...] = ()
    marks: CommitMetadata = field(default_factory=dict)
    schema: StructType | None = None


@dataclass(frozen=True)
class Batch:
    """The result of one write, with ``rows`` read back from the output files."""

    rows: DataFrame
    n_rows: int
    last_id: int | None
    folders: tuple[DataDirectory, ...]


class Table:
    """A versioned Parquet table at ``path``.

    ``dated_by`` names a non-null time column to partition by date, enabling partition pruning and
    partition overwrites. ``id_column`` names a surrogate key whose maximum is tracked in the commit
    metadata. An ``optional`` table reads as empty until its first write.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        *,
        dated_by: str | None = None,
        sorted_by: Sequence[str] = (),
        id_column: str | None = None,
        optional: bool = False,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.dated_by = dated_by
        self.sorted_by = sorted_by
        self.id_column = id_column
        self.optional = optional
        self._tallies: dict[tuple[DataDirectory, ...], Row] = {
            (): Row(n=0, last_id=None)
        }

    def version(self) -> TableVersion:
        """Return the latest version, using binary search over the contiguous version numbers."""
        low, high = 0, 1
        while self._versions.exists(f"{high}.json"):
            low, high = high, 2 * high
        while high - low > 1:
            mid = (low + high) // 2
            if self._versions.exists(f"{mid}.json"):
                low = mid
            else:
                high = mid
        return self._numbered(low) if low else TableVersion()

    def create(
        self,
        borrowed: Iterable[DataDirectory] = (),
        marks: CommitMetadata | None = None,
    ) -> None:
        """Create the table if it does not exist.

        With ``borrowed`` directories, it starts as a shallow clone of existing Parquet data. Files
        are immutable, so the clone references them instead of copying them.
        """
        if not self._versions.exists("1.json"):
            self.publish(
                TableVersion(), [replace(d, borrowed=True) for d in borrowed], marks
            )

    def create_as_copy_of(self, source: "Table") -> None:
        """Shallow-clone the latest version of ``source``; later writes to either are isolated."""
        version = source._existing(None)
        self.create(
            [replace(d, path=source._locate(d)) for d in version.folders], version.marks
        )

    def read(
        self, version: TableVersion | None = None, days: Collection[date] | None = None
    ) -> DataFrame:
        """Read the table, pruning partitions to ``days`` if given."""
        dirs = self._existing(version).folders
        if days is None:
            return self._scan(dirs)
        partitions = {day.isoformat() for day in days}
        df = self._scan(d for d in dirs if d.day is None or d.day in partitions)
        return df.where(col(self.dated_by).cast("date").isin(list(days)))

    def read_between(
        self, start_date: date = date.min, end_date: date = date.max
    ) -> DataFrame:
        """Read a date-partitioned table from ``start_date`` to ``end_date``, inclusive."""
        start = start_date.isoformat()
        end = end_date.isoformat()
        dirs = self._existing(None).folders
        df = self._scan(d for d in dirs if d.day is None or start <= d.day <= end)
        return df.where(
            f"date({self.dated_by}) BETWEEN DATE '{start}' AND DATE '{end}'"
        )

    def count(self, version: TableVersion | None = None) -> int:
        """Return the row count. Only external files need a scan, and its result is cached."""
        dirs = self._existing(version).folders
        dirs_without_stats = tuple(d for d in dirs if d.n_rows is None)
        known_count = sum(d.n_rows or 0 for d in dirs)
        return known_count + self._tally(dirs_without_stats).n

    def changes(
        self, previous_dirs: Collection[DataDirectory], version: TableVersion
    ) -> tuple[DataFrame, DataFrame] | None:
        """Return the rows added and removed between ``previous_dirs`` and ``version``.

        Return None if the removed rows cannot be read because their files no longer exist.
        """
        dirs = self._existing(version).folders
        removed = set(previous_dirs).difference(dirs)
        files = ControlFiles(self.spark, self.path)
        if not all(files.exists(d.path) for d in removed):
            return None
        return self._scan(set(dirs).difference(previous_dirs)), self._scan(removed)

    def last_id(self, version: TableVersion | None = None) -> int:
        """Return the id high-water mark, at least 0. Only a new clone requires a scan."""
        version = self._existing(version)
        if "last_id" in version.marks:
            return version.marks["last_id"]
        return max(self._tally(version.folders).last_id or 0, 0)

    def aggregate(
        self,
        *aggregates: Column,
        by: Sequence[Column] = (),
        version: TableVersion | None = None,
    ) -> list[Row]:
        """Collect aliased ``aggregates``, optionally grouped ``by`` low-cardinality columns.

        For a new clone, the same scan also computes and caches ``last_id``.
        """
        version = self._existing(version)
        grouped = self.read(version).groupBy(*by)
        if "last_id" in version.marks:
            return grouped.agg(*aggregates).collect()
        results = grouped.agg(*aggregates, *self._figures()).collect()
        self._tallies[version.folders] = _merge_write_stats(results)
        return results

    def append(
        self,
        df: DataFrame,
        base: TableVersion | None = None,
        *,
        name: str | None = None,
        marks: CommitMetadata | None = None,
        notes: Sequence[str] = (),
    ) -> Batch:
        """Append ``df``, which was derived from version ``base``.

        A ``name`` makes the append idempotent: if it was ever committed, the existing batch is
        returned, so retries are safe. ``notes`` lists extra columns to store, which appear in the
        returned batch but not in table reads.
        """
        base = base or self.version()
        if name and (committed := self._batch_named(name, base)):
            return Batch(
                self._scan(committed), sum(d.n_rows for d in committed), None, committed
            )
        batch = self._write(df, name, notes)
        if name and batch.folders:
            self._claims.publish(self._claims_on(name)[-1], str(base.number + 1))
        if batch.folders or marks or base.number == 0:
            self._commit(base, self._merge_small(base.folders), batch, marks)
        return batch

    def replace(
        self,
        df: DataFrame,
        base: TableVersion | None = None,
        *,
        days: Collection[date] | None = None,
        marks: CommitMetadata | None = None,
        notes: Sequence[str] = (),
    ) -> Batch:
        """Overwrite the whole table, or only the partitions for ``days``, with ``df``."""
        base = base or self.version()
        partitions = {day.isoformat() for day in days or ()}
        retained_dirs = (
            [] if days is None else [d for d in base.folders if d.day not in partitions]
        )
        if any(d.day is None for d in retained_dirs):
            raise ValueError(
                f"{self.path} is not laid out by day yet; compact it first"
            )
        batch = self._write(df, None, notes)
        if days is not None and any(d.day not in partitions for d in batch.folders):
            raise ValueError("some rows lie outside the days to replace")
        self._commit(base, retained_dirs, batch, marks)
        return batch

    def compact(self) -> None:
        """Rewrite partitions that span multiple batches, so readers open fewer files."""
        base = self._existing(None)
        dir_counts = Counter(d.day for d in base.folders)
        if dir_counts[None] > (0 if self.dated_by else 1):
            self.replace(self.read(base), base)
        elif fragmented_days := [
            date.fromisoformat(day) for day, n in dir_counts.items() if n > 1
        ]:
            self.replace(self.read(base, fragmented_days), base, days=fragmented_days)

    def publish(
        self,
        base: TableVersion,
        dirs: Iterable[DataDirectory],
        marks: CommitMetadata | None = None,
    ) -> None:
        """Commit ``dirs`` as the version after ``base``, merging ``marks`` into its metadata."""
        manifest = {
            "schema": self.schema.jsonValue(),
            "folders": [asdict(d) for d in dirs],
            "marks": {**base.marks, **(marks or {})},
        }
        try:
            self._versions.publish(f"{base.number + 1}.json", json.dumps(manifest))
        except FileExistsError as exc:
            raise ConcurrentWriteError(f"{self.path} changed during the write") from exc

    @cached_property
    def _versions(self) -> ControlFiles:
        return ControlFiles(self.spark, f"{self.path}/_versions")

    @cached_property
    def _claims(self) -> ControlFiles:
        return ControlFiles(self.spark, f"{self.path}/_names")

    def _numbered(self, number: int) -> TableVersion:
        manifest = json.loads(self._versions.read(f"{number}.json"))
        dirs = tuple(DataDirectory(**entry) for entry in manifest["folders"])
        return TableVersion(
            number, dirs, manifest["marks"], StructType.fromJson(manifest["schema"])
        )

    def _claims_on(self, name: str) -> list[str]:
        """List the files recording each attempt's target version, plus the next unused filename."""
        digest = hashlib.sha256(name.encode()).hexdigest()
        n_attempts = next(
            n for n in itertools.count() if not self._claims.exists(f"{digest}.{n}")
        )
        return [f"{digest}.{n}" for n in range(n_attempts + 1)]

    def _batch_named(self, name: str, base: TableVersion) -> tuple[DataDirectory, ...]:
        """Return the directories committed for a named batch, even if since compacted."""
        attempted = (
            int(self._claims.read(marker)) for marker in self._claims_on(name)[:-1]
        )
        for version in (
            base,
            *(self._numbered(n) for n in attempted if n <= base.number),
        ):
            if dirs := tuple(d for d in version.folders if d.batch == name):
                return dirs
        return ()

    def _existing(self, version: TableVersion | None) -> TableVersion:
        version = version or self.version()
        if version.number == 0 and not self.optional:
            raise MissingTableError(f"there is no table at {self.path}")
        return version

    def _locate(self, directory: DataDirectory) -> str:
        return directory.path if directory.borrowed else f"{self.path}/{directory.path}"

    def _scan(
        self, dirs: Iterable[DataDirectory], schema: StructType | None = None
    ) -> DataFrame:
        paths = [self._locate(d) for d in dirs]
        if not paths:
            return create_literal_df(self.spark, schema or self.schema)
        return self.spark.read.schema(schema or self.schema).parquet(*paths)

    def _figures(self) -> tuple[Column, Column]:
        last_id = F.max(self.id_column) if self.id_column else lit(None)
        return F.count("*").alias("n"), last_id.alias("last_id")

    def _tally(self, dirs: tuple[DataDirectory, ...]) -> Row:
        """Return the row count and maximum id of ``dirs``, cached because files are immutable."""
        if dirs not in self._tallies:
            self._tallies[dirs] = self._scan(dirs).agg(*self._figures()).first()
        return self._tallies[dirs]

    def _tally_written(
        self, path: str, schema: StructType, partition_by: Sequence[str]
    ) -> list[Row]:
        """Collect per-partition write statistics for ``path``, from Parquet footers if possible."""

        def collect_stats(spark: SparkSession) -> list[Row]:
            written_df = spark.read.schema(schema).parquet(path)
            return written_df.groupBy(*partition_by).agg(*self._figures()).collect()

        # Spark looks up statistics by position, which a nested column before the id would shift.
        if self.id_column in (None, schema.names[0]):
            try:
                return collect_stats(footer_session(self.spark))
            except (Py4JJavaError, PySparkException):
                _log.warning(
                    "the footers in %s gave no figures, so its rows are read", path
                )
        return collect_stats(self.spark)

    def _write(self, df: DataFrame, name: str | None, notes: Sequence[str]) -> Batch:
        """Write ``df`` to a new directory and compute batch statistics from the output files."""
        batch_dir = uuid.uuid4().hex
        df = df.select(*self.schema.names, *notes)
        stored_schema = StructType(
            [*self.schema, *(df.schema[column] for column in notes)]
        )
        partition_by = ["day"] if self.dated_by else []
        if self.dated_by:
            df = self._gathered_by_day(df)
        df.write.partitionBy(*partition_by).parquet(f"{self.path}/{batch_dir}")

        partition_stats = self._tally_written(
            f"{self.path}/{batch_dir}", df.schema, partition_by
        )
        nonempty_stats = sorted(row for row in partition_stats if row.n)
        counts = {
            row.day.isoformat() if partition_by else None: row.n
            for row in nonempty_stats
        }
        dirs = tuple(
            DataDirectory(
                f"{batch_dir}/day={day}" if day else batch_dir, day, n_rows, name
            )
            for day, n_rows in counts.items()
        )
        total = _merge_write_stats(nonempty_stats)
        return Batch(self._scan(dirs, stored_schema), total.n, total.last_id, dirs)

    def _gathered_by_day(self, df: DataFrame) -> DataFrame:
        """Rebalance by day and salt. AQE coalesces small partitions and splits skewed ones."""
        salt = pmod(xxhash64(*df.columns), lit(_WRITERS_PER_DAY))
        salted_df = df.withColumns(
            {"day": col(self.dated_by).cast("date"), "_share": salt}
        )
        rebalanced_df = salted_df.hint("rebalance", "day", "_share").drop("_share")
        return rebalanced_df.sortWithinPartitions("day", *self.sorted_by)

    def _merge_small(self, dirs: Sequence[DataDirectory]) -> list[DataDirectory]:
        """Compact small directories once enough accumulate in the same partition and size tier.

        Size-tiered compaction reduces thousands of daily appends to a few dozen directories while
        rewriting each row only a few times.
        """
        tiers = defaultdict(list)
        for d in dirs:
            if d.n_rows and d.n_rows < _SMALL_FOLDER_ROWS:
                tiers[d.day, int(math.log(d.n_rows, _FOLDERS_PER_MERGE))].append(d)
        to_compact = [
            d
            for tier in tiers.values()
            if len(tier) >= _FOLDERS_PER_MERGE
            for d in tier
        ]
        compacted = (
            self._write(self._scan(to_compact), None, ()).folders if to_compact else ()
        )
        return [*(d for d in dirs if d not in to_compact), *compacted]

    def _commit(
        self,
        base: TableVersion,
        retained_dirs: Sequence[DataDirectory],
        batch: Batch,
        marks: CommitMetadata | None,
    ) -> None:
        id_metadata = (
            {}
            if batch.last_id is None
            else {"last_id": max(batch.last_id, self.last_id(base))}
        )
        self.publish(
            base, [*retained_dirs, *batch.folders], {**id_metadata, **(marks or {})}
        )


def _merge_write_stats(stats: Sequence[Row]) -> Row:
    last_id = max(
        (row.last_id for row in stats if row.last_id is not None), default=None
    )
    return Row(n=sum(row.n for row in stats), last_id=last_id)
