"""Line-level deduplication that removes boilerplate such as menus, footers and cookie notices.

A line's key is the line with surrounding whitespace trimmed and A-Z lowercased. A key that meets
the minimum length and document frequency is boilerplate: it is kept in the document with the
highest id and removed from all others.

``LineIndex`` stores the keys of a growing corpus as levelled sorted runs of 128-bit hashes. Each
batch is anti-joined against the existing runs with a sort-merge join, and only new entries are
written as a new run. Full levels are compacted into the next level. Everything runs in the JVM.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from itertools import count, pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    col,
    collect_set,
    dense_rank,
    desc,
    explode,
    length,
    lit,
    percentile_approx,
    posexplode,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from vanehouse.llm.columns import (
    WHITE_SPACE,
    indexes,
    let,
    lower_ascii,
    null_to_empty,
    text_hash,
    join_document_results,
)
from vanehouse.operators.joins import salted_join
from vanehouse.operators.rows import union_all
from vanehouse.session import new_scratch_path, get_shuffle_partitions, written
from vanehouse.sources.files import ControlFiles

_KEY_COLUMNS = ("high", "low")
_RUN_SCHEMA = "high BIGINT, low BIGINT, holders ARRAY<BIGINT>"


@dataclass(frozen=True)
class LineRule:
    """Boilerplate thresholds: minimum line length in code points and minimum document count."""

    min_length: int = 20
    min_documents: int = 3


class LineIndex:
    """An incremental index of line hashes, stored in a directory shared by all executors.

    A run has one row per key. Its ``holders`` column lists the top ``min_documents`` ids of the
    documents containing the key, in descending order. Merging ids is idempotent, unlike summing
    counts, so batches may overlap, arrive out of order and be retried after a failure.

    Runs are bucketed and sorted by key, so joins against them shuffle only the batch. Each change
    is committed atomically through a manifest. Files are never modified or deleted, and only one
    writer is supported at a time. An existing index keeps its bucket count and rejects a different
    rule.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rule: LineRule = LineRule(),
        runs_per_level: int = 4,
        n_buckets: int | None = None,
    ):
        if runs_per_level < 2:
            raise ValueError("a level must hold at least two runs")
        self.spark = spark
        self.path = path
        self.rule = rule
        self.runs_per_level = runs_per_level
        self._manifests = ControlFiles(spark, f"{path}/_manifests")
        self._version = next(
            n for n in count() if not self._manifests.exists(f"{n + 1}.json")
        )
        max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
        self.n_buckets = n_buckets or min(get_shuffle_partitions(spark), max_buckets)
        self.levels: dict[str, int] = {}
        if self._version:
            manifest = json.loads(self._manifests.read(f"{self._version}.json"))
            if manifest["rule"] != asdict(rule):
                raise ValueError(f"{path} was built with the rule {manifest['rule']}")
            self.n_buckets = manifest["n_buckets"]
            self.levels = manifest["levels"]

    def add(self, occurrences: DataFrame) -> None:
        """Add one batch of ``extract_line_occurrences`` output to the index."""
        entries = self._entries(occurrences)
        for run in self.levels:
            run_df = self._read_run(run).toDF("run_high", "run_low", "known")
            same_key = [col(name) == col(f"run_{name}") for name in _KEY_COLUMNS]
            entries = entries.join(
                run_df.hint("merge"), [*same_key, self._is_old()], "left_anti"
            )
        self._add_run(entries, level=0, replacing=[])
        self._compact()

    def boilerplate(self) -> DataFrame:
        """Return each boilerplate key with ``keeper``, the id of the document that retains it."""
        merged = self._merged(list(self.levels))
        frequent = merged.where(size("holders") == self.rule.min_documents)
        return frequent.select(*_KEY_COLUMNS, col("holders")[0].alias("keeper"))

    def _is_old(self) -> Column:
        """Check whether a batch's ``holders`` are redundant given a run's ``known`` ids."""
        is_boilerplate = size("known") == self.rule.min_documents
        same_max_id = col("known")[0] >= col("holders")[0]
        return (is_boilerplate & same_max_id) | (
            size(array_except("holders", "known")) == 0
        )

    def _compact(self) -> None:
        for level in count():
            runs = [run for run, run_level in self.levels.items() if run_level == level]
            if len(runs) < self.runs_per_level:
                return
            self._add_run(self._merged(runs), level + 1, replacing=runs)

    def _entries(self, occurrences: DataFrame) -> DataFrame:
        """Collect the top ``min_documents`` distinct document ids for each key.

        Spark also applies the rank limit before the shuffle, which prevents skew from hot keys.
        """
        rank_window = Window.partitionBy(*_KEY_COLUMNS).orderBy(desc("doc_id"))
        return (
            occurrences.select(*_KEY_COLUMNS, col("doc_id").cast("long"))
            .withColumn("rank", dense_rank().over(rank_window))
            .where(col("rank") <= self.rule.min_documents)
            .groupBy(*_KEY_COLUMNS)
            .agg(sort_array(collect_set("doc_id"), asc=False).alias("holders"))
        )

    def _merged(self, runs: list[str]) -> DataFrame:
        if not runs:
            return self.spark.range(0).selectExpr(
                "id AS high", "id AS low", "array(id) AS holders"
            )
        entries = union_all(map(self._read_run, runs))
        occurrences = entries.select(*_KEY_COLUMNS, explode("holders").alias("doc_id"))
        return self._entries(occurrences) if len(runs) > 1 else entries

    def _add_run(self, entries: DataFrame, level: int, replacing: list[str]) -> None:
        run = f"run-{uuid.uuid4().hex}"
        writer = entries.repartition(self.n_buckets, *_KEY_COLUMNS).write
        with self._passing_table() as table:
            bucketed_writer = writer.bucketBy(self.n_buckets, *_KEY_COLUMNS).sortBy(
                *_KEY_COLUMNS
            )
            bucketed_writer.saveAsTable(table, "parquet", path=f"{self.path}/{run}")
        levels = {name: n for name, n in self.levels.items() if name not in replacing}
        levels[run] = level
        manifest = {
            "rule": asdict(self.rule),
            "n_buckets": self.n_buckets,
            "levels": levels,
        }
        self._manifests.publish(f"{self._version + 1}.json", json.dumps(manifest))
        self._version, self.levels = self._version + 1, levels

    def _read_run(self, run: str) -> DataFrame:
        location = f"{self.path}/{run}".replace("\\", "\\\\").replace("'", "\\'")
        with self._passing_table() as table:
            self.spark.sql(
                f"CREATE TABLE {table} ({_RUN_SCHEMA}) USING parquet CLUSTERED BY (high, low) "
                f"SORTED BY (high, low) INTO {self.n_buckets} BUCKETS LOCATION '{location}'"
            )
            return self.spark.table(table).select("*")

    @contextmanager
    def _passing_table(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Bucketing requires a catalog table. Dropping an external table does not delete its files.
        """
        table = f"line_run_{uuid.uuid4().hex}"
        try:
            yield table
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table}")


def extract_line_occurrences(
    documents: DataFrame, rule: LineRule = LineRule()
) -> DataFrame:
    """Return the hash and position of each line that meets the minimum length.

    Rows with a null ``doc_id`` are skipped.
    """
    keys = transform(_split_lines(), lambda line: btrim(line, lit(WHITE_SPACE)))
    id_columns = ("doc_id", "text_hash", "line_number")
    return (
        documents.where(col("doc_id").isNotNull())
        .select("doc_id", text_hash(), "text")
        .select("doc_id", "text_hash", posexplode(keys).alias("line_number", "key"))
        .where(length("key") >= rule.min_length)
        .select(*id_columns, lower_ascii(col("key")).alias("key"))
        .select(
            *id_columns,
            *(xxhash64(lit(name), "key").alias(name) for name in _KEY_COLUMNS),
        )
    )


def strip_boilerplate(
    documents: DataFrame, occurrences: DataFrame, index: LineIndex
) -> DataFrame:
    """Remove from ``text`` the ``occurrences`` that the index flags as boilerplate.

    Adds ``n_lines``, the original line count, and ``n_dropped``, the number removed. A null or
    empty text counts as one empty line. A text is unchanged if no lines are removed, and becomes
    empty if all are.
    """
    lines_to_drop = (
        salted_join(
            occurrences, index.boilerplate(), _KEY_COLUMNS, spread_by=["doc_id"]
        )
        .where(col("doc_id") != col("keeper"))
        .groupBy("doc_id", "text_hash")
        .agg(collect_set("line_number").alias("line_numbers"))
    )

    def build_output_columns(result: Column) -> dict[str, Column]:
        dropped = result["line_numbers"]

        def rebuild_text(lines: Column) -> Column:
            retained_indexes = array_except(indexes(size(lines)), dropped)
            return array_join(transform(retained_indexes, lambda i: lines[i]), "\n")

        return {
            "text": when(dropped.isNull(), col("text")).otherwise(
                let(_split_lines(), rebuild_text)
            ),
            "n_lines": size(_split_lines()).cast("long"),
            "n_dropped": zeroifnull(array_size(dropped)).cast("long"),
        }

    return join_document_results(documents, lines_to_drop, build_output_columns)


def deduplicate_lines(
    documents: DataFrame, index: LineIndex | None = None, n_batches: int = 4
) -> DataFrame:
    """Add ``documents`` to ``index`` (a new one by default), then apply ``strip_boilerplate``.

    Rows that share a ``doc_id`` count as one document, and rows with a null id are unchanged.
    Documents are indexed in ``n_batches`` id ranges to bound the size of each shuffle. The highest
    ids are indexed first, so the anti-join discards later occurrences of boilerplate.

    All rows and other columns are preserved, so empty input gives empty output. Texts and lines are
    never truncated.
    """
    spark = documents.sparkSession
    index = index or LineIndex(spark, new_scratch_path(spark, "lines"))
    occurrences = written(extract_line_occurrences(documents, index.rule))
    quantiles = [step / n_batches for step in range(n_batches + 1)]
    bounds = occurrences.agg(percentile_approx("doc_id", quantiles)).first()[0] or []
    split_points = [None, *sorted(set(bounds[1:-1]), reverse=True), None]
    for upper, lower in pairwise(split_points):
        batch = (
            occurrences if upper is None else occurrences.where(col("doc_id") < upper)
        )
        index.add(batch if lower is None else batch.where(col("doc_id") >= lower))
    return strip_boilerplate(documents, occurrences, index)


def _split_lines() -> Column:
    return split(null_to_empty("text"), "\n")
