"""The data lake of raw documents, stored as plain date-partitioned files that any tool can read."""

import hashlib
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    isnull,
    lit,
    replace,
    substring_index,
    url_decode,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructField, StructType

from vanehouse.functions.json_text import MICROSECOND_TIMESTAMP_OPTIONS
from vanehouse.functions.times import time_literal
from vanehouse.operators.rows import (
    collect_distinct_dates,
    add_missing_columns,
    create_literal_df,
    union_all,
)
from vanehouse.schemas import INGESTED_DOCUMENTS, RESPONSES, STRING
from vanehouse.sources.files import (
    SINK_METADATA_DIR,
    ControlFiles,
    build_file_stream_reader,
)
from vanehouse.sources.table import Table, TableVersion

FORMAT_OPTIONS: Mapping[str, Mapping[str, str]] = {
    "parquet": {},
    "json": {**MICROSECOND_TIMESTAMP_OPTIONS, "mode": "FAILFAST"},
}

_FAILURES_SCHEMA = StructType(
    [
        *(field for field in RESPONSES if field.name != "body"),
        StructField("error_kind", STRING),
    ]
)
_NULL_DATE_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Lake:
    """Storage for documents, failed responses and run statistics under one directory.

    Rows are partitioned by ``run_date``, which is derived from ``execution_date``. The original
    ``execution_date`` value is preserved, even if it is null or not a valid date.

    Spark's file sink hides any files it did not write, so streams write under ``streamed`` and
    readers union both locations. They also include any external document paths in ``borrowed``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: str = "parquet",
        borrowed: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.file_format = file_format
        self._options = FORMAT_OPTIONS[file_format]
        self._borrowed = borrowed
        self._files = ControlFiles(spark, path)
        self._remnants = Table(
            spark, f"{path}/remnants", INGESTED_DOCUMENTS, optional=True
        )

    def create(self) -> None:
        """Initialize the lake so that it is readable before any documents are written."""
        self.append(create_literal_df(self.spark, INGESTED_DOCUMENTS))

    def working_copy(self, path: str) -> "Lake":
        """Create a shallow clone of the documents at the new ``path``, leaving this lake unchanged."""
        clone = Lake(self.spark, path, self.file_format, self._roots("documents"))
        clone._remnants.create_as_copy_of(self._remnants)
        return clone

    def append(self, documents_df: DataFrame) -> None:
        """Append whole documents without deduplicating them."""
        self._append(documents_df, "documents")

    def record_failures(self, failures_df: DataFrame) -> None:
        """Log responses that did not produce a document."""
        self._append(failures_df, "failures")

    def record_runs(self, run_stats_df: DataFrame) -> None:
        """Log the success and error counts of ingestion runs."""
        run_stats_df.write.mode("append").parquet(f"{self.path}/runs")

    def documents(self, schema: StructType | None = INGESTED_DOCUMENTS) -> DataFrame:
        """Read all documents. If ``schema`` is ``None``, Spark infers it from the files."""
        return self._documents(schema, self._remnants.version()).drop("_file")

    def failures(self) -> DataFrame:
        """Read the failed responses with their ``error_kind``."""
        return self._read("failures", _FAILURES_SCHEMA).drop("_file")

    def runs(self) -> DataFrame:
        """Read the logged ingestion run statistics."""
        return self.spark.read.parquet(f"{self.path}/runs")

    def summarise(self, summary: Table) -> DataFrame:
        """Incrementally refresh a ``LAKE_SUMMARY`` table and return the documents it now covers.

        The table stores a digest of each partition's file names, so only changed ones are scanned.
        """
        base_version = summary.version()
        remnants_version = self._remnants.version()
        documents_df = self._documents(INGESTED_DOCUMENTS, remnants_version).drop(
            "_file"
        )
        digests = _compute_digests_by_date(documents_df.inputFiles())
        old_digests = base_version.marks.get("digests", {})
        metadata = {
            "digests": digests,
            "removals": remnants_version.marks.get("removals", 0),
        }
        is_stale = lit(True)
        if base_version.marks.get("removals") == metadata["removals"]:
            changed_dates = [
                day
                for day in digests | old_digests
                if digests.get(day) != old_digests.get(day)
            ]
            is_stale = coalesce(
                col("run_date").cast(STRING), lit(_NULL_DATE_PARTITION)
            ).isin(changed_dates)
        if metadata != base_version.marks:
            max_ingestion_time = F.max("ingestion_timestamp").alias("newest")
            aggregates = count("*").alias("n_documents"), max_ingestion_time
            refreshed_df = (
                documents_df.where(is_stale)
                .groupBy("run_date", "city")
                .agg(*aggregates)
            )
            summary.replace(
                summary.read(base_version).where(~is_stale).union(refreshed_df),
                base_version,
                marks=metadata,
            )
        return documents_df

    def fetched_after(self, cutoff: datetime, summary: Table) -> DataFrame:
        """Return the documents fetched after ``cutoff``, using ``summary`` to prune partitions."""
        documents_df = self.summarise(summary)
        cutoff_col = time_literal(cutoff)
        run_dates = collect_distinct_dates(
            summary.read().where(col("newest") > cutoff_col), "run_date"
        )
        partition_filter = isnull("run_date") | col("run_date").isin(run_dates)
        return documents_df.where(
            partition_filter & (col("ingestion_timestamp") > cutoff_col)
        )

    def move_out(
        self, condition: Column, archive_fn: Callable[[DataFrame, list[date]], object]
    ) -> None:
        """Archive the documents that match ``condition``, then logically delete them.

        A single commit marks their files as *retired* and rewrites the other documents in those
        files to the *remnants* table. Readers skip retired files, which stay in place for their
        owner to delete. ``archive_fn`` receives the matching documents and their ingestion dates.
        """
        base_version = self._remnants.version()
        condition = condition.eqNullSafe(True)
        documents_df = self._documents(INGESTED_DOCUMENTS, base_version)
        file_col = col("_file")
        matched_df = documents_df.where(condition)
        ingestion_date = col("ingestion_timestamp").cast("date")
        aggregates = count("*"), collect_set(file_col), collect_set(ingestion_date)
        n_matched, matched_files, ingestion_dates = matched_df.agg(*aggregates).first()
        if n_matched:
            archive_fn(matched_df.select(*INGESTED_DOCUMENTS.names), ingestion_dates)
            existing_files = {
                _get_relative_path(path) for path in documents_df.inputFiles()
            }
            retired_files = sorted(
                existing_files.intersection(self.retired_files()).union(matched_files)
            )
            metadata = {
                "retired": retired_files,
                "removals": base_version.marks.get("removals", 0) + 1,
            }
            retained_df = documents_df.where(
                ~condition & (file_col.isNull() | file_col.isin(matched_files))
            )
            self._remnants.replace(retained_df, base_version, marks=metadata)

    def retired_files(self) -> list[str]:
        """Return the ``directory/name`` path of each logically deleted file that readers skip."""
        return self._remnants.version().marks.get("retired", [])

    def document_stream(self, **options: object) -> DataFrame:
        """Read the documents as a stream, passing ``options`` to Spark's file source."""
        for directory in ("documents", f"streamed/documents/{SINK_METADATA_DIR}"):
            self._files.make_folder(directory)
        reader = build_file_stream_reader(self.spark, INGESTED_DOCUMENTS).format(
            self.file_format
        )
        reader = reader.options(**self._options, **options, recursiveFileLookup=True)
        return union_all(map(reader.load, self._roots("documents")))

    def stream_writer(self, df: DataFrame, table_name: str) -> DataStreamWriter:
        """Build an exactly-once stream writer for the ``documents`` or ``failures`` table."""
        writer = (
            _with_run_date(df)
            .writeStream.format(self.file_format)
            .partitionBy("run_date")
        )
        return writer.options(
            **self._options,
            path=f"{self.path}/streamed/{table_name}",
            checkpointLocation=f"{self.path}/streamed/progress/{table_name}",
        )

    def _append(self, df: DataFrame, table_name: str) -> None:
        writer = (
            _with_run_date(df).write.format(self.file_format).options(**self._options)
        )
        writer.mode("append").partitionBy("run_date").save(f"{self.path}/{table_name}")

    def _roots(self, table_name: str) -> list[str]:
        """Return the table's root paths. If there are none, return the batch path so reads fail."""
        subdirs = filter(self._files.exists, (table_name, f"streamed/{table_name}"))
        managed_paths = [f"{self.path}/{subdir}" for subdir in subdirs]
        return [
            *managed_paths,
            *(self._borrowed if table_name == "documents" else ()),
        ] or [f"{self.path}/{table_name}"]

    def _read(self, table_name: str, schema: StructType | None) -> DataFrame:
        reader = self.spark.read.format(self.file_format).options(**self._options)
        file_path = url_decode(
            replace(col("_metadata.file_path"), lit("+"), lit("%2B"))
        )
        scans = [reader.load(root, schema=schema) for root in self._roots(table_name)]
        relative_path = substring_index(file_path, "/", -2)
        df = union_all(scan.withColumn("_file", relative_path) for scan in scans)
        with_run_date_df = add_missing_columns(df, {"run_date": lit(None)})
        return with_run_date_df.withColumn("run_date", col("run_date").cast("date"))

    def _documents(
        self, schema: StructType | None, remnants_version: TableVersion
    ) -> DataFrame:
        df = self._read("documents", schema)
        if not remnants_version.marks:
            return df
        retained_df = _with_run_date(self._remnants.read(remnants_version))
        retained_df = retained_df.select(
            *(name for name in retained_df.columns if name in df.columns)
        )
        return union_all(
            [
                df.where(~col("_file").isin(remnants_version.marks["retired"])),
                retained_df,
            ]
        )


def _with_run_date(df: DataFrame) -> DataFrame:
    return df.withColumn("run_date", col("execution_date").try_cast("date"))


def _get_relative_path(uri: str) -> str:
    return unquote("/".join(uri.split("/")[-2:]))


def _compute_digests_by_date(file_uris: Sequence[str]) -> dict[str, str]:
    digests = defaultdict(hashlib.sha256)
    for relative_path in sorted(map(_get_relative_path, file_uris)):
        directory = relative_path.partition("/")[0]
        day = (
            directory.removeprefix("run_date=")
            if directory.startswith("run_date=")
            else _NULL_DATE_PARTITION
        )
        digests[day].update(relative_path.encode())
    return {day: digest.hexdigest()[:32] for day, digest in digests.items()}
