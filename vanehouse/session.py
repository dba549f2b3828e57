"""Helpers for the Spark session and its shared checkpoint directory.

The library works in any session: results do not depend on its time zone or on ANSI mode.
"""

import re
import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import lru_cache

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

_DEFAULTS = {
    # Long-running jobs would otherwise accumulate checkpoints indefinitely.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # One load compiles more than the default 100 classes, and the next load reuses them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column costs a second or two per load.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "vanehouse",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session tuned for recurring jobs. Other settings come from ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@lru_cache(maxsize=1)
def footer_session(spark: SparkSession) -> SparkSession:
    """Return a cloned session that reads counts and maxima from Parquet footers.

    Aggregate pushdown requires the DataSource V2 reader. Cloning leaves other queries unaffected.
    """
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    cloned_session.conf.set("spark.sql.sources.useV1SourceList", "")
    cloned_session.conf.set("spark.sql.parquet.aggregatePushdown", "true")
    return cloned_session


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver JVM."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_shared_dir(spark: SparkSession) -> str:
    """Return this application's subdirectory of ``spark.checkpoint.dir``, shared by all executors.

    Falls back to a temporary directory only if the setting is absent and the master is local.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if configured_dir is None and not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="vanehouse-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint_dataframe(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def written(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet and read them back. Use instead of ``checkpoint_dataframe`` in loops.

    A checkpoint inherits Spark's size estimate, which repeated self-joins inflate until query
    planning stalls. Reading from files resets the estimate to their actual size.
    """
    path = new_scratch_path(rows.sparkSession, "step")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def repartition_small_scan(df: DataFrame, key: str) -> DataFrame:
    """Repartition a file scan by a unique ``key`` if it would use fewer than half the cores.

    Documents compress so well that a partition of a few megabytes explodes into a million rows.
    Larger scans already have enough partitions and are returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    n_partitions = df.select(key).rdd.getNumPartitions()
    return df.repartition(parallelism, key) if 2 * n_partitions < parallelism else df


def run_concurrently[Result](
    spark: SparkSession, *steps: Callable[[], Result]
) -> list[Result]:
    """Run independent ``steps`` as concurrent Spark jobs. Wait for all before raising any error."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
