"""Report tables: derived results that are fully overwritten on each refresh."""

import uuid
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from vanehouse.session import run_concurrently
from vanehouse.sources.table import DataDirectory, Table


def publish_report(df: DataFrame, reports_dir: str, name: str) -> DataFrame:
    """Publish ``df`` as the latest version of the table ``name`` and read it back."""
    table = Table(df.sparkSession, f"{reports_dir}/{name}", df.schema)
    data_dir = uuid.uuid4().hex
    df.write.parquet(f"{table.path}/{data_dir}")
    table.publish(table.version(), [DataDirectory(data_dir)])
    return table.read()


def publish_reports(
    spark: SparkSession, reports_dir: str, **builders: Callable[[], DataFrame]
) -> dict[str, DataFrame]:
    """Build and publish independent tables concurrently, and return them keyed by name."""

    def build_and_publish(name: str) -> DataFrame:
        return publish_report(builders[name](), reports_dir, name)

    report_dfs = run_concurrently(
        spark, *(partial(build_and_publish, name) for name in builders)
    )
    return dict(zip(builders, report_dfs, strict=True))


def read_report(spark: SparkSession, reports_dir: str, name: str) -> DataFrame:
    """Read the latest version of the table ``name``, using the schema it was published with."""
    path = f"{reports_dir}/{name}"
    version = Table(spark, path, StructType()).version()
    return Table(spark, path, version.schema).read(version)
