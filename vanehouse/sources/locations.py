"""Read and write the location configuration: UTF-8 files that each hold one JSON array."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    collect_list,
    concat,
    floor,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    to_json,
)

from vanehouse.operators.constraints import ConstraintError
from vanehouse.operators.requests import is_complete
from vanehouse.schemas import LOCATIONS
from vanehouse.session import checkpoint_dataframe


def read_locations(spark: SparkSession, path: str, strict: bool = False) -> DataFrame:
    """Read locations from a file or directory. If ``strict``, raise on an incomplete entry."""
    locations_df = spark.read.json(
        path, schema=LOCATIONS, multiLine=True, mode="FAILFAST"
    )
    if strict and (incomplete_row := locations_df.where(~is_complete()).first()):
        raise ConstraintError(
            f"incomplete location in {path}: {incomplete_row.asDict()}"
        )
    return locations_df


def write_locations(
    locations_df: DataFrame, path: str, entries_per_file: int = 50_000
) -> None:
    """Write locations to the new directory ``path``, one per line, omitting null values.

    A JSON array cannot be split between tasks, so each file holds a bounded number of entries.
    """
    row_id = monotonically_increasing_id()
    entries_df = locations_df.select(
        to_json(struct(*LOCATIONS.names), {"ignoreNullFields": "true"}).alias("entry"),
        floor(row_id / entries_per_file).alias("file"),
    )
    lines = array_join(sort_array(collect_list("entry")), ",\n  ")
    json_array = concat(lit("[\n  "), lines, lit("\n]"))
    # The generated IDs depend on row order, so checkpoint before shuffling on a key derived from them.
    files_df = (
        checkpoint_dataframe(entries_df).groupBy("file").agg(json_array.alias("text"))
    )
    files_df.select("text").write.option("maxRecordsPerFile", 1).text(path)
