"""Data-quality audits across the lake and the warehouse."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_size,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    size,
    struct,
    when,
)

from vanehouse.operators.flatten import (
    project_complete_documents,
    parse_times,
    project_documents,
    flatten_valid_hours,
)
from vanehouse.operators.joins import join_lookup
from vanehouse.operators.requests import summarize_locations
from vanehouse.operators.rows import union_all
from vanehouse.schemas import (
    COORDINATE,
    DOUBLE,
    FACT_KEY,
    HOURS_PER_DOCUMENT,
    INT,
    MEASURES,
)
from vanehouse.session import checkpoint_dataframe

# The minimum and maximum plausible value of each measure, slightly beyond the world records.
PLAUSIBLE_RANGES = {
    "temperature_2m": (-90, 60),
    "precipitation": (0, 400),
    "wind_speed_10m": (0, 350),
    "wind_direction_10m": (0, 360),
    "relative_humidity_2m": (0, 100),
    "pressure_msl": (860, 1090),
    "cloud_cover": (0, 100),
}


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their ``n_rows``. Keys containing a null are ignored."""
    counts = df.dropna(subset=list(keys)).groupBy(*keys).agg(count("*").alias("n_rows"))
    return counts.where(col("n_rows") > 1)


def find_orphan_keys(
    df: DataFrame, parent_df: DataFrame, key: str, *aggregates: Column
) -> DataFrame:
    """Return non-null keys missing from ``parent_df``, with ``n_rows`` and ``aggregates``."""
    counts = (
        df.dropna(subset=key).groupBy(key).agg(count("*").alias("n_rows"), *aggregates)
    )
    return counts.join(parent_df, key, "left_anti")


def document_defects(
    documents: DataFrame, expected_hours: int = HOURS_PER_DOCUMENT
) -> DataFrame:
    """Count the defects that cause missing records in each document, without exploding it."""
    n_positions = coalesce(array_size("observation_time"), lit(0))
    missing_arrays = [col(name).isNull() for name in MEASURES]
    length_mismatches = [
        (array_size(name) != n_positions).eqNullSafe(True) for name in MEASURES
    ]
    n_valid = size("valid_times")
    counts = (
        parse_times(project_documents(documents))
        .withColumn("valid_times", coalesce(array_compact("observation_time"), array()))
        .select(
            col("source_doc_id").alias("doc_id"),
            col("city_name").alias("city"),
            n_positions.alias("n_positions"),
            (n_positions - n_valid).alias("bad_times"),
            (n_valid - size(array_distinct("valid_times"))).alias("repeated_times"),
            sum(flag.cast(INT) for flag in missing_arrays).alias("missing_lists"),
            sum(flag.cast(INT) for flag in length_mismatches).alias("ragged_lists"),
        )
    )
    n_records = when(col("missing_lists") == 0, col("n_positions") - col("bad_times"))
    has_no_defects = greatest("bad_times", "repeated_times", "ragged_lists") == 0
    return counts.withColumn("n_records", n_records.otherwise(0)).withColumn(
        "sound", has_no_defects & (col("n_records") == expected_hours)
    )


def implausible_readings(
    facts: DataFrame, ranges: Mapping[str, tuple[float, float]] = PLAUSIBLE_RANGES
) -> DataFrame:
    """Return stored values that fit their column type but are outside the plausible range."""
    out_of_range = {
        name: ~col(name).between(*bounds) for name, bounds in ranges.items()
    }
    readings = [
        when(condition, col(name).cast(DOUBLE)).alias(name)
        for name, condition in out_of_range.items()
    ]
    return (
        facts.where(reduce(or_, out_of_range.values()))
        .unpivot(
            ["id", *FACT_KEY, "source_doc_id"], readings, "measure_name", "reading"
        )
        .dropna(subset="reading")
    )


def location_conflicts(locations: DataFrame, cities: DataFrame) -> DataFrame:
    """Return each ``conflict`` in the configured locations that would corrupt a city's facts.

    Facts are matched to cities by name. A name with multiple coordinates mixes their forecasts,
    coordinates with multiple names are stored twice, and a city whose coordinates differ from the
    dimension has its forecast shown at the wrong location.
    """
    coord_cols = ["latitude", "longitude"]
    entries = checkpoint_dataframe(summarize_locations(locations).where("complete"))
    by_name = entries.groupBy("city").agg(count("*").alias("n_places"))
    by_coords = entries.groupBy(*coord_cols).agg(count("*").alias("n_names"))
    stored_coords = cities.select(
        col("city_name").alias("city"), struct(*coord_cols).alias("stored")
    )
    joined = join_lookup(
        entries, by_name.join(stored_coords, "city", "left"), ["city"], coord_cols
    )
    joined = join_lookup(joined, by_coords, coord_cols, ["city"])

    configured_coords = struct(
        *(col(name).try_cast(COORDINATE).alias(name) for name in coord_cols)
    )
    conflicts = array(
        when(col("n_entries") > 1, "listed_twice"),
        when(col("n_places") > 1, "name_at_several_places"),
        when(col("n_names") > 1, "place_with_several_names"),
        when(configured_coords != col("stored"), "moved_from_dimension"),
    )
    return joined.select(
        "city", *coord_cols, explode(conflicts).alias("conflict")
    ).dropna()


def reconcile(documents: DataFrame, facts: DataFrame, cities: DataFrame) -> DataFrame:
    """Return lake and warehouse hour counts and the load state for each fetch of a known city."""
    loadable = (
        project_complete_documents(documents)
        .dropna(subset="ingestion_time")
        .drop(*MEASURES)
    )
    matched = join_lookup(
        loadable,
        cities.select("city_name", "city_id"),
        ["city_name"],
        ["source_doc_id"],
    )
    keys_with_source = union_all(
        [
            flatten_valid_hours(matched, lists=[]).select(
                *FACT_KEY, lit(True).alias("from_lake")
            ),
            facts.dropna(subset="city_id").select(
                *FACT_KEY, lit(False).alias("from_lake")
            ),
        ]
    )
    hours = keys_with_source.groupBy(*FACT_KEY).agg(
        bool_or("from_lake").alias("in_lake"),
        bool_or(~col("from_lake")).alias("stored"),
    )
    load_state = (
        when(col("lake_hours") == 0, "not_in_lake")
        .when(col("fact_hours") == 0, "not_loaded")
        .when(col("missing_hours") == 0, "complete")
        .otherwise("incomplete")
    )
    return (
        hours.groupBy("city_id", "ingestion_time")
        .agg(
            count_if("in_lake").alias("lake_hours"),
            count_if("stored").alias("fact_hours"),
            count_if(~col("stored")).alias("missing_hours"),
            count_if(~col("in_lake")).alias("extra_hours"),
        )
        .withColumn("load_state", load_state)
    )
