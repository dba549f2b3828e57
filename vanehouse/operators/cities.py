"""Build new city dimension rows and resolve unmatched city names."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, when

from vanehouse.functions.names import double_encoded, normalize_name
from vanehouse.operators.constraints import CITY_RULES, accepted
from vanehouse.operators.rows import add_missing_columns, first_per_key
from vanehouse.operators.series import assign_ids
from vanehouse.operators.volumes import count_documents_by_city
from vanehouse.schemas import CITIES, LONG
from vanehouse.session import checkpoint_dataframe

# Used when the input has no region column.
DEFAULT_REGION = "Occitanie"


def apply_city_defaults(entries: DataFrame) -> DataFrame:
    """Add defaults for the columns that a plain location list omits."""
    defaults = {"region": lit(DEFAULT_REGION), "entry_id": lit(None).cast(LONG)}
    return add_missing_columns(entries, defaults)


def build_new_city_rows(
    entries: DataFrame, cities: DataFrame, order_cols: Sequence[str], last_id: int
) -> DataFrame:
    """Build dimension rows for valid entries whose name is not yet in ``cities``.

    Entries are deduplicated by name, keeping the first by ``order_cols``. IDs are assigned in the
    same order, starting after ``last_id``.
    """
    deduplicated = first_per_key(
        accepted(entries, CITY_RULES), ["city_name"], struct(*order_cols)
    )
    new_cities = checkpoint_dataframe(
        deduplicated.join(cities, "city_name", "left_anti")
    )
    with_ids = assign_ids(new_cities, [*order_cols, "city_name"], last_id, "city_id")
    return with_ids.select(*(col(field.name).cast(field.dataType) for field in CITIES))


def build_city_name_lookup(cities: DataFrame) -> DataFrame:
    """Map each ``city_name`` and its double-encoded form (flagged ``repaired``) to a city ID.

    If one city's name equals another's double-encoded name, the exact match takes precedence.
    """
    name_variants = array(
        struct(col("city_name"), lit(False).alias("repaired")),
        struct(
            double_encoded(col("city_name")).alias("city_name"),
            lit(True).alias("repaired"),
        ),
    )
    return first_per_key(
        cities.select("city_id", inline(name_variants)), ["city_name"], "repaired"
    )


def propose_name_repairs(documents: DataFrame, cities: DataFrame) -> DataFrame:
    """Suggest a match for each city name in the lake that is missing from the dimension.

    ``repair_kind`` is "encoding" for a double-encoded name, "spelling" for one that differs only in
    case, surrounding spaces or Unicode form (ties go to the lowest ID), and otherwise "unmatched".
    """
    match = struct("city_id", "city_name")
    unmatched = count_documents_by_city(documents.dropna(subset="city")).join(
        cities, col("city") == col("city_name"), "left_anti"
    )
    by_encoding = cities.select(
        double_encoded(col("city_name")).alias("city"), match.alias("encoding_match")
    )
    by_spelling = cities.groupBy(
        normalize_name(col("city_name")).alias("spelling")
    ).agg(F.min(match).alias("spelling_match"))
    repair_kind = (
        when(col("encoding_match").isNotNull(), "encoding")
        .when(col("spelling_match").isNotNull(), "spelling")
        .otherwise("unmatched")
    )
    return (
        unmatched.join(by_encoding, "city", "left")
        .withColumn("spelling", normalize_name(col("city")))
        .join(by_spelling, "spelling", "left")
        .withColumn("match", coalesce("encoding_match", "spelling_match"))
        .select("city", "n_documents", repair_kind.alias("repair_kind"), "match.*")
    )
