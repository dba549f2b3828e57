"""Promote staging rows to the fact table and audit the rows that are discarded."""

from dataclasses import dataclass
from datetime import date, datetime
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_set,
    count,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from vanehouse.functions.times import time_literal
from vanehouse.operators.joins import fits_broadcast, join_lookup
from vanehouse.operators.rows import first_per_key, union_all
from vanehouse.operators.series import OrderedSeries, first_row
from vanehouse.operators.staging import pending_rows, precedence
from vanehouse.operators.stretches import (
    HOUR_BUCKET_KEYS,
    build_hour_bitmasks,
    has_missing_hours,
)
from vanehouse.schemas import FACT_KEY, MEASURES


@dataclass(frozen=True)
class StagingBounds:
    """Minimum id, fetch time range and fetch dates of a staging batch.

    All fields are None or empty if the batch has no rows.
    """

    first_id: int | None
    first_fetch: datetime | None
    last_fetch: datetime | None
    days: list[date]

    @classmethod
    def of(cls, summary: DataFrame) -> Self:
        """Compute the bounds from the output of ``summarize_staged_cities``."""
        days = collect_set("day")
        bounds = F.min("first_id"), F.min("first_fetch"), F.max("last_fetch")
        return cls(*summary.agg(*bounds, days).first())

    def rivals(self, facts: DataFrame) -> DataFrame:
        """Filter facts to the fetch time range; only these can share a key with the batch."""
        if not self.days:
            return facts.limit(0)
        time_range = time_literal(self.first_fetch), time_literal(self.last_fetch)
        return facts.where(
            col("ingestion_time").between(*time_range) & isnotnull("city_id")
        )


def summarize_staged_cities(staged: DataFrame, by_stretch: bool = False) -> DataFrame:
    """Compute the row count, minimum id and fetch time range per ``city_name`` and fetch ``day``.

    With ``by_stretch``, group by fetch and hour bucket and add a bitmask of the staged ``hours``.
    """
    fetched_at = col("ingestion_time")
    day = fetched_at.cast("date")
    aggregates = count("*").alias("n_rows"), F.min("id").alias("first_id")
    if by_stretch:
        masks = build_hour_bitmasks(staged, "city_name", *aggregates)
        return masks.withColumns(
            {"day": day, "first_fetch": fetched_at, "last_fetch": fetched_at}
        )
    return staged.groupBy("city_name", day.alias("day")).agg(
        *aggregates,
        F.min(fetched_at).alias("first_fetch"),
        F.max(fetched_at).alias("last_fetch"),
    )


def resolve_city_ids(
    staged: DataFrame, cities: DataFrame, how: str = "inner"
) -> DataFrame:
    """Look up ``city_id`` by exact city name. An inner join drops rows with unknown names."""
    city_ids = cities.select("city_name", "city_id")
    return join_lookup(staged, city_ids, ["city_name"], spread_by=["id"], how=how)


def find_incomplete_fetches(
    summary: DataFrame, cities: DataFrame, facts: DataFrame
) -> DataFrame:
    """Return each known ``city_name`` and ``ingestion_time`` with staged hours not in ``facts``.

    ``summary`` is the output of ``summarize_staged_cities`` with ``by_stretch=True``.
    """
    staged_masks = resolve_city_ids(summary.withColumnRenamed("first_id", "id"), cities)
    stored_masks = build_hour_bitmasks(facts, "city_id").withColumnRenamed(
        "hours", "stored"
    )
    joined = staged_masks.join(stored_masks, ["city_id", *HOUR_BUCKET_KEYS], "left")
    is_incomplete = isnull("stored") | has_missing_hours("hours", "stored")
    return joined.where(is_incomplete).select("city_name", "ingestion_time").distinct()


def prefilter_by_fetches(staged: DataFrame, fetches: DataFrame) -> DataFrame:
    """Prefilter staged rows to those matching the materialized ``fetches``, without a shuffle.

    If ``fetches`` is too large to broadcast, return all rows and leave filtering to ``new_facts``.
    """
    if fetches.isEmpty():
        return staged.limit(0)
    if fits_broadcast(fetches):
        return staged.join(
            broadcast(fetches), _fetch_join_conditions(staged, fetches), "left_semi"
        )
    return staged


def _fetch_join_conditions(staged: DataFrame, fetches: DataFrame) -> list[Column]:
    return [staged[name].eqNullSafe(fetches[name]) for name in fetches.columns]


def dedupe_batch(resolved: DataFrame) -> DataFrame:
    """Deduplicate by fact key, keeping the first row by ``precedence`` even if it has nulls."""
    return first_per_key(resolved.drop("city_name"), FACT_KEY, precedence(resolved))


def new_facts(candidates: DataFrame, facts: DataFrame) -> DataFrame:
    """Return candidates whose key is not in ``facts``.

    An existing fact takes precedence even if its values differ.
    """
    return candidates.join(facts.select(*FACT_KEY), list(FACT_KEY), "left_anti")


def to_fact_rows(deduped: DataFrame, id_offset: int, now: datetime) -> DataFrame:
    """Assign fact ids and ``created_at``. Offsetting the unique staging ids avoids a sort."""
    return deduped.withColumns(
        {"id": col("id") + id_offset, "created_at": time_literal(now)}
    )


def facts_with_city(facts: DataFrame, cities: DataFrame) -> DataFrame:
    """Inner join facts to the city dimension to add the city's name, region and coordinates."""
    return join_lookup(facts, cities, ["city_id"], spread_by=["id"]).select(
        "id",
        "city_id",
        "city_name",
        "region",
        "latitude",
        "longitude",
        "observation_time",
        "ingestion_time",
        *MEASURES,
    )


def _with_retained_record(
    candidates: DataFrame, facts: DataFrame, *columns: str
) -> DataFrame:
    """Add ``holder``, the record retained for each pending row's key.

    This is the existing fact if there is one, otherwise the first pending row by precedence.
    """
    common_columns = [*FACT_KEY, "id", *columns]
    existing = StagingBounds.of(summarize_staged_cities(candidates)).rivals(facts)
    rank = precedence(candidates).alias("rank")
    combined = union_all(
        [
            existing.select(*common_columns, lit(False).alias("staged")),
            candidates.select(*common_columns, lit(True).alias("staged"), rank),
        ]
    )
    series = OrderedSeries(combined, FACT_KEY, ["staged", "rank"])
    return series.annotate(combined, holder=first_row("staged", "id", *columns)).where(
        "staged"
    )


def staging_outcomes(
    staging: DataFrame, facts: DataFrame, cities: DataFrame
) -> DataFrame:
    """Dry-run a promotion, returning each staging row's outcome and resulting processed flag."""
    resolved = resolve_city_ids(staging, cities, "left")
    is_pending = col("processed").eqNullSafe(False)
    is_candidate = is_pending & col("city_id").isNotNull()
    skipped = resolved.where(~is_candidate).select(
        "id",
        "city_id",
        when(is_pending, "unknown_city").otherwise("not_pending").alias("outcome"),
        when(col("processed").isNotNull(), True).alias("processed_after"),
    )
    outcome = (
        when(~col("holder.staged"), "already_stored")
        .when(col("holder.id") == col("id"), "inserted")
        .otherwise("duplicate")
    )
    candidates = _with_retained_record(resolved.where(is_candidate), facts).select(
        "id", "city_id", outcome.alias("outcome"), lit(True).alias("processed_after")
    )
    return union_all([skipped, candidates])


def discarded_conflicts(
    staging: DataFrame, facts: DataFrame, cities: DataFrame
) -> DataFrame:
    """Return each measure that differs between a pending row and the existing fact for its key."""
    pending = _with_retained_record(
        resolve_city_ids(pending_rows(staging), cities), facts, *MEASURES
    )
    comparisons = [
        struct(
            lit(name).alias("measure_name"),
            col("holder.id").alias("fact_id"),
            col("holder")[name].cast("decimal(12,2)").alias("stored_value"),
            col(name).cast("decimal(12,2)").alias("staged_value"),
        )
        for name in MEASURES
    ]
    return (
        pending.where(~col("holder.staged"))
        .select(col("id").alias("staging_id"), inline(array(*comparisons)))
        .where(~col("stored_value").eqNullSafe(col("staged_value")))
    )
