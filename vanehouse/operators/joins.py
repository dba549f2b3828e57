"""Skew-aware lookup joins for unevenly distributed join keys, such as cities."""

import math
import re
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from vanehouse.session import get_shuffle_partitions

USUAL_SALTS = 128
_LEAST_SHARE = 1e-3
_LEAST_SIGHTINGS = 2


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's broadcast threshold in bytes; negative if broadcasting is disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    amount, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(amount) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether the uncompressed size of ``df`` is within the broadcast threshold."""
    threshold = get_broadcast_threshold(df.sparkSession)
    size_bytes = F.sum(octet_length(to_json(struct("*"))))
    return threshold >= 0 and (df.agg(size_bytes).first()[0] or 0) <= threshold


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    null_safe: bool = False,
) -> DataFrame:
    """Join a large ``df`` to ``lookup`` without sending a hot key to a single task.

    Broadcasts the lookup if its measured size allows, and falls back to ``salted_join`` otherwise.
    Both sides may be evaluated twice, so checkpoint expensive inputs.
    """
    if not fits_broadcast(lookup):
        return salted_join(df, lookup, on, spread_by, how, null_safe)
    lookup, conditions = _prepare_lookup_join(lookup, on, null_safe)
    return df.join(broadcast(lookup), conditions, how).drop(
        *(f"_lookup_{key}" for key in on)
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    null_safe: bool = False,
) -> DataFrame:
    """Join ``df`` to a ``lookup`` of any size, salting hot keys to spread them across tasks.

    Lookup rows for hot keys are replicated once per salt. Rows in ``df`` are salted by hashing the
    ``spread_by`` columns, which should vary within a key. Each key gets enough salts that no bucket
    exceeds half an average partition. Key frequencies are estimated by sampling ``df``, which
    affects load balancing but never the result. ``how`` is inner, left, left_semi or left_anti.
    """
    lookup, conditions = _prepare_lookup_join(lookup, on, null_safe)
    left_keys = [col(key) for key in on]
    n_partitions = get_shuffle_partitions(df.sparkSession)
    min_salts = min(4 * n_partitions, USUAL_SALTS)
    tiers = defaultdict(list)
    for key_hash, share in _find_hot_keys(df, left_keys).items():
        tiers[
            max(min_salts, 2 ** math.ceil(math.log2(2 * share * n_partitions)))
        ].append(key_hash)

    def salt_count(key: Sequence[Column]) -> Column:
        # A stream cannot be sampled in advance, so all its keys are salted.
        count_expr = lit(min_salts if df.isStreaming else 1)
        for n_salts, hashes in tiers.items():
            count_expr = when(xxhash64(*key).isin(hashes), n_salts).otherwise(
                count_expr
            )
        return count_expr

    right_keys = [col(f"_lookup_{key}").try_cast(df.schema[key].dataType) for key in on]
    lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), salt_count(right_keys) - 1))
    )
    conditions.append(pmod(xxhash64(*spread_by), salt_count(left_keys)) == col("_salt"))
    return df.join(lookup, conditions, how).drop(
        "_salt", *(f"_lookup_{key}" for key in on)
    )


def _prepare_lookup_join(
    lookup: DataFrame, on: Sequence[str], null_safe: bool
) -> tuple[DataFrame, list[Column]]:
    """Return the lookup with prefixed join keys, and the corresponding join conditions."""
    key_pairs = [(col(key), col(f"_lookup_{key}")) for key in on]
    conditions = [a.eqNullSafe(b) if null_safe else a == b for a, b in key_pairs]
    return lookup.withColumnsRenamed({key: f"_lookup_{key}" for key in on}), conditions


def _find_hot_keys(df: DataFrame, key: Sequence[Column]) -> dict[int, float]:
    """Map the hash of each hot key to its estimated share of rows, for at most 1,000 keys.

    A key is hot if it would fill at least half an average shuffle partition.
    """
    if df.isStreaming:
        return {}
    min_share = max(0.5 / get_shuffle_partitions(df.sparkSession), _LEAST_SHARE)
    sampled_hashes = df.select(xxhash64(*key).alias("key")).sample(0.01, seed=1)
    # The rollup adds the sample total under a null key, which sorts first.
    key_counts = sampled_hashes.rollup("key").agg(count("*").alias("n"))
    top = key_counts.orderBy(desc("n"), "key").take(int(1 / min_share) + 1)
    hot_keys = (
        row for row in top[1:] if row.n >= max(min_share * top[0].n, _LEAST_SIGHTINGS)
    )
    return {row.key: row.n / top[0].n for row in hot_keys}
