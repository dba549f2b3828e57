"""Warehouse maintenance jobs: fact backfill and staging compaction."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from vanehouse.operators.cities import build_city_name_lookup
from vanehouse.operators.joins import join_lookup
from vanehouse.operators.promotion import summarize_staged_cities
from vanehouse.operators.rows import sum_or_zero
from vanehouse.operators.staging import deduplicate_staging
from vanehouse.plans.loading import report_unknown_cities, unstored_facts
from vanehouse.session import checkpoint_dataframe
from vanehouse.sources.table import Batch
from vanehouse.sources.warehouse import Warehouse


@dataclass(frozen=True)
class BackfillResult:
    """The backfilled facts, each with a ``repaired`` flag, and the city names still unmatched."""

    inserted: Batch
    unknown_cities: Batch


@dataclass(frozen=True)
class CompactionResult:
    """The deduplicated staging rows, each with its original row count in ``n_copies``."""

    rows: DataFrame
    rows_kept: int
    rows_removed: int


def backfill_lost_facts(warehouse: Warehouse) -> BackfillResult:
    """Backfill facts for staging rows that were marked as processed but never inserted.

    This happens with late-arriving dimension rows and double-encoded city names.
    """
    base = warehouse.facts.version()
    processed_rows = warehouse.staging.read().where(col("processed"))
    city_lookup = checkpoint_dataframe(build_city_name_lookup(warehouse.cities.read()))
    resolved = join_lookup(processed_rows, city_lookup, ["city_name"], spread_by=["id"])
    city_summary = checkpoint_dataframe(summarize_staged_cities(processed_rows))
    missing_facts = unstored_facts(warehouse, base, city_summary, resolved)
    inserted = warehouse.facts.append(missing_facts, base, notes=["repaired"])
    return BackfillResult(
        inserted, report_unknown_cities(warehouse, city_summary, city_lookup)
    )


def compact_staging(warehouse: Warehouse) -> CompactionResult:
    """Deduplicate staging by key and ``processed`` flag. The next promotion inserts the same facts.

    Writes a new table version and leaves the previous version's files untouched.
    """
    table = warehouse.staging
    base = table.version()
    compacted = table.replace(
        deduplicate_staging(table.read(base)), base, notes=["n_copies"]
    )
    original_row_count = compacted.rows.agg(sum_or_zero("n_copies")).first()[0]
    return CompactionResult(
        compacted.rows, compacted.n_rows, original_row_count - compacted.n_rows
    )
