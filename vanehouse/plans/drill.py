"""Simulate a warehouse outage to show how it would appear in dashboards and alerts."""

from datetime import datetime

from vanehouse.plans.loading import run_scheduled_loads
from vanehouse.plans.monitoring import run_scheduled_collection
from vanehouse.sources.lake import Lake
from vanehouse.sources.metrics import MetricStore
from vanehouse.sources.warehouse import Warehouse

_MINIMAL_DELAY_SECONDS = 0.001


class _InterruptibleConnection:
    """Warehouse proxy that raises ``ConnectionError`` while ``is_up`` is false."""

    def __init__(self, warehouse: Warehouse):
        self._warehouse, self.is_up = warehouse, True

    def __getattr__(self, name: str) -> object:
        if not self.is_up:
            raise ConnectionError("the warehouse is cut off for a rehearsal")
        return getattr(self._warehouse, name)


def simulate_outage(
    lake: Lake, warehouse: Warehouse, store: MetricStore
) -> list[datetime]:
    """Run scheduled loads and metrics collection through an outage, and return the snapshot times.

    Takes four snapshots: before the outage, during it after a failed load, after the next load's
    staging step, and after its promotion. The recovery load writes real data to the warehouse.
    """
    connection = _InterruptibleConnection(warehouse)
    snapshot_times = []
    collection_runs = run_scheduled_collection(
        lake, connection, store, _MINIMAL_DELAY_SECONDS
    )

    def collect_snapshot() -> None:
        run = next(collection_runs)
        run.unwrap()
        snapshot_times.append(run.time)

    load_runs = run_scheduled_loads(
        lake,
        connection,
        _MINIMAL_DELAY_SECONDS,
        retry_seconds=0,
        after_staging=collect_snapshot,
    )
    collect_snapshot()
    connection.is_up = False
    next(load_runs)
    collect_snapshot()
    connection.is_up = True
    next(load_runs).unwrap()
    collect_snapshot()
    return snapshot_times
