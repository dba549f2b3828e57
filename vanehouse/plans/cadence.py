"""Scheduling intervals and retry handling for recurring jobs."""

import itertools
import logging
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import datetime

from vanehouse.functions.times import utc_now

# Default polling, load and metrics collection intervals, and the retry delay, in seconds.
POLL_SECONDS = 10
LOAD_SECONDS = 20
METRICS_SECONDS = 15
RETRY_SECONDS = 5

_log = logging.getLogger(__name__)


def ticks(interval_seconds: float, count: int | None = None) -> Iterator[datetime]:
    """Yield the UTC time immediately and then every interval, ``count`` times or indefinitely.

    Ticks missed while the caller is still busy are skipped, with no catch-up.
    """
    start_time = time.monotonic()
    for tick in itertools.islice(itertools.count(), count):
        if tick:
            time.sleep(
                interval_seconds - (time.monotonic() - start_time) % interval_seconds
            )
        yield utc_now()


@dataclass(frozen=True)
class Run[Result]:
    """A single run of a recurring job, holding its ``result`` or the ``error`` it raised."""

    time: datetime
    result: Result | None = None
    error: Exception | None = None

    def unwrap(self) -> Result:
        """Return the result, or re-raise the error if the run failed."""
        if self.error:
            raise self.error
        return self.result


def run_periodically[Result](
    step: Callable[[datetime], Result],
    interval_seconds: float,
    count: int | None = None,
) -> Iterator[Run[Result]]:
    """Call ``step`` on every tick. Failed runs are logged and do not stop the schedule."""
    for now in ticks(interval_seconds, count):
        try:
            run = Run(now, result=step(now))
        except Exception as error:
            _log.exception("the run of %s failed", now)
            run = Run(now, error=error)
        yield run


def run_with_single_retry[Result](
    step: Callable[[], Result], delay_seconds: float = RETRY_SECONDS
) -> Result:
    """Run an idempotent step, retrying once after a delay if it fails."""
    try:
        return step()
    except Exception:
        _log.exception(
            "a step failed and will be tried again in %s seconds", delay_seconds
        )
        time.sleep(delay_seconds)
        return step()
