"""Dashboard health metrics and their status thresholds."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import when

from vanehouse.functions.numbers import ratio
from vanehouse.schemas import HOURS_PER_DOCUMENT


@dataclass(frozen=True)
class StatusThresholds:
    """A ``base`` status colour and ``(threshold, colour)`` steps in ascending order."""

    base: str
    steps: tuple[tuple[float, str], ...]

    def colour(self, value: Column) -> Column:
        """Return the status colour for ``value``, or null if it is null."""
        colour = when(value.isNotNull(), self.base)
        for threshold, step_colour in self.steps:
            colour = when(value >= threshold, step_colour).otherwise(colour)
        return colour


# Alert thresholds: the processing ratio in percent, and the number of failed collections.
RATIO_THRESHOLDS = StatusThresholds("red", ((50, "yellow"), (80, "green")))
ERROR_THRESHOLDS = StatusThresholds("green", ((1, "yellow"), (5, "red")))


def completeness_pct(
    n_facts: Column, n_documents: Column, hours_per_document: int = HOURS_PER_DOCUMENT
) -> Column:
    """Return the uncapped percentage of expected facts stored; null if there are no documents."""
    return ratio(n_facts * 100, n_documents * hours_per_document)
