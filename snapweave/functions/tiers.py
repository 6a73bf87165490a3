"""Threshold-based classification of a metric into tiers."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from snapweave.functions import ColumnOrName, as_column


@dataclass(frozen=True)
class Tiers:
    """Tier labels and the thresholds that a metric must strictly exceed.

    ``otherwise`` is the label when no threshold is exceeded, and ``if_null`` the label for nulls.
    """

    above: dict[str, float]
    otherwise: str
    if_null: str | None = None

    @property
    def labels(self) -> tuple[str, ...]:
        """All distinct labels that ``classify_tier`` can return."""
        all_labels = [*self.above, self.otherwise, self.if_null]
        return tuple(dict.fromkeys(label for label in all_labels if label is not None))


def classify_tier(metric: ColumnOrName, tiers: Tiers) -> Column:
    """Return the label of the highest threshold that ``metric`` exceeds."""
    metric = as_column(metric)
    tier = F.when(metric.isNull(), F.lit(tiers.if_null).cast("string"))
    for label in sorted(tiers.above, key=tiers.above.get, reverse=True):
        tier = tier.when(metric > tiers.above[label], label)
    return tier.otherwise(tiers.otherwise)
