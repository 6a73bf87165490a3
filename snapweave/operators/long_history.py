"""Snapshots of wide activity bitmaps, a fixed-size alternative to date lists.

A snapshot has ``keys``, its ``as_of`` date and a ``bitmap`` for every key that was active before
that date. A key whose activity has all aged out is retained with an all-zero bitmap.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapweave.functions.wide_bitmaps import WideBitmap
from snapweave.operators.activity import ACTIVITY_DATE
from snapweave.operators.combine import Buckets, align_by_key
from snapweave.operators.periods import shift_period

AS_OF = "as_of"
BITMAP = "bitmap"


@dataclass(frozen=True)
class HistoryModel:
    keys: tuple[str, ...]
    layout: WideBitmap


def history_snapshot(
    activity: DataFrame, model: HistoryModel, as_of: date
) -> DataFrame:
    """Build the ``as_of`` snapshot from all earlier activity, which may contain duplicate days."""
    bitmap = model.layout.encode(ACTIVITY_DATE, F.lit(as_of))
    prior_activity = activity.where(F.col(ACTIVITY_DATE) < as_of)
    return prior_activity.groupBy(*model.keys).agg(
        F.lit(as_of).alias(AS_OF), bitmap.alias(BITMAP)
    )


def history_step(
    previous: DataFrame,
    activity: DataFrame,
    model: HistoryModel,
    as_of: date,
    buckets: Buckets | None = None,
) -> DataFrame:
    """Build the ``as_of`` snapshot incrementally from the previous day's snapshot and activity."""
    previous_day_activity = activity.where(
        F.col(ACTIVITY_DATE) == shift_period(as_of, -1)
    )
    aligned = align_by_key(
        model.keys,
        buckets,
        previous=previous.select(*model.keys, BITMAP),
        current=previous_day_activity.select(*model.keys, ACTIVITY_DATE),
    )
    bitmap = model.layout.advanced(
        F.col("previous")[BITMAP], F.col("current").isNotNull()
    )
    return aligned.select(*model.keys, F.lit(as_of).alias(AS_OF), bitmap.alias(BITMAP))
