"""Apply corrections to immutable snapshots through separately stored revisions.

A *revision* is a full snapshot row, corrected with late-arriving data. It is effective from
``known_from`` and superseded on ``known_until``, which is null for the current revision. This
allows point-in-time reads, so past reports can be reproduced.

Few rows are ever revised. Both operators select those with a Bloom filter, so the remaining
snapshot rows are scanned but not shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapweave.operators.activity import (
    ACTIVITY_DATE,
    DATES_ACTIVE,
    DateListModel,
    filter_up_to,
)
from snapweave.operators.bloom import BloomFilter
from snapweave.operators.combine import join_on, union_all
from snapweave.operators.sizing import repartition_by_size
from snapweave.operators.skew import repartition_for_fan_out
from snapweave.scratch import MaterializedResult, materialize

KNOWN_FROM = "known_from"
KNOWN_UNTIL = "known_until"


def _collect_late_arrivals(
    late_df: DataFrame, keys: Sequence[str]
) -> MaterializedResult:
    """Collect each key's late activity dates and their earliest ``known_from`` into ``_late``.

    The array has at most one entry per calendar day, which bounds its size.
    """
    first_seen_df = late_df.groupBy(*keys, ACTIVITY_DATE).agg(
        F.min(KNOWN_FROM).alias(KNOWN_FROM)
    )
    late_dates = F.collect_list(F.struct(ACTIVITY_DATE, KNOWN_FROM)).alias("_late")
    return materialize(first_seen_df.groupBy(*keys).agg(late_dates))


def _sized_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str, n_rows: int
) -> DataFrame:
    """Join about ``n_rows`` rows per side in partitions of bounded size, matching null keys.

    Keys are wrapped in a struct, whose null fields compare equal, so Spark shuffles the left side
    to match the right side's partitioning. A null-safe equality would instead reshuffle both sides
    into the session's shuffle partitions.
    """
    left, right = (df.withColumn("_key", F.struct(*join_keys)) for df in (left, right))
    return join_on(
        left,
        repartition_by_size(right.drop(*join_keys), ["_key"], n_rows),
        ["_key"],
        how,
    ).drop("_key")


def datelist_revisions(
    snapshots: DataFrame,
    late_df: DataFrame,
    model: DateListModel,
    start: date,
    end: date,
) -> DataFrame:
    """Build all date list revisions from ``start`` to ``end``. Triggers two jobs over ``late_df``.

    ``late_df`` has the keys, ``activity_date`` and ``known_from``, and may contain duplicates. A
    row gets one revision for each day on which a new activity date arrived. Keys missing from a
    snapshot still get revisions, and null is treated as a regular key value.
    """
    if start > end:
        raise ValueError(f"{start} is after {end}")
    join_keys = [*model.keys, model.day]
    snapshot_date = F.col(model.day)
    arrivals = _collect_late_arrivals(filter_up_to(late_df, end), model.keys)
    bloom_filter = BloomFilter.of(arrivals.rows, model.keys, arrivals.count)
    candidates_df = bloom_filter.candidates(
        snapshots.where(snapshot_date.between(start, end)).select(
            *join_keys, DATES_ACTIVE
        )
    )

    first_affected_date = F.greatest(F.array_min("_late")[ACTIVITY_DATE], F.lit(start))
    affected_dates = F.explode(F.sequence(first_affected_date, F.lit(end)))
    max_rows = arrivals.count * ((end - start).days + 1)
    affected_df = repartition_for_fan_out(
        arrivals.rows, model.keys, max_rows
    ).withColumn(model.day, affected_dates)
    existing_dates = F.coalesce(DATES_ACTIVE, F.array().cast("array<date>"))

    def is_new_date(arrival: Column) -> Column:
        return (arrival[ACTIVITY_DATE] <= snapshot_date) & ~F.array_contains(
            existing_dates, arrival[ACTIVITY_DATE]
        )

    known_arrivals = F.filter(
        "_late", lambda arrival: arrival[KNOWN_FROM] <= F.col(KNOWN_FROM)
    )
    revised_dates = F.sort_array(
        F.concat(existing_dates, known_arrivals[ACTIVITY_DATE]),
        asc=not model.newest_first,
    )
    known_until = F.get("_moments", F.col("_number") + 1)
    return (
        _sized_join(affected_df, candidates_df, join_keys, "left", max_rows)
        .withColumn("_late", F.filter("_late", is_new_date))
        .withColumn(
            "_moments", F.sort_array(F.array_distinct(F.col("_late")[KNOWN_FROM]))
        )
        .select("*", F.posexplode("_moments").alias("_number", KNOWN_FROM))
        .select(
            *join_keys,
            revised_dates.alias(DATES_ACTIVE),
            KNOWN_FROM,
            known_until.alias(KNOWN_UNTIL),
        )
    )


def is_effective_on(known_on: date | None) -> Column:
    """Return whether a revision is effective at the end of ``known_on``, or is current if None."""
    is_current = F.col(KNOWN_UNTIL).isNull()
    if known_on is None:
        return is_current
    return (F.col(KNOWN_FROM) <= known_on) & (
        is_current | (F.col(KNOWN_UNTIL) > known_on)
    )


def snapshots_as_of(
    snapshots: DataFrame,
    revisions: DataFrame,
    keys: Sequence[str],
    known_on: date | None = None,
) -> DataFrame:
    """Return ``snapshots`` with the revisions effective on ``known_on`` upserted by ``keys``."""
    effective_df = revisions.where(is_effective_on(known_on)).select(*snapshots.columns)
    if not (n_revisions := effective_df.count()):
        return snapshots
    bloom_filter = BloomFilter.of(effective_df, keys, n_revisions)
    candidates_df = bloom_filter.candidates(snapshots)
    false_positives_df = _sized_join(
        candidates_df, effective_df.select(*keys), keys, "left_anti", n_revisions
    )
    return union_all(
        [bloom_filter.strangers(snapshots), false_positives_df, effective_df]
    )
