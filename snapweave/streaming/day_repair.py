"""Apply late-arriving hits to closed days as snapshot revisions.

Closed snapshots are immutable. Revisions are stored in a second table with the same daily
partitions, each with a marker file recording the cumulative late-hit count it reflects. Late hits
are append-only, so a partition is stale if its count differs, or if its marker is missing after an
interruption or a purge.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from datetime import date
from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapweave.functions.lifecycle import CHURNED, NEW
from snapweave.operators.activity import (
    ACTIVITY_DATE,
    DATES_ACTIVE,
    DateListModel,
    daily_activity,
)
from snapweave.operators.combine import union_all
from snapweave.operators.growth import with_lifecycle
from snapweave.operators.periods import period_range
from snapweave.operators.revisions import (
    KNOWN_FROM,
    KNOWN_UNTIL,
    snapshots_as_of,
    datelist_revisions,
)
from snapweave.parallel import run_concurrently
from snapweave.plans.web.activity import BROWSER_DATES
from snapweave.plans.web.inputs import (
    HIT,
    read_devices,
    exclude_purged_users,
    with_browser,
)
from snapweave.scratch import materialize
from snapweave.sources.snapshots import SnapshotTable
from snapweave.sources.warehouse import MissingPartition, Table, TableSpec, Warehouse
from snapweave.streaming import day_close

_USER_DATES = DateListModel((HIT.user,), day="date", newest_first=False)


def _revisions_table_spec(closed_spec: TableSpec) -> TableSpec:
    return replace(
        closed_spec,
        name=f"{closed_spec.name}_revisions",
        schema=f"{closed_spec.schema}, {KNOWN_FROM} date, {KNOWN_UNTIL} date",
        key=(*closed_spec.key, KNOWN_FROM),
    )


DATE_LIST_REVISIONS = _revisions_table_spec(day_close.CLOSED_DATE_LISTS)
LIFECYCLE_REVISIONS = _revisions_table_spec(day_close.CLOSED_LIFECYCLE)


@dataclass(frozen=True)
class RevisedTable:
    """``closed`` snapshots and their ``revisions``. ``derive`` builds rows from date lists."""

    closed: SnapshotTable
    revisions: Table
    model: DateListModel
    derive: Callable[[DataFrame], DataFrame] = lambda date_lists: date_lists

    def revise(
        self, late_activity: DataFrame, hits_by_day: Mapping[date, int], last_day: date
    ) -> None:
        """Overwrite the revision partitions from the first stale day through ``last_day``."""
        days = period_range(min([self.closed.origin(), *hits_by_day]), last_day)
        cumulative_hits = dict(
            zip(days, accumulate(hits_by_day.get(day, 0) for day in days))
        )
        markers = {
            day: self.revisions.partition_folder(day) / f"_late_{cumulative_hits[day]}"
            for day in days
        }
        if (
            first_stale_day := next(
                (day for day in days if not markers[day].exists()), None
            )
        ) is None:
            return
        stale_days = period_range(first_stale_day, last_day)
        snapshots = self.closed.read(
            *period_range(max(first_stale_day, self.closed.origin()), last_day)
        )
        revisions = datelist_revisions(
            snapshots, late_activity, self.model, first_stale_day, last_day
        )
        # Each revision of a day requires its own late hit, so the hit count bounds the row count.
        max_row_counts = {day: cumulative_hits[day] for day in stale_days}
        self.revisions.publish_sized(
            self.derive(revisions), max_row_counts, known_unique=True
        )
        for day in stale_days:
            markers[day].create()

    def read(self, *days: date, known_on: date | None = None) -> DataFrame:
        """Read snapshots for ``days`` (default: all) as of the ``known_on`` delivery, inclusive."""
        tables = self.closed, self.revisions
        dfs = (table.read_any(days) if days else table.read() for table in tables)
        return snapshots_as_of(*dfs, self.closed.spec.key, known_on)


class ClosedDays:
    """The date ``lists`` and ``lifecycle`` snapshots of the days that a stream has closed."""

    def __init__(self, tables: Warehouse):
        self._tables = tables
        date_lists = SnapshotTable(tables, day_close.CLOSED_DATE_LISTS)
        lifecycle = SnapshotTable(tables, day_close.CLOSED_LIFECYCLE)
        self.lists = RevisedTable(
            date_lists, tables.table(DATE_LIST_REVISIONS), BROWSER_DATES
        )
        self.lifecycle = RevisedTable(
            lifecycle, tables.table(LIFECYCLE_REVISIONS), _USER_DATES, with_lifecycle
        )

    def last_day(self) -> date:
        """Return the latest day loaded in both snapshot tables."""
        closed_tables = self.lists.closed, self.lifecycle.closed
        if any(table.origin() is None for table in closed_tables):
            raise MissingPartition("the stream has not closed and loaded any day yet")
        return min(table.periods()[-1] for table in closed_tables)

    def repair(self, devices: DataFrame) -> None:
        """Refresh the revisions from the quarantined late hits, without reading any other hits."""
        last_day = self.last_day()
        hits = self._tables.table(day_close.HITS_AFTER_CLOSE).read()
        enriched_hits = with_browser(hits, devices)
        aggs = {KNOWN_FROM: F.min(day_close.DELIVERY)}
        activity = materialize(
            daily_activity(enriched_hits, HIT.user, HIT.time, ["browser_type"], **aggs)
        )
        hits_by_day = dict(
            activity.rows.groupBy(ACTIVITY_DATE).agg(F.sum("n_events")).collect()
        )
        late_activity = exclude_purged_users(activity.rows, self._tables)
        targets = (self.lists, self.lifecycle)
        run_concurrently(
            hits.sparkSession,
            *(
                partial(table.revise, late_activity, hits_by_day, last_day)
                for table in targets
            ),
        )
        activity.discard()

    def report(self, known_on: date | None = None) -> DataFrame:
        """Return daily metrics as originally ``closed`` and as ``corrected`` by ``known_on``."""
        state, one = F.col("daily_active_state"), F.lit(1)

        def select_metrics(table: RevisedTable, **metrics: Column) -> list[DataFrame]:
            views = {
                "closed": table.closed.read(),
                "corrected": table.read(known_on=known_on),
            }
            return [
                df.select(
                    F.col(table.model.day).alias("date"),
                    *(
                        metric.cast("int").alias(f"{view}_{name}")
                        for name, metric in metrics.items()
                    ),
                )
                for view, df in views.items()
            ]

        date_list_metrics = select_metrics(
            self.lists, datelist_rows=one, listed_days=F.size(DATES_ACTIVE)
        )
        user_metrics = select_metrics(
            self.lifecycle,
            users=one,
            active_users=F.col("last_active_date") == F.col("date"),
            new_users=state == NEW,
            churned_users=state == CHURNED,
        )
        metrics_df = union_all([*date_list_metrics, *user_metrics]).where(
            F.col("date") <= self.last_day()
        )
        totals = (
            F.zeroifnull(F.sum(name)).alias(name) for name in metrics_df.columns[1:]
        )
        return metrics_df.groupBy("date").agg(*totals)


def closed_days_late_repair(
    spark: SparkSession,
    source_dir: str,
    *,
    known_on: date | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Apply late hits to closed days, and report the original and corrected metrics.

    Corrected metrics include deliveries through ``known_on``, or all deliveries by default. If the
    warehouse has no deliveries yet, the day-close stream is first run to completion.
    """
    tables = Warehouse(spark, warehouse)
    if tables.table(day_close.HIT_DELIVERIES).is_empty():
        day_close.stream_day_close_run(
            spark, source_dir, batches=1, warehouse=tables.folder.path
        )
    closed_days = ClosedDays(tables)
    closed_days.repair(read_devices(spark, source_dir))
    return closed_days.report(known_on)


JOBS = (closed_days_late_repair,)
