"""Close days as a stream's event time advances, and load the snapshots for each closed day.

Hits arrive in daily *deliveries*. A day closes after the first delivery whose maximum event time
reaches the end of that day plus the watermark delay. Until then its counts are held as a window in
Spark's state store, to be emitted and evicted by the watermark. Hits for that day in subsequent
deliveries are late.

Spark drops late rows silently and does not guarantee to drop all of them. The days each delivery
closes are therefore logged before the stream reads it, and that log routes late rows to a separate
table before they reach the watermark. This also lets any number of whole deliveries share a
micro-batch. The stream reads only logged deliveries, so all new ones can be staged in one pass.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import replace
from datetime import date, timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapweave.functions import alias_columns
from snapweave.functions.lifecycle import CHURNED, NEW
from snapweave.functions.times import day_of
from snapweave.operators.activity import ACTIVITY_DATE
from snapweave.operators.combine import literal_rows, union_all
from snapweave.operators.periods import period_range
from snapweave.parallel import run_concurrently
from snapweave.plans.cumulative_tables import (
    DATE_LIST_OPERATORS,
    LIFECYCLE_OPERATORS,
    Loader,
)
from snapweave.plans.web.activity import BROWSER_DATES, USER_DEVICES_CUMULATED
from snapweave.plans.web.growth import USERS_GROWTH_ACCOUNTING
from snapweave.plans.web.inputs import (
    HIT,
    LATEST_DAY,
    ONE_DAY,
    dated,
    read_devices,
    read_hits,
    exclude_purged_users,
    with_browser,
)
from snapweave.sources.raw import SCHEMAS
from snapweave.sources.snapshots import SnapshotTable
from snapweave.sources.warehouse import ConstraintViolation, TableSpec
from snapweave.streaming.clock import CLOCK, StreamClock
from snapweave.streaming.runner import BATCHES, StreamRunner

DELIVERY = "delivery"

HIT_DELIVERIES = TableSpec(
    "hit_deliveries", f"{SCHEMAS['web_events']}, delivery date", (DELIVERY,)
)
HITS_AFTER_CLOSE = replace(HIT_DELIVERIES, name="hits_after_close")

CLOSED_ACTIVITY = TableSpec(
    "closed_browser_activity",
    "user_id bigint, browser_type string, n_events bigint, activity_date date",
    partition_by=(ACTIVITY_DATE,),
)

# These contain only on-time hits, so they are separate from the tables loaded by batch jobs.
CLOSED_DATE_LISTS = replace(
    USER_DEVICES_CUMULATED, name="closed_user_devices_cumulated"
)
CLOSED_LIFECYCLE = replace(
    USERS_GROWTH_ACCOUNTING, name="closed_users_growth_accounting"
)

_CLOSE_RECORD_SCHEMA = "delivery date, n_rows bigint, first_day date, closed_before date, closed_after date"
_CLOSE_LOG = TableSpec(
    "closings", f"{_CLOSE_RECORD_SCHEMA}, entry int", partition_by=("entry",)
)

_SECONDS_PER_DAY = 86_400


class DayCloseRecord(NamedTuple):
    """The last closed day before and after a delivery. A None delivery marks end of stream."""

    delivery: date | None
    n_rows: int
    first_day: date | None
    closed_before: date | None
    closed_after: date | None

    def closes(self, day: date) -> bool:
        return (self.closed_before or date.min) < day <= (self.closed_after or date.min)

    @property
    def has_late_hits(self) -> bool:
        return (self.first_day or date.max) <= (self.closed_before or date.min)


def _latest(*days: date | None) -> date | None:
    return max(filter(None, days), default=None)


class DayCloser:
    """Ingest deliveries and close days, resuming from the log and tables after any interruption."""

    def __init__(
        self, runner: StreamRunner, devices: DataFrame, delay: timedelta, last_day: date
    ):
        """Snapshots are never loaded past ``last_day``, regardless of client clock skew."""
        self._runner = runner
        self._clock = StreamClock(runner, delay)
        self._spark = devices.sparkSession
        self._devices = devices
        self._wait, self._last_day = delay, last_day
        self._deliveries = runner.tables.table(HIT_DELIVERIES)
        self._late = runner.tables.table(HITS_AFTER_CLOSE)
        self._activity = runner.tables.table(CLOSED_ACTIVITY)
        self._lists = SnapshotTable(runner.tables, CLOSED_DATE_LISTS)
        self._lifecycle = SnapshotTable(runner.tables, CLOSED_LIFECYCLE)
        self._log = runner.own_table(_CLOSE_LOG)
        self._closings = [
            DayCloseRecord(*row) for row in self._log.read().drop("entry").collect()
        ]

    @property
    def closed_through(self) -> date | None:
        return _latest(*(record.closed_after for record in self._closings))

    def take(self, hits: DataFrame, batches: int) -> None:
        """Ingest the new deliveries in ``hits``, using roughly ``batches`` micro-batches.

        Raises ``ConstraintViolation`` if a delivery has changed since ingestion or is out of order.
        """
        if batches < 1:
            raise ValueError("batches must be positive")
        if not (pending := self._new_closings(hits)):
            self._catch_up()
            return
        row_counts = {record.delivery: record.n_rows for record in pending}
        self._deliveries.publish_sized(
            hits.where(F.col(DELIVERY).isin(list(row_counts))), row_counts
        )
        batch_size = math.ceil(len(pending) / batches)
        for start in range(0, len(pending), batch_size):
            self._admit(pending[start : start + batch_size])
            self._catch_up()

    def finish(self) -> None:
        """End the stream by closing all remaining open days through ``last_day``."""
        if (
            closed_before := self.closed_through
        ) is None or closed_before < self._last_day:
            self._record([DayCloseRecord(None, 0, None, closed_before, self._last_day)])
            self._catch_up()

    def _new_closings(self, hits: DataFrame) -> list[DayCloseRecord]:
        event_time = F.when(F.col(HIT.user).isNotNull(), F.col(HIT.time))
        cutoff = day_of(F.max(event_time) - F.lit(self._wait)) - 1
        stats = (
            hits.groupBy(DELIVERY)
            .agg(F.count("*"), day_of(F.min(event_time)), cutoff)
            .collect()
        )
        ingested_counts = {
            record.delivery: record.n_rows
            for record in self._closings
            if record.delivery
        }
        records, closed_before = [], self.closed_through
        for delivery, n_rows, first_day, cutoff_day in sorted(stats):
            if delivery > max(ingested_counts, default=date.min):
                closed_after = _latest(closed_before, cutoff_day)
                records.append(
                    DayCloseRecord(
                        delivery, n_rows, first_day, closed_before, closed_after
                    )
                )
                closed_before = closed_after
            elif ingested_counts.get(delivery) != n_rows:
                raise ConstraintViolation(
                    f"delivery {delivery} has changed or is out of order"
                )
        return records

    def _admit(self, records: Sequence[DayCloseRecord]) -> None:
        """Quarantine late hits from staged deliveries, then log the deliveries for the stream."""
        delivery_dates = [record.delivery for record in records]
        dates_with_late_hits = [
            record.delivery for record in records if record.has_late_hits
        ]
        hits = self._deliveries.read(*delivery_dates).where(
            F.col(DELIVERY).isin(dates_with_late_hits)
        )
        self._late.publish(self._judged(hits, records, late=True), *delivery_dates)
        self._record(records)

    def _record(self, records: Sequence[DayCloseRecord]) -> None:
        entry_id = len(self._closings)
        log_df = literal_rows(self._spark, _CLOSE_RECORD_SCHEMA, records).coalesce(1)
        self._log.publish(log_df.withColumn("entry", F.lit(entry_id)), entry_id)
        self._closings += records

    def _judged(
        self, hits: DataFrame, records: Sequence[DayCloseRecord], late: bool
    ) -> DataFrame:
        """Return late or on-time hits. At one record per day, the log is safe to broadcast."""
        cutoffs = literal_rows(self._spark, _CLOSE_RECORD_SCHEMA, records).select(
            DELIVERY, "closed_before"
        )
        is_late = (F.col(ACTIVITY_DATE) <= F.col("closed_before")).eqNullSafe(True)
        return (
            dated(hits)
            .join(F.broadcast(cutoffs), DELIVERY, "left")
            .where(is_late == late)
        )

    def _catch_up(self) -> None:
        """Run the stream until every closed day is emitted, then load any missing snapshots."""
        logged_deliveries = [
            record.delivery for record in self._closings if record.delivery
        ]
        delivered_hits = self._runner.follow(self._deliveries, logged_deliveries)
        on_time_hits = self._judged(delivered_hits, self._closings, late=False)
        hits = with_browser(
            on_time_hits.select(HIT.user, HIT.time, "device_id"), self._devices
        )
        day = F.date_from_unix_date(
            (F.unix_seconds("window.start") / _SECONDS_PER_DAY).cast("int")
        )
        daily_counts = (
            self._clock.attach(hits, HIT.time)
            .groupBy(F.window(CLOCK, "1 day"), *BROWSER_DATES.keys)
            .agg(F.count("*").alias("n_events"))
            .withColumn(ACTIVITY_DATE, day)
        )
        closed_through = self.closed_through
        self._clock.run(
            daily_counts,
            lambda df, _: self._activity.publish(df),
            "append",
            closed_through,
        )
        if closed_through is not None:
            self._load_through(min(closed_through, self._last_day))

    def _load_through(self, last_day: date) -> None:
        browser_activity = exclude_purged_users(
            self._activity.read(), self._runner.tables
        )
        user_activity = browser_activity.select(HIT.user, ACTIVITY_DATE).distinct()

        def load_snapshots(loader: Loader) -> None:
            if loader.table.origin() is None:
                loader.complete(last_day)
            for day in period_range(loader.table.periods()[-1] + ONE_DAY, last_day):
                loader.advance(day)

        run_concurrently(
            self._spark,
            partial(
                load_snapshots,
                Loader(
                    self._lists, browser_activity, DATE_LIST_OPERATORS, BROWSER_DATES
                ),
            ),
            partial(
                load_snapshots,
                Loader(self._lifecycle, user_activity, LIFECYCLE_OPERATORS, HIT.user),
            ),
        )

    def report(self) -> DataFrame:
        """Return counts and the closing delivery per closed day, from the first day with a hit."""
        first_day = min(
            (record.first_day for record in self._closings if record.first_day),
            default=date.max,
        )
        days = period_range(
            first_day, min(self.closed_through or date.min, self._last_day)
        )
        closed_days = [
            (day, record.delivery)
            for day in days
            for record in self._closings
            if record.closes(day)
        ]

        def select_metrics(
            df: DataFrame, date_col: str, **metrics: Column
        ) -> DataFrame:
            return df.select(F.col(date_col).alias("date"), *alias_columns(metrics))

        one = F.lit(1)
        labels = {"new_users": NEW, "churned_users": CHURNED}
        state_flags = {
            name: F.when(F.col("daily_active_state") == label, 1)
            for name, label in labels.items()
        }
        metrics_df = union_all(
            [
                select_metrics(
                    self._activity.read(), ACTIVITY_DATE, on_time_hits=F.col("n_events")
                ),
                select_metrics(dated(self._late.read()), ACTIVITY_DATE, late_hits=one),
                select_metrics(
                    self._lists.read(), BROWSER_DATES.day, datelist_rows=one
                ),
                select_metrics(
                    self._lifecycle.read(), "date", growth_rows=one, **state_flags
                ),
            ]
        )
        metric_cols = metrics_df.columns[1:]
        totals = metrics_df.groupBy("date").agg(
            *(F.sum(name).alias(name) for name in metric_cols)
        )
        calendar = literal_rows(self._spark, "date date, closed_on date", closed_days)
        return calendar.join(totals, "date", "left").fillna(0, metric_cols)


def stream_day_close_run(
    spark: SparkSession,
    source_dir: str,
    *,
    first_delivery: date = date(2023, 1, 24),
    last_delivery: date | None = None,
    wait_hours: int = 24,
    last_day: date = LATEST_DAY,
    batches: int = BATCHES,
    warehouse: str | None = None,
) -> DataFrame:
    """Close days as event time advances, load their snapshots, and quarantine late hits.

    A delivery is the hits received on one day; ``first_delivery`` also includes all earlier hits.
    If ``last_delivery`` is set, the run pauses after that delivery. Otherwise the stream consumes
    all hits, and the remaining days through ``last_day`` close with a null ``closed_on``.
    """
    delivery = F.greatest(day_of("received_at"), F.lit(first_delivery))
    hits = read_hits(spark, source_dir).withColumn(DELIVERY, delivery)
    runner = StreamRunner(spark, "day_close", warehouse)
    devices = read_devices(spark, source_dir)
    closer = DayCloser(runner, devices, timedelta(hours=wait_hours), last_day)
    if last_delivery is None:
        closer.take(hits, batches)
        closer.finish()
    else:
        closer.take(hits.where(F.col(DELIVERY) <= last_delivery), batches)
    return closer.report()


JOBS = (stream_day_close_run,)
