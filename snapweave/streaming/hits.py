"""Page-hit tables partitioned by day. Each micro-batch reads only the partitions it affects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapweave.operators.activity import ACTIVITY_DATE, daily_activity
from snapweave.operators.combine import join_on
from snapweave.operators.periods import collect_distinct_days
from snapweave.operators.skew import lookup_join
from snapweave.operators.timeline import dedupe_events, aggregate_later_events
from snapweave.parallel import run_concurrently
from snapweave.plans.web.inputs import HIT, HOME, SIGNUP, dated, is_late
from snapweave.sources.raw import SCHEMAS
from snapweave.sources.warehouse import TableSpec
from snapweave.streaming.runner import BATCHES, StreamRunner
from snapweave.streaming.sinks import BATCH, AppendOnlyTable, UpsertTable

_EVENT_KEY = ("user_id", "url", "event_time")
_EVENT_SCHEMA = (
    "user_id bigint, url string, event_time timestamp_ntz, event_date date, batch int"
)

DISTINCT_HITS = TableSpec(
    "distinct_hits", _EVENT_SCHEMA, partition_by=("event_date", "batch")
)
FUNNEL_HITS = TableSpec(
    "funnel_hits", _EVENT_SCHEMA, partition_by=("event_date", "batch")
)

SIGNUP_CONVERSIONS = TableSpec(
    "signup_conversions",
    """
    user_id bigint, home_time timestamp_ntz, signup_time timestamp_ntz, later_signups bigint,
    version int
    """,
    partition_by=("version",),
)

_ACTIVITY_SCHEMA = """
    user_id bigint, activity_date date, n_events bigint,
    first_event_time timestamp_ntz, last_event_time timestamp_ntz
"""

CLOSED_ACTIVITY = TableSpec(
    "closed_daily_activity",
    _ACTIVITY_SCHEMA,
    partition_by=("activity_date",),
    key=("user_id", "activity_date"),
)

CLOSED_ACTIVITY_PARTS = TableSpec(
    "closed_daily_activity_parts",
    f"{_ACTIVITY_SCHEMA}, batch int",
    partition_by=("activity_date", "batch"),
)

LATE_HITS = TableSpec(
    "late_hits", f"{SCHEMAS['web_events']}, batch int", partition_by=("batch",)
)


def stream_hits(runner: StreamRunner, source_dir: str, batches: int) -> DataFrame:
    """Read page hits as a stream."""
    return runner.read(source_dir, "web_events", batches, arrival="received_at")


def stream_event_dedupe(
    spark: SparkSession,
    source_dir: str,
    *,
    batches: int = BATCHES,
    warehouse: str | None = None,
) -> DataFrame:
    """Maintain a deduplicated table of user hits, no matter how far apart duplicates arrive."""
    runner = StreamRunner(spark, "event_dedupe", warehouse)
    hits_table = AppendOnlyTable(runner.tables.table(DISTINCT_HITS))

    def append_new_hits(hits: DataFrame, batch_id: int) -> None:
        existing_hits = hits_table.read(
            [None, *collect_distinct_days(dated(hits), ACTIVITY_DATE)], before=batch_id
        )
        new_hits = join_on(
            dedupe_events(hits, HIT),
            existing_hits,
            _EVENT_KEY,
            "left_anti",
            match_nulls=True,
        )
        hits_table.append(new_hits, batch_id)

    runner.run(stream_hits(runner, source_dir, batches), append_new_hits)
    return hits_table.read()


def stream_daily_activity(
    spark: SparkSession,
    source_dir: str,
    *,
    batches: int = BATCHES,
    warehouse: str | None = None,
) -> DataFrame:
    """Maintain daily user activity. Hits received after their day are quarantined for repair."""
    runner = StreamRunner(spark, "daily_activity", warehouse)
    partial_aggs = AppendOnlyTable(runner.tables.table(CLOSED_ACTIVITY_PARTS))
    activity_table = runner.tables.table(CLOSED_ACTIVITY)
    late_hits_table = runner.tables.table(LATE_HITS)
    time_agg_fns = {"first_event_time": F.min, "last_event_time": F.max}

    def update_daily_activity(hits: DataFrame, batch_id: int) -> None:
        time_aggs = {name: agg_fn(HIT.time) for name, agg_fn in time_agg_fns.items()}
        if days := partial_aggs.append(
            daily_activity(hits, HIT.user, HIT.time, **time_aggs), batch_id
        ):
            totals = (
                agg_fn(name).alias(name)
                for name, agg_fn in {"n_events": F.sum, **time_agg_fns}.items()
            )
            activity_table.publish(
                partial_aggs.read(days).groupBy(HIT.user, ACTIVITY_DATE).agg(*totals),
                *days,
            )

    def process_batch(hits: DataFrame, batch_id: int) -> None:
        late_hits = hits.where(is_late()).withColumn(BATCH, F.lit(batch_id))
        run_concurrently(
            spark,
            lambda: late_hits_table.publish(late_hits, batch_id),
            lambda: update_daily_activity(hits.where(~is_late()), batch_id),
        )

    runner.run(dated(stream_hits(runner, source_dir, batches)), process_batch)
    return activity_table.read()


def find_conversions(
    events: DataFrame, source_step: str, target_step: str
) -> DataFrame:
    """Find distinct ``source_step`` events followed by ``target_step`` on the same day.

    Each row includes the time of the first later target event and the count of such events.
    """
    is_target = F.col(HIT.step) == target_step
    with_later_targets = aggregate_later_events(
        events,
        HIT,
        signup_time=(F.min, F.when(is_target, F.col(HIT.time))),
        later_signups=(F.sum, is_target.cast("int")),
    )
    conversions = with_later_targets.where(
        (F.col(HIT.step) == source_step) & (F.col("later_signups") > 0)
    )
    return conversions.select(
        HIT.user, F.col(HIT.time).alias("home_time"), "signup_time", "later_signups"
    )


def stream_signup_conversions(
    spark: SparkSession,
    source_dir: str,
    *,
    batches: int = BATCHES,
    warehouse: str | None = None,
) -> DataFrame:
    """Match home-page hits to later same-day signup hits, regardless of arrival order.

    A stream-stream join would emit every matching pair. Instead, each micro-batch recomputes the
    user-days it affects. A conversion can be updated but never deleted, so upserts are sufficient.
    """
    runner = StreamRunner(spark, "signup_conversions", warehouse)
    hits_table = AppendOnlyTable(runner.tables.table(FUNNEL_HITS))
    conversions_table = UpsertTable(
        runner.tables.table(SIGNUP_CONVERSIONS), ["user_id", "home_time"]
    )

    def upsert_conversions(hits: DataFrame, batch_id: int) -> None:
        days = hits_table.append(dedupe_events(hits, HIT), batch_id)
        user_days = hits.select(
            HIT.user, F.col(ACTIVITY_DATE).alias(HIT.day)
        ).distinct()
        affected_hits = lookup_join(
            hits_table.read(days), user_days, HIT.user_day, "left_semi"
        )
        conversions_table.upsert(
            find_conversions(affected_hits, HOME, SIGNUP), batch_id
        )

    hits = dated(stream_hits(runner, source_dir, batches))
    runner.run(hits.where(F.col(HIT.step).isin(HOME, SIGNUP)), upsert_conversions)
    return conversions_table.read()


JOBS = (stream_event_dedupe, stream_daily_activity, stream_signup_conversions)
