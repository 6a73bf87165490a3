"""Tests for funnels, sessions and dashboards, including a bot with too many pairs to enumerate."""

from __future__ import annotations

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from snapweave.operators.dashboard import cube, rollup, together_and_alone
from snapweave.operators.funnel import funnel_conversion, funnel_depths
from snapweave.operators.sequences import step_pairs
from snapweave.operators.sessions import sessionize
from snapweave.operators.sketches import frequent_values
from snapweave.plans.web.devices import hits_by_device
from snapweave.plans.web.inputs import DEVICE_COLUMNS, HIT
from snapweave.settings import ROWS_PER_PART
from snapweave.sources.raw import SCHEMAS
from tests.compare import collect_sorted
from tests.tables import make_df, hit


def _hits(spark, rows):
    return make_df(spark, SCHEMAS["web_events"], rows)


def _day(user_id: int | None, *visits: str):
    """Build one day of hits for a user from "<time> <url>" strings."""
    return [
        hit(user_id, f"2023-01-01 {time}", url) for time, url in map(str.split, visits)
    ]


def test_conversion_counts_pairs_and_users(either_spark):
    events = _hits(
        either_spark,
        [
            *_day(1, "10:00 /", "10:00 /", "10:05 /about", "10:10 /signup"),
            *_day(2, "11:00 /", "11:05 /about"),
            hit(2, "2023-01-02 00:00", "/signup"),
            *_day(3, "12:00 /", "12:00 /signup"),
            *_day(None, "13:00 /", "13:05 /signup"),
        ],
    )
    homepage_row = ("/", 3, 1, 100 / 3)
    assert collect_sorted(funnel_conversion(events, HIT, "/signup")) == [
        homepage_row,
        ("/about", 1, 1, 100),
    ]
    assert collect_sorted(funnel_conversion(events, HIT, "/signup", min_pairs=1)) == [
        homepage_row
    ]


def test_pair_counts_are_exact_for_high_volume_bot(spark):
    hits_per_url = 300_000
    events = spark.range(2 * hits_per_url).select(
        F.lit(1).alias("user_id"),
        F.when(F.col("id") % 2 == 0, "/").otherwise("/signup").alias("url"),
        F.expr("TIMESTAMP_NTZ '2023-01-01' + id * INTERVAL '0.1' SECOND").alias(
            "event_time"
        ),
    )
    same_url_pairs = hits_per_url * (hits_per_url - 1) // 2
    report = collect_sorted(funnel_conversion(events, HIT, "/signup"), "url", "n_pairs")
    assert report == [
        ("/", 2 * same_url_pairs + hits_per_url),
        ("/signup", 2 * same_url_pairs),
    ]
    assert collect_sorted(step_pairs(events, HIT), "url", "dest_url", "n_pairs") == [
        ("/", "/", same_url_pairs),
        ("/", "/signup", same_url_pairs + hits_per_url),
        ("/signup", "/", same_url_pairs),
        ("/signup", "/signup", same_url_pairs),
    ]


def test_step_pairs_with_partitions_smaller_than_tiles(spark):
    session = spark.newSession()
    session.conf.set(ROWS_PER_PART.name, 1)
    events = _hits(session, _day(1, "10:00 a", "10:01 b", "11:00 b"))
    pairs = collect_sorted(step_pairs(events, HIT), "url", "dest_url", "n_pairs")
    assert pairs == [("a", "b", 2), ("b", "b", 1)]


def test_funnel_steps_require_increasing_timestamps_and_allow_repeated_pages(spark):
    events = [
        *_day(1, "01:00 a", "02:00 x", "03:00 b", "04:00 a"),
        *_day(2, "01:00 a", "01:00 b"),
        *_day(3, "01:00 b"),
        *_day(4, "01:00:00 b", "01:00:01 a", "01:00:02 b", "01:00:02 a"),
    ]
    depths = funnel_depths(_hits(spark, events), HIT, ["a", "b", "a"])
    assert collect_sorted(depths, "user_id", "depth") == [
        (1, 3),
        (2, 1),
        (3, 0),
        (4, 2),
    ]


def test_session_continues_at_exact_timeout_and_across_midnight(spark):
    times = ["01 23:15", "01 23:45", "02 00:15", "02 00:45:00.000001"]
    urls = [None, "/", "/signup", "/signup"]
    events = _hits(
        spark, [hit(1, f"2023-01-{time}", url) for time, url in zip(times, urls)]
    )
    sessions = sessionize(events, HIT, timedelta(minutes=30), "/signup")
    columns = ["session_number", "first_step", "n_events", "converted"]
    assert collect_sorted(sessions, *columns) == [
        (0, None, 3, True),
        (1, "/signup", 1, False),
    ]


@pytest.mark.parametrize(
    ("grains", "rows"), [(together_and_alone, 7), (rollup, 7), (cube, 14)]
)
def test_every_grain_has_the_same_total(spark, grains, rows):
    device_rows = [(1, "iOS", "phone", "Safari"), (2, None, "phone", "Chrome")]
    devices = make_df(spark, SCHEMAS["devices"], device_rows)
    events = _hits(
        spark, [hit(1, "2023-01-01", device=device) for device in (1, 1, 2, 3)]
    )
    dashboard = hits_by_device(events, devices, grains(DEVICE_COLUMNS))
    hit_counts = collect_sorted(dashboard, "aggregation_level", "number_of_hits")
    assert len(hit_counts) == rows
    assert {
        sum(n for row_level, n in hit_counts if row_level == level)
        for level, _ in hit_counts
    } == {3}


def test_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = F.col("id")
    value = F.when(row_id % 100 == 0, -1).when(row_id % 130 == 1, -2).otherwise(row_id)
    df = spark.range(0, 130_000, numPartitions=5).select(
        value.alias("value"), F.lit(None).cast("string").alias("nothing")
    )
    heavy_hitters = collect_sorted(
        frequent_values(df, ["value", "nothing"], share=0.01, error=0.002)
    )
    assert heavy_hitters == [("value", "-1", pytest.approx(1300, abs=260))]
