"""Test that the lifecycle stream logs users individually when they share a state store key."""

from __future__ import annotations

import random
from datetime import date

from snapweave.sources.warehouse import Warehouse
from snapweave.streaming import lifecycle_log
from snapweave.streaming.lifecycle_log import LIFECYCLE_LOG, stream_lifecycle_changes
from tests.compare import assert_matches_sql, expected_sql, collect_sorted
from tests.tables import hit, write_file


def test_users_share_state_shards_and_only_changes_are_logged(
    spark, tmp_path, warehouse, monkeypatch
):
    monkeypatch.setattr(lifecycle_log, "_SHARDS", 3, raising=False)
    rng, source_dir = random.Random(0), str(tmp_path)
    for arrival_day in (10, 20, 30):
        days = [
            rng.randint(rng.choice([1, arrival_day - 9]), arrival_day)
            for _ in range(150)
        ]
        events = [
            hit(rng.randrange(100), f"2023-01-{day:02}", late=arrival_day - day)
            for day in days
        ]
        write_file(
            tmp_path / f"web_events.parquet/{arrival_day}.parquet", "web_events", events
        )
        end_date = date(2023, 1, 31 if arrival_day == 30 else 1)
        changes = stream_lifecycle_changes(
            spark, source_dir, last_day=end_date, warehouse=warehouse
        )
    assert_matches_sql(changes, expected_sql(stream_lifecycle_changes), source_dir)

    checkpoint = f"{warehouse}/_streams/lifecycle_changes/checkpoint"
    assert spark.read.format("statestore").load(checkpoint).count() == 3

    log = Warehouse(spark, warehouse).table(LIFECYCLE_LOG).read()
    current_states = {}
    for user, day, *states, action, _ in sorted(
        collect_sorted(log), key=lambda entry: entry[-1]
    ):
        previous_states = current_states.pop((user, day), None)
        assert (previous_states is None, previous_states == states) == (
            action == "added",
            action == "withdrawn",
        )
        if action != "withdrawn":
            current_states[user, day] = states
