"""Tests that streaming results match batch despite out-of-order data, failures and restarts."""

from __future__ import annotations

import random
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from snapweave.sources.warehouse import ConstraintViolation, TableSpec, Warehouse
from snapweave.streaming import aggregates, entities, hits
from snapweave.streaming.runner import StreamRunner
from snapweave.streaming.sinks import UpsertTable
from tests.compare import assert_matches_sql, expected_sql, collect_sorted
from tests.tables import edge_case_tables, make_df, hit, write_file, write_tables

STREAMED_TABLES = ("web_events", "actor_films", "game_details")


def _deliver_batch(source, index: int) -> None:
    """Write a random third of each streamed table to its source directory."""
    tables = edge_case_tables()
    write_file(source / "devices.parquet", "devices", tables["devices"])
    for table in STREAMED_TABLES:
        random.Random(0).shuffle(tables[table])
        write_file(
            source / f"{table}.parquet/{index}.parquet", table, tables[table][index::3]
        )


def _fail_after_storing_batch_one(monkeypatch) -> None:
    """Inject a failure after batch 1 is written to the sink but before its checkpoint commit."""
    original_run = StreamRunner.run

    def run_and_fail(runner, stream, sink):
        def failing_sink(batch_df, batch_id):
            sink(batch_df, batch_id)
            if batch_id == 1:
                raise RuntimeError("stopped by the test")

        original_run(runner, stream, failing_sink)

    monkeypatch.setattr(StreamRunner, "run", run_and_fail)


@pytest.mark.parametrize("job", [*hits.JOBS, *aggregates.JOBS, *entities.JOBS])
def test_stream_resumes_without_data_loss_or_duplicates(
    spark, tmp_path, warehouse, job
):
    source = tmp_path / "source"
    _deliver_batch(source, 0)
    _deliver_batch(source, 1)
    with pytest.MonkeyPatch.context() as monkeypatch:
        _fail_after_storing_batch_one(monkeypatch)
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            job(spark, str(source), warehouse=warehouse)
    _deliver_batch(source, 2)
    assert_matches_sql(
        job(spark, str(source), warehouse=warehouse), expected_sql(job), str(source)
    )


@pytest.mark.parametrize(
    ("job", "earlier"),
    [
        (aggregates.stream_user_datelist, {"day": date(2023, 1, 9)}),
        (aggregates.stream_growth_accounting, {"day": date(2023, 1, 9)}),
        (entities.stream_actors_scd, {"year": 1974}),
    ],
)
def test_as_of_period_advances_without_new_rows(
    spark, awkward_dir, warehouse, job, earlier
):
    job(spark, awkward_dir, batches=1, warehouse=warehouse, **earlier)
    assert_matches_sql(
        job(spark, awkward_dir, warehouse=warehouse), expected_sql(job), awkward_dir
    )


@pytest.mark.parametrize(
    ("job", "table", "result", "entity"),
    [
        (
            entities.stream_actors_scd,
            "actor_films",
            entities.CURRENT_ACTORS_SCD,
            "actorid",
        ),
        (
            entities.stream_plays_for_upsert,
            "game_details",
            entities.CURRENT_PLAYS_FOR,
            "player_id",
        ),
    ],
    ids=["actors", "edges"],
)
def test_late_row_does_not_rescan_old_files(
    spark, tmp_path, warehouse, job, table, result, entity
):
    rows = sorted(
        set(edge_case_tables()[table]), key=lambda row: (row.count(None), str(row))
    )
    source = tmp_path / "source"
    write_file(source / f"{table}.parquet/early.parquet", table, rows[1:])
    job(spark, str(source), warehouse=warehouse)
    # Corrupt all previously ingested files so that any attempt to reread them fails.
    for path in [
        *source.rglob("early.parquet"),
        *Path(warehouse).glob("*/batch=*/*.parquet"),
    ]:
        path.write_bytes(b"unreadable")

    write_file(source / f"{table}.parquet/late.parquet", table, rows[:1])
    full_dir = write_tables(tmp_path / "all", **{table: rows})
    assert_matches_sql(
        job(spark, str(source), warehouse=warehouse), expected_sql(job), full_dir
    )
    upserted_df = Warehouse(spark, warehouse).table(result).read(2)
    assert upserted_df.select(entity).distinct().count() == 1


def test_rejects_modified_single_file_source(spark, tmp_path, warehouse):
    events = [hit(1, "2023-01-05"), hit(2, "2023-01-05")]
    source_dir = write_tables(tmp_path, web_events=events[:1])
    hits.stream_event_dedupe(spark, source_dir, warehouse=warehouse)
    write_tables(tmp_path, web_events=events)
    with pytest.raises(ConstraintViolation, match="has changed"):
        hits.stream_event_dedupe(spark, source_dir, warehouse=warehouse)


def test_late_hits_are_quarantined_unchanged(spark, tmp_path, warehouse):
    on_time = hit(1, "2023-01-05 23:59")
    late = hit(1, "2023-01-05 00:00", late=1)
    source_dir = write_tables(tmp_path, web_events=[on_time, late, late])
    result = hits.stream_daily_activity(spark, source_dir, warehouse=warehouse)
    assert collect_sorted(result, "n_events") == [(1,)]
    late_hits_table = Warehouse(spark, warehouse).table(hits.LATE_HITS)
    assert len(late_hits_table.partitions()) > 1
    assert collect_sorted(late_hits_table.read().drop("batch")) == [late, late]


def test_upsert_replaces_all_rows_per_key_across_compaction_and_replay(
    spark, warehouse
):
    spec = TableSpec(
        "pairs", "key int, value int, version int", partition_by=("version",)
    )
    backing_table = Warehouse(spark, warehouse).table(spec)
    table = UpsertTable(backing_table, ["key"], compact_every=2)
    batches = [[(1, 0), (1, 1), (None, 0), (3, 0)], [(1, 2)], [(None, 3)], [(2, 4)]]
    for batch_id in (0, 1, 2, 2, 3):
        table.upsert(make_df(spark, "key int, value int", batches[batch_id]), batch_id)
    assert collect_sorted(table.read()) == [(None, 3), (1, 2), (2, 4), (3, 0)]
    assert set(table.read().inputFiles()) == set(backing_table.read(4, 6).inputFiles())
