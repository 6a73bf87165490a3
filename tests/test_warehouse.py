"""Tests for table publishing and scratch storage."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from snapweave.scratch import ScratchFolder, materialize
from snapweave.sources.warehouse import (
    ConstraintViolation,
    MissingPartition,
    TableSpec,
    Warehouse,
)
from tests.compare import collect_sorted
from tests.tables import get_file_mtimes, make_df

SPEC = TableSpec(
    "lights",
    "id int, colour string, period int",
    partition_by=("period",),
    key=("id", "period"),
    labels={"colour": ("red", "green")},
)
STORED_ROWS = [(1, None, 2), (1, "red", 1)]


@pytest.fixture
def table(spark, warehouse):
    lights = Warehouse(spark, warehouse).table(SPEC)
    assert lights.publish(make_df(spark, SPEC.schema, STORED_ROWS)) == [1, 2]
    return lights


def test_publish_overwrites_only_target_partitions(spark, table):
    mtimes_before = get_file_mtimes(f"{table.folder.path}/period=1")
    table.publish(make_df(spark, SPEC.schema, [(5, "green", 2)]), 2)
    assert collect_sorted(table.read()) == [(1, "red", 1), (5, "green", 2)]
    assert get_file_mtimes(f"{table.folder.path}/period=1") == mtimes_before


@pytest.mark.parametrize(
    ("bad_row", "message"),
    [
        ((7, "green", 1), 'repeated key {"id":7}'),
        ((None, "red", 1), "null in key"),
        ((8, "Red", 1), 'unexpected value {"colour":"Red"}'),
        ((8, "red", 2), 'unexpected value {"period":2}'),
    ],
)
def test_constraint_violation_aborts_publish(spark, table, bad_row, message):
    with pytest.raises(ConstraintViolation, match=message):
        table.publish(make_df(spark, SPEC.schema, [(7, "red", 1), bad_row]), 1)
    assert collect_sorted(table.read()) == STORED_ROWS


def test_empty_publish_creates_and_overwrites_partitions(spark, table):
    table.publish(make_df(spark, SPEC.schema, []), 2, 3)
    assert table.read(2, 3).isEmpty()
    assert collect_sorted(table.read()) == [(1, "red", 1)]
    with pytest.raises(MissingPartition, match="lights has no period 4"):
        table.read(3, 4)


def test_uncommitted_staging_files_are_ignored(table):
    staging_dir = Path(table.folder.path, ".spark-staging-0", "period=9")
    staging_dir.mkdir(parents=True)
    (staging_dir / "part-0.parquet").write_bytes(b"PAR1")
    assert not table.has(9)
    assert collect_sorted(table.read()) == STORED_ROWS


def test_scratch_tables_are_written_to_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    materialized = materialize(session.range(4), total=F.sum("id"))
    assert materialized.folder.path.startswith(str(tmp_path))
    assert (materialized.count, materialized.figures, materialized.rows.count()) == (
        4,
        {"total": 6},
        4,
    )
    materialized.discard()
    assert not materialized.folder.exists()


def test_local_mode_neither_requires_nor_sets_checkpoint_dir(spark):
    context = SimpleNamespace(master="local[4]", getCheckpointDir=lambda: None)
    stub_session = SimpleNamespace(
        conf={}, sparkContext=context, _jvm=spark._jvm, _jsc=spark._jsc
    )
    assert ScratchFolder(stub_session).exists()
    assert stub_session.conf == {}


def test_scratch_table_supports_partitioned_reads(spark):
    materialized = materialize(
        spark.range(4).select((F.col("id") % 2).alias("odd"), "id"), ["odd"]
    )
    assert {"odd=0", "odd=1"} <= set(materialized.folder.names())
    assert collect_sorted(materialized.rows.where("odd = 1")) == [(1, 1), (1, 3)]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ScratchFolder(SimpleNamespace(conf={}, sparkContext=context))
