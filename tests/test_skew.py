"""Tests that skew-aware operators preserve results and distribute hot keys across tasks."""

from __future__ import annotations

from itertools import combinations

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapweave.operators import skew
from snapweave.operators.combine import align_by_key, join_on
from snapweave.operators.graph import with_vertex
from snapweave.operators.pairs import tiled_pairs
from snapweave.operators.skew import RepeatedJoin, lookup_join
from snapweave.operators.timeline import aggregate_later_events
from snapweave.plans.web.inputs import HIT
from snapweave.scratch import materialize
from snapweave.settings import ROWS_PER_PART, ROWS_PER_TILE
from tests.compare import collect_sorted
from tests.tables import make_df


@pytest.fixture(scope="module")
def wide_spark(spark):
    """Return a session with 16 shuffle partitions and coalescing disabled to expose skew."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 16)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set(ROWS_PER_PART.name, 100)
    session.conf.set(ROWS_PER_TILE.name, 20)
    return session


def _make_skewed_df(spark, num_rows: int) -> DataFrame:
    return spark.range(num_rows).withColumn("key", F.col("id") % 2 * F.col("id"))


def _assert_balanced(df: DataFrame, total_rows: int) -> None:
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(sizes) == total_rows
    assert max(sizes) < total_rows / 6


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("match_nulls", [False, True])
def test_salted_join_matches_unsalted_join(strained_spark, how, match_nulls):
    keys = [1] * 40 + [None] * 30 + [2] * 20 + [3, 4]
    df = make_df(
        strained_spark, "key int, n int", [(key, n % 25) for n, key in enumerate(keys)]
    )
    lookup_rows = [(1, "a"), (1, "b"), (None, "c"), (3, "d")]
    lookup = make_df(strained_spark, "key int, name string", lookup_rows)
    salted = lookup_join(df, lookup, ["key"], how, match_nulls=match_nulls)
    assert collect_sorted(salted) == collect_sorted(
        join_on(df, lookup, ["key"], how, match_nulls=match_nulls)
    )


@pytest.mark.parametrize("broadcast_groups", [1, skew.BROADCAST_ROWS])
def test_tiled_pairs_emits_each_pair_once(
    strained_spark, monkeypatch, broadcast_groups
):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", broadcast_groups)
    sizes = [1, 11, 20]
    members = [(size, member) for size in sizes for member in range(size)]
    pairs = tiled_pairs(
        make_df(strained_spark, "team int, id int", members), ["team"], "id"
    )
    expected = [
        (size, *pair) for size in sizes for pair in combinations(range(size), 2)
    ]
    assert collect_sorted(pairs, "team", "b.id", "a.id") == expected


def test_hot_join_key_is_balanced_across_partitions(wide_spark):
    df = _make_skewed_df(wide_spark, 20_000)
    lookup = wide_spark.range(20_000).toDF("key")
    _assert_balanced(lookup_join(df, lookup, ["key"]), 20_000)
    with RepeatedJoin(materialize(df), ["key"]) as repeated_join:
        _assert_balanced(repeated_join.join(lookup), 20_000)


def test_duplicate_rows_are_balanced_across_partitions(wide_spark):
    duplicates = wide_spark.range(0, 20_000, numPartitions=100).select(
        F.lit(7).alias("key")
    )
    lookup = wide_spark.range(20).select(F.col("id").cast("int").alias("key"))
    _assert_balanced(lookup_join(duplicates, lookup, ["key"]), 20_000)


def test_flags_all_skewed_keys_when_broadcast_limit_is_exceeded(
    wide_spark, monkeypatch
):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 3)
    df = wide_spark.range(2000).withColumn("key", F.col("id") % 10)
    flagged_df = skew.flag_skewed_keys(df, ["key"])
    assert flagged_df.toArrow()["_heavy"].to_pylist() == [True] * 2000
    assert "Broadcast" not in flagged_df._jdf.queryExecution().executedPlan().toString()


def test_hot_key_pairs_are_balanced_across_partitions(wide_spark):
    _assert_balanced(
        tiled_pairs(_make_skewed_df(wide_spark, 1000), ["key"], "id"), 250 * 499
    )


@pytest.mark.parametrize(
    ("url", "seconds", "pairs"),
    [
        ("'/'", "2 * id", 10_000 * 19_999),
        ("'/'", "decimal(id) / 1000000", 10_000 * 19_999),
        ("string(id)", "id div 39998", 19_999),
    ],
    ids=["steady", "burst", "equal times"],
)
def test_skewed_user_day_is_balanced_across_partitions(wide_spark, url, seconds, pairs):
    events = _make_skewed_df(wide_spark, 40_000).selectExpr(
        "key AS user_id",
        f"{url} AS url",
        f"TIMESTAMP_NTZ '2023-01-01' + ({seconds}) * INTERVAL 1 SECOND AS event_time",
    )
    counts_df = aggregate_later_events(events, HIT, later=(F.sum, F.lit(1)))
    _assert_balanced(counts_df.where(F.col("later") > 0), 20_000 - 1)
    assert counts_df.agg(F.sum("later")).first()[0] == pairs


def test_aqe_splits_skewed_join_on_high_degree_vertex(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 32)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    edges = _make_skewed_df(session, 40_000).selectExpr(
        "string(key) AS subject_identifier",
        "'player' AS subject_type",
        "md5(string(id)) AS rest",
    )
    vertices = session.range(40_000).selectExpr(
        "string(id) AS identifier", "'player' AS type", "'{}' AS properties"
    )
    joined_df = with_vertex(edges, "subject", vertices, "name string")
    assert joined_df.toArrow().num_rows == 40_000
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


def test_lookup_join_rejects_mismatched_key_types(strained_spark):
    df = strained_spark.range(3)
    with pytest.raises(TypeError):
        lookup_join(df, df.select(F.col("id").cast("int")), ["id"])


def test_align_by_key_rejects_duplicate_keys(spark):
    df = make_df(spark, "key int, n int", [(1, 1), (1, 2)])
    with pytest.raises(SparkRuntimeException, match="repeat a key"):
        align_by_key(["key"], old=df.limit(1), new=df).collect()
