"""The cumulative ``actors`` table and the SCD Type 2 history of each actor's quality class."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapweave.functions.arrays import array_sum, last_item
from snapweave.functions.tiers import Tiers
from snapweave.operators.cumulative import (
    CumulativeModel,
    cumulative_snapshot,
    cumulative_change_points,
    history_unnest,
)
from snapweave.operators.scd import (
    ScdModel,
    scd2_backfill,
    scd2_incremental,
    scd2_lookup,
)
from snapweave.operators.sizing import repartition_by_size, estimated_rows
from snapweave.plans.cumulative_tables import HISTORY_OPERATORS, Loader
from snapweave.sources.raw import read_source
from snapweave.sources.snapshots import SnapshotTable
from snapweave.sources.warehouse import TableSpec, Warehouse

LATEST_YEAR = 2021
_END_OF_TIME = 2**31 - 1

# Quality classes by a year's mean film rating. A year without any rating has no class.
QUALITY = Tiers({"star": 8, "good": 7, "average": 6}, otherwise="bad")

FILMOGRAPHY = CumulativeModel(
    keys=("actorid",),
    fact_period="release_year",
    period="film_year",
    attributes=("actor",),
    history="films",
    entry=("film", "votes", "rating", "filmid"),
    entry_order=("filmid",),
    score="rating",
    tier="quality_class",
    tiers=QUALITY,
)

CLASS_HISTORY = ScdModel(
    keys=("actorid",),
    tracked=("quality_class", "is_active"),
    period="film_year",
    start="start_year",
    end="end_year",
    as_of="current_year",
    gapless=True,
)

ACTORS = TableSpec(
    "actors",
    """
    actorid string, actor string, film_year int, quality_class string, is_active boolean,
    films array<struct<film: string, votes: int, rating: double, filmid: string>>
    """,
    partition_by=("film_year",),
    key=("actorid", "film_year"),
    labels={"quality_class": QUALITY.labels},
)

ACTORS_SCD = TableSpec(
    "actors_scd",
    """
    actorid string, streak_identifier bigint, quality_class string, is_active boolean,
    start_year int, end_year int, current_year int
    """,
    partition_by=("current_year",),
    key=("actorid", "start_year", "current_year"),
    labels={"quality_class": QUALITY.labels},
)

# Duplicate credits are exact copies. The key includes the year to allow predicate pushdown on it.
CREDIT_KEY = ["actorid", "filmid", "release_year"]


def read_credits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read deduplicated credits, partitioned so grouping by actor and year needs no shuffle."""
    credits = read_source(spark, source_dir, "actor_films")
    partitioned = repartition_by_size(
        credits, ["actorid", "release_year"], estimated_rows(credits)
    )
    return partitioned.dropDuplicates(CREDIT_KEY)


def actors_loader(warehouse: Warehouse, credits: DataFrame) -> Loader:
    """Create the loader for the ``actors`` table."""
    return Loader(
        SnapshotTable(warehouse, ACTORS), credits, HISTORY_OPERATORS, FILMOGRAPHY
    )


def class_history(credits: DataFrame, as_of: int) -> DataFrame:
    """Build the SCD2 history of quality class and activity. Column pruning skips film arrays."""
    snapshots = cumulative_change_points(credits, FILMOGRAPHY, as_of)
    return scd2_backfill(snapshots, CLASS_HISTORY, as_of)


def actors_cumulative_load(
    spark: SparkSession,
    source_dir: str,
    *,
    year: int = 1975,
    warehouse: str | None = None,
) -> DataFrame:
    """Incrementally load one year of ``actors``, and return it with one row per actor and film."""
    actors = actors_loader(
        Warehouse(spark, warehouse), read_credits(spark, source_dir)
    ).load(year)
    films = history_unnest(actors, FILMOGRAPHY, "film_position")
    actor_cols = [name for name in actors.columns if name != FILMOGRAPHY.history]
    return films.select(
        *actor_cols, "film_position", "filmid", "film", "votes", "rating"
    )


def actors_cumulative_backfill(
    spark: SparkSession,
    source_dir: str,
    *,
    first_year: int | None = None,
    last_year: int = LATEST_YEAR,
    warehouse: str | None = None,
) -> DataFrame:
    """Backfill the ``actors`` table in one pass, and return it with its film arrays summarised."""
    loader = actors_loader(Warehouse(spark, warehouse), read_credits(spark, source_dir))
    return loader.backfill(first_year, last_year).select(
        "actorid",
        "film_year",
        "actor",
        "quality_class",
        "is_active",
        F.size("films.filmid").alias("film_count"),
        last_item("films.filmid").alias("last_filmid"),
        array_sum("films.votes").alias("total_votes"),
    )


def actors_scd_backfill(
    spark: SparkSession,
    source_dir: str,
    *,
    year: int = 2006,
    warehouse: str | None = None,
) -> DataFrame:
    """Build each actor's SCD2 history of quality class and activity through ``year``.

    Snapshots are read from the ``actors`` table if all of them exist, and recomputed otherwise.
    """
    actors = SnapshotTable(Warehouse(spark, warehouse), ACTORS)
    if (snapshots := actors.history_through(year)) is None:
        snapshots = cumulative_change_points(
            read_credits(spark, source_dir), FILMOGRAPHY, year
        )
    return scd2_backfill(snapshots, CLASS_HISTORY, year).orderBy(
        "actorid", "streak_identifier"
    )


def actors_scd_incremental(
    spark: SparkSession,
    source_dir: str,
    *,
    year: int = 2007,
    warehouse: str | None = None,
) -> DataFrame:
    """Merge one year's snapshot into a new ``actors_scd`` partition, keeping the previous one.

    The snapshot is read from the ``actors`` table if it exists, and recomputed otherwise.
    """
    credits = read_credits(spark, source_dir)
    tables = Warehouse(spark, warehouse)
    history = tables.table(ACTORS_SCD)
    history.start(year - 1, lambda: class_history(credits, year - 1))
    snapshot = tables.table(ACTORS).read_or(
        year, lambda: cumulative_snapshot(credits, FILMOGRAPHY, year)
    )
    history.publish(
        scd2_incremental(history.read(year - 1), snapshot, CLASS_HISTORY, year), year
    )
    return history.read(year)


def credits_point_in_time_class(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join each credit to the actor's state as of the year before release, avoiding data leakage."""
    credits = read_credits(spark, source_dir)
    history = class_history(credits, _END_OF_TIME)
    prior_year = F.col("release_year").cast("bigint") - 1
    return scd2_lookup(
        credits.select(*CREDIT_KEY), history, CLASS_HISTORY, prior_year
    ).select(
        *CREDIT_KEY,
        F.col("is_active").alias("prior_is_active"),
        F.col("quality_class").alias("prior_quality_class"),
        F.col("start_year").alias("state_since"),
    )


JOBS = (
    actors_cumulative_load,
    actors_cumulative_backfill,
    actors_scd_backfill,
    actors_scd_incremental,
    credits_point_in_time_class,
)
