"""Season pipeline: loads player snapshots, SCD Type 2 history and career reports in order."""

from __future__ import annotations

import logging
from functools import partial
from itertools import dropwhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapweave.functions import alias_columns
from snapweave.operators.combine import union_all
from snapweave.operators.scd import scd2_backfill, scd2_incremental
from snapweave.operators.sizing import repartition_by_size
from snapweave.parallel import run_concurrently
from snapweave.plans.players import careers
from snapweave.plans.players.careers import CAREER, LATEST_SEASON, PLAYERS, read_seasons
from snapweave.plans.players.histories import CLASS_HISTORY, PLAYERS_SCD
from snapweave.sources.warehouse import TableSpec, Warehouse

log = logging.getLogger(__name__)

_ENTRY = "season int, gp int, pts double, reb double, ast double"


def _report_table(name: str, columns: str) -> TableSpec:
    schema = f"player_name string, {columns}, current_season int"
    return TableSpec(name, schema, partition_by=("current_season",))


STAR_GROWTH = _report_table(
    "star_scoring_growth", "first_pts double, latest_pts double, growth_ratio double"
)
FIRST_AND_LATEST = _report_table("player_first_latest", f"first_pts double, {_ENTRY}")
FLAT_HISTORY = _report_table("player_flat_history", f"history_position int, {_ENTRY}")

_REPORTS = (
    (STAR_GROWTH, careers.star_growth),
    (FIRST_AND_LATEST, careers.first_and_latest),
    (FLAT_HISTORY, careers.flat_history),
)


class SeasonRun:
    """Loads a range of seasons. Progress is inferred solely from the stored partitions."""

    def __init__(self, warehouse: Warehouse, facts: DataFrame, first: int, last: int):
        """``facts`` has one row per player and season."""
        if last < first:
            raise ValueError(f"{last} is before {first}")
        self.seasons = list(range(first, last + 1))
        self._warehouse = warehouse
        self._history = warehouse.table(PLAYERS_SCD)
        self._players = careers.players_loader(warehouse, facts)

    def start_tables(self) -> None:
        """Backfill missing snapshots before the range and seed the SCD table from those only."""
        prev_season = self.seasons[0] - 1
        self._players.complete(prev_season)
        if not self._history.has(prev_season):
            snapshots = self._players.table.history_through(prev_season)
            repartitioned = repartition_by_size(
                snapshots, CLASS_HISTORY.keys, snapshots.count()
            )
            self._history.publish(
                scd2_backfill(repartitioned, CLASS_HISTORY, prev_season), prev_season
            )

    def pending(self) -> list[int]:
        """Return the first season missing from any table, and all later seasons in the range."""
        specs = [PLAYERS, PLAYERS_SCD, *(spec for spec, _ in _REPORTS)]
        partition_sets = (
            set(self._warehouse.table(spec).partitions()) for spec in specs
        )
        completed = set.intersection(*partition_sets)
        return list(dropwhile(lambda season: str(season) in completed, self.seasons))

    def resume(self, max_seasons: int | None = None) -> None:
        """Load the pending seasons, up to ``max_seasons`` if given."""
        for season in self.pending()[:max_seasons]:
            self._load(season)
            log.info("loaded season %d", season)

    def _load(self, season: int) -> None:
        # Read this first to fail before any write if the previous season is missing.
        prev_history = self._history.read(season - 1)
        self._players.advance(season)
        snapshot = self._players.table.read(season)
        outputs = [
            (
                PLAYERS_SCD,
                scd2_incremental(prev_history, snapshot, CLASS_HISTORY, season),
            )
        ]
        for spec, build_report in _REPORTS:
            outputs.append(
                (spec, build_report(snapshot).withColumn(CAREER.period, F.lit(season)))
            )
        run_concurrently(
            snapshot.sparkSession,
            *(
                partial(self._warehouse.table(spec).publish, df, season)
                for spec, df in outputs
            ),
        )

    def report(self) -> DataFrame:
        """Return metrics from the stored tables for each season in the range, even empty ones."""

        def select_metrics(spec: TableSpec, **metrics: Column) -> DataFrame:
            df = self._warehouse.table(spec).read(*self.seasons)
            return df.select(CAREER.period, *alias_columns(metrics))

        all_rows = F.lit(True)
        is_star = F.col(CAREER.tier) == "star"
        season_spine = F.explode(F.lit(self.seasons)).alias(CAREER.period)
        is_new_version = F.col("start_season") == F.col(CAREER.period)
        flags = union_all(
            [
                self._history.spark.range(1).select(season_spine),
                select_metrics(
                    PLAYERS,
                    n_players=all_rows,
                    n_active=F.col("is_active"),
                    n_stars=is_star,
                ),
                select_metrics(FLAT_HISTORY, history_entries=all_rows),
                select_metrics(
                    PLAYERS_SCD, scd_runs=all_rows, runs_opened=is_new_version
                ),
            ]
        )
        counts = {name: F.count_if(name) for name in flags.columns[1:]}
        return (
            union_all(
                [flags, select_metrics(STAR_GROWTH, growth=F.col("growth_ratio"))]
            )
            .groupBy(CAREER.period)
            .agg(*alias_columns(counts), F.max("growth").alias("best_star_growth"))
        )


def players_season_run(
    spark: SparkSession,
    source_dir: str,
    *,
    first_season: int = 2018,
    last_season: int = LATEST_SEASON,
    seasons_per_pass: int = 3,
    warehouse: str | None = None,
) -> DataFrame:
    """Load and summarize snapshots, SCD Type 2 history and career reports for a range of seasons.

    Seasons are loaded in batches of ``seasons_per_pass``. Each batch resumes from the stored
    partitions, the same way the run recovers from a failure.
    """
    if seasons_per_pass < 1:
        raise ValueError("seasons_per_pass must be positive")
    facts = read_seasons(spark, source_dir)
    run = SeasonRun(Warehouse(spark, warehouse), facts, first_season, last_season)
    run.start_tables()
    while run.pending():
        run.resume(seasons_per_pass)
    return run.report()


JOBS = (players_season_run,)
