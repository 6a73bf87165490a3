"""Aggregates at multiple grains in one table, identified by ``aggregation_level``."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapweave.functions import alias_columns
from snapweave.operators.skew import lookup_join

LEVEL = "aggregation_level"

# Display labels for missing values and rolled-up dimensions,
# and the separator between column names in an aggregation level.
UNKNOWN = "Unknown"
OVERALL = "(overall)"
LEVEL_SEPARATOR = "___"

Grain = tuple[str, ...]


def together_and_alone(dimensions: Sequence[str]) -> list[Grain]:
    """Return one grouping set with all dimensions, plus one for each individual dimension."""
    return list(dict.fromkeys([tuple(dimensions), *((name,) for name in dimensions)]))


def cube(dimensions: Sequence[str]) -> list[Grain]:
    """Return a grouping set for every subset of the dimensions, including the grand total."""
    sizes = range(len(dimensions), -1, -1)
    return [grain for size in sizes for grain in combinations(dimensions, size)]


def rollup(dimensions: Sequence[str]) -> list[Grain]:
    """Return a grouping set for every prefix of the dimensions, including the grand total."""
    return [tuple(dimensions[:size]) for size in range(len(dimensions), -1, -1)]


def level_name(grain: Grain) -> str:
    """Return the ``aggregation_level`` label for a grain."""
    return LEVEL_SEPARATOR.join(grain) or OVERALL


def enrich_events(
    events: DataFrame,
    dimension: DataFrame,
    key: str,
    columns: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join string ``columns`` from a dimension unique on ``key``, filling nulls with ``Unknown``.

    Unmatched events are dropped, or with ``how="left"`` get ``Unknown`` in every added column.
    """
    joined = lookup_join(events, dimension.select(key, *columns), [key], how)
    return joined.fillna(UNKNOWN, subset=list(columns))


def dashboard_grouping_sets(
    rows: DataFrame,
    grains: Sequence[Grain],
    *,
    within: Sequence[str] = (),
    ungrouped: str | None = OVERALL,
    **measures: Column,
) -> DataFrame:
    """Aggregate ``measures`` at each grain in a single pass with one shuffle.

    ``within`` columns are added to every grouping set but omitted from the level name. Rolled-up
    dimensions are set to ``ungrouped``, which must be None unless all dimensions are strings.
    """
    dimensions = list(dict.fromkeys(name for grain in grains for name in grain))
    is_grouped = {name: F.grouping(name) == 0 for name in dimensions}
    level = F.concat_ws(
        LEVEL_SEPARATOR, *(F.when(is_grouped[name], name) for name in dimensions)
    )
    dim_cols = {
        f"_{name}": F.when(is_grouped[name], F.col(name)).otherwise(ungrouped)
        for name in dimensions
    }
    return (
        rows.groupingSets([[*within, *grain] for grain in grains], *within, *dimensions)
        .agg(
            F.when(level == "", OVERALL).otherwise(level).alias(LEVEL),
            *alias_columns(dim_cols | measures),
        )
        .select(
            *within,
            LEVEL,
            *(F.col(f"_{name}").alias(name) for name in dimensions),
            *measures,
        )
    )
