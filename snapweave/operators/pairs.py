"""Pair generation within groups. Use only when the output itself consists of pairs, such as edges.

A large group is split into tiles, and each pair of tiles is assigned its own cell. A task therefore
holds at most two tiles at a time, and each member pair is generated in exactly one cell.

Both operators require ``member`` to be unique within a group. If given, ``sized_by`` is used to
estimate group sizes. It may contain duplicate members, so it can be the raw input.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapweave.operators.sizing import estimated_rows
from snapweave.operators.skew import (
    explode_salts,
    repartition_for_fan_out,
    find_skewed_groups,
    hash_salt,
    with_salt_counts,
)
from snapweave.settings import ROWS_PER_TILE

# Relative error of the approximate distinct count that determines a group's number of tiles.
_SIZE_ERROR = 0.2

PairExpression = Callable[[Column, Column], Column]


def _build_tile_cells(
    members: DataFrame, group: Sequence[str], member: str, sized_by: DataFrame | None
) -> DataFrame:
    sizing_df = members if sized_by is None else sized_by
    skewed_groups = find_skewed_groups(
        sizing_df,
        group,
        ROWS_PER_TILE.get(members.sparkSession),
        size=F.approx_count_distinct(member, _SIZE_ERROR),
    )
    fields = [
        member,
        *(name for name in members.columns if name not in (*group, member)),
    ]
    salted = with_salt_counts(members, group, skewed_groups).select(
        *group,
        F.struct(*fields, hash_salt([member]).alias("_tile")).alias("_member"),
        explode_salts().alias("_met"),
    )
    tile_ids = F.col("_member._tile"), F.col("_met")
    cell_keys = [*group, "_low", "_high"]
    cell_members = salted.withColumns(
        {"_low": F.least(*tile_ids), "_high": F.greatest(*tile_ids)}
    )
    return (
        repartition_for_fan_out(cell_members, cell_keys, estimated_rows(sizing_df))
        .groupBy(*cell_keys)
        .agg(F.collect_list("_member").alias("_members"))
    )


def _pair_belongs_to_cell(a: Column, b: Column) -> Column:
    return (a["_tile"] != b["_tile"]) | (F.col("_low") == F.col("_high"))


def tiled_pairs(
    members: DataFrame,
    group: Sequence[str],
    member: str,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Return each unordered member pair once, as the ``group`` columns and structs ``a`` and ``b``.

    ``a`` has the greater ``member`` value.
    """
    return (
        _build_tile_cells(members, group, member, sized_by)
        .withColumn("_members", F.sort_array("_members"))
        .select("*", F.posexplode("_members").alias("_lesser", "a"))
        .withColumn("b", F.explode(F.slice("_members", 1, F.col("_lesser"))))
        .where(_pair_belongs_to_cell(F.col("a"), F.col("b")))
        .select(*group, "a", "b")
    )


def map_tiled_pairs(
    members: DataFrame,
    group: Sequence[str],
    member: str,
    where: PairExpression,
    result: PairExpression,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Evaluate the struct ``result(a, b)`` for each pair that satisfies ``where(a, b)``.

    Returns the ``group`` columns and the struct's fields. Use this when members contain large
    arrays, which ``tiled_pairs`` would copy into every pair.
    """

    def map_member_pairs(a: Column) -> Column:
        matches = F.filter(
            "_members", lambda b: _pair_belongs_to_cell(a, b) & where(a, b)
        )
        return F.transform(matches, lambda b: result(a, b))

    results = F.flatten(F.transform("_members", map_member_pairs))
    return _build_tile_cells(members, group, member, sized_by).select(
        *group, F.inline(results)
    )
