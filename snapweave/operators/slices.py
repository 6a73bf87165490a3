"""Cutting the ordered rows of a heavy key into slices of about a task's size.

As in a range partitioning, the borders come from a sample, which decides only how even the slices
are. They follow the rows and not the clock, so a burst is cut as finely as steady traffic.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapweave.operators.skew import lookup_join
from snapweave.scratch import MaterializedResult, materialize
from snapweave.settings import ROWS_PER_PART

# Enough to keep most slices within a third of the intended size.
_SAMPLES_PER_SLICE = 32


class Sample(NamedTuple):
    """Some keys and ``_position``, ``per_slice`` for each full slice of about ``n_rows`` in all."""

    stored: MaterializedResult
    per_slice: int
    n_rows: int


def sample_positions(rows: DataFrame, keys: Sequence[str], position: Column) -> Sample:
    """Draw the sample that ``with_slices`` takes its borders from. Runs a job."""
    limit = ROWS_PER_PART.get(rows.sparkSession)
    samples = min(_SAMPLES_PER_SLICE, limit)
    stored = materialize(
        rows.select(*keys, position.alias("_position")).sample(samples / limit, seed=0)
    )
    return Sample(stored, samples, stored.count // samples * limit)


def with_slices(
    rows: DataFrame, keys: Sequence[str], position: Column, sample: Sample | None = None
) -> DataFrame | None:
    """Add ``_heavy``, ``_slice`` and ``_parts``; None if no key has more rows than a task takes.

    ``_slice`` never falls as ``position`` grows, and equal positions share it. If one position
    fills several tasks, it is a slice by itself and ``_parts`` says how many. Runs jobs, and uses
    up the ``sample`` if one is given.
    """
    sampled, samples, _ = sample or sample_positions(rows, keys, position)
    if sampled.count < samples:
        sampled.discard()
        return None
    place = F.row_number().over(Window.partitionBy(*keys).orderBy("_position"))
    borders = materialize(
        sampled.rows.withColumn("_place", place)
        .where(F.col("_place") % samples == 0)
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list("_position")).alias("_borders")),
        most=F.max(F.size("_borders")),
    )
    sampled.discard()
    if not borders.count:
        borders.discard()
        return None

    rows = lookup_join(rows, borders.rows, keys, "left", match_nulls=True)
    # Two binary searches count the borders before the position, and those up to and including it.
    for name, passed in {"_before": operator.lt, "_through": operator.le}.items():
        count = F.col(name)
        rows = rows.withColumn(name, F.lit(0))
        for power in reversed(range(borders.figures["most"].bit_length())):
            beyond = passed(F.try_element_at("_borders", count + 2**power), position)
            rows = rows.withColumn(
                name, F.when(beyond, count + 2**power).otherwise(count)
            )
    before = F.col("_before")
    through = F.col("_through")
    added = {
        "_heavy": F.col("_borders").isNotNull(),
        "_slice": before + through,
        "_parts": F.greatest(through - before, F.lit(1)),
    }
    return rows.withColumns(added).drop("_borders", "_before", "_through")
