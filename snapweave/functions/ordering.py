"""Sort keys for selecting one row per group with an aggregate."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nulls_last(*columns: str) -> Column:
    """Build a struct that contains ``columns`` as fields and sorts by them with nulls last.

    Taking its ``min`` or ``max`` selects a whole row. Unlike window ranking, this allows map-side
    partial aggregation, so even a skewed group shuffles only one row per task.
    """
    fields = []
    for name in columns:
        fields += [F.col(name).isNull().alias(f"_no_{name}"), F.col(name)]
    return F.struct(*fields)
