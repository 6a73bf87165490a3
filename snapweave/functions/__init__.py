"""Column expressions built entirely from Spark built-ins, with no Python UDFs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, passing expressions through unchanged."""
    return F.col(value) if isinstance(value, str) else value


def alias_columns(columns: dict[str, ColumnOrName]) -> list[Column]:
    """Alias each expression with its key, for use in ``select``, ``agg`` or ``struct``."""
    return [as_column(value).alias(name) for name, value in columns.items()]
