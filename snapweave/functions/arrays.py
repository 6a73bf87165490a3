"""Helpers for building, aggregating and indexing array columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from snapweave.functions import ColumnOrName, as_column


def collect_in_order(value: ColumnOrName, *order_by: ColumnOrName) -> Column:
    """Aggregate a group's values into an array sorted by ``order_by``. Groups must be bounded."""
    sort_struct = F.struct(*order_by, as_column(value).alias("_value"))
    return F.sort_array(F.collect_list(sort_struct))["_value"]


def array_sum(items: ColumnOrName) -> Column:
    """Sum the non-null integers in an array as a bigint, or return null if there are none."""
    initial_value = F.lit(None).cast("bigint")
    return F.aggregate(items, initial_value, lambda acc, x: F.coalesce(acc + x, acc, x))


def dot(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the dot product of two arrays, which equals cosine similarity for unit vectors."""
    products = F.zip_with(left, right, lambda x, y: x * y)
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def first_item(items: ColumnOrName) -> Column:
    """Return the first element, or null if the array is empty."""
    return F.try_element_at(items, F.lit(1))


def last_item(items: ColumnOrName, skip: int = 0) -> Column:
    """Return the last element, or the one ``skip`` positions before it; null if out of bounds."""
    return F.try_element_at(items, F.lit(-1 - skip))
