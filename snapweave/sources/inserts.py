"""All-or-nothing inserts into warehouse tables: any key conflict rejects the whole batch."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapweave.operators.combine import join_on
from snapweave.operators.constraints import enforce_constraints
from snapweave.operators.key_clashes import find_key_conflicts
from snapweave.scratch import MaterializedResult, materialize
from snapweave.sources.warehouse import Table


@dataclass(frozen=True)
class InsertResult:
    """The result of an insert: incoming rows (``offered``) and conflicting keys (``clashes``)."""

    key: Sequence[str]
    offered: MaterializedResult
    clashes: MaterializedResult

    @property
    def accepted(self) -> bool:
        return not self.clashes.count

    def outcomes(self) -> DataFrame:
        """Return each incoming key with ``already_stored`` and ``inserted`` flags."""
        keys_df = self.offered.rows.select(*self.key)
        key_exists = F.lit(False)
        if not self.accepted:
            conflicts_df = self.clashes.rows.withColumn("already_stored", F.lit(True))
            keys_df = join_on(keys_df, conflicts_df, self.key, "left", match_nulls=True)
            key_exists = F.col("already_stored").isNotNull()
        return keys_df.withColumns(
            {"already_stored": key_exists, "inserted": F.lit(self.accepted)}
        )


def insert_if_no_conflicts(
    table: Table, df: DataFrame, key_cols: Sequence[str] = ()
) -> InsertResult:
    """Append ``df`` unless any of its keys already exist. ``key_cols`` defaults to the table's key.

    A rejected insert leaves the table unchanged. Duplicate keys within ``df`` and other constraint
    failures raise ``ConstraintViolation`` at write time and also leave the table unchanged.
    If the key includes the partition column, only the partitions present in ``df`` are read.
    """
    if not (key_cols := list(key_cols or table.spec.key)):
        raise ValueError(f"{table.spec.name} has no key; name one")
    partition_col = table.spec.partition_by[0]
    # Wrap the values in a struct because collect_set drops nulls.
    partitions = F.collect_set(F.struct(partition_col))[partition_col]
    incoming = materialize(
        df.select(*table.schema.names).to(table.schema), partitions=partitions
    )
    existing_df = (
        table.read_any(incoming.figures["partitions"])
        if partition_col in key_cols
        else table.read()
    )
    result = InsertResult(
        key_cols, incoming, find_key_conflicts(incoming, existing_df, key_cols)
    )
    if result.accepted:
        validated_df = enforce_constraints(incoming.rows, unique=key_cols)
        table.append(validated_df, known_unique=set(key_cols) <= set(table.spec.key))
    return result
