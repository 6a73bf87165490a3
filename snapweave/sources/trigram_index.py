"""A persistent trigram index for wildcard lookups without a full scan.

``values`` stores the distinct values, sharded by hash. ``postings`` maps each n-gram to the values
that contain it, and ``grams`` counts them; both are sorted by n-gram, so Parquet statistics prune a
lookup to a few pages. A search selects a pattern's rarest n-gram prefixes, intersects their posting
lists, and reads only the shards with candidates. These are then checked against the full pattern.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapweave.folders import Folder
from snapweave.functions.wildcards import Wildcard, grams, padded_characters
from snapweave.operators.combine import literal_rows, union_all
from snapweave.scratch import materialize
from snapweave.settings import BYTES_PER_FILE
from snapweave.sources.editions import VersionedFolder

SHARD_BYTES = 16 * 2**20
MIN_SHARDS = 16

# Beyond this limit, reading more postings costs more than it saves by pruning candidates.
_GRAMS_PER_PATTERN = 3

_POSTING_BYTES = 12

_SCHEMAS = {
    "values": "value_id bigint, source string, value string, n_rows bigint, shard int",
    "postings": "gram string, value_id bigint, shard int",
    "grams": "gram string, n_values bigint",
}
_MATCH_SCHEMA = "pattern string, source string, value string, n_rows bigint"


def _balanced_or(conditions: Sequence[Column]) -> Column:
    """Build a balanced OR tree, so predicate pushdown works for any number of conditions."""
    if len(conditions) <= 1:
        return conditions[0] if conditions else F.lit(False)
    halves = pairwise([0, len(conditions) // 2, len(conditions)])
    left, right = (_balanced_or(conditions[start:end]) for start, end in halves)
    return left | right


def _label_by_conditions(
    df: DataFrame, label_col: str, conditions: dict[str, Column]
) -> DataFrame:
    """Emit each row once per matching condition, with the condition's name in ``label_col``."""
    labels = F.array(
        *(F.when(condition, name) for name, condition in conditions.items())
    )
    return df.withColumn(
        label_col, F.explode(F.array_compact(labels.cast("array<string>")))
    )


def _match_gram_prefixes(df: DataFrame, prefixes: Collection[str]) -> DataFrame:
    filters = {prefix: F.col("gram").startswith(prefix) for prefix in sorted(prefixes)}
    return _label_by_conditions(
        df.where(_balanced_or(list(filters.values()))), "clue", filters
    )


class TrigramIndex:
    """A trigram index in a versioned folder. A rebuild takes effect only when it is complete."""

    def __init__(self, folder: Folder):
        self._spark = folder.spark
        self._editions = VersionedFolder(folder)

    def exists(self) -> bool:
        return self._editions.exists()

    def build(self, df: DataFrame) -> None:
        """Index each row's full ``value`` by its ``source``, skipping null values.

        Duplicates are pre-aggregated within each task. A very common n-gram spans many files.
        """
        distinct = materialize(
            df.where(F.col("value").isNotNull())
            .groupBy("source", "value")
            .agg(F.count("*").alias("n_rows")),
            size=F.sum(F.octet_length("value") + 2),
        )
        size_bytes = distinct.figures["size"] or 1
        n_shards = max(MIN_SHARDS, math.ceil(size_bytes / SHARD_BYTES))
        n_files = math.ceil(
            size_bytes * _POSTING_BYTES / BYTES_PER_FILE.get(self._spark)
        )
        values_df = distinct.rows.withColumn("value_id", F.xxhash64("source", "value"))
        values_df = values_df.withColumn(
            "shard", F.pmod("value_id", F.lit(n_shards)).cast("int")
        )
        with self._editions.new() as version:
            writer = values_df.hint("rebalance", "shard").write.partitionBy("shard")
            writer.parquet((version / "values").path)
            postings_df = (
                self._read(version, "values")
                .withColumn("characters", padded_characters("value"))
                .select(
                    F.explode(grams("characters")).alias("gram"), "value_id", "shard"
                )
                .repartitionByRange(n_files, "gram", "value_id")
            )
            postings_df.sortWithinPartitions("gram").write.parquet(
                (version / "postings").path
            )
            counts = self._read(version, "postings").groupBy("gram").count()
            counts.toDF("gram", "n_values").orderBy("gram").write.parquet(
                (version / "grams").path
            )
        distinct.discard()

    def search(self, patterns: Collection[str]) -> DataFrame:
        """Return the ``source``, ``value`` and ``n_rows`` of every match for each ``pattern``.

        Only a pattern with neither a literal part nor a fixed length, such as ``_%``, requires a
        full scan.
        """
        version = self._editions.latest()
        wildcards = {text: Wildcard(text) for text in patterns}
        filters = {
            text: wildcard.matches("value") for text, wildcard in wildcards.items()
        }
        prefixes = {
            text: results for text, wc in wildcards.items() if (results := wc.clues())
        }
        results = [literal_rows(self._spark, _MATCH_SCHEMA, [])]
        if prefixes:
            candidates = materialize(
                self._candidates(version, prefixes), shards=F.collect_set("shard")
            )
            values_df = self._read(version, "values", candidates.figures["shards"])
            is_match = _balanced_or(
                [(F.col("pattern") == text) & filters[text] for text in prefixes]
            )
            results.append(
                values_df.join(candidates.rows, ["shard", "value_id"]).where(is_match)
            )
        if scan_filters := {
            text: cond for text, cond in filters.items() if text not in prefixes
        }:
            results.append(
                _label_by_conditions(
                    self._read(version, "values"), "pattern", scan_filters
                )
            )
        return union_all(results).select(*results[0].columns)

    def _candidates(self, version: Folder, prefixes: dict[str, set[str]]) -> DataFrame:
        """Return the values that contain all of a ``pattern``'s rarest n-gram prefixes."""
        grams_df = _match_gram_prefixes(
            self._read(version, "grams"), set().union(*prefixes.values())
        )
        n_postings = dict(grams_df.groupBy("clue").sum("n_values").collect())
        lookups = []
        for pattern, pattern_prefixes in prefixes.items():
            rarest = sorted(pattern_prefixes, key=lambda p: (n_postings.get(p, 0), p))[
                :_GRAMS_PER_PATTERN
            ]
            lookups += [(pattern, prefix, len(rarest)) for prefix in rarest]
        lookup_df = literal_rows(
            self._spark, "pattern string, clue string, needed int", lookups
        )
        return (
            _match_gram_prefixes(
                self._read(version, "postings"), {prefix for _, prefix, _ in lookups}
            )
            .join(lookup_df, "clue")
            .groupBy("pattern", "needed", "shard", "value_id")
            .agg(F.size(F.collect_set("clue")).alias("held"))
            .where(F.col("held") == F.col("needed"))
            .select("pattern", "shard", "value_id")
        )

    def _read(
        self, version: Folder, part: str, shards: Collection[int] | None = None
    ) -> DataFrame:
        """Read one part of the index, or selected value shards without listing the others."""
        path = (version / part).path
        paths = (
            [path] if shards is None else [f"{path}/shard={shard}" for shard in shards]
        )
        return (
            self._spark.read.schema(_SCHEMAS[part])
            .option("basePath", path)
            .parquet(*paths)
        )
