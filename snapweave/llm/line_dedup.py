"""Cross-document line deduplication, to remove boilerplate such as menus, footers and licences.

A line's dedup *key* is the line with surrounding whitespace trimmed and ASCII letters lowercased.
The first document containing a key keeps all of its lines with that key; matching lines are dropped
from every other document. Lines with short keys are always kept.

The 128-bit hashes of seen keys are stored in levelled sorted runs, as in an LSM tree. Each batch of
documents is reduced to one row per key and sort-merge anti-joined against every run, and the
remaining keys are written as a new run. Runs are bucketed, so only the incoming batch is shuffled,
regardless of the size of the index.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapweave.folders import Folder
from snapweave.llm.documents import (
    WHITESPACE,
    join_annotations,
    ascii_lower,
    document_key,
    normalized_text,
)
from snapweave.operators.combine import join_on, union_all
from snapweave.scratch import MaterializedResult, ScratchFolder, materialize
from snapweave.settings import get_shuffle_partitions

MIN_KEY_LENGTH = 10

_RUN_COLUMNS = "hash binary, doc_id bigint, batch int"
_RUN_NAME = re.compile(r"level(\d+)_batches(\d+)_(\d+)_buckets(\d+)_[0-9a-f]+")


@dataclass(frozen=True)
class SortedRun:
    """A bucketed, sorted table of the keys first seen in batches ``first`` through ``last``."""

    level: int
    first: int
    last: int
    buckets: int
    folder: Folder

    @classmethod
    def write(
        cls,
        df: DataFrame,
        parent: Folder,
        level: int,
        first: int,
        last: int,
        buckets: int,
    ) -> SortedRun:
        name = f"level{level}_batches{first}_{last}_buckets{buckets}_{uuid.uuid4().hex}"
        folder = parent / name
        writer = (
            df.repartition(buckets, "hash")
            .write.bucketBy(buckets, "hash")
            .sortBy("hash")
        )
        writer.saveAsTable(name, format="parquet", path=folder.uri)
        # Bucketing requires a catalog table. It is external, so dropping it keeps the data files.
        df.sparkSession.sql(f"DROP TABLE {name}")
        return cls(level, first, last, buckets, folder)

    def read(self) -> DataFrame:
        spark = self.folder.spark
        name = f"line_run_{uuid.uuid4().hex}"
        spark.sql(
            f"CREATE TABLE {name} ({_RUN_COLUMNS}) USING parquet "
            f"CLUSTERED BY (hash) SORTED BY (hash) INTO {self.buckets} BUCKETS LOCATION {{path}}",
            path=self.folder.uri,
        )
        df = spark.table(name)
        spark.sql(f"DROP TABLE {name}")
        return df


class LineIndex:
    """An index of all line keys seen so far, with the document and batch where each first appeared.

    Every ``fan_in`` runs at one level are compacted into one run at the next, so n batches produce
    O(log n) runs and each key is rewritten O(log n) times. An index can be reopened from its
    ``path``. Partially written or already compacted runs are then ignored; the caller is
    responsible for deleting them. ``buckets`` is fixed by the first run, so choose it for the
    final size of the index.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        fan_in: int = 3,
        buckets: int | None = None,
    ):
        if fan_in < 2:
            raise ValueError("fan_in must be at least 2")
        self._folder = Folder(spark, path)
        self._fan_in = fan_in
        self.runs: list[SortedRun] = []
        committed_runs = [
            SortedRun(*map(int, match.groups()), self._folder / name)
            for name in self._folder.names()
            if (match := _RUN_NAME.fullmatch(name))
            and (self._folder / name / "_SUCCESS").exists()
        ]
        for run in sorted(committed_runs, key=lambda run: (run.first, -run.last)):
            if run.first == self.next_batch:
                self.runs.append(run)
        self._buckets = (
            self.runs[0].buckets
            if self.runs
            else buckets or get_shuffle_partitions(spark)
        )

    @property
    def next_batch(self) -> int:
        return self.runs[-1].last + 1 if self.runs else 0

    def unseen(self, lines: DataFrame) -> DataFrame:
        """Return each ``hash`` in ``lines`` that is not indexed, with its minimum ``doc_id``."""
        keys = lines.groupBy("hash").agg(F.min("doc_id").alias("doc_id"))
        keys = keys.repartition(self._buckets, "hash")
        for run in self.runs:
            keys = keys.join(run.read().hint("merge"), "hash", "left_anti")
        return keys

    def add(self, batch_id: int, lines: DataFrame) -> None:
        """Index a batch's new keys. Batch ids start at 0, and replaying a batch is a no-op."""
        if batch_id > self.next_batch:
            raise ValueError(
                f"batch {self.next_batch} must be added before batch {batch_id}"
            )
        if batch_id == self.next_batch:
            new_keys = self.unseen(lines).withColumn("batch", F.lit(batch_id))
            self.runs.append(
                SortedRun.write(
                    new_keys, self._folder, 0, batch_id, batch_id, self._buckets
                )
            )
            self._compact()

    def owners(self, batches: range) -> DataFrame:
        """Return the ``hash`` and owning ``doc_id`` of each key first seen in ``batches``."""
        runs = [
            run
            for run in self.runs
            if run.first <= batches[-1] and run.last >= batches[0]
        ]
        df = union_all(run.read() for run in runs)
        return df.where(F.col("batch").between(batches[0], batches[-1])).drop("batch")

    def _compact(self) -> None:
        while len(candidates := self.runs[-self._fan_in :]) == self._fan_in:
            if candidates[0].level != candidates[-1].level:
                return
            df = union_all(run.read() for run in candidates)
            run_spec = candidates[0].level + 1, candidates[0].first, candidates[-1].last
            self.runs[-self._fan_in :] = [
                SortedRun.write(df, self._folder, *run_spec, self._buckets)
            ]


def _split_lines() -> Column:
    return F.split(normalized_text(), "\n")


def hash_lines(documents: DataFrame, min_length: int = MIN_KEY_LENGTH) -> DataFrame:
    """Return the ``hash`` and location of each line key of at least ``min_length`` code points."""
    stripped = F.btrim("line", F.lit(WHITESPACE))
    return (
        documents.select(document_key().alias("key"), _split_lines().alias("lines"))
        .select("key", F.posexplode_outer("lines").alias("line_number", "line"))
        .where(F.length(stripped) >= min_length)
        .select(
            "key",
            "key.doc_id",
            "line_number",
            F.unhex(F.md5(ascii_lower(stripped))).alias("hash"),
        )
    )


def _find_dropped_lines(lines: DataFrame, owners: DataFrame) -> MaterializedResult:
    """Collect the line numbers to remove as ``dropped_lines``, for each affected document.

    The join key includes ``doc_id`` as well as the hash, so very common lines do not cause skew.
    """
    duplicates = join_on(
        lines, owners, ["hash", "doc_id"], "left_anti", match_nulls=True
    )
    line_numbers = F.sort_array(F.collect_set("line_number")).alias("dropped_lines")
    return materialize(duplicates.groupBy("key").agg(line_numbers))


def _remove_lines(documents: DataFrame, dropped_lines: MaterializedResult) -> DataFrame:
    """Rebuild each text without its dropped lines. This is the only step that may shuffle text."""
    dropped = F.coalesce("dropped_lines", F.array().cast("array<int>"))

    def join_remaining_lines(lines: Column) -> Column:
        line_numbers = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), dropped)
        return F.array_join(F.transform(line_numbers, lambda i: lines[i]), "\n")

    # The outer transform binds the split text to a variable, to avoid re-splitting it per line.
    rebuilt = F.transform(F.array(_split_lines()), join_remaining_lines)[0]
    text = F.when(F.size(dropped) > 0, rebuilt).otherwise(F.col("text"))
    annotated = join_annotations(documents, document_key(), dropped_lines.rows)
    return annotated.withColumns(
        {
            "text": text,
            "n_lines": F.size(_split_lines()).cast("bigint"),
            "dropped_lines": dropped,
        }
    )


def dedup_batch(
    documents: DataFrame,
    index: LineIndex,
    batch_id: int,
    min_length: int = MIN_KEY_LENGTH,
) -> DataFrame:
    """Deduplicate one incremental batch, as in ``dedup_lines``. Earlier batches take precedence.

    Idempotent: rerunning a batch gives the same result, even after later batches were added.
    """
    lines = materialize(hash_lines(documents, min_length))
    index.add(batch_id, lines.rows)
    dropped_lines = _find_dropped_lines(
        lines.rows, index.owners(range(batch_id, batch_id + 1))
    )
    lines.discard()
    return _remove_lines(documents, dropped_lines)


def dedup_lines(
    documents: DataFrame, batches: int = 4, min_length: int = MIN_KEY_LENGTH
) -> DataFrame:
    """Remove from each ``text`` the lines whose key also occurs under a smaller ``doc_id``.

    Adds ``n_lines`` (the line count before removal) and ``dropped_lines`` (zero-based line
    numbers). The corpus is indexed in ``batches`` id ranges; their count does not affect the result.

    A null or empty text counts as one empty line and is left unchanged; a text whose lines are all
    dropped becomes empty. Rows that share an id, including null, count as one document for line
    ownership, and null ids sort last. All rows and other columns are preserved; empty input yields
    empty output.
    """
    if batches < 1:
        raise ValueError("batches must be positive")
    quantiles = [i / batches for i in range(1, batches + 1)]
    ids = documents.select(F.col("doc_id").cast("bigint"))
    bounds = (ids.agg(F.percentile_approx("doc_id", quantiles)).first()[0] or [])[:-1]
    exceeds_bound = (
        F.coalesce(F.col("doc_id") > bound, F.lit(True)).cast("int") for bound in bounds
    )
    batched = hash_lines(documents, min_length).withColumn(
        "batch", sum(exceeds_bound, F.lit(0))
    )
    lines = materialize(batched, ["batch"])

    folder = ScratchFolder(documents.sparkSession)
    index = LineIndex(documents.sparkSession, folder.path)
    for batch_id in range(batches):
        index.add(batch_id, lines.rows.where(F.col("batch") == batch_id))
    dropped_lines = _find_dropped_lines(lines.rows, index.owners(range(batches)))
    lines.discard()
    folder.discard()
    return _remove_lines(documents, dropped_lines)
