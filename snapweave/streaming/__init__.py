"""Streaming jobs that incrementally update tables from a file source.

Each run processes all available data in micro-batches and returns the stored table. The next run
on the same warehouse resumes from the checkpoint. Writes are keyed by batch ID, so replaying a
batch after a failure is idempotent.

Results do not depend on how rows are batched, and late rows are never dropped. Only day
finalization depends on arrival order, and it stores late rows separately. Small per-key state is
kept in Spark's state store. State that would grow as large as the stream itself is kept in a table,
from which each batch recomputes only the affected days or entities.
"""
