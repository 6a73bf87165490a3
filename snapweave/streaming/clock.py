"""An event-time watermark that advances with incoming rows and can also be advanced without them.

Spark closes windows and fires timers only as rows arrive, so it stalls at the end of a stream. A
restarted stream also does not rerun the no-data micro-batch that would have applied its last
watermark. Both cases are handled by injecting a *tick*: a heartbeat row with only a timestamp.
"""

from __future__ import annotations

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapweave.functions import ColumnOrName
from snapweave.functions.times import epoch_micros
from snapweave.operators.combine import union_all
from snapweave.sources.warehouse import ConstraintViolation, TableSpec
from snapweave.streaming.runner import Sink, StreamRunner

CLOCK = "clock"

_TICK = "_tick"
_TICKS = TableSpec("ticks", "seconds bigint, tick int", partition_by=("tick",))
_DELAY_MARKER_PREFIX = "wait_seconds_"


class StreamClock:
    """A stream's watermark, which trails the latest event time by ``delay``."""

    def __init__(self, runner: StreamRunner, delay: timedelta = timedelta()):
        """Reject a ``delay`` that differs from the first run's, to keep replays deterministic."""
        if delay < timedelta() or delay.microseconds:
            raise ValueError(
                f"the waiting time must be zero or more whole seconds, not {delay}"
            )
        self._runner = runner
        self._wait_seconds = int(delay.total_seconds())
        self._ticks = runner.own_table(_TICKS)
        if conflicts := set(self._ticks.marks(_DELAY_MARKER_PREFIX)) - {
            str(self._wait_seconds)
        }:
            raise ConstraintViolation(
                f"this stream waits {min(conflicts)} seconds, not {delay}"
            )
        self._ticks.mark(f"{_DELAY_MARKER_PREFIX}{self._wait_seconds}")

    def attach(self, df: DataFrame, time_col: ColumnOrName) -> DataFrame:
        """Add a watermarked ``clock`` from the timezone-naive ``time_col``, always read as UTC."""
        ticks = self._runner.follow(self._ticks).select(
            F.timestamp_seconds("seconds").alias(_TICK)
        )
        event_time = F.timestamp_micros(epoch_micros(time_col))
        watermarked_df = (
            union_all([df, ticks])
            .withColumn(CLOCK, F.coalesce(_TICK, event_time))
            .withWatermark(CLOCK, f"{self._wait_seconds} seconds")
        )
        # Reference the clock column, or predicate pushdown would drop ticks before the watermark.
        return watermarked_df.where(~F.col(_TICK).eqNullSafe(F.col(CLOCK))).drop(_TICK)

    def run(
        self, stream: DataFrame, sink: Sink, mode: str, end_date: date | None
    ) -> None:
        """Process available data and advance the watermark to the end of ``end_date``, if given."""
        target = end_date and datetime.combine(end_date, time(), UTC) + timedelta(
            days=1
        )

        def drain_and_check_watermark() -> bool:
            watermarks = (
                p.eventTime["watermark"] for p in self._runner.drain(stream, sink, mode)
            )
            return target is None or any(
                datetime.fromisoformat(ts) >= target for ts in watermarks
            )

        # One tick advances the watermark. If no-data batches are disabled, a second applies it.
        for _ in range(2):
            if drain_and_check_watermark():
                return
            self._tick(int(target.timestamp()) + self._wait_seconds)
        if not drain_and_check_watermark():
            raise RuntimeError(
                f"the stream's watermark does not follow this clock to {target}"
            )

    def _tick(self, epoch_seconds: int) -> None:
        tick_id = max(map(int, self._ticks.partitions()), default=0) + 1
        columns = F.lit(epoch_seconds).alias("seconds"), F.lit(tick_id).alias("tick")
        self._ticks.publish(
            self._ticks.spark.range(1, numPartitions=1).select(*columns), tick_id
        )


def bypass_watermark(df: DataFrame) -> DataFrame:
    """Overwrite ``clock`` so that no row is dropped as late and the watermark only fires timers.

    The value is the maximum int64 in microseconds, which is also far cheaper for pandas than a
    timestamp.
    """
    return df.withColumn(CLOCK, F.lit(2**63 - 1)).withMetadata(
        CLOCK, df.schema[CLOCK].metadata
    )
