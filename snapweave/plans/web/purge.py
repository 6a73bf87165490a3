"""Purge users from all partitions of the cumulative tables, which otherwise retain them forever.

Overwriting a partition is not atomic (a delete, then a rename), and a partition cannot be rebuilt
once its source hits have expired, so retained rows are staged first. A non-empty staging table
marks an incomplete purge, which the next purge resumes first. No load may run in between.

The warehouse stores a hash of each purged ID so that later loads and repairs exclude those users.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapweave.functions import alias_columns
from snapweave.operators.combine import union_all
from snapweave.operators.periods import rows_per_day
from snapweave.operators.skew import lookup_join
from snapweave.parallel import run_concurrently
from snapweave.plans.cumulative_tables import Loader
from snapweave.plans.web.activity import USER_DEVICES_CUMULATED, date_list_loader
from snapweave.plans.web.growth import USERS_GROWTH_ACCOUNTING, lifecycle_loader
from snapweave.plans.web.inputs import (
    HIT,
    LATEST_DAY,
    PURGED_USERS,
    browser_activity,
    id_digest,
    read_devices,
    read_hits,
    user_activity,
    with_string_user_id,
)
from snapweave.plans.web.long_history import list_history_tables
from snapweave.plans.web.monthly import USER_MONTHLY_METRICS
from snapweave.scratch import materialize
from snapweave.sources.warehouse import TableSpec, Warehouse
from snapweave.streaming.day_close import CLOSED_DATE_LISTS, CLOSED_LIFECYCLE
from snapweave.streaming.day_repair import DATE_LIST_REVISIONS, LIFECYCLE_REVISIONS

_STAGING_PARTITION = 0


class UserPurge:
    """Purges users from a single date-partitioned table."""

    def __init__(self, warehouse: Warehouse, spec: TableSpec):
        self.table = warehouse.table(spec)
        self._day = spec.partition_by[0]
        staging_spec = TableSpec(
            f"{spec.name}_staged", f"{spec.schema}, slot int", ("slot",)
        )
        log_schema = "date date, removed bigint, request string"
        log_spec = TableSpec(f"{spec.name}_purges", log_schema, ("request",))
        self._staging = warehouse.table(staging_spec)
        self._log = warehouse.table(log_spec)

    def remove(self, users_df: DataFrame, request_id: str) -> None:
        """Rewrite affected partitions without the given users and log the rows deleted from each."""
        self.finish()
        existing_df = self.table.read()
        date_col = F.col(self._day)
        purge_keys_df = (
            users_df.select(HIT.user).distinct().withColumn("doomed", F.lit(True))
        )
        # Find affected partitions and, in the same pass, count retained rows to size the rewrite.
        affected = materialize(
            lookup_join(
                existing_df.select(HIT.user, date_col.alias("date")),
                purge_keys_df,
                [HIT.user],
                "left",
            )
            .groupBy("date")
            .agg(
                F.count("doomed").alias("removed"),
                F.count_if(F.isnull("doomed")).alias("kept"),
            )
            .where(F.col("removed") > 0)
        )
        if affected.count:
            row_counts = rows_per_day(affected.rows, "date", F.sum("kept"))
            log_df = union_all([self.removed(request_id), affected.rows])
            log_df = log_df.groupBy("date").agg(F.max("removed").alias("removed"))
            self._log.publish(
                log_df.withColumn("request", F.lit(request_id)), request_id
            )
            # Add a null-user placeholder per date so partitions left empty are still rewritten.
            placeholders_df = affected.rows.select(F.col("date").alias(self._day))
            retained_df = lookup_join(
                existing_df.where(date_col.isin(list(row_counts))),
                users_df,
                [HIT.user],
                "left_anti",
            )
            staged_df = union_all([retained_df, placeholders_df]).withColumn(
                "slot", F.lit(_STAGING_PARTITION)
            )
            self._staging.publish(staged_df, _STAGING_PARTITION)
            self._publish_staged(row_counts)
        affected.discard()

    def finish(self) -> None:
        """Publish any staged partitions and clear the staging table."""
        if self._staging.has(_STAGING_PARTITION) and (
            row_counts := rows_per_day(self._staging.read(), self._day)
        ):
            self._publish_staged(row_counts)

    def removed(self, request_id: str) -> DataFrame:
        """Return the ``removed`` row count per ``date`` for a purge request."""
        return self._log.read_any([request_id]).drop("request")

    def _publish_staged(self, row_counts: Mapping[date, int]) -> None:
        retained_df = self._staging.read().where(F.col(HIT.user).isNotNull())
        self.table.publish_sized(retained_df, row_counts, known_unique=True)
        self._staging.publish(self._staging.read_any([]), _STAGING_PARTITION)


def _get_users_by_device_type(
    hits_df: DataFrame, devices_df: DataFrame, device_type: str
) -> DataFrame:
    device_ids_df = devices_df.where(F.col("device_type") == device_type).select(
        "device_id"
    )
    return (
        lookup_join(hits_df, device_ids_df, ["device_id"], "left_semi")
        .select(HIT.user)
        .dropna()
    )


def _get_additional_purges(store: Warehouse) -> list[UserPurge]:
    """Return a purge for each additional user history table that exists in the warehouse."""
    streaming_specs = (
        CLOSED_DATE_LISTS,
        CLOSED_LIFECYCLE,
        DATE_LIST_REVISIONS,
        LIFECYCLE_REVISIONS,
    )
    specs = [*list_history_tables(store), USER_MONTHLY_METRICS, *streaming_specs]
    return [
        UserPurge(store, spec) for spec in specs if store.table(spec).folder.exists()
    ]


def _align_loaded_days(
    spark: SparkSession, loaders: list[Loader], last_day: date
) -> None:
    """Backfill the tables to the same dates, loading full history if any is uninitialized."""
    if not all(loader.table.is_begun() for loader in loaders):
        run_concurrently(
            spark, *(partial(loader.complete, last_day) for loader in loaders)
        )
    loaded_days = {day for loader in loaders for day in loader.table.periods()}
    run_concurrently(spark, *(partial(loader.fill, loaded_days) for loader in loaders))


def web_user_purge(
    spark: SparkSession,
    source_dir: str,
    *,
    user_ids: tuple[int, ...] = (),
    device_type: str = "crawler",
    last_day: date = LATEST_DAY,
    warehouse: str | None = None,
) -> DataFrame:
    """Purge users from the date-list and lifecycle tables and count deleted and retained rows.

    Purges ``user_ids`` or, if none are given, every user seen on a device of ``device_type``.
    If either table has never been loaded, both are first backfilled through ``last_day``. A date
    present in only one table is backfilled in the other, so no count is 0 due to a missing snapshot.

    Also purges any existing long-history bitmap, monthly metrics, closed-day and revision tables.
    """
    hits_df = read_hits(spark, source_dir)
    devices_df = read_devices(spark, source_dir)
    if user_ids:
        target_users_df = spark.range(1).select(
            F.explode(F.lit(list(user_ids))).alias(HIT.user)
        )
    else:
        target_users_df = _get_users_by_device_type(hits_df, devices_df, device_type)
    # Derive the request ID from the set of users so that a rerun finds its earlier log entries.
    users = materialize(
        with_string_user_id(target_users_df).distinct(),
        digest=F.bit_xor(F.xxhash64(HIT.user)),
    )
    request_id = f"{users.count}_users_{(users.figures['digest'] or 0) % 2**64:016x}"

    store = Warehouse(spark, warehouse)
    browser_loader = date_list_loader(store, browser_activity(hits_df, devices_df))
    user_loader = lifecycle_loader(store, user_activity(hits_df))
    date_list_purge = UserPurge(store, USER_DEVICES_CUMULATED)
    lifecycle_purge = UserPurge(store, USERS_GROWTH_ACCOUNTING)
    purges = [date_list_purge, lifecycle_purge, *_get_additional_purges(store)]
    # Resume interrupted purges first so their partitions are restored from staging, not from hits.
    run_concurrently(spark, *(purge.finish for purge in purges))
    _align_loaded_days(spark, [browser_loader, user_loader], last_day)

    digests_df = users.rows.select(id_digest(), F.lit(request_id).alias("request"))
    store.table(PURGED_USERS).publish(digests_df, request_id)
    run_concurrently(
        spark, *(partial(purge.remove, users.rows, request_id) for purge in purges)
    )

    counts_df = union_all(
        [
            date_list_purge.removed(request_id).withColumnRenamed(
                "removed", "datelist_removed"
            ),
            date_list_purge.table.read().selectExpr(
                "active_dt AS date", "1 AS datelist_kept"
            ),
            lifecycle_purge.removed(request_id).withColumnRenamed(
                "removed", "growth_removed"
            ),
            lifecycle_purge.table.read().selectExpr(
                "date",
                "1 AS growth_kept",
                "int(last_active_date = date) AS active_kept",
            ),
        ]
    )
    totals = {name: F.zeroifnull(F.sum(name)) for name in counts_df.columns[1:]}
    return counts_df.groupBy("date").agg(*alias_columns(totals))


JOBS = (web_user_purge,)
