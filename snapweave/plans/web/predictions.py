"""User behaviour models. All features are point-in-time correct to avoid data leakage."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapweave.functions import alias_columns
from snapweave.functions.arrays import first_item, last_item
from snapweave.functions.bitmaps import BitmapLayout
from snapweave.functions.ordering import nulls_last
from snapweave.operators.activity import (
    ACTIVITY_DATE,
    DATES_ACTIVE,
    DateListModel,
    activity_bitmaps,
    datelist_snapshot,
)
from snapweave.operators.dashboard import enrich_events
from snapweave.operators.learning import cluster_bit_strings, predict_probability
from snapweave.plans.web.inputs import (
    HIT,
    LATEST_DAY,
    ONE_DAY,
    SIGNUP,
    dated,
    read_devices,
    read_hits,
)
from snapweave.scratch import materialize

_DAYS_PER_WEEK = 7
_RECENT_ACTIVITY_LAYOUT = BitmapLayout(width=30, lookback=30)


def _churn_features() -> dict[str, Column]:
    """Build churn features from ``past``, a user's active dates on or before ``cutoff``."""
    tenure = F.datediff("cutoff", first_item("past"))
    days_inactive = F.datediff("cutoff", last_item("past"))
    active_day_counts = {
        days: _RECENT_ACTIVITY_LAYOUT.days_active("bitmap", 1, days)
        for days in (3, 7, 14, 30)
    }
    return {
        **{
            f"days_in_{days}": F.log1p(count)
            for days, count in active_day_counts.items()
        },
        "idle": F.log1p(days_inactive),
        # Cap tenure because it grows with the age of the dataset, not just with user loyalty.
        "tenure": F.log1p(F.least(tenure, F.lit(_RECENT_ACTIVITY_LAYOUT.lookback))),
        "came_back": (F.size("past") > 1).cast("int"),
    }


def churn_prediction(
    spark: SparkSession,
    source_dir: str,
    *,
    day: date = LATEST_DAY - ONE_DAY * _DAYS_PER_WEEK,
    training_weeks: int = 3,
) -> DataFrame:
    """Predict which users active in the 30 days through ``day`` will be inactive the next week.

    The model is trained on earlier weekly cutoffs, whose labels are known as of ``day``.
    """
    date_list_model = DateListModel((HIT.user,), day="horizon", newest_first=False)
    hits_df = dated(read_hits(spark, source_dir))
    date_lists_df = datelist_snapshot(
        hits_df, date_list_model, day + ONE_DAY * _DAYS_PER_WEEK
    )
    cutoffs = [
        day - ONE_DAY * _DAYS_PER_WEEK * weeks for weeks in range(training_weeks + 1)
    ]
    cutoff = F.col("cutoff")
    features = _churn_features()
    is_retained = F.exists(
        DATES_ACTIVE, lambda dt: dt.between(cutoff + 1, cutoff + _DAYS_PER_WEEK)
    )
    examples_df = (
        date_lists_df.withColumn("cutoff", F.explode(F.lit(cutoffs)))
        .withColumn("past", F.filter(DATES_ACTIVE, lambda dt: dt <= cutoff))
        .withColumn("bitmap", _RECENT_ACTIVITY_LAYOUT.encode("past", cutoff + 1))
        .where(F.col("bitmap") != 0)
        .select(
            HIT.user,
            "cutoff",
            (~is_retained).alias("churned"),
            *alias_columns(features),
        )
    )
    scored_df = predict_probability(
        examples_df, cutoff < day, "churned", list(features)
    )
    return scored_df.select(
        HIT.user, "churned", F.col("prediction").alias("churn_probability")
    )


def _history_features() -> dict[str, Column]:
    """Build features from each user's activity before the current row's date."""
    user_window = Window.partitionBy(HIT.user).orderBy(ACTIVITY_DATE)
    history_window = user_window.rowsBetween(Window.unboundedPreceding, -1)
    prior_days = F.count("*").over(history_window)
    prior_signups = F.count_if("signed_up").over(history_window)
    days_since_last_visit = F.datediff(
        ACTIVITY_DATE, F.lag(ACTIVITY_DATE).over(user_window)
    )
    return {
        "is_new": (prior_days == 0).cast("int"),
        "earlier_days": F.log1p(prior_days),
        "has_signed_up": (prior_signups > 0).cast("int"),
        "signup_rate": prior_signups / (prior_days + 1),
        "days_away": F.log1p(F.coalesce(days_since_last_visit, F.lit(0))),
    }


def signup_propensity(
    spark: SparkSession, source_dir: str, *, first_day: date = date(2023, 1, 18)
) -> DataFrame:
    """Predict at a user's first hit of a day whether they will reach signup later that day.

    The model is trained on dates before ``first_day`` and scores the rest. Features are the site
    section and device of the first hit, plus the user's activity history.
    """
    first_hit_time = F.col("first")[HIT.time]
    visits_df = (
        dated(read_hits(spark, source_dir))
        .withColumn("section", F.regexp_extract(HIT.step, r"^/?[^/?]*", 0))
        .groupBy(HIT.user, ACTIVITY_DATE)
        .agg(
            F.min(nulls_last(HIT.time, "section", "device_id")).alias("first"),
            F.max(F.when(F.col(HIT.step) == SIGNUP, F.col(HIT.time))).alias(
                "last_signup"
            ),
        )
        .select(
            HIT.user,
            ACTIVITY_DATE,
            first_hit_time.alias("first_time"),
            "first.section",
            "first.device_id",
            F.coalesce(F.col("last_signup") > first_hit_time, F.lit(False)).alias(
                "signed_up"
            ),
        )
    )
    features = _history_features()
    device_cols = ["device_type", "os_type"]
    examples_df = enrich_events(
        visits_df.withColumns(features),
        read_devices(spark, source_dir),
        "device_id",
        device_cols,
        "left",
    )
    is_training = F.col(ACTIVITY_DATE) < first_day
    scored_df = predict_probability(
        examples_df, is_training, "signed_up", list(features), ["section", *device_cols]
    )
    return scored_df.select(
        HIT.user,
        F.col(ACTIVITY_DATE).alias(HIT.day),
        "first_time",
        "signed_up",
        F.col("prediction").alias("signup_probability"),
    )


def user_activity_segments(
    spark: SparkSession, source_dir: str, *, day: date = LATEST_DAY, segments: int = 6
) -> DataFrame:
    """Cluster users active in the 30 days before ``day`` by their daily activity pattern."""
    bitmaps_df = activity_bitmaps(
        dated(read_hits(spark, source_dir)),
        [HIT.user],
        day,
        bitmap=_RECENT_ACTIVITY_LAYOUT,
    )
    bits = _RECENT_ACTIVITY_LAYOUT.digits("bitmap").alias("bits")
    active_users_df = bitmaps_df.where(F.col("bitmap") != 0).select(HIT.user, bits)
    clustered_df = cluster_bit_strings(
        materialize(active_users_df).rows, "bits", segments
    )
    return clustered_df.withColumnRenamed("cluster", "segment")


JOBS = (churn_prediction, signup_propensity, user_activity_segments)
