"""Same-day funnel, session and attribution jobs for signup conversion."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapweave.functions.numbers import percent
from snapweave.operators.attribution import attribute_conversions
from snapweave.operators.dashboard import (
    dashboard_grouping_sets,
    enrich_events,
    together_and_alone,
)
from snapweave.operators.funnel import (
    PairFilter,
    funnel_conversion,
    funnel_drop_off,
    funnel_entries,
    funnel_variants,
)
from snapweave.operators.network.absorption import reach_probabilities
from snapweave.operators.sequences import step_pairs, step_transitions
from snapweave.operators.sessions import sessionize
from snapweave.operators.timeline import dedupe_events
from snapweave.plans.web.inputs import (
    DEVICE_COLUMNS,
    HIT,
    HOME,
    SIGNUP,
    read_devices,
    read_hits,
)

# Funnel reports exclude pages with this many event pairs or fewer, as their rates are too noisy.
MIN_HITS = 300

_REPORT_NAMES = {
    "n_pairs": "num_of_hits",
    "n_converted": "signed_up",
    "pct_converted": "pct_signed_up",
}


def web_events_dedupe(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicate hits from identified users, using the same rules as the funnel jobs."""
    return dedupe_events(read_hits(spark, source_dir), HIT)


def signup_funnel_report(
    spark: SparkSession,
    source_dir: str,
    *,
    target: str = SIGNUP,
    min_hits: int = MIN_HITS,
) -> DataFrame:
    """Compute the same-day signup conversion rate for each page.

    ``num_of_hits`` counts pairs of a visit to the page and any later hit that day, while
    ``signed_up`` counts distinct users. The rate is therefore users per 100 pairs.
    """
    report = funnel_conversion(read_hits(spark, source_dir), HIT, target, min_hits)
    return report.withColumnsRenamed(_REPORT_NAMES)


def signup_funnel_narrowed(
    spark: SparkSession,
    source_dir: str,
    *,
    source: str = HOME,
    target: str = SIGNUP,
    min_hits: int = MIN_HITS,
) -> DataFrame:
    """Compute signup funnel variants: two-page allowlist, page changes only, and home to signup."""
    variants = {
        "allow_list": PairFilter([source, target], [source, target]),
        "distinct_steps": PairFilter(distinct_steps=True),
        "home_to_signup": PairFilter([source], [target]),
    }
    report = funnel_variants(
        read_hits(spark, source_dir), HIT, target, min_hits, **variants
    )
    return report.withColumnsRenamed(_REPORT_NAMES)


def event_sequence_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count all (earlier page, later page) pairs per user and day."""
    return step_pairs(read_hits(spark, source_dir), HIT)


def funnel_by_device(
    spark: SparkSession, source_dir: str, *, source: str = HOME, target: str = SIGNUP
) -> DataFrame:
    """Compute conversion rates by the device of each user's first ``source`` hit of the day."""
    device_counts = (
        funnel_entries(
            read_hits(spark, source_dir), HIT, source, target, carry=["device_id"]
        )
        .groupBy("device_id")
        .agg(F.count("*").alias("entries"), F.count_if("converted").alias("converted"))
    )
    devices = read_devices(spark, source_dir)
    return dashboard_grouping_sets(
        enrich_events(device_counts, devices, "device_id", DEVICE_COLUMNS, how="left"),
        together_and_alone(DEVICE_COLUMNS),
        n_entries=F.sum("entries"),
        n_converted=F.sum("converted"),
    ).withColumn("pct_converted", percent("n_converted", "n_entries"))


def funnel_ordered_steps(
    spark: SparkSession,
    source_dir: str,
    *,
    steps: tuple[str, ...] = (HOME, "/pricing", SIGNUP, "/checkout"),
) -> DataFrame:
    """Compute daily user counts and drop-off for each step of an ordered funnel."""
    return funnel_drop_off(read_hits(spark, source_dir), HIT, steps)


def web_sessions(
    spark: SparkSession, source_dir: str, *, idle_minutes: int = 30
) -> DataFrame:
    """Sessionize hits per user and return each session's landing URL, exit URL and signup flag."""
    timeout = timedelta(minutes=idle_minutes)
    return sessionize(
        read_hits(spark, source_dir), HIT, timeout, goal=SIGNUP
    ).withColumnsRenamed(
        {"first_step": "landing_url", "last_step": "exit_url", "converted": "signed_up"}
    )


def page_signup_probability(
    spark: SparkSession,
    source_dir: str,
    *,
    target: str = SIGNUP,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Estimate each page's signup probability by modeling page transitions as a Markov chain."""
    transitions = step_transitions(read_hits(spark, source_dir), HIT)
    return reach_probabilities(transitions, target, tolerance).withColumnsRenamed(
        {"step": HIT.step, "n_moves": "n_events", "probability": "signup_probability"}
    )


def signup_attribution(
    spark: SparkSession, source_dir: str, *, target: str = SIGNUP
) -> DataFrame:
    """Attribute signups to earlier same-day pages by first-touch, last-touch and linear models."""
    return attribute_conversions(read_hits(spark, source_dir), HIT, target)


JOBS = (
    web_events_dedupe,
    signup_funnel_report,
    signup_funnel_narrowed,
    event_sequence_pairs,
    funnel_by_device,
    funnel_ordered_steps,
    web_sessions,
    page_signup_probability,
    signup_attribution,
)
