"""DuckDB SQL equivalents of the ``devices`` jobs."""

from snapweave.plans.web.inputs_sql import (
    AGGREGATION_LEVELS,
    LAST_DAY,
    DEVICE_JOIN,
    expand_aggregation_levels,
)

HITS_WITH_DEVICE = f"web_events {DEVICE_JOIN}"

ALL_GRAINS = f"""{AGGREGATION_LEVELS} || [
    'os_type___device_type', 'os_type___browser_type', 'device_type___browser_type', '(overall)'
]"""


def _dashboard_query(levels: str, measures: str = "count(*) AS number_of_hits") -> str:
    return f"""
SELECT aggregation_level, os_type, device_type, browser_type, {measures}
FROM {expand_aggregation_levels(HITS_WITH_DEVICE, levels)}
GROUP BY ALL
"""


WEB_EVENTS_ENRICH = f"""
SELECT user_id, device_id, url, event_time, coalesce(COLUMNS('_type$'), 'Unknown')
FROM {HITS_WITH_DEVICE}
"""

DEVICE_DASHBOARD_BUILD = _dashboard_query(AGGREGATION_LEVELS)

DEVICE_DASHBOARD_SLICE = _dashboard_query("['os_type___device_type___browser_type']")

DEVICE_DASHBOARD_CUBE = _dashboard_query(ALL_GRAINS)

DEVICE_DASHBOARD_ROLLUP = _dashboard_query(
    "['os_type___device_type___browser_type', 'os_type___device_type', 'os_type', '(overall)']"
)

DEVICE_DASHBOARD_MERGE = _dashboard_query(
    AGGREGATION_LEVELS,
    f"""
    count(*) FILTER (received_at < {LAST_DAY}) AS previous_hits,
    count(*) FILTER (received_at >= {LAST_DAY}) AS added_hits,
    count(*) AS number_of_hits
    """,
)
