"""DuckDB SQL queries that reproduce the final results of the ``aggregates`` jobs."""

from snapweave.plans.web.activity_sql import AGES, MONTH_BITMAP
from snapweave.plans.web.devices_sql import HITS_WITH_DEVICE
from snapweave.plans.web.growth_sql import LIFECYCLE
from snapweave.plans.web.inputs_sql import (
    AGGREGATION_LEVELS,
    LAST_DAY,
    expand_aggregation_levels,
)

STREAM_USER_DATELIST = f"""
WITH {AGES}
SELECT user_id, browser_type, string_agg(day, ',' ORDER BY age) AS dates_active,
    {MONTH_BITMAP} AS bitmap
FROM ages
GROUP BY ALL
"""

STREAM_GROWTH_ACCOUNTING = f"""
WITH {LIFECYCLE}
SELECT user_id, date, first_active_date, last_active_date, active_days,
    daily_active_state, weekly_active_state
FROM lifecycle
WHERE date = {LAST_DAY}
"""

STREAM_DEVICE_DASHBOARD = f"""
SELECT event_time::DATE AS event_date, aggregation_level, os_type, device_type, browser_type,
    count(*) AS number_of_hits
FROM {expand_aggregation_levels(HITS_WITH_DEVICE, AGGREGATION_LEVELS)}
WHERE event_time IS NOT NULL
GROUP BY ALL
"""
