"""DuckDB SQL equivalents of the final ``hits`` results."""

from snapweave.plans.web.funnels_sql import WEB_EVENTS_DEDUPE
from snapweave.plans.web.inputs_sql import HITS_CTE, EVENT_PAIRS_CTE

STREAM_EVENT_DEDUPE = WEB_EVENTS_DEDUPE

STREAM_DAILY_ACTIVITY = f"""
WITH {HITS_CTE}
SELECT user_id, day AS activity_date, count(*) AS n_events,
    min(event_time) AS first_event_time, max(event_time) AS last_event_time
FROM hits
WHERE received_at < day + 1
GROUP BY ALL
"""

STREAM_SIGNUP_CONVERSIONS = f"""
WITH {EVENT_PAIRS_CTE}
SELECT user_id, event_time AS home_time, min(dest_time) AS signup_time, count(*) AS later_signups
FROM pairs
WHERE url = '/' AND dest_url = '/signup'
GROUP BY ALL
"""
