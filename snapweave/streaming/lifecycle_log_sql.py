"""DuckDB SQL equivalent of the ``lifecycle_log`` results."""

from snapweave.plans.web.inputs_sql import HITS_CTE, lifecycle

STREAM_LIFECYCLE_CHANGES = f"""
WITH {HITS_CTE}
SELECT user_id, date,
    lag(daily_active_state) OVER days AS previous_daily_state, daily_active_state,
    lag(weekly_active_state) OVER days AS previous_weekly_state, weekly_active_state
FROM {lifecycle("hits")}
WINDOW days AS (PARTITION BY user_id ORDER BY date)
QUALIFY previous_daily_state IS DISTINCT FROM daily_active_state
    OR previous_weekly_state IS DISTINCT FROM weekly_active_state
"""
