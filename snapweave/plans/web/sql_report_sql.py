"""DuckDB reference query for ``sql_report``."""

from snapweave.plans.web.inputs_sql import BROWSER_ACTIVITY_CTE, lifecycle

WAREHOUSE_SQL_REPORT = f"""
WITH {BROWSER_ACTIVITY_CTE}
SELECT date, browser_type, weekly_active_state,
    count(DISTINCT user_id) AS n_users,
    count(DISTINCT user_id) FILTER (date - day < 7) AS n_recent_users,
    count(*) AS browser_days
FROM {lifecycle("hits")} JOIN browsed USING (user_id)
WHERE dayofweek(date) = 0 AND day <= date
GROUP BY ALL
"""
