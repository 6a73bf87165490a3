"""DuckDB reference query for ``purge``."""

from snapweave.plans.web.inputs_sql import BROWSER_ACTIVITY_CTE, explode_days_from

WEB_USER_PURGE = f"""
WITH {BROWSER_ACTIVITY_CTE},
crawlers AS (
    SELECT user_id FROM web_events JOIN devices USING (device_id)
    WHERE device_type = 'crawler' AND user_id IS NOT NULL
),
marked AS (SELECT *, user_id IN (FROM crawlers) AS purged FROM browsed)
SELECT date,
    count(DISTINCT (user_id, browser_type)) FILTER (purged) AS datelist_removed,
    count(DISTINCT (user_id, browser_type)) FILTER (NOT purged) AS datelist_kept,
    count(DISTINCT user_id) FILTER (purged) AS growth_removed,
    count(DISTINCT user_id) FILTER (NOT purged) AS growth_kept,
    count(DISTINCT user_id) FILTER (NOT purged AND day = date) AS active_kept
FROM (SELECT *, {explode_days_from("day")} AS date FROM marked)
GROUP BY date
"""
