"""DuckDB reference queries for ``retention``."""

from snapweave.plans.web.growth_sql import LIFECYCLE
from snapweave.plans.web.inputs_sql import DEVICE_JOIN, rounded_percent

_COHORT_AGE_CTE = f"""
{LIFECYCLE},
aged AS (
    SELECT user_id, date, active, dayofweek(first_active_date)::INT AS cohort_dow,
        (date - first_active_date)::INT AS days_since_signup
    FROM lifecycle
)
"""

_RETENTION_METRICS = f"""
    count(*) FILTER (active) AS active_count,
    {rounded_percent("count(*) FILTER (active)", "count(*)")} AS pct_active
"""

COHORT_RETENTION_REPORT = f"""
WITH {_COHORT_AGE_CTE} SELECT date, cohort_dow, days_since_signup, {_RETENTION_METRICS} FROM aged GROUP BY ALL
"""

RETENTION_BY_WEEKDAY = f"""
WITH {_COHORT_AGE_CTE}
SELECT *,
    (rank() OVER (PARTITION BY days_since_signup ORDER BY pct_active DESC))::INT AS weekday_rank
FROM (
    SELECT cohort_dow, days_since_signup, count(*) AS eligible_users, {_RETENTION_METRICS}
    FROM aged
    GROUP BY ALL
)
"""

RETENTION_BY_FIRST_DEVICE = f"""
WITH {_COHORT_AGE_CTE},
arrivals AS (
    SELECT DISTINCT ON (user_id) user_id, device_id FROM hits ORDER BY event_time, device_id
),
traits AS (
    SELECT user_id,
        unnest(['os_type', 'device_type', 'browser_type', '(overall)']) AS aggregation_level,
        unnest([os_type, device_type, browser_type, '(overall)']) AS trait
    FROM arrivals LEFT {DEVICE_JOIN}
)
SELECT aggregation_level, coalesce(trait, 'Unknown') AS dimension_value, days_since_signup,
    count(*) AS eligible_users, {_RETENTION_METRICS}
FROM aged JOIN traits USING (user_id)
WHERE days_since_signup IN (1, 7, 30)
GROUP BY ALL
"""
