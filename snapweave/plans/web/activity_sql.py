"""DuckDB SQL equivalents of the ``activity`` jobs."""

from snapweave.plans.web.inputs_sql import (
    BROWSER_ACTIVITY_CTE,
    HITS_CTE,
    LAST_DAY,
    explode_days_from,
)

AGES = f"{BROWSER_ACTIVITY_CTE}, ages AS (SELECT *, {LAST_DAY} - day AS age FROM browsed WHERE age >= 0)"

MONTH_BITMAP = "sum(if(age BETWEEN 1 AND 30, 1::BIGINT << (32 - age), 0))::BIGINT"

DAILY_USER_ACTIVITY = f"""
WITH {BROWSER_ACTIVITY_CTE} SELECT user_id, browser_type, day AS activity_date, n_events FROM browsed
"""

USER_DATELIST_BACKFILL = f"""
WITH {BROWSER_ACTIVITY_CTE}
SELECT user_id::VARCHAR AS user_id, browser_type, active_dt,
    string_agg(day, ',' ORDER BY day DESC) AS dates_active
FROM (SELECT *, {explode_days_from("day")} AS active_dt FROM browsed)
GROUP BY ALL
"""

USER_DATELIST_LOAD = (
    f"SELECT * FROM ({USER_DATELIST_BACKFILL}) WHERE active_dt = {LAST_DAY}"
)

ACTIVITY_BITMAP_LOAD = f"""
WITH {AGES}
SELECT user_id::VARCHAR AS user_id, browser_type, {MONTH_BITMAP} AS host_activity_datelist,
    format('{{:032b}}', host_activity_datelist) AS bits,
    bool_or(age BETWEEN 1 AND 30) AS dim_is_active_l30,
    bool_or(age BETWEEN 1 AND 7) AS dim_is_weekly_active,
    bool_or(age = 1) AS dim_is_yesterday_active
FROM ages
GROUP BY user_id, browser_type
"""

ACTIVITY_BITMAP_CUSTOM = f"""
WITH {AGES}
SELECT user_id, browser_type,
    sum(if(age BETWEEN 1 AND 62, 1::BIGINT << (62 - age), 0))::BIGINT AS recent_high_bitmap,
    sum(if(age BETWEEN 1 AND 62, 1::BIGINT << age, 0))::BIGINT AS recent_low_bitmap,
    (count(*) FILTER (age BETWEEN 1 AND 62))::INT AS active_days
FROM ages
GROUP BY ALL
"""

ACTIVITY_FULL_WEEK = f"""
WITH {AGES}
SELECT user_id, browser_type,
    (count(*) FILTER (age BETWEEN 1 AND 7))::INT AS days_active_last_week,
    days_active_last_week = 7 AS active_all_week
FROM ages
GROUP BY user_id, browser_type
"""

ACTIVITY_DAYS_HISTOGRAM = f"""
WITH {AGES},
islands AS (
    SELECT *, age - row_number() OVER (PARTITION BY user_id, browser_type ORDER BY age) AS island
    FROM ages
),
streaks AS (
    SELECT user_id, browser_type, island, count(*) FILTER (age BETWEEN 1 AND 30) AS days
    FROM islands
    GROUP BY ALL
),
users AS (
    SELECT user_id, browser_type, sum(days)::INT AS active_days, max(days) AS longest
    FROM streaks
    GROUP BY ALL
)
SELECT browser_type, active_days, count(*) AS n_users,
    count(*) / sum(count(*)) OVER (PARTITION BY browser_type) AS share,
    avg(longest) AS avg_longest_streak
FROM users
GROUP BY browser_type, active_days
"""

ACTIVITY_DAYS_REPLACE = f"""
WITH {HITS_CTE}
SELECT day AS activity_date, count(DISTINCT user_id) AS active_users, count(*) AS n_events,
    count(*) FILTER (received_at < {LAST_DAY}) AS previous_events,
    n_events > previous_events AS rewritten
FROM hits
GROUP BY day
"""
