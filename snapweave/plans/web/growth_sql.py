"""DuckDB reference queries for ``growth``."""

from snapweave.plans.runs_sql import numbered_runs
from snapweave.plans.web.inputs_sql import HITS_CTE, lifecycle

LIFECYCLE = f"{HITS_CTE}, lifecycle AS {lifecycle('hits')}"

GROWTH_ACCOUNTING_BACKFILL = f"""
WITH {LIFECYCLE}
SELECT user_id::VARCHAR AS user_id, date, first_active_date, last_active_date,
    daily_active_state, weekly_active_state, dates_active
FROM lifecycle
"""

GROWTH_ACCOUNTING_LOAD = f"""
SELECT * FROM ({GROWTH_ACCOUNTING_BACKFILL}) WHERE date = DATE '2023-01-10'
"""

GROWTH_LATE_REPAIR = f"""
WITH {LIFECYCLE}, stored AS {lifecycle("hits WHERE received_at < day + 1")}
SELECT user_id, date,
    stored.first_active_date AS old_first_active_date,
    stored.last_active_date AS old_last_active_date,
    stored.daily_active_state AS old_state,
    lifecycle.first_active_date AS new_first_active_date,
    lifecycle.last_active_date AS new_last_active_date,
    lifecycle.daily_active_state AS new_state
FROM lifecycle LEFT JOIN stored USING (user_id, date)
WHERE old_first_active_date IS DISTINCT FROM new_first_active_date
    OR old_last_active_date <> new_last_active_date
    OR old_state <> new_state
"""

GROWTH_DAILY_SUMMARY = f"""
WITH {LIFECYCLE}
SELECT date,
    count(*) FILTER (daily_active_state = 'New') AS n_new,
    count(*) FILTER (daily_active_state = 'Retained') AS n_retained,
    count(*) FILTER (daily_active_state = 'Resurrected') AS n_resurrected,
    count(*) FILTER (daily_active_state = 'Churned') AS n_churned,
    count(*) FILTER (daily_active_state = 'Stale') AS n_stale,
    n_new + n_retained + n_resurrected AS active_users,
    n_new + n_resurrected - n_churned AS net_growth
FROM lifecycle
GROUP BY date
"""

GROWTH_WEEKLY_SUMMARY = f"""
WITH {LIFECYCLE},
weeks AS (
    SELECT user_id, date_trunc('week', date)::DATE AS week, bool_or(active) AS active,
        max(date) AS last_day
    FROM lifecycle
    GROUP BY ALL
)
SELECT week,
    count(*) FILTER (was_active IS NULL) AS n_new,
    count(*) FILTER (active AND was_active) AS n_retained,
    count(*) FILTER (active AND NOT was_active) AS n_resurrected,
    count(*) FILTER (NOT active AND was_active) AS n_churned,
    count(*) FILTER (NOT active AND NOT was_active) AS n_stale,
    count(*) FILTER (active) AS active_users,
    n_new + n_resurrected - n_churned AS net_growth,
    (max(last_day) - week + 1)::INT AS days_observed,
    days_observed = 7 AS is_complete,
    if(is_complete, (n_new + n_resurrected) / nullif(n_churned, 0), NULL) AS quick_ratio
FROM (SELECT *, lag(active) OVER (PARTITION BY user_id ORDER BY week) AS was_active FROM weeks)
GROUP BY week
"""

USER_STATE_SCD = f"""
WITH {LIFECYCLE}
SELECT user_id, streak_identifier, weekly_active_state,
    min(date) AS start_date, max(date) AS end_date, count(*) FILTER (active) AS active_days
FROM {numbered_runs("lifecycle", "user_id", "date", "weekly_active_state")}
GROUP BY ALL
"""

ROLLING_ACTIVE_USERS = f"""
WITH {LIFECYCLE}
SELECT date,
    count(*) FILTER (active) AS dau,
    count(*) FILTER (date - last_active_date < 7) AS wau,
    count(*) FILTER (date - last_active_date < 30) AS mau,
    dau / nullif(mau, 0) AS stickiness
FROM lifecycle
GROUP BY date
"""
