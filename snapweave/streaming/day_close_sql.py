"""DuckDB SQL equivalent of the ``day_close`` results."""

from snapweave.plans.web.inputs_sql import HITS_CTE, explode_days_from, lifecycle

# Flag hits that arrived after their day closed (`judged`) and select the rest (`on_time`).
HIT_LATENESS_CTE = f"""
{HITS_CTE},
delivered AS (SELECT *, greatest(received_at::DATE, DATE '2023-01-24') AS delivery FROM hits),
clock AS (SELECT delivery, max(event_time) AS latest FROM delivered GROUP BY delivery),
closings AS (
    SELECT date, min(delivery) AS closed_on
    FROM (SELECT {explode_days_from("first")} AS date FROM (SELECT min(day) AS first FROM hits))
    LEFT JOIN clock ON latest >= date + 1 + INTERVAL 24 HOURS
    GROUP BY date
),
judged AS (
    SELECT user_id, day, replace(browser_type, ') Bot', 'Bot') AS browser_type,
        coalesce(delivery > closed_on, false) AS late
    FROM delivered JOIN closings ON date = day
    LEFT JOIN (SELECT DISTINCT * FROM devices) USING (device_id)
),
on_time AS (FROM judged WHERE NOT late)
"""

STREAM_DAY_CLOSE_RUN = f"""
WITH {HIT_LATENESS_CTE},
browsers AS (SELECT min(day) AS first FROM on_time GROUP BY user_id, browser_type),
states AS {lifecycle("on_time")}
SELECT c.date, closed_on,
    (SELECT count(*) FROM on_time WHERE day = c.date) AS on_time_hits,
    (SELECT count(*) FROM judged WHERE late AND day = c.date) AS late_hits,
    (SELECT count(*) FROM browsers WHERE first <= c.date) AS datelist_rows,
    count(user_id) AS growth_rows,
    count(*) FILTER (daily_active_state = 'New') AS new_users,
    count(*) FILTER (daily_active_state = 'Churned') AS churned_users
FROM closings c LEFT JOIN states USING (date)
GROUP BY c.date, closed_on
"""
