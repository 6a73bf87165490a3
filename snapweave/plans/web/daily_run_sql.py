"""DuckDB SQL equivalent of the ``daily_run`` job."""

from snapweave.plans.web.inputs_sql import (
    BROWSER_ACTIVITY_CTE,
    explode_days_from,
    lifecycle,
)

WEB_DAILY_RUN = f"""
WITH {BROWSER_ACTIVITY_CTE}, lifecycle AS {lifecycle("hits")}
SELECT run_date,
    (SELECT count(DISTINCT (user_id, browser_type)) FROM browsed WHERE day <= run_date)
        AS datelist_rows,
    (SELECT count(DISTINCT (user_id, browser_type)) FROM browsed
        WHERE run_date - day BETWEEN 1 AND 7) AS weekly_active_rows,
    (SELECT count(*) FROM lifecycle WHERE date = run_date) AS growth_rows,
    (SELECT count(*) FROM lifecycle WHERE date = run_date AND daily_active_state = 'New')
        AS new_users,
    (SELECT count(*) FROM lifecycle WHERE date = run_date AND daily_active_state = 'Churned')
        AS churned_users
FROM (SELECT {explode_days_from("DATE '2023-01-26'")} AS run_date)
"""
