"""DuckDB SQL equivalent of the ``day_repair`` results."""

from snapweave.plans.web.inputs_sql import explode_days_from, lifecycle
from snapweave.streaming.day_close_sql import HIT_LATENESS_CTE


def _daily_metrics_sql(prefix: str, hits_table: str) -> str:
    """Build a subquery that computes prefixed daily metrics directly from ``hits_table``."""
    return f"""(
    FROM (
        SELECT date, count(DISTINCT (user_id, browser_type)) AS {prefix}_datelist_rows,
            count(*) AS {prefix}_listed_days
        FROM (
            SELECT *, {explode_days_from("day")} AS date
            FROM (SELECT DISTINCT user_id, browser_type, day FROM {hits_table})
        )
        GROUP BY date
    ) JOIN (
        SELECT date, count(*) AS {prefix}_users,
            count(*) FILTER (active) AS {prefix}_active_users,
            count(*) FILTER (daily_active_state = 'New') AS {prefix}_new_users,
            count(*) FILTER (daily_active_state = 'Churned') AS {prefix}_churned_users
        FROM {lifecycle(hits_table)}
        GROUP BY date
    ) USING (date)
)"""


CLOSED_DAYS_LATE_REPAIR = f"""
WITH {HIT_LATENESS_CTE},
both_views AS (
    SELECT date, closed_datelist_rows, closed_listed_days,
        corrected_datelist_rows, corrected_listed_days,
        closed_users, closed_active_users, closed_new_users, closed_churned_users,
        corrected_users, corrected_active_users, corrected_new_users, corrected_churned_users
    FROM {_daily_metrics_sql("corrected", "judged")} LEFT JOIN {_daily_metrics_sql("closed", "on_time")} USING (date)
)
SELECT date, coalesce(COLUMNS(* EXCLUDE date), 0) FROM both_views
"""
