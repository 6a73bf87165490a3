"""DuckDB reference query for ``monthly``."""

from snapweave.plans.web.inputs_sql import HITS_CTE, LAST_DAY

USER_MONTHLY_METRICS_LOAD = f"""
WITH {HITS_CTE},
months AS (
    SELECT user_id, date_trunc('month', day)::DATE AS month_start, metric_name,
        histogram(dayofmonth(day)) AS counts, count(*) AS total
    FROM (SELECT *, unnest(['hits', 'signup_hits']) AS metric_name FROM hits)
    WHERE day <= {LAST_DAY} AND (metric_name = 'hits' OR url = '/signup')
    GROUP BY ALL
)
SELECT user_id, month_start, metric_name,
    array_to_string(
        [coalesce(counts[n], 0) FOR n IN generate_series(1, dayofmonth(last_day(month_start)))], ','
    ) AS daily_counts,
    total
FROM months
"""
