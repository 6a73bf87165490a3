"""Shared CTEs and SQL helpers for this package's DuckDB reference queries."""

LAST_DAY = "DATE '2023-01-31'"

HITS_CTE = """
hits AS (
    SELECT *, event_time::DATE AS day
    FROM web_events
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
)
"""

BROWSER_ACTIVITY_CTE = f"""
{HITS_CTE},
browsed AS (
    SELECT user_id, replace(browser_type, ') Bot', 'Bot') AS browser_type, day, count(*) AS n_events
    FROM hits LEFT JOIN (SELECT DISTINCT * FROM devices) USING (device_id)
    GROUP BY ALL
)
"""

# Self-join each distinct event to every strictly later event for the same user and day.
EVENT_PAIRS_CTE = f"""
{HITS_CTE},
visits AS (SELECT DISTINCT user_id, day, url, event_time FROM hits),
pairs AS (
    SELECT earlier.*, later.url AS dest_url, later.event_time AS dest_time
    FROM visits earlier JOIN visits later USING (user_id, day)
    WHERE earlier.event_time < later.event_time
)
"""

DEVICE_JOIN = "JOIN (SELECT DISTINCT * FROM devices) USING (device_id)"

AGGREGATION_LEVELS = (
    "['os_type___device_type___browser_type', 'os_type', 'device_type', 'browser_type']"
)


def explode_days_from(start_date: str) -> str:
    """Build an expression that yields one row per day from ``start_date`` through ``LAST_DAY``."""
    return f"{start_date} + unnest(generate_series(0, {LAST_DAY} - {start_date}))::INT"


def lifecycle(hits: str) -> str:
    """Build a daily user lifecycle subquery from a relation with ``user_id`` and ``day``."""
    return f"""(
    SELECT user_id, date, min(day) AS first_active_date, max(day) AS last_active_date,
        last_active_date = date AS active,
        date - max(day) FILTER (day < date) AS gap,
        CASE WHEN gap IS NULL THEN 'New'
            WHEN active AND gap = 1 THEN 'Retained'
            WHEN active THEN 'Resurrected'
            WHEN gap = 1 THEN 'Churned'
            ELSE 'Stale' END AS daily_active_state,
        if(gap IS NULL, 'New', if(gap <= 8, 'Retained', if(active, 'Resurrected', 'Stale')))
            AS weekly_active_state,
        string_agg(day, ',' ORDER BY day) AS dates_active,
        count(*) AS active_days
    FROM (SELECT *, {explode_days_from("day")} AS date FROM (SELECT DISTINCT user_id, day FROM {hits}))
    GROUP BY user_id, date
)"""


def expand_aggregation_levels(source: str, levels: str) -> str:
    """Build a subquery repeating rows per level, with rolled-up device columns as ``(overall)``."""
    exprs = ", ".join(
        f"if(contains(aggregation_level, '{name}'), coalesce({name}, 'Unknown'), '(overall)')"
        f" AS {name}"
        for name in ("os_type", "device_type", "browser_type")
    )
    return f"""(
    SELECT * REPLACE ({exprs}) FROM (SELECT *, unnest({levels}) AS aggregation_level FROM {source})
)"""


def rounded_percent(numerator: str, denominator: str) -> str:
    """Build a percentage expression, rounded half up to two decimals using integer arithmetic."""
    return f"((20000 * {numerator} + {denominator}) // (2 * {denominator})) / 100"
