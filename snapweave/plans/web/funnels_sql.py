"""DuckDB reference queries for ``funnels``. Unlike the jobs, these enumerate every event pair."""

from snapweave.plans.web.inputs_sql import (
    AGGREGATION_LEVELS,
    HITS_CTE,
    EVENT_PAIRS_CTE,
    DEVICE_JOIN,
    expand_aggregation_levels,
)

_REPORT = """
    url, count(*) AS num_of_hits,
    count(DISTINCT user_id) FILTER (dest_url = '/signup') AS signed_up,
    100 * signed_up / num_of_hits AS pct_signed_up
"""

WEB_EVENTS_DEDUPE = """
SELECT DISTINCT user_id, url, event_time, event_time::DATE AS event_date
FROM web_events
WHERE user_id IS NOT NULL
"""

SIGNUP_FUNNEL_REPORT = f"""
WITH {EVENT_PAIRS_CTE} SELECT {_REPORT} FROM pairs GROUP BY url HAVING count(*) > 300
"""

SIGNUP_FUNNEL_NARROWED = f"""
WITH {EVENT_PAIRS_CTE},
kept AS (
    SELECT 'allow_list' AS variant, * FROM pairs
    WHERE url IN ('/', '/signup') AND dest_url IN ('/', '/signup')
    UNION ALL SELECT 'distinct_steps', * FROM pairs WHERE url <> dest_url
    UNION ALL SELECT 'home_to_signup', * FROM pairs WHERE url = '/' AND dest_url = '/signup'
)
SELECT variant, {_REPORT} FROM kept GROUP BY variant, url HAVING count(*) > 300
"""

EVENT_SEQUENCE_PAIRS = f"""
WITH {EVENT_PAIRS_CTE}
SELECT user_id, day AS event_date, url, dest_url, count(*) AS n_pairs,
    min(event_time) AS first_time, max(dest_time) AS last_dest_time
FROM pairs
GROUP BY ALL
"""

FUNNEL_BY_DEVICE = f"""
WITH {EVENT_PAIRS_CTE},
entries AS (
    SELECT DISTINCT ON (user_id, day) device_id,
        (user_id, event_time) IN (
            SELECT (user_id, event_time) FROM pairs WHERE dest_url = '/signup'
        ) AS converted
    FROM hits
    WHERE url = '/'
    ORDER BY event_time, device_id
)
SELECT aggregation_level, os_type, device_type, browser_type, count(*) AS n_entries,
    count(*) FILTER (converted) AS n_converted, 100 * avg(converted::INT) AS pct_converted
FROM {expand_aggregation_levels(f"entries LEFT {DEVICE_JOIN}", AGGREGATION_LEVELS)}
GROUP BY ALL
"""

FUNNEL_ORDERED_STEPS = f"""
WITH RECURSIVE {HITS_CTE},
steps(step, url) AS (VALUES (1, '/'), (2, '/pricing'), (3, '/signup'), (4, '/checkout')),
numbered AS (SELECT user_id, day, event_time, step FROM hits JOIN steps USING (url)),
reached AS (
    FROM numbered WHERE step = 1
    UNION
    SELECT onward.* FROM reached JOIN numbered onward USING (user_id, day)
    WHERE onward.step = reached.step + 1 AND onward.event_time > reached.event_time
),
counts AS (
    SELECT day AS event_date, steps.step, url,
        count(DISTINCT user_id) FILTER (reached.step = steps.step) AS n_users
    FROM reached JOIN steps ON reached.step <= steps.step
    GROUP BY ALL
)
SELECT *,
    100 * n_users / nullif(lag(n_users) OVER (PARTITION BY event_date ORDER BY step), 0)
        AS pct_of_previous
FROM counts
"""

WEB_SESSIONS = f"""
WITH {HITS_CTE},
paced AS (
    SELECT *, row_number() OVER timeline AS place,
        event_time > lag(event_time) OVER timeline + INTERVAL 30 MINUTE AS opens
    FROM (SELECT DISTINCT user_id, url, event_time FROM hits)
    WINDOW timeline AS (PARTITION BY user_id ORDER BY event_time, url NULLS LAST)
)
SELECT user_id, session_number, min(event_time) AS start_time, max(event_time) AS end_time,
    first(url ORDER BY place) AS landing_url, last(url ORDER BY place) AS exit_url,
    count(*) AS n_events,
    coalesce(max(event_time) FILTER (url = '/signup') > min(event_time), false) AS signed_up
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY place) AS session_number
    FROM paced
)
GROUP BY ALL
"""

SIGNUP_ATTRIBUTION = f"""
WITH {HITS_CTE},
touches AS (
    FROM (SELECT DISTINCT user_id, day, url, event_time FROM hits)
    QUALIFY event_time < min(event_time) FILTER (url = '/signup') OVER (PARTITION BY user_id, day)
),
numbered AS (
    SELECT *, count(*) OVER (PARTITION BY user_id, day) AS n_touches,
        row_number() OVER (PARTITION BY user_id, day ORDER BY event_time, url NULLS LAST) AS place
    FROM touches
)
SELECT url, count(DISTINCT (user_id, day)) AS n_conversions,
    count(*) FILTER (place = 1) AS first_touch,
    count(*) FILTER (place = n_touches) AS last_touch,
    sum(1 / n_touches) AS linear_credit
FROM numbered
GROUP BY url
"""
