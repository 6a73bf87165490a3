"""DuckDB reference query for ``graph``, computed directly from the raw tables."""

from snapweave.plans.web.inputs_sql import HITS_CTE, DEVICE_JOIN

WEB_GRAPH_PROFILE = f"""
WITH {HITS_CTE},
touches(edge_type, object_identifier, object_label, user_id, day, micros) AS (
    SELECT 'uses', device_id::VARCHAR, os_type || ' ' || browser_type, user_id, day,
        epoch_us(event_time)
    FROM hits {DEVICE_JOIN}
    UNION ALL
    SELECT 'visits', url, url, user_id, day, epoch_us(event_time) FROM hits WHERE url IS NOT NULL
),
days AS (
    SELECT * EXCLUDE (micros), count(*) AS n, max(micros) - min(micros) AS span
    FROM touches
    GROUP BY ALL
),
users AS (SELECT user_id, count(*) / count(DISTINCT day) AS per_day FROM hits GROUP BY user_id)
SELECT edge_type, user_id::VARCHAR AS subject_identifier, object_identifier, object_label,
    sum(n)::BIGINT AS n_hits,
    count(*) AS active_days,
    (sum(n) // count(*))::BIGINT AS hits_per_day,
    ((200 * sum(n) * 60000000 + sum(span)) // nullif(2 * sum(span), 0)) / 100 AS hits_per_min,
    per_day AS user_hits_per_day
FROM days JOIN users USING (user_id)
GROUP BY ALL
"""
