"""DuckDB reference query for ``imports``."""

WEB_EVENTS_IMPORT = r"""
WITH trimmed AS (
    SELECT line_id, url, trim(user_id, ' ') AS user_text, trim(device_id, ' ') AS device_text,
        trim(event_time, ' ') AS time_text
    FROM web_event_imports
),
parsed AS (
    SELECT line_id,
        if(user_text SIMILAR TO '-?\d+', try_cast(user_text AS BIGINT), NULL) AS user_id,
        if(device_text SIMILAR TO '-?\d+', try_cast(device_text AS BIGINT), NULL) AS device_id,
        url,
        if(
            time_text SIMILAR TO '\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d{1,6})?'
                AND time_text[:4] > '0000' AND time_text[12:13] < '24' AND time_text[18:19] < '60',
            try_cast(time_text AS TIMESTAMP),
            NULL
        ) AS event_time,
        CASE
            WHEN user_text <> '' AND user_id IS NULL THEN 'bad_user_id'
            WHEN device_text <> '' AND device_id IS NULL THEN 'bad_device_id'
            WHEN event_time IS NULL THEN 'bad_event_time'
        END AS fault
    FROM trimmed
)
SELECT * EXCLUDE (fault),
    CASE
        WHEN fault IS NOT NULL THEN fault
        WHEN EXISTS (
            FROM web_events hit
            WHERE hit.user_id IS NOT DISTINCT FROM parsed.user_id
                AND hit.device_id IS NOT DISTINCT FROM parsed.device_id
                AND hit.url IS NOT DISTINCT FROM parsed.url
                AND hit.event_time IS NOT DISTINCT FROM parsed.event_time
        ) THEN 'known'
        WHEN line_id > min(line_id) OVER (PARTITION BY fault, user_id, device_id, url, event_time)
            THEN 'repeat'
        ELSE 'inserted'
    END AS outcome
FROM parsed
"""
