"""DuckDB reference query for ``long_history``."""

from snapweave.plans.web.inputs_sql import BROWSER_ACTIVITY_CTE

ACTIVITY_LONG_HISTORY_LOAD = f"""
WITH {BROWSER_ACTIVITY_CTE},
histories AS (
    SELECT user_id, browser_type, list(DATE '2023-02-01' - day) AS ages
    FROM browsed
    WHERE day < DATE '2023-02-01'
    GROUP BY ALL
)
SELECT user_id, browser_type,
    array_to_string([if(list_contains(ages, age), '1', '0') FOR age IN range(1, 91)], '') AS bits,
    len(list_intersect(ages, range(1, 91)))::INT AS active_days,
    list_has_any(ages, range(1, 31)) AS active_any_1_30,
    list_has_any(ages, range(31, 91)) AS active_any_31_90,
    list_has_all(ages, range(63, 66)) AS active_all_63_65
FROM histories
"""
