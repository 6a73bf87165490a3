"""DuckDB SQL equivalents of the ``histories`` jobs."""

from snapweave.plans.players.careers_sql import SNAPSHOTS_FROM_ROWS
from snapweave.plans.runs_sql import numbered_runs


def _class_history(as_of: int, known: str = "true") -> str:
    return f"""
WITH season_rows AS (FROM player_seasons WHERE {known}), {SNAPSHOTS_FROM_ROWS}
SELECT player_name, streak_identifier, is_active, scoring_class,
    min(s.current_season) AS start_season, max(s.current_season) AS end_season,
    {as_of} AS current_season
FROM {numbered_runs("snapshots", "player_name", "current_season", "is_active, scoring_class")} s
WHERE s.current_season <= {as_of}
GROUP BY ALL
"""


PLAYERS_SCD_BACKFILL = _class_history(2021)

PLAYERS_SCD_INCREMENTAL = _class_history(2022)

PLAYERS_SCD_LATE_RESTATE = f"""
WITH stored AS ({_class_history(2021, known="loaded_on <= DATE '2022-07-31'")}),
rebuilt AS ({_class_history(2021)}),
changes AS (
    SELECT *, 'insert' AS action FROM rebuilt ANTI JOIN stored USING (player_name, start_season)
    UNION ALL
    SELECT *, 'delete' FROM stored ANTI JOIN rebuilt USING (player_name, start_season)
    UNION ALL
    SELECT *, 'update'
    FROM (FROM rebuilt EXCEPT FROM stored) SEMI JOIN stored USING (player_name, start_season)
)
SELECT player_name, start_season, action, end_season, streak_identifier, is_active, scoring_class
FROM changes
"""

PLAYERS_SCD_CENSUS = f"""
WITH history AS ({_class_history(2022)})
SELECT season, scoring_class, is_active, count(*) AS n_players,
    count(*) FILTER (season = start_season) AS n_entered,
    avg(season - start_season + 1) AS avg_seasons_in_state
FROM (SELECT *, unnest(generate_series(start_season, end_season))::INT AS season FROM history)
GROUP BY ALL
"""

_ATTRIBUTE_RUNS = numbered_runs(
    "(SELECT DISTINCT player_name, season, height, college, country FROM player_seasons)",
    key="player_name",
    order="season",
    tracked="height, college, country",
)

PLAYER_ATTRIBUTE_STREAKS = f"""
SELECT player_name, season, height, college, country,
    (streak_identifier - lag(streak_identifier, 1, 0) OVER career)::INT AS change_indicator,
    streak_identifier
FROM {_ATTRIBUTE_RUNS}
WINDOW career AS (PARTITION BY player_name ORDER BY season)
"""

PLAYER_ATTRIBUTES_SCD_MERGE = f"""
SELECT player_name, streak_identifier, height, college, country,
    min(season) AS start_season, max(season) AS end_season, 2022 AS current_season
FROM {_ATTRIBUTE_RUNS}
WHERE season <= 2022
GROUP BY ALL
"""

PLAYER_HISTORIES_JOIN = f"""
WITH states AS ({_class_history(2022)}), attributes AS ({PLAYER_ATTRIBUTES_SCD_MERGE})
SELECT s.player_name, min(season) AS start_season, max(season) AS end_season,
    s.streak_identifier AS state_streak, is_active, scoring_class,
    a.streak_identifier AS attribute_streak, height, college, country
FROM (SELECT *, unnest(generate_series(start_season, end_season))::INT AS season FROM states) s
LEFT JOIN attributes a
    ON a.player_name = s.player_name AND season BETWEEN a.start_season AND a.end_season
GROUP BY ALL
"""
