"""DuckDB SQL equivalent of the ``season_run`` job."""

from snapweave.plans.players.careers_sql import SNAPSHOTS
from snapweave.plans.runs_sql import numbered_runs

PLAYERS_SEASON_RUN = f"""
WITH {SNAPSHOTS},
states AS (
    SELECT *, min(current_season) OVER (PARTITION BY player_name, streak_identifier) AS since
    FROM {numbered_runs("snapshots", "player_name", "current_season", "is_active, scoring_class")}
)
SELECT current_season,
    count(player_name) AS n_players,
    count(*) FILTER (is_active) AS n_active,
    count(*) FILTER (scoring_class = 'star') AS n_stars,
    coalesce(sum(len(history)), 0)::BIGINT AS history_entries,
    coalesce(sum(streak_identifier + 1), 0)::BIGINT AS scd_runs,
    count(*) FILTER (since = current_season) AS runs_opened,
    max(history[-1].pts / if(history[1].pts = 0, 1, history[1].pts))
        FILTER (scoring_class = 'star') AS best_star_growth
FROM (SELECT unnest(generate_series(2018, 2022))::INT AS current_season)
LEFT JOIN states USING (current_season)
GROUP BY current_season
"""
