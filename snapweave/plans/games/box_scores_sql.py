"""DuckDB reference queries for ``box_scores``."""

from snapweave.plans.games.inputs_sql import BOX_SCORES, WINNER
from snapweave.plans.runs_sql import numbered_runs

BOX_SCORE_DEDUPE = f"""
WITH {BOX_SCORES},
copies AS (
    SELECT game_id, player_id, count(*) AS n_rows, count(DISTINCT line) AS n_versions
    FROM game_details line
    GROUP BY ALL
)
SELECT game_id, player_id, * EXCLUDE (game_id, player_id)
FROM lines JOIN copies USING (game_id, player_id)
"""

BOX_SCORE_CUMULATIVE = f"""
WITH {BOX_SCORES},
played AS (
    SELECT player_id, season, pts, avg(pts) OVER (PARTITION BY player_id, season) AS mean
    FROM lines JOIN games USING (game_id)
    WHERE pts IS NOT NULL
)
SELECT player_id, current_season,
    count(*) FILTER (season = current_season) AS gp,
    gp > 0 AS is_active,
    avg(pts) FILTER (season = current_season) AS avg_pts,
    arg_max(
        CASE WHEN mean > 20 THEN 'star' WHEN mean > 15 THEN 'good' WHEN mean > 10 THEN 'average'
            ELSE 'bad' END,
        season
    ) AS scoring_class,
    current_season - max(season) AS years_since_last_season,
    count(*) AS career_games,
    sum(pts)::BIGINT AS career_points
FROM (SELECT *, unnest(generate_series(season, 2022))::INT AS current_season FROM played)
GROUP BY player_id, current_season
"""

BOX_SCORE_DASHBOARD = f"""
WITH {BOX_SCORES}
SELECT CASE WHEN grouping(player_id) = 1 THEN 'team_id'
        WHEN grouping(season) = 1 THEN 'player_id___team_id'
        ELSE 'player_id___season' END AS aggregation_level,
    player_id, team_id, season,
    count(DISTINCT game_id) AS n_games,
    count(DISTINCT game_id) FILTER (team_id = {WINNER}) AS n_wins,
    sum(pts)::BIGINT AS total_points
FROM lines LEFT JOIN games USING (game_id)
GROUP BY GROUPING SETS ((player_id, team_id), (player_id, season), (team_id))
"""

PLAYER_TEAM_STINTS = f"""
WITH {BOX_SCORES}, dated AS (FROM lines JOIN games USING (game_id) WHERE game_date IS NOT NULL)
SELECT player_id, streak_identifier, team_id, min(game_date) AS start_date,
    max(game_date) AS end_date, count(*) AS n_games, sum(pts)::BIGINT AS total_points
FROM {numbered_runs("dated", "player_id", "game_date, game_id", "team_id")}
GROUP BY ALL
"""
