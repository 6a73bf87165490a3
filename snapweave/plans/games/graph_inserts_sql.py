"""DuckDB reference queries for ``graph_inserts``."""

GRAPH_GUARDED_INSERT = """
WITH mentions(kind, subject, object, game_id) AS (
    SELECT 'game', game_id, NULL, game_id FROM games
    UNION ALL SELECT 'player', player_id, NULL, game_id FROM game_details
    UNION ALL SELECT 'plays_in', player_id, game_id, game_id FROM game_details
    UNION ALL SELECT 'plays_for', player_id, team_id, game_id FROM game_details
)
SELECT kind, subject::VARCHAR AS subject_identifier, object::VARCHAR AS object_identifier,
    bool_or(season IS DISTINCT FROM 2022) AS already_stored,
    NOT bool_or(already_stored) OVER (PARTITION BY kind) AS inserted
FROM mentions LEFT JOIN games USING (game_id)
GROUP BY kind, subject, object
HAVING bool_or(season = 2022)
"""
