"""DuckDB SQL equivalents of the ``checks`` jobs."""

PRIMARY_KEY_CHECK = """
WITH keys(table_name, parts) AS (
    SELECT 'player_seasons', [player_name, season::VARCHAR] FROM player_seasons
    UNION ALL SELECT 'actor_films', [actorid, filmid] FROM actor_films
    UNION ALL SELECT 'games', [game_id::VARCHAR] FROM games
    UNION ALL SELECT 'game_details', [game_id::VARCHAR, player_id::VARCHAR] FROM game_details
    UNION ALL SELECT 'teams', [team_id::VARCHAR] FROM teams
    UNION ALL
    SELECT 'web_events', [user_id::VARCHAR, url, strftime(event_time, '%Y-%m-%d %H:%M:%S.%f')]
    FROM web_events
)
SELECT table_name, parts[1] AS key_1, parts[2] AS key_2, parts[3] AS key_3, count(*) AS n_rows,
    list_count(parts) < len(parts) AS has_null
FROM keys
GROUP BY table_name, parts
HAVING n_rows > 1 OR has_null
"""

ENUM_DOMAIN_CHECK = """
WITH strays(table_name, column_name, bad_value) AS (
    SELECT 'game_details', 'start_position', start_position
    FROM game_details WHERE start_position NOT IN ('F', 'C', 'G')
    UNION ALL
    SELECT 'games', 'home_team_wins', home_team_wins::VARCHAR
    FROM games WHERE home_team_wins NOT IN (0, 1)
    UNION ALL
    SELECT 'devices', 'device_type', device_type
    FROM devices WHERE device_type NOT IN ('desktop', 'phone', 'tablet', 'tv', 'crawler')
)
SELECT *, count(*) AS n_rows FROM strays GROUP BY ALL
"""
