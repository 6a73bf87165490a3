"""DuckDB reference queries for ``graph_loads``."""

from snapweave.plans.games.inputs_sql import (
    DISTINCT_TEAMS,
    BOX_SCORES,
    PLAYER_PAIRS,
    TEAM_BOX_SCORES,
    WINNER,
)

_PAIR_TOTALS = """
    count(*) AS num_games, sum(a.pts)::BIGINT AS subject_points, sum(b.pts)::BIGINT AS object_points
"""

GRAPH_VERTICES_LOAD = f"""
WITH {DISTINCT_TEAMS}
SELECT game_id::VARCHAR AS identifier, 'game' AS type, pts_home, pts_away, {WINNER} AS winning_team
FROM games
UNION ALL BY NAME
SELECT player_id::VARCHAR AS identifier, 'player' AS type, max(player_name) AS player_name,
    count(*) AS number_of_games, sum(pts)::BIGINT AS total_points,
    array_to_string(list_sort(list(DISTINCT team_id)), ',') AS teams
FROM game_details
GROUP BY player_id
UNION ALL BY NAME
SELECT team_id::VARCHAR AS identifier, 'team' AS type, abbreviation,
    city || ' ' || nickname AS nickname, city, arena, yearfounded AS year_founded
FROM clubs
"""

GRAPH_PLAYS_IN_LOAD = f"""
WITH {BOX_SCORES}
SELECT player_id::VARCHAR AS subject_identifier, 'player' AS subject_type,
    game_id::VARCHAR AS object_identifier, 'game' AS object_type, 'plays_in' AS edge_type,
    start_position, pts, team_id, team_abbreviation
FROM lines
"""

GRAPH_PLAYER_PAIRS_LOAD = f"""
WITH {PLAYER_PAIRS}
SELECT subject_identifier, 'player' AS subject_type, object_identifier, 'player' AS object_type,
    edge_type, {_PAIR_TOTALS}
FROM meetings
GROUP BY ALL
"""

GRAPH_PLAYS_FOR_LOAD = f"""
WITH {TEAM_BOX_SCORES}
SELECT player_id::VARCHAR AS subject_identifier, 'player' AS subject_type,
    team_id::VARCHAR AS object_identifier, 'team' AS object_type, 'plays_for' AS edge_type,
    sum(pts)::BIGINT AS total_points, sum(ast)::BIGINT AS total_assists,
    count(*) AS games_played_for_team, sum(seconds)::DOUBLE / 60 AS total_min_played_for_team,
    string_agg(game_id, ',' ORDER BY game_id) AS list_of_games
FROM team_lines
GROUP BY player_id, team_id
"""

GRAPH_BUILD = f"""
WITH {PLAYER_PAIRS},
stored(table_name, kind, identity) AS (
    SELECT 'vertices', 'game', [game_id] FROM games
    UNION SELECT 'vertices', 'player', [player_id] FROM game_details
    UNION SELECT 'vertices', 'team', [team_id] FROM teams
    UNION SELECT 'edges', 'plays_in', [player_id, game_id] FROM game_details
    UNION SELECT 'edges', 'plays_for', [player_id, team_id] FROM game_details
    UNION SELECT 'edges', edge_type, [a.player_id, b.player_id] FROM meetings
)
SELECT table_name, kind, count(*) AS n_rows FROM stored GROUP BY ALL
"""

GRAPH_PAIRS_SEASON_MERGE = f"""
WITH {PLAYER_PAIRS}
SELECT subject_identifier, object_identifier, edge_type, {_PAIR_TOTALS},
    CASE count(*) FILTER (season = 2022)
        WHEN 0 THEN 'unchanged' WHEN count(*) THEN 'inserted' ELSE 'updated'
    END AS action
FROM meetings LEFT JOIN games USING (game_id)
GROUP BY ALL
"""
