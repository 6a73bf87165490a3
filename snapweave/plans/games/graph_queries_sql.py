"""DuckDB SQL equivalents of the ``graph_queries`` jobs, computed directly from the raw tables."""

from snapweave.plans.games.inputs_sql import (
    DISTINCT_TEAMS,
    BOX_SCORES,
    PLAYER_PAIRS,
    TEAM_BOX_SCORES,
)

_CAREERS = """
careers AS (
    SELECT player_id, max(player_name) AS name, sum(pts) / count(*) AS per_row
    FROM game_details
    GROUP BY player_id
)
"""

GRAPH_PLAYER_MAX_POINTS = f"""
WITH {BOX_SCORES}, {_CAREERS}
SELECT name AS player_name, max(pts) AS max_points
FROM lines JOIN careers USING (player_id)
GROUP BY name
"""

GRAPH_PAIR_PROFILE = f"""
WITH {PLAYER_PAIRS}, {_CAREERS}
SELECT subject_identifier, object_identifier, edge_type, name AS player_name,
    sum(a.pts)::BIGINT AS own_points, per_row AS career_game_point_avg,
    sum(b.pts)::BIGINT AS other_players_points, count(*) AS number_of_games
FROM meetings JOIN careers ON careers.player_id = a.player_id
GROUP BY ALL
"""

GRAPH_TEAM_SCORING_RATES = f"""
WITH {TEAM_BOX_SCORES}, {DISTINCT_TEAMS}, {_CAREERS},
spells AS (
    SELECT player_id, team_id, count(*) AS games, sum(pts) AS points,
        sum((seconds * 1000000000)::HUGEINT) AS nanos
    FROM team_lines
    GROUP BY ALL
)
SELECT player_id, team_id, name AS player_name, city || ' ' || nickname AS team,
    (sign(points) * (abs(points) // games))::BIGINT AS avg_points_per_game,
    sign(points) * ((200 * abs(points) * 60000000000 + nanos) // nullif(2 * nanos, 0)) / 100
        AS avg_points_per_min
FROM spells JOIN clubs USING (team_id) JOIN careers USING (player_id)
"""

GRAPH_INTEGRITY_CHECK = """
WITH listed(type, id) AS (
    SELECT 'game', game_id FROM games UNION SELECT 'team', team_id FROM teams
),
reached(type, id, n_edges) AS (
    SELECT 'game', game_id, count(DISTINCT player_id) FROM game_details GROUP BY game_id
    UNION ALL
    SELECT 'team', team_id, count(DISTINCT player_id) FROM game_details GROUP BY team_id
)
SELECT type, id::VARCHAR AS identifier, 'missing_vertex' AS problem, n_edges
FROM reached ANTI JOIN listed USING (type, id)
UNION ALL
SELECT type, id::VARCHAR, 'isolated_vertex', 0 FROM listed ANTI JOIN reached USING (type, id)
"""
