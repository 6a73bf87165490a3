"""DuckDB SQL equivalents of the non-iterative ``network`` jobs."""

from snapweave.plans.games.inputs_sql import PLAYER_PAIRS

TEAMMATE_TRIANGLES = f"""
WITH {PLAYER_PAIRS},
one_way AS (
    SELECT a.player_id AS x, b.player_id AS y FROM meetings WHERE edge_type = 'shares_team_with'
),
links AS (SELECT x, y FROM one_way UNION SELECT y, x FROM one_way),
degrees AS (SELECT x AS player_id, count(*) AS n FROM links GROUP BY x),
closed AS (
    SELECT one.x AS player_id, count(*) AS n
    FROM links one
    JOIN links two ON two.x = one.x AND two.y > one.y
    JOIN links across ON across.x = one.y AND across.y = two.y
    GROUP BY one.x
)
SELECT player_id, coalesce(degrees.n, 0) AS degree, coalesce(closed.n, 0) AS triangles,
    if(degree < 2, 0, triangles / (degree * (degree - 1) / 2)) AS clustering
FROM (SELECT DISTINCT player_id FROM game_details)
LEFT JOIN degrees USING (player_id)
LEFT JOIN closed USING (player_id)
"""
