"""DuckDB SQL equivalents of the final ``entities`` results."""

from snapweave.plans.films.actors_sql import class_runs
from snapweave.plans.games.inputs_sql import TEAM_BOX_SCORES

STREAM_ACTORS_SCD = class_runs(2021)

STREAM_PLAYS_FOR_UPSERT = f"""
WITH {TEAM_BOX_SCORES}
SELECT player_id, team_id, count(*) AS games_played_for_team, sum(pts)::BIGINT AS total_points,
    sum(ast)::BIGINT AS total_assists, string_agg(game_id, ',' ORDER BY game_id) AS list_of_games
FROM team_lines
GROUP BY ALL
"""
