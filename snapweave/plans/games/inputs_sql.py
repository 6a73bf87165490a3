"""DuckDB SQL fragments for the cleaned inputs shared by the queries in this package."""

_DEDUPE_ORDER = (
    "team_id, team_abbreviation, player_name, start_position, min_played, pts, ast"
)

BOX_SCORES = f"""
lines AS (SELECT DISTINCT ON (game_id, player_id) * FROM game_details ORDER BY {_DEDUPE_ORDER})
"""

TEAM_BOX_SCORES = rf"""
team_lines AS (
    SELECT DISTINCT ON (team_id, game_id, player_id) *,
        regexp_extract(min_played, '^(\d+(?:\.\d+)?)(?::(\d+(?:\.\d+)?))?$', ['m', 's']) AS clock,
        60 * nullif(clock['m'], '')::DECIMAL(34, 9)
            + coalesce(nullif(clock['s'], '')::DECIMAL(34, 9), 0) AS seconds
    FROM game_details
    ORDER BY {_DEDUPE_ORDER}
)
"""

DISTINCT_TEAMS = """
clubs AS (SELECT DISTINCT ON (team_id) * FROM teams ORDER BY ALL)
"""

# All pairs of differently named players in each game; alias a has the higher player ID.
PLAYER_PAIRS = f"""
{BOX_SCORES},
meetings AS (
    SELECT a, b, a.game_id,
        a.player_id::VARCHAR AS subject_identifier, b.player_id::VARCHAR AS object_identifier,
        if(a.team_abbreviation = b.team_abbreviation, 'shares_team_with', 'plays_against')
            AS edge_type
    FROM lines a JOIN lines b USING (game_id)
    WHERE a.player_id > b.player_id AND a.player_name <> b.player_name
)
"""

WINNER = "if(home_team_wins = 1, home_team_id, visitor_team_id)"
