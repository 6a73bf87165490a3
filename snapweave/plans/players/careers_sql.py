"""DuckDB SQL equivalents of the ``careers`` jobs."""

# Defines the seasons and snapshots (through 2022) CTEs. Requires a table or CTE named season_rows.
SNAPSHOTS_FROM_ROWS = """
seasons AS (
    SELECT DISTINCT *,
        CASE WHEN pts > 20 THEN 'star' WHEN pts > 15 THEN 'good' WHEN pts > 10 THEN 'average'
            ELSE 'bad' END AS class
    FROM season_rows
),
snapshots AS (
    SELECT player_name, current_season,
        arg_max(COLUMNS('^(height|college|country|draft_.*)$'), season),
        arg_max(class, season) AS scoring_class,
        max(season) = current_season AS is_active,
        current_season - max(season) AS years_since_last_season,
        list(struct_pack(season, gp, pts, reb, ast) ORDER BY season) AS history
    FROM (SELECT *, unnest(generate_series(season, 2022))::INT AS current_season FROM seasons)
    GROUP BY player_name, current_season
)
"""

SNAPSHOTS = f"season_rows AS (FROM player_seasons), {SNAPSHOTS_FROM_ROWS}"

_HISTORY_SEASONS = (
    "array_to_string([entry.season FOR entry IN history], ',') AS history_seasons"
)

PLAYERS_CUMULATIVE_LOAD = f"""
WITH {SNAPSHOTS}
SELECT * EXCLUDE (history), {_HISTORY_SEASONS},
    history[-1].gp AS latest_gp, history[-1].pts AS latest_pts,
    history[-1].reb AS latest_reb, history[-1].ast AS latest_ast
FROM snapshots
WHERE current_season = 2022
"""

PLAYERS_CUMULATIVE_BACKFILL = f"""
WITH {SNAPSHOTS}
SELECT * EXCLUDE (history), {_HISTORY_SEASONS},
    history[1].pts AS first_pts, history[-1].pts AS latest_pts
FROM snapshots
"""

STAR_SCORING_GROWTH = """
SELECT player_name,
    first(pts ORDER BY season) AS first_pts,
    last(pts ORDER BY season) AS latest_pts,
    latest_pts / if(first_pts = 0, 1, first_pts) AS growth_ratio
FROM player_seasons
WHERE season <= 2001
GROUP BY player_name
HAVING latest_pts > 20
"""

PLAYER_FIRST_LATEST_SEASON = """
SELECT DISTINCT player_name,
    first(pts) OVER (PARTITION BY player_name ORDER BY season) AS first_pts,
    season, gp, pts, reb, ast
FROM player_seasons
WHERE season <= 2000 AND contains(player_name, 'or')
QUALIFY season = max(season) OVER (PARTITION BY player_name)
"""

PLAYER_HISTORY_UNNEST = """
SELECT DISTINCT player_name,
    (dense_rank() OVER (PARTITION BY player_name ORDER BY season))::INT AS history_position,
    season, gp, pts, reb, ast
FROM player_seasons
WHERE season <= 2022
"""

SCORING_CLASS_TRANSITIONS = f"""
WITH {SNAPSHOTS},
states AS (
    SELECT player_name, current_season AS season, if(is_active, scoring_class, 'idle') AS state
    FROM snapshots
),
moves AS (
    SELECT later.season, earlier.state AS from_state, later.state AS to_state, count(*) AS n_players
    FROM states earlier
    JOIN states later USING (player_name)
    WHERE later.season = earlier.season + 1
    GROUP BY ALL
)
SELECT *, n_players / sum(n_players) OVER (PARTITION BY season, from_state) AS share FROM moves
"""
