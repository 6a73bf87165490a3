"""Raw source tables, each a Parquet file or folder named ``<table>.parquet`` in a source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "web_events": """
        user_id bigint, device_id bigint, url string,
        event_time timestamp_ntz, received_at timestamp_ntz
    """,
    "web_event_imports": """
        line_id bigint, user_id string, device_id string, url string, event_time string
    """,
    "devices": """
        device_id bigint, os_type string, device_type string, browser_type string
    """,
    "player_seasons": """
        player_name string, height string, college string, country string,
        draft_year string, draft_round string, draft_number string,
        season int, gp int, pts double, reb double, ast double, loaded_on date
    """,
    "actor_films": """
        actor string, actorid string, film string, filmid string,
        release_year int, votes int, rating double
    """,
    "games": """
        game_id bigint, home_team_id bigint, visitor_team_id bigint,
        pts_home int, pts_away int, home_team_wins int, season int, game_date date
    """,
    "game_details": """
        game_id bigint, team_id bigint, team_abbreviation string, player_id bigint,
        player_name string, start_position string, min_played string, pts int, ast int
    """,
    "teams": """
        team_id bigint, abbreviation string, nickname string, city string, arena string,
        yearfounded int
    """,
}


def source_path(source_dir: str, table_name: str) -> str:
    return f"{str(source_dir).rstrip('/')}/{table_name}.parquet"


def read_source(spark: SparkSession, source_dir: str, table_name: str) -> DataFrame:
    """Read a raw table with an explicit schema to enforce column order and skip schema inference."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        source_path(source_dir, table_name)
    )
