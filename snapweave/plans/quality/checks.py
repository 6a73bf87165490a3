"""Reports of primary key and enum constraint violations in the raw tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from snapweave.functions.text import format_timestamp
from snapweave.operators.combine import union_all
from snapweave.operators.constraints import check_enum_domain, check_primary_key
from snapweave.sources.raw import read_source

PRIMARY_KEYS = {
    "player_seasons": ("player_name", "season"),
    "actor_films": ("actorid", "filmid"),
    "games": ("game_id",),
    "game_details": ("game_id", "player_id"),
    "teams": ("team_id",),
    "web_events": ("user_id", "url", "event_time"),
}

ALLOWED_VALUES = {
    ("game_details", "start_position"): ("F", "C", "G"),
    ("games", "home_team_wins"): (0, 1),
    ("devices", "device_type"): ("desktop", "phone", "tablet", "tv", "crawler"),
}


def _key_as_text(df: DataFrame, key: tuple[str, ...]) -> list[Column]:
    """Return string columns ``key_1``, ``key_2``, etc., null-padded to the widest primary key."""
    key_cols = [
        (
            format_timestamp(name)
            if df.schema[name].dataType == TimestampNTZType()
            else F.col(name)
        )
        for name in key
    ]
    key_cols += [F.lit(None)] * (max(map(len, PRIMARY_KEYS.values())) - len(key))
    return [col.cast("string").alias(f"key_{i}") for i, col in enumerate(key_cols, 1)]


def primary_key_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the primary key values in each raw table that are duplicated or contain a null."""

    def find_violations(table: str, key: tuple[str, ...]) -> DataFrame:
        violations = check_primary_key(read_source(spark, source_dir, table), key)
        table_name_col = F.lit(table).alias("table_name")
        return violations.select(
            table_name_col, *_key_as_text(violations, key), "n_rows", "has_null"
        )

    return union_all(find_violations(table, key) for table, key in PRIMARY_KEYS.items())


def enum_domain_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the values in raw enum columns that are outside the allowed set."""
    return union_all(
        check_enum_domain(
            read_source(spark, source_dir, table), column, allowed_values
        ).select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "*"
        )
        for (table, column), allowed_values in ALLOWED_VALUES.items()
    )


JOBS = (primary_key_check, enum_domain_check)
