"""Shared DuckDB SQL for the SCD Type 2 queries."""


def numbered_runs(relation: str, key: str, order: str, tracked: str) -> str:
    """Build a subquery that adds a ``streak_identifier`` to each run of equal ``tracked`` values.

    Uses the gaps-and-islands technique: within a run, the difference between the row number per
    key and the row number per key and tracked values is constant.
    """
    return f"""(
    SELECT * EXCLUDE (place, island, opened),
        dense_rank() OVER (PARTITION BY {key} ORDER BY opened) - 1 AS streak_identifier
    FROM (
        SELECT *, min(place) OVER (PARTITION BY {key}, {tracked}, island) AS opened
        FROM (
            SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY {order}) AS place,
                place - row_number() OVER (PARTITION BY {key}, {tracked} ORDER BY {order}) AS island
            FROM {relation}
        )
    )
)"""
