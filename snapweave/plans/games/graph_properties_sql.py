"""DuckDB SQL equivalent of the ``graph_properties`` job."""

from snapweave.plans.games.graph_loads_sql import (
    GRAPH_PLAYER_PAIRS_LOAD,
    GRAPH_PLAYS_FOR_LOAD,
    GRAPH_PLAYS_IN_LOAD,
)


def _property_rows_query(
    edges_query: str, numeric_props: str, string_props: str = ""
) -> str:
    """Build a query that unpivots the given properties into one row per edge and property."""
    columns = [(name, "number", f"{name}::DOUBLE") for name in numeric_props.split()]
    columns += [(name, "string", "NULL::DOUBLE") for name in string_props.split()]
    entries = ", ".join(
        f"{{property: '{name}', value_type: if({name} IS NULL, 'null', '{dtype}'), number: {expr}}}"
        for name, dtype, expr in columns
    )
    return (
        f"SELECT edge_type, unnest([{entries}], recursive := true) FROM ({edges_query})"
    )


_TOTALS = "total_points total_assists games_played_for_team total_min_played_for_team"

GRAPH_PROPERTY_CATALOG = f"""
SELECT edge_type, property, value_type,
    count(*) AS n_edges, min(number) AS min_value, max(number) AS max_value
FROM (
    {_property_rows_query(GRAPH_PLAYS_IN_LOAD, "pts team_id", "start_position team_abbreviation")}
    UNION ALL {_property_rows_query(GRAPH_PLAYER_PAIRS_LOAD, "num_games subject_points object_points")}
    UNION ALL {_property_rows_query(GRAPH_PLAYS_FOR_LOAD, _TOTALS, "list_of_games")}
)
GROUP BY ALL
"""
