"""DuckDB reference queries for ``actors``."""

from snapweave.plans.runs_sql import numbered_runs


def _snapshots(last_year: int | str) -> str:
    return f"""
credits AS (SELECT DISTINCT * FROM actor_films),
rated AS (
    SELECT *, round(avg(rating) OVER (PARTITION BY actorid, release_year), 6) AS mean,
        CASE WHEN mean > 8 THEN 'star' WHEN mean > 7 THEN 'good' WHEN mean > 6 THEN 'average'
            WHEN mean IS NOT NULL THEN 'bad' END AS class
    FROM credits
),
seen AS (SELECT *, unnest(generate_series(release_year, {last_year}))::INT AS film_year FROM rated),
snapshots AS (
    SELECT actorid, film_year,
        any_value(actor ORDER BY release_year DESC, actor DESC) AS actor,
        last(class ORDER BY release_year) AS quality_class,
        max(release_year) = film_year AS is_active,
        count(*)::INT AS film_count,
        last(filmid ORDER BY release_year, filmid) AS last_filmid,
        sum(votes)::BIGINT AS total_votes
    FROM seen
    GROUP BY actorid, film_year
)
"""


def class_runs(last_year: int | str) -> str:
    """Return SQL for each actor's SCD2 history of class and activity through ``last_year``."""
    return f"""
WITH {_snapshots(last_year)}
SELECT actorid, streak_identifier, quality_class, is_active,
    min(film_year) AS start_year, max(film_year) AS end_year
FROM {numbered_runs("snapshots", "actorid", "film_year", "quality_class, is_active")}
GROUP BY ALL
"""


ACTORS_CUMULATIVE_LOAD = f"""
WITH {_snapshots(1975)}
SELECT actorid, snapshots.actor, film_year, quality_class, is_active,
    (row_number() OVER (PARTITION BY actorid ORDER BY release_year, filmid))::INT AS film_position,
    filmid, film, votes, rating
FROM snapshots JOIN seen USING (actorid, film_year)
WHERE film_year = 1975
"""

ACTORS_CUMULATIVE_BACKFILL = f"WITH {_snapshots(2021)} SELECT * FROM snapshots"

ACTORS_SCD_BACKFILL = f"SELECT *, 2006 AS current_year FROM ({class_runs(2006)})"

ACTORS_SCD_INCREMENTAL = f"SELECT *, 2007 AS current_year FROM ({class_runs(2007)})"

CREDITS_POINT_IN_TIME_CLASS = f"""
SELECT DISTINCT credit.actorid, filmid, release_year,
    is_active AS prior_is_active, quality_class AS prior_quality_class, start_year AS state_since
FROM actor_films credit
LEFT JOIN ({class_runs("(SELECT max(release_year) FROM actor_films)")}) run
    ON run.actorid = credit.actorid AND release_year - 1 BETWEEN start_year AND end_year
"""
