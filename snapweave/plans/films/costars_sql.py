"""DuckDB reference queries for the non-iterative jobs in ``costars``."""

ACTOR_COSTAR_EDGES = """
WITH credits AS (SELECT DISTINCT * FROM actor_films)
SELECT a.actorid AS subject_identifier, b.actorid AS object_identifier, count(*) AS num_films,
    min(a.release_year) AS first_year, max(a.release_year) AS last_year, avg(a.rating) AS avg_rating
FROM credits a JOIN credits b ON a.filmid = b.filmid AND a.actorid > b.actorid
GROUP BY ALL
"""
