"""DuckDB SQL equivalent of the ``names`` job."""

NAME_INDEX_SEARCH = r"""
WITH names(source, value) AS (
    SELECT 'player', player_name FROM player_seasons
    UNION ALL SELECT 'actor', actor FROM actor_films
    UNION ALL SELECT 'film', film FROM actor_films
    UNION ALL SELECT 'url', url FROM web_events
), patterns(pattern) AS (
    SELECT unnest(['%vorkel%', 'Zél%', '%dra%zun', '%m_ksor%', '%物語', '%\%20%', '/caf_', '_'])
)
SELECT pattern, source, value, count(*) AS n_rows
FROM names JOIN patterns ON value LIKE pattern ESCAPE '\'
GROUP BY ALL
"""
