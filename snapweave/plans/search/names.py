"""Wildcard search of player names, actor names, film titles and URLs via a stored trigram index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapweave.operators.combine import union_all
from snapweave.sources.raw import read_source
from snapweave.sources.trigram_index import TrigramIndex
from snapweave.sources.warehouse import Warehouse

# Maps each source to the (table, column) to index.
SOURCES = {
    "player": ("player_seasons", "player_name"),
    "actor": ("actor_films", "actor"),
    "film": ("actor_films", "film"),
    "url": ("web_events", "url"),
}

PATTERNS = (
    "%vorkel%",
    "Zél%",
    "%dra%zun",
    "%m_ksor%",
    "%物語",
    r"%\%20%",
    "/caf_",
    "_",
)


def name_index_search(
    spark: SparkSession,
    source_dir: str,
    *,
    patterns: tuple[str, ...] = PATTERNS,
    rebuild: bool = False,
    warehouse: str | None = None,
) -> DataFrame:
    """Search the index of player names, actor names, film titles and URLs by ``LIKE`` pattern.

    The index is built first if it is missing or ``rebuild`` is set. Otherwise the source tables
    are not read. ``n_rows`` is the number of source rows with the matched value.
    """
    index = TrigramIndex(Warehouse(spark, warehouse).folder / "name_index")
    if rebuild or not index.exists():
        index.build(
            union_all(
                read_source(spark, source_dir, table).select(
                    F.lit(source).alias("source"), F.col(column).alias("value")
                )
                for source, (table, column) in SOURCES.items()
            )
        )
    return index.search(patterns)


JOBS = (name_index_search,)
