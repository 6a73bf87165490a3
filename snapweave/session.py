"""Spark session setup for running jobs in local mode."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Task setup overhead dominates in local mode. These options reuse generated code across jobs,
# disable unused diagnostics and set a memory page size suited to small tasks.
_SHORT_JOB_OPTIONS = {
    "spark.sql.codegen.cache.maxEntries": 5000,
    "spark.sql.codegen.useIdInClassName": False,
    "spark.sql.artifact.isolation.enabled": False,
    "spark.python.sql.dataFrameDebugging.enabled": False,
    "spark.sql.ui.explainMode": "simple",
    "spark.buffer.pageSize": "4m",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
}


def local_session(cores: int, memory: str = "8g") -> SparkSession:
    """Return a session tuned for local mode. On a cluster, use the ``spark-submit`` session."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("snapweave")
        .config("spark.driver.memory", memory)
        .config("spark.sql.shuffle.partitions", cores)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", False)
        .config("spark.ui.showConsoleProgress", False)
        .config(map=_SHORT_JOB_OPTIONS)
        .getOrCreate()
    )
