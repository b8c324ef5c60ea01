"""A SparkSession with settings suited to these jobs on a cluster."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Adaptive execution re-plans shuffles at run time: it merges small shuffle
# partitions, splits skewed ones, and picks partition counts from measured
# sizes instead of a fixed ``spark.sql.shuffle.partitions``.  The FAIR
# scheduler lets the concurrently fitted seeds of an experiment share the
# executors instead of queueing behind each other.
RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.scheduler.mode": "FAIR",
    "spark.sql.ansi.enabled": "true",
}


def build_session(app: str = "vantage", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with ``RECOMMENDED`` settings; ``conf`` entries win."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
