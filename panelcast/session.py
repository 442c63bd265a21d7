"""SparkSession configuration for the command-line jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# A study runs many short jobs, so per-plan and per-job overhead adds up. These settings do not
# affect results, and the library does not require them.
_LOW_OVERHEAD_CONFIG = {
    # Cache generated classes across jobs to avoid recompiling them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # With isolation enabled, executors make a remote lookup for every class name codegen tries.
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing each column's Python call site adds many extra calls into the JVM.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


_CONVENIENCE_CONFIG = {
    # Read nanosecond timestamps written by pandas as longs instead of failing.
    "spark.sql.legacy.parquet.nanosAsLong": "true",
    # Clean up a training set's checkpoint once it is no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def start_session(settings: Mapping[str, object] | None = None) -> SparkSession:
    """Get or create a SparkSession. Resource allocation is left to ``spark-submit``."""
    builder = SparkSession.builder.appName("panelcast")
    return builder.config(
        map={**_LOW_OVERHEAD_CONFIG, **_CONVENIENCE_CONFIG, **(settings or {})}
    ).getOrCreate()
