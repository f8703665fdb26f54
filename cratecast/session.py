"""SparkSession setup for the CLI, and the configuration that the library reads from any session."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

BROADCAST_BYTES = "spark.cratecast.broadcastBytes"
HEAVY_GROUP_ROWS = "spark.cratecast.heavyGroupRows"

# These settings do not affect results, so the library also works with an externally created session.
RECOMMENDED_SETTINGS = {
    # Use adaptive query execution to re-optimize joins and partitions from runtime statistics.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A run builds hundreds of query plans, so reduce planning overhead and reuse generated code.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Support Parquet files with nanosecond timestamps, as written by pandas.
    "spark.sql.legacy.parquet.nanosAsLong": "true",
    # Clean up checkpoint files and disable the Spark UI by default.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("cratecast").config(
        map=RECOMMENDED_SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum on-disk size, in bytes, of a table that may be broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES, str(10 * 1024 * 1024)))


def heavy_group_rows(spark: SparkSession) -> int:
    """Return the row count above which a key is treated as skewed and split across tasks."""
    return int(spark.conf.get(HEAVY_GROUP_ROWS, "100000"))


def task_count(spark: SparkSession) -> int:
    """Return the task count for a large stage: the greater of default parallelism and shuffle partitions."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def clamp_task_count(spark: SparkSession, requested_tasks: int) -> int:
    """Clamp the requested task count between the default parallelism and `task_count`."""
    return min(
        task_count(spark), max(spark.sparkContext.defaultParallelism, requested_tasks)
    )


def run_in_parallel(
    spark: SparkSession, *steps: Callable[[], Any], workers: int | None = None
) -> list[Any]:
    """Run independent steps concurrently so their Spark jobs share the cluster. Return results in input order."""
    with ThreadPoolExecutor(workers or len(steps) or 1) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]
