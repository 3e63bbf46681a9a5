"""Spark session builder with recommended settings, and a concurrency helper. The jobs also work with any session."""

import contextvars
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Iterative jobs and micro-batches repeat the same plans, so a larger codegen cache avoids recompiling them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column operation costs more than building the plan itself.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, in local mode if `local_cores` is set and otherwise using the spark-submit master."""
    options = dict(SETTINGS)
    if local_cores:
        options |= {
            "spark.master": f"local[{local_cores}]",
            "spark.sql.shuffle.partitions": str(local_cores),
        }
    return (
        SparkSession.builder.appName("namelink")
        .config(map=options | dict(settings or {}))
        .getOrCreate()
    )


def run_concurrently(spark: SparkSession, *steps: Callable) -> list:
    """Run independent steps in threads to overlap planning with execution, and return their results in order."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run, inheritable_thread_target(spark)(step)
            )
            for step in steps
        ]
        return [future.result() for future in futures]
