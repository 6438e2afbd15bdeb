"""Helpers for creating a Spark session and running independent jobs on it concurrently."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # With over 2,000 shuffle partitions Spark averages block sizes, which would hide skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # A daily run generates more classes than the default codegen cache holds, and backfills reuse them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings; other configuration comes from `spark-submit`."""
    builder = SparkSession.builder.appName("cardwatch").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently[Result](
    spark: SparkSession, *jobs: Callable[[], Result]
) -> list[Result]:
    """Run independent jobs concurrently to improve cluster utilization, and return their results in order.

    Waits for all jobs to finish before returning or raising.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
    return [future.result() for future in futures]
