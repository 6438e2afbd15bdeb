"""Split a long job into checkpointed steps that survive executor loss and clean up their intermediate files."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cardwatch.sources.scratch import materialize, scratch_scope, new_scratch_path

SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def run_step(spark: SparkSession, build_df: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of `build_df` in the shared scratch directory and delete its intermediate data.

    Scratch tables are deleted when the step ends, and shuffle files as soon as their output table is written.
    Spark would otherwise retain the shuffle files until a later garbage collection.
    """
    output_path = new_scratch_path(spark)
    previous_setting = spark.conf.get(SHUFFLE_CLEANUP_KEY)
    spark.conf.set(SHUFFLE_CLEANUP_KEY, "true")
    try:
        with scratch_scope(spark):
            return materialize(build_df(), output_path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_KEY, previous_setting)
