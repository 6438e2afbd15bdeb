"""Working space in the shared folder that the cluster names in `spark.checkpoint.dir`."""

import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from cardwatch.sources.files import Location

log = logging.getLogger(__name__)

SCRATCH_PREFIX = "cardwatch-scratch-"

_scope: ContextVar[Location | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_folder(spark: SparkSession) -> Location:
    """Return the session's checkpoint folder, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return Location(spark, checkpoint_dir)
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cardwatch-"))
    return Location(spark, sc.getCheckpointDir())


def resolve_output_folder(spark: SparkSession, path: str | None = None) -> Location:
    """Return the job's output folder: `path` if given, otherwise a new folder under the checkpoint folder."""
    if path:
        return Location(spark, path)
    folder = get_checkpoint_folder(spark) / f"cardwatch-output-{uuid.uuid4().hex}"
    log.info("no output folder was named; writing to %s", folder.path)
    return folder


def new_scratch_path(spark: SparkSession) -> Location:
    """Return a unique path, cleaned up when the enclosing `scratch_scope` exits or, without one, on application exit."""
    return (
        _scope.get() or get_checkpoint_folder(spark).cleared_on_exit(SCRATCH_PREFIX)
    ) / uuid.uuid4().hex


def materialize(rows: DataFrame, table: Location | None = None) -> DataFrame:
    """Write `rows` as Parquet to `table` (by default a `new_scratch_path`) and read them back.

    Unlike a cache, the result survives executor loss. Unlike a checkpoint, it gives the planner
    accurate size statistics and supports column pruning.
    """
    spark = rows.sparkSession
    table = table or new_scratch_path(spark)
    rows.write.parquet(table.path)
    return spark.read.schema(rows.schema).parquet(table.path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch tables on exit so they don't accumulate in long-running jobs."""
    with get_checkpoint_folder(spark).temporary(SCRATCH_PREFIX) as folder:
        token = _scope.set(folder)
        try:
            yield
        finally:
            _scope.reset(token)
