"""A bucketed index of a table's keys, for batches so large that even a filter of their keys can't be broadcast.

Joining with the index shuffles only the incoming keys. The first such load builds it, and later loads update it
incrementally from subsequent commits, so each stored key is shuffled once instead of every day.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cardwatch.sources.files import Location
from cardwatch.sources.table import Table

# Each task holds one bucket's incoming keys in memory. A batch that outgrows the index gets one with more buckets.
KEYS_PER_BUCKET = 5_000_000
# A new index is sized for this multiple of the current batch size.
HEADROOM = 2


@dataclass(frozen=True)
class KeyIndex:
    """An index on column `key` of `table`. Rows may be updated, but keys must never be removed from the table."""

    table: Table
    key: str

    def stored_among(self, incoming_rows: DataFrame) -> DataFrame:
        """Return the keys of `incoming_rows` that exist in the table. The result may contain duplicates."""
        num_buckets = self._buckets_for(incoming_rows.count())
        folder = self._folder() / f"buckets={num_buckets}"
        self._catch_up(folder, num_buckets)
        incoming_keys = (
            incoming_rows.select(self.key).distinct().repartition(num_buckets, self.key)
        )
        return self._read(folder, num_buckets).join(
            incoming_keys.hint("shuffle_hash"), self.key, "left_semi"
        )

    def _folder(self) -> Location:
        return self.table.folder / f"index_of_{self.key}"

    def _buckets_for(self, keys: int) -> int:
        required_buckets = keys // KEYS_PER_BUCKET + 1
        existing_buckets = _max_partition_number(self._folder(), "buckets")
        partitions = int(
            self.table.folder.spark.conf.get("spark.sql.shuffle.partitions")
        )
        return (
            existing_buckets
            if existing_buckets >= required_buckets
            else max(HEADROOM * required_buckets, partitions)
        )

    def _catch_up(self, folder: Location, num_buckets: int) -> None:
        """Publish the unindexed keys in a single rename, under the current table version."""
        indexed_version = _max_partition_number(folder, "version")
        version = self.table.version()
        if indexed_version == version:
            return
        rows = (
            self.table.read(version=version)
            if indexed_version < 0
            else self.table.written_between(indexed_version, version)
        )
        keys = (
            rows.select(self.key).dropna().distinct().repartition(num_buckets, self.key)
        )
        with folder.staging() as staging:
            with _temp_external_table(folder.spark) as name:
                keys.write.bucketBy(num_buckets, self.key).saveAsTable(
                    name, "parquet", path=(staging / "keys").absolute()
                )
            (staging / "keys").publish_as(folder / f"version={version}")

    def _read(self, folder: Location, num_buckets: int) -> DataFrame:
        column_ddl = f"{self.key} {self.table.schema[self.key].dataType.simpleString()}"
        with _temp_external_table(folder.spark) as name:
            folder.spark.sql(
                f"CREATE TABLE {name} ({column_ddl}) USING parquet OPTIONS (path {{path}}, recursiveFileLookup true) "
                f"CLUSTERED BY ({self.key}) INTO {num_buckets} BUCKETS",
                path=folder.absolute(),
            )
            return folder.spark.table(name)


def _max_partition_number(folder: Location, name: str) -> int:
    """Return the highest value among the `name=<number>` partition directories, or -1 if there are none."""
    return max(
        (
            int(dir_name.removeprefix(f"{name}="))
            for dir_name in folder.find(f"{name}=*")
        ),
        default=-1,
    )


@contextmanager
def _temp_external_table(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary table name, since Spark keeps bucketing metadata only in the catalog.

    The table is dropped on exit, which leaves its files in place.
    """
    name = f"cardwatch_index_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
