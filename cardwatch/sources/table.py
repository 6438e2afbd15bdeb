"""Parquet tables with atomic commits.

Every write goes to a hidden staging folder that is then renamed to `commit=<number>` inside the
table's folder. Committed files are immutable. A commit appends rows, overwrites the table or
overwrites selected day partitions, and carries labels identifying the inputs it covers. Labels and
rows become visible in the same rename, so a rerun can tell exactly which inputs are still pending.

A table supports one writer at a time and requires a file system with atomic renames.
"""

import json
from collections import defaultdict
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardwatch.functions.times import day_of
from cardwatch.schemas import DAY, LONG, build_schema
from cardwatch.sources.files import Location
from cardwatch.sources.literals import create_empty_df

DEFINITION_FILE = "_table.json"
OVERWRITE_MARKER = "_replaces"
OVERWRITE_DAY_MARKER = "_replaces_day."
LABEL_MARKER = "_label."


def day_partition_filter(days: Collection[str]) -> Column:
    """Build a filter for the given partition values, as returned by `Table.days_of`."""
    return _day_partition_value().isin(sorted(days))


def _day_partition_value() -> Column:
    return F.coalesce(F.col("day").cast("string"), F.lit("none"))


class Table:
    """A table stored in `folder`, optionally partitioned by a `day` derived from the `dated_by` column."""

    def __init__(
        self, folder: Location, schema: StructType, dated_by: str | None = None
    ):
        self.folder = folder
        self.schema = schema
        self.dated_by = dated_by

    def create(self, opening_rows: str | None = None) -> "Table":
        """Create the table if it does not exist.

        `opening_rows` is the path to the table's initial Parquet data. It is read in place and never
        copied or modified, so registering a large existing dataset costs nothing.
        """
        schema_string = self.schema.simpleString()
        definition = self._definition()
        if definition and definition["schema"] != schema_string:
            raise ValueError(
                f"{self.folder.path} holds {definition['schema']}, not {schema_string}"
            )
        if not definition:
            initial_path = (
                opening_rows and Location(self.folder.spark, opening_rows).absolute()
            )
            with self.folder.staging() as staging:
                (staging / DEFINITION_FILE).write_text(
                    json.dumps({"schema": schema_string, "opening_rows": initial_path})
                )
                (staging / DEFINITION_FILE).publish_as(self.folder / DEFINITION_FILE)
        return self

    def version(self) -> int:
        """Return the number of commits so far."""
        return len(self._commits())

    def labels(self) -> set[str]:
        """Return the labels of all commits, including overwritten ones."""
        return {
            path.split(LABEL_MARKER, 1)[1]
            for path in self.folder.find(f"commit=*/{LABEL_MARKER}*")
        }

    def read(
        self,
        days: Column | None = None,
        version: int | None = None,
        opening_rows: bool = True,
    ) -> DataFrame:
        """Read a snapshot of the table at `version` (default: latest). Later commits don't affect the result.

        `days` is a predicate on the `day` column, used for partition pruning. If `opening_rows` is
        false, the initial data is excluded and only rows written by commits are read.
        """
        commits = self._commits()[:version]
        overwrite_commits = {
            path.split("/")[0]
            for path in self.folder.find(f"commit=*/{OVERWRITE_MARKER}")
        }
        last_overwrite = max(overwrite_commits.intersection(commits), default="")
        df = self._scan(
            self.folder, [commit for commit in commits if commit >= last_overwrite]
        )
        if (
            opening_rows
            and not last_overwrite
            and (path := self._definition().get("opening_rows"))
        ):
            initial_df = self._with_day(
                self.folder.spark.read.schema(self.schema).parquet(path)
            )
            df = df.unionByName(initial_df.withColumn("commit", F.lit(0).cast("long")))
        for commit_number, replaced_days in self._replaced_days(commits).items():
            df = df.filter(
                (F.col("commit") >= commit_number)
                | ~day_partition_filter(replaced_days)
            )
        return (df if days is None else df.filter(days)).select(*self.schema.names)

    def written_between(
        self, start_version: int, end_version: int, days: Column | None = None
    ) -> DataFrame:
        """Read rows committed after `start_version`, up to and including `end_version`. See `read` for `days`."""
        df = self._scan(self.folder, self._commits()[start_version:end_version])
        return (df if days is None else df.filter(days)).select(*self.schema.names)

    def days_of(self, df: DataFrame) -> list[str]:
        """Return the distinct day partition values in `df`."""
        return [
            day
            for (day,) in self._with_day(df)
            .select(_day_partition_value())
            .distinct()
            .collect()
        ]

    def share_within(self, df: DataFrame, days: Collection[str]) -> float:
        """Return the fraction of rows in `df` that fall in the given day partitions."""
        daily_counts = self._with_day(df).groupBy("day").count()
        (fraction,) = daily_counts.select(
            F.sum(F.when(day_partition_filter(days), F.col("count"))) / F.sum("count")
        ).first()
        return fraction or 0.0

    def within(self, df: DataFrame, days: Collection[str]) -> DataFrame:
        """Filter `df` to the given day partitions."""
        return self._with_day(df).filter(day_partition_filter(days)).select(*df.columns)

    def append(self, df: DataFrame, *labels: str) -> None:
        """Append `df`, skipping the write if `labels` are given and all are already committed."""
        self._write(df, labels, replace=False)

    def replace(self, df: DataFrame, *labels: str) -> None:
        """Overwrite the table with `df`, skipping the write if `labels` are given and all are already committed."""
        self._write(df, labels, replace=True)

    def replace_days(
        self, df: DataFrame, days: Collection[str] | None, kept: DataFrame | None = None
    ) -> None:
        """In one commit, clear the `days` partitions except for the `kept` rows and add `df`, which may span any days.

        Other partitions are not rewritten. If `days` is None, all are overwritten and no earlier file is read again.
        """
        with self.draft(df, kept) as draft:
            draft.publish(replace=days is None, replaced_days=days or ())

    @contextmanager
    def draft(self, df: DataFrame, kept: DataFrame | None = None) -> Iterator["Draft"]:
        """Stage `df` without exposing it to readers. It is discarded unless published inside the block.

        `kept` holds existing table rows to carry over. They are rewritten without a shuffle.
        """
        version = self.version()
        with self.folder.staging() as staging:
            df = self._with_day(df.select(*self.schema.names))
            if self.dated_by:
                # Rebalance so that each task doesn't write a small file for every day it has late rows for.
                df = df.hint("rebalance", "day")
            if kept is not None:
                df = self._with_day(kept.select(*self.schema.names)).union(df)
            writer = df.write.partitionBy("day") if self.dated_by else df.write
            writer.parquet((staging / "rows").path)
            yield Draft(self, staging, version)

    def _write(self, df: DataFrame, labels: tuple[str, ...], replace: bool) -> None:
        if labels and self.labels().issuperset(labels):
            return
        with self.draft(df) as draft:
            draft.publish(*labels, replace=replace)

    def _definition(self) -> dict:
        file = self.folder / DEFINITION_FILE
        return json.loads(file.read_text()) if file.exists() else {}

    def _commits(self) -> list[str]:
        return self.folder.find("commit=*")

    def _replaced_days(self, commits: list[str]) -> dict[int, list[str]]:
        days_by_commit = defaultdict(list)
        for path in (
            self.folder.find(f"commit=*/{OVERWRITE_DAY_MARKER}*")
            if self.dated_by
            else []
        ):
            commit, marker = path.split("/")
            if commit in commits:
                days_by_commit[int(commit.removeprefix("commit="))].append(
                    marker.removeprefix(OVERWRITE_DAY_MARKER)
                )
        return days_by_commit

    def _with_day(self, df: DataFrame) -> DataFrame:
        return df.withColumn("day", day_of(self.dated_by)) if self.dated_by else df

    def _scan(self, base: Location, folders: list[str]) -> DataFrame:
        read_schema = build_schema(
            build_schema(self.schema, day=DAY) if self.dated_by else self.schema,
            commit=LONG,
        )
        if not folders:
            return create_empty_df(base.spark, read_schema)
        reader = base.spark.read.schema(read_schema).option("basePath", base.path)
        return reader.parquet(*[(base / folder).path for folder in folders]).select(
            *read_schema.names
        )


@dataclass(frozen=True)
class Draft:
    """Rows staged for a table but not yet committed."""

    table: Table
    staging: Location
    follows_version: int

    def read(self) -> DataFrame:
        return self.table._scan(self.staging / "rows", [""]).select(
            *self.table.schema.names
        )

    def publish(
        self, *labels: str, replace: bool = False, replaced_days: Collection[str] = ()
    ) -> None:
        """Publish the staged rows and their labels as the table's next commit."""
        data_folder = self.staging / "rows"
        markers = [LABEL_MARKER + label for label in labels] + [
            OVERWRITE_DAY_MARKER + day for day in replaced_days
        ]
        for marker in markers + [OVERWRITE_MARKER] * replace:
            (data_folder / marker).write_text()
        data_folder.publish_as(
            self.table.folder / f"commit={self.follows_version + 1:09d}"
        )
