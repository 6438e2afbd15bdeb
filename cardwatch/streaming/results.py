"""Result tables for streaming jobs. Each micro-batch writes only its changes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardwatch.operators.joins import anti_join, skew_join
from cardwatch.schemas import LONG, build_schema
from cardwatch.sources.files import Location
from cardwatch.sources.scratch import materialize
from cardwatch.sources.table import Table
from cardwatch.streaming.runner import batch_label


def append_distinct(table: Table, df: DataFrame, days: Column, batch_id: int) -> None:
    """Append the distinct rows of `df` that are not already in `table`. All rows must fall within `days`."""
    columns = table.schema.names
    new_df = anti_join(
        df.select(*columns).distinct(), table.read(days), columns, nulls_match=True
    )
    table.append(new_df, batch_label(batch_id))


class RevisableResult:
    """A result set that supports retractions, for example when a late row breaks a chain.

    Additions and retractions are stored in two append-only tables, which consumers can also read as
    a change feed. A batch's retractions are written first but take effect only once its additions
    are committed, so each revision is atomic for readers.
    """

    def __init__(self, folder: Location, schema: StructType, dated_by: str):
        self.columns = schema.names
        self.added = Table(
            folder / "added", build_schema(schema, revision=LONG), dated_by
        )
        self.withdrawn = Table(
            folder / "withdrawn", build_schema(schema, revision=LONG), dated_by
        )

    def has(self, batch_id: int) -> bool:
        return batch_label(batch_id) in self.added.labels()

    def revise(self, before_df: DataFrame, after_df: DataFrame, batch_id: int) -> None:
        """Retract rows found only in `before_df` and add those only in `after_df`. Neither may contain duplicates."""
        revision = F.lit(self.added.version() + 1).cast("long")
        signed_df = before_df.withColumn("sign", F.lit(-1)).unionByName(
            after_df.withColumn("sign", F.lit(1))
        )
        changes = materialize(
            signed_df.groupBy(*self.columns)
            .agg(F.sum("sign").alias("sign"))
            .filter("sign <> 0")
        )
        for table, predicate in [
            (self.withdrawn, "sign < 0"),
            (self.added, "sign > 0"),
        ]:
            table.append(
                changes.filter(predicate).withColumn("revision", revision),
                batch_label(batch_id),
            )

    def read(self, days: Column | None = None) -> DataFrame:
        """Return the current rows, optionally restricted by the `days` partition filter."""
        version = self.added.version()
        retractions = self.withdrawn.read(days, version).withColumnRenamed(
            "revision", "withdrawn_in"
        )
        retracted_later = F.col("withdrawn_in") > F.col("revision")
        current_df = skew_join(
            self.added.read(days, version),
            retractions,
            self.columns,
            "left_anti",
            retracted_later,
            nulls_match=True,
        )
        return current_df.drop("revision")
