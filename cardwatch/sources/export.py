"""CSV export of the alert mart for the fraud team."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.schemas import MART
from cardwatch.sources.files import Location

ROWS_PER_FILE = 1_000_000

# Preserve surrounding whitespace, delimiters and line breaks in values; write nulls as empty fields.
EXPORT_OPTIONS = {
    "sep": ";",
    "header": True,
    "escape": '"',
    "encoding": "UTF-8",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}


def export_alerts(alerts: DataFrame, export_root: Location) -> Location:
    """Write the alerts to a new numbered directory under `export_root` and return its location.

    Rows are sorted by event time within and across files, in file name order. The other columns break
    ties, so exports are deterministic and a skewed timestamp can be split across tasks.
    """
    target = export_root.next_numbered("alerts-")
    # Casting to string omits fractional seconds when they are zero.
    sorted_alerts = alerts.orderBy(*MART.names).select(
        F.col("event_dt").cast("string"), *MART.names[1:]
    )
    with export_root.staging() as staging:
        sorted_alerts.write.options(
            maxRecordsPerFile=ROWS_PER_FILE, **EXPORT_OPTIONS
        ).csv((staging / "rows").path)
        (staging / "rows").publish_as(target)
    return target


def read_export(export_dir: Location) -> DataFrame:
    """Read exported alerts, adding the global row number as `alert_no`.

    Rows are numbered within each file, then offset by the total row count of the preceding files.
    """
    reader = export_dir.spark.read.schema(MART).options(
        multiLine=True, **EXPORT_OPTIONS
    )
    # In multiLine mode a single task reads each file, so the IDs increase in line order.
    lines = reader.csv(export_dir.path).withColumns(
        {"file": F.col("_metadata.file_name"), "line": F.monotonically_increasing_id()}
    )
    # This unpartitioned window processes only one row per file, not one per alert.
    preceding_files = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        lines.groupBy("file")
        .count()
        .select("file", F.sum("count").over(preceding_files).alias("offset"))
    )
    numbered = lines.withColumn(
        "place", F.row_number().over(Window.partitionBy("file").orderBy("line"))
    )
    alert_no = F.coalesce("offset", F.lit(0)) + F.col("place")
    return numbered.join(offsets, "file").select(
        alert_no.alias("alert_no"), *MART.names
    )
