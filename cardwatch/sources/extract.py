"""Reader for a bank extract: a directory with one `<name>.parquet` file or subdirectory per table."""

from pyspark.sql import DataFrame, SparkSession

from cardwatch.schemas import EXTRACT_SCHEMAS
from cardwatch.sources.files import Location

# By default, file streams ignore files over a week older than the newest, which could skip late-arriving data.
UNLIMITED_FILE_AGE = "100000d"


class Extract:
    """Reads the tables of an extract with their declared schemas."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(EXTRACT_SCHEMAS[name]).parquet(self.path(name))

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Return a streaming DataFrame over the table's existing and newly arriving files."""
        reader = self.spark.readStream.schema(EXTRACT_SCHEMAS[name]).option(
            "maxFileAge", UNLIMITED_FILE_AGE
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        if Location(self.spark, self.path(name)).is_file():
            # A literal streaming source path must be a directory, so use a glob to match a single file.
            return reader.parquet(f"{self.data_dir}/{{{name}.parquet}}")
        return reader.parquet(self.path(name))
