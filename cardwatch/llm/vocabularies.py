"""Read pretrained tokenizer files."""

import os

from pyspark.sql import SparkSession

from cardwatch.sources.files import Location


def read_vocabulary(spark: SparkSession, path: str) -> bytes:
    """Read a tokenizer file from a local path or URI. A bare file name is resolved against `TOKENIZER_DIR`.

    Only the driver reads the file. It is just a few megabytes, so executors receive it by broadcast.
    """
    if "://" in path:
        return Location(spark, path).read_bytes()
    with open(
        path if "/" in path else os.path.join(os.environ["TOKENIZER_DIR"], path), "rb"
    ) as file:
        return file.read()
