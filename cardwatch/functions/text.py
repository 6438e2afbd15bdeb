"""String normalization helpers that apply the warehouse's conventions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def null_if_empty(text: Column) -> Column:
    """Convert empty strings to null, which is how the warehouse stores them."""
    return F.nullif(text, F.lit(""))


def trim_to_null(col_name: str) -> Column:
    """Trim spaces, returning null if the result is empty. Tabs and other whitespace are preserved."""
    return F.expr(f"nullif(trim({col_name}), '')")


def full_name(*parts: str) -> Column:
    """Join the trimmed name parts with spaces. Null parts become empty strings, so the result is never null."""
    return F.concat_ws(" ", *[F.coalesce(F.trim(part), F.lit("")) for part in parts])
