"""Shared predicates and aggregate expressions for card operation reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_successful() -> Column:
    """Return whether the operation succeeded."""
    return F.expr("oper_result = 1")


def is_rejected() -> Column:
    """Return whether the operation was rejected."""
    return F.expr("oper_result = 0")


def sum_amount_where(condition: Column) -> Column:
    """Return the exact sum of `amt` over rows matching `condition`, or 0 if there are no amounts to sum."""
    return F.coalesce(F.sum(F.when(condition, F.col("amt"))), F.lit(0)).cast(
        "decimal(38,2)"
    )


def has_multiple_values(column: str | Column) -> Column:
    """Return whether a group has multiple distinct non-null values, avoiding the shuffle of a distinct count."""
    return F.coalesce(F.min(column) != F.max(column), F.lit(False))


def log_amount(amount_col: str = "amt") -> Column:
    """Return log(1 + |amount|), since spending patterns differ by order of magnitude."""
    return F.log1p(F.abs(F.col(amount_col).cast("double")))


def is_night_operation() -> Column:
    """Return whether the operation occurred before 06:00."""
    return F.hour("trans_date") < 6
