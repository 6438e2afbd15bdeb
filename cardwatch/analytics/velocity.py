"""Rolling-window velocity metrics for each card at each operation timestamp."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.functions.measures import sum_amount_where, is_rejected, is_successful
from cardwatch.functions.times import midnight, to_microseconds
from cardwatch.operators.joins import lookup_join
from cardwatch.operators.lookback import OWN, SLICE, TICK, Lookback
from cardwatch.schemas import MONEY

TWENTY_MINUTES = timedelta(minutes=20)
HOUR = timedelta(hours=1)
DAY = timedelta(hours=24)


def compute_rolling_activity(operations: DataFrame) -> DataFrame:
    """Compute trailing 20-minute, 1-hour and 24-hour metrics per card and timestamp, with inclusive bounds."""
    valid_ops = operations.dropna(subset=["card_num", "trans_date"])
    lookback = Lookback(["card_num"], "trans_date", DAY, reaches=2)
    totals = _aggregate_by_card_and_time(valid_ops, lookback).unionByName(
        _build_slice_boundary_rows(valid_ops, lookback), allowMissingColumns=True
    )
    terminal_exits = F.coalesce(
        F.sum("leaves").over(lookback.older_than(HOUR)), F.lit(0)
    )
    metrics = {
        "ops_20m": lookback.sum("ops", TWENTY_MINUTES),
        "rejected_20m": lookback.sum("rejected", TWENTY_MINUTES),
        "terminals_1h": F.sum("enters").over(lookback.so_far()) - terminal_exits,
        "ops_24h": lookback.sum("ops", DAY),
        "success_amt_24h": lookback.sum("success_amt", DAY).cast(MONEY),
        "previous_dt": F.lag("trans_date").over(lookback.ordered()),
    }
    return lookback.gather(totals.withColumns(metrics)).select(
        "card_num", "trans_date", *metrics
    )


def _aggregate_by_card_and_time(operations: DataFrame, lookback: Lookback) -> DataFrame:
    """Aggregate operations by card and timestamp, replicated across the lookback's time slices.

    Distinct terminals are counted without collecting sets. `enters` flags a card's use of a terminal with no
    previous use within an hour, and increments the count. `leaves` flags a use with no subsequent use within
    an hour, and decrements the count an hour later.
    """
    aggregations = {
        "ops": F.count("*"),
        "rejected": F.count_if(is_rejected()),
        "success_amt": sum_amount_where(is_successful()),
    }
    terminal_totals = operations.groupBy("card_num", "trans_date", "terminal").agg(
        *[expr.alias(name) for name, expr in aggregations.items()]
    )
    terminal_window = lookback.ordered("terminal")
    time = F.col("trans_date")
    gaps = {
        "enters": time - F.lag(time).over(terminal_window),
        "leaves": F.lead(time).over(terminal_window) - time,
    }
    session_flags = {
        name: (
            F.col("terminal").isNotNull() & F.coalesce(gap > F.lit(HOUR), F.lit(True))
        ).cast("int")
        for name, gap in gaps.items()
    }
    return (
        lookback.spread(terminal_totals)
        .withColumns(session_flags)
        .groupBy("card_num", SLICE, OWN, TICK, "trans_date")
        .agg(*[F.sum(name).alias(name) for name in aggregations | session_flags])
    )


def _build_slice_boundary_rows(operations: DataFrame, lookback: Lookback) -> DataFrame:
    """Build a sentinel row at the start of each slice with the card's latest earlier timestamp.

    The timestamp may be older than the lookback window. Sentinel rows don't contribute to any totals.
    """
    slice_id = lookback.slice_at(to_microseconds("trans_date"))
    slices = operations.groupBy("card_num", slice_id.alias(SLICE)).agg(
        F.max("trans_date").alias("trans_date")
    )
    previous_time = F.lag("trans_date").over(
        Window.partitionBy("card_num").orderBy("trans_date")
    )
    return slices.withColumns(
        {"trans_date": previous_time, OWN: F.lit(False), TICK: F.lit(0)}
    )


def get_attempts_before_successes(
    operations: DataFrame, day: date, window: timedelta = TWENTY_MINUTES
) -> DataFrame:
    """Return each successful operation with attempt metrics for its card and type over the trailing `window`.

    The metrics include the operation itself. As in the amount-guessing rule, only successes after the start
    of `day` minus `window` are returned.
    """
    key_cols = ["card_num", "oper_type", "trans_date"]
    attempts = operations.dropna(subset=key_cols).filter(
        F.col("trans_date") > midnight(day, minus=2 * window)
    )
    successes = attempts.filter(
        is_successful() & (F.col("trans_date") > midnight(day, minus=window))
    )
    totals = attempts.groupBy(*key_cols).agg(
        F.count("*").alias("ops"),
        F.count_if(is_rejected()).alias("rejected"),
        F.max(F.when(is_rejected(), F.col("amt"))).alias("rejected_amt"),
    )
    lookback = Lookback(["card_num", "oper_type"], "trans_date", window, reaches=1)
    metrics = {
        "band_ops": lookback.sum("ops", window),
        "band_rejected": lookback.sum("rejected", window),
        "max_rejected_amt": lookback.max("rejected_amt"),
    }
    # Most successes are the only attempt in their window, so join back only windows with multiple attempts.
    repeat_attempts = lookback.gather(
        lookback.spread(totals).withColumns(metrics)
    ).filter(F.col("band_ops") > 1)
    return (
        lookup_join(
            successes, repeat_attempts.select(*key_cols, *metrics), key_cols, "left"
        )
        .fillna({"band_ops": 1, "band_rejected": 0})
        .select("trans_id", "trans_date", "card_num", "oper_type", "amt", *metrics)
    )
