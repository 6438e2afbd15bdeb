"""Detect amount guessing: rejected attempts with decreasing amounts, followed by a successful one."""

from collections.abc import Mapping
from datetime import date, timedelta
from functools import reduce
from itertools import pairwise
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.functions.measures import is_rejected, is_successful
from cardwatch.functions.times import midnight, time_bucket, within
from cardwatch.operators.lookback import OWN, SLICE, Lookback, filter_near_events
from cardwatch.operators.neighbours import with_neighbours
from cardwatch.schemas import OPERATION

GUESSING_WINDOW = timedelta(minutes=20)
GUESSING_REJECTIONS = 2

# Attempts are partitioned by these columns, so operations of other types don't interrupt a chain.
ATTEMPT_PARTITION_KEYS = ["card_num", "oper_type"]
# Sort order for a card's operations. The remaining columns break timestamp ties deterministically.
OPERATION_ORDER = [
    "trans_date",
    "trans_id",
    "oper_type",
    "amt",
    "oper_result",
    "terminal",
]


def minute_bucket() -> Column:
    """Return the one-minute time bucket that is searched first for neighbouring operations."""
    return time_bucket("trans_date", timedelta(minutes=1))


def _get_candidate_attempts(
    operations: DataFrame,
    window: timedelta,
    rejections: int,
    offsets: Mapping[str, int],
) -> DataFrame:
    """Return distinct operations that could be in a chain, with a `this` struct and the neighbours at `offsets`.

    Only operations with enough rejections nearby are sorted. Duplicates are collapsed into one row with
    a `copies` count, since they sort next to each other and the amount cannot decrease between them.
    """
    timestamped = operations.select(*OPERATION.names).filter(
        F.col("trans_date").isNotNull()
    )
    candidates = filter_near_events(
        timestamped,
        timestamped.filter(is_rejected()),
        ATTEMPT_PARTITION_KEYS,
        "trans_date",
        window,
        at_least=rejections,
    )
    deduplicated = candidates.groupBy(*OPERATION.names).agg(
        F.count("*").alias("copies")
    )
    fields = ["trans_date", "amt", "oper_result", "copies"]
    return with_neighbours(
        deduplicated,
        ATTEMPT_PARTITION_KEYS,
        OPERATION_ORDER,
        minute_bucket(),
        fields,
        offsets,
    ).withColumn("this", F.struct(*fields))


def _is_lower_amount_retry(earlier: str, later: str) -> Column:
    is_lower_retry = (F.col(f"{earlier}.oper_result") == 0) & (
        F.col(f"{earlier}.amt") > F.col(f"{later}.amt")
    )
    return F.coalesce(is_lower_retry, F.lit(False))


def guessing_hits_with_start(
    operations: DataFrame,
    day: date,
    window: timedelta = GUESSING_WINDOW,
    rejections: int = GUESSING_REJECTIONS,
) -> DataFrame:
    """Return `guessing_hits` with `guessing_since`, the timestamp of the first required rejection."""
    if rejections < 1:
        raise ValueError("a guessing chain needs at least one rejection")
    lag_offsets = {f"before_{lag}": -lag for lag in range(rejections, 0, -1)}
    first_attempt, *middle_attempts = lag_offsets
    conditions = [
        is_successful(),
        F.col("trans_date") > midnight(day, minus=window),
        within(window, f"{first_attempt}.trans_date", "trans_date"),
        *[
            _is_lower_amount_retry(earlier, later)
            for earlier, later in pairwise([*lag_offsets, "this"])
        ],
        *[F.col(f"{attempt}.copies") == 1 for attempt in middle_attempts],
    ]
    recent_operations = operations.filter(
        F.col("trans_date") > midnight(day, minus=2 * window)
    )
    return (
        _get_candidate_attempts(recent_operations, window, rejections, lag_offsets)
        .filter(reduce(and_, conditions))
        .select(
            *OPERATION.names,
            F.col(f"{first_attempt}.trans_date").alias("guessing_since"),
        )
    )


def guessing_hits(
    operations: DataFrame,
    day: date,
    window: timedelta = GUESSING_WINDOW,
    rejections: int = GUESSING_REJECTIONS,
) -> DataFrame:
    """Return distinct successful operations that directly follow `rejections` rejected attempts.

    Amounts must strictly decrease and the whole chain must fit within `window`. The success must be after
    the start of `day` minus `window`, so consecutive daily reports overlap; its rejections may be older.
    """
    return guessing_hits_with_start(operations, day, window, rejections).drop(
        "guessing_since"
    )


def long_chains(
    operations: DataFrame, window: timedelta = GUESSING_WINDOW, min_length: int = 4
) -> DataFrame:
    """Return each successful operation ending a chain of at least `min_length` operations, with the chain's start."""
    attempts = _get_candidate_attempts(
        operations, window, min_length - 1, {"previous": -1, "next": 1}
    )
    is_retry = _is_lower_amount_retry("previous", "this")
    is_retried = _is_lower_amount_retry("this", "next")
    starts_run = ~is_retry | (is_rejected() & (F.col("copies") > 1))
    chain_attempts = attempts.filter(is_retried | (is_retry & is_successful())).select(
        *OPERATION.names, starts_run.alias("starts_run")
    )

    run_key = [*ATTEMPT_PARTITION_KEYS, SLICE, "run"]
    success_dt = F.max(F.when(is_successful() & F.col(OWN), F.col("trans_date"))).over(
        Window.partitionBy(*run_key)
    )
    return (
        Lookback(ATTEMPT_PARTITION_KEYS, "trans_date", window)
        .spread(chain_attempts)
        .withColumn(
            "run",
            F.count_if("starts_run").over(
                Window.partitionBy(*ATTEMPT_PARTITION_KEYS, SLICE).orderBy(
                    *OPERATION_ORDER
                )
            ),
        )
        .withColumn("success_dt", success_dt)
        .filter(within(window, "trans_date", "success_dt"))
        .groupBy(*run_key)
        .agg(
            F.max(F.when(is_successful(), F.col("trans_id"))).alias("trans_id"),
            F.count("*").alias("chain_length"),
            F.min("trans_date").alias("first_dt"),
            F.max("amt").alias("first_amt"),
            F.max("trans_date").alias("trans_date"),
            F.min("amt").alias("amt"),
        )
        .filter(F.col("chain_length") >= min_length)
        .select(
            "trans_id",
            "trans_date",
            *ATTEMPT_PARTITION_KEYS,
            "amt",
            "chain_length",
            "first_dt",
            "first_amt",
        )
    )
