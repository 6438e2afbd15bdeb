"""Fraud rule backtests: precision, recall and sensitivity to window size and terminal history errors."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.functions.times import midnight
from cardwatch.operators.joins import anti_join, lookup_join
from cardwatch.operators.lookback import filter_near_events
from cardwatch.operators.unions import labelled_union
from cardwatch.rules.cities import CITY_WINDOW, city_hits, conflicting_operations
from cardwatch.rules.guessing import guessing_hits_with_start
from cardwatch.rules.places import with_cities
from cardwatch.rules.report import RULE_NAMES
from cardwatch.schemas import OPERATION
from cardwatch.sources.scratch import materialize
from cardwatch.warehouse.terminals import repaired

SWEEP_MINUTES = (5, 10, 20, 30, 60, 120)


def sweep_window_sizes(
    operations: DataFrame,
    history: DataFrame,
    day: date,
    minutes: Sequence[int] = SWEEP_MINUTES,
) -> DataFrame:
    """Count hits and distinct cards for both time-based rules at each window size.

    Each rule runs once, with the largest window. Each hit carries the start time of its evidence, which
    determines whether it also matches the smaller windows.
    """
    max_window = timedelta(minutes=max(minutes))
    guessing_hits = guessing_hits_with_start(operations, day, max_window)
    city_conflicts = conflicting_operations(operations, history, day, max_window)
    counts = {
        "amount_guessing": _count_hits_by_window(
            guessing_hits, "guessing_since", "trans_date", day, minutes
        ),
        "different_cities": _count_hits_by_window(
            city_conflicts, "conflict_since", "conflict_since", day, minutes
        ),
    }
    return labelled_union(counts, "rule_name", ["window_minutes", "hits", "cards"])


def _count_hits_by_window(
    hits: DataFrame, start_col: str, cutoff_col: str, day: date, minutes: Sequence[int]
) -> DataFrame:
    """Count hits and distinct cards for each window size.

    `start_col` holds the start time of a hit's evidence; the rule's lower time bound applies to `cutoff_col`.
    """
    card_aggs, totals = [], []
    for window_minutes in sorted(set(minutes)):
        window = F.lit(timedelta(minutes=window_minutes))
        name = f"hits_{window_minutes}"
        in_window = (F.col("trans_date") - F.col(start_col) <= window) & (
            F.col(cutoff_col) > midnight(day) - window
        )
        card_aggs.append(F.count_if(in_window).alias(name))
        totals.append(
            F.struct(
                F.lit(window_minutes).alias("window_minutes"),
                F.coalesce(F.sum(name), F.lit(0)).alias("hits"),
                F.count_if(F.col(name) > 0).alias("cards"),
            )
        )
    return (
        hits.groupBy("card_num")
        .agg(*card_aggs)
        .agg(F.array(*totals).alias("totals"))
        .select(F.inline("totals"))
    )


def find_hits_from_invalid_history(
    operations: DataFrame,
    history: DataFrame,
    day: date,
    window: timedelta = CITY_WINDOW,
) -> DataFrame:
    """Return different-cities hits that a repaired history would not raise, with their city count as `own_cities`.

    Repair only removes cities, so the rule is re-evaluated only on operations near the existing hits.
    """
    hits = materialize(city_hits(operations, history, day, window))
    nearby_operations = materialize(
        filter_near_events(operations, hits, ["card_num"], "trans_date", window)
    )
    hits_after_repair = city_hits(
        nearby_operations, materialize(repaired(history)), day, window
    )
    spurious_hits = anti_join(
        hits, hits_after_repair, OPERATION.names, nulls_match=True
    )
    return (
        with_cities(spurious_hits, history)
        .groupBy(*OPERATION.names)
        .agg(F.count("city").alias("own_cities"))
    )


def compute_precision_recall(
    operations: DataFrame, hits: DataFrame, verdicts: DataFrame
) -> DataFrame:
    """Compute precision and recall per rule and overall ('any') against the verdicts on stored operations."""
    reviewed = lookup_join(operations.select("trans_id"), verdicts, ["trans_id"])
    flags = {name: F.col("rule_name") == name for name in RULE_NAMES} | {
        "any": F.col("rule_name").isNotNull()
    }
    operation_flags = (
        hits.select("trans_id", "rule_name")
        .dropna()
        .unionByName(reviewed, allowMissingColumns=True)
        .groupBy("trans_id")
        .agg(
            F.max("verdict").alias("verdict"),
            *[F.bool_or(flag).alias(name) for name, flag in flags.items()],
        )
    )
    is_fraud = F.col("verdict") == 1
    rule_stats = [
        F.struct(
            F.lit(name).alias("rule_name"),
            F.count_if(name).alias("flagged"),
            F.count_if(F.col(name) & F.col("verdict").isNotNull()).alias("reviewed"),
            F.count_if(F.col(name) & is_fraud).alias("confirmed"),
        )
        for name in flags
    ]
    return (
        operation_flags.agg(
            F.array(*rule_stats).alias("rules"), F.count_if(is_fraud).alias("frauds")
        )
        .select(F.inline("rules"), "frauds")
        .withColumns(
            {
                "hit_precision": F.try_divide("confirmed", "reviewed"),
                "hit_recall": F.try_divide("confirmed", "frauds"),
            }
        )
        .drop("frauds")
    )
