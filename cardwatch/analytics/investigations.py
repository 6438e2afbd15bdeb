"""Queries for investigating card activity around rule hits, blacklist entries and confirmed fraud."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.functions.measures import sum_amount_where, is_successful
from cardwatch.functions.times import day_of
from cardwatch.operators.joins import semi_join, lookup_join, skew_join
from cardwatch.operators.neighbours import with_neighbours
from cardwatch.operators.sieve import bloom_join, prefilter_by_keys
from cardwatch.rules.guessing import OPERATION_ORDER, minute_bucket
from cardwatch.schemas import OPERATION
from cardwatch.sources.scratch import materialize


def _get_neighbour_field(neighbour: str, field: str, default: int) -> Column:
    return F.when(F.col(neighbour).isNull(), default).otherwise(
        F.col(f"{neighbour}.{field}")
    )


def get_hit_context(operations: DataFrame, hits: DataFrame) -> DataFrame:
    """Return each flagged operation with the card's previous two operations and the result of the next one.

    A missing previous operation defaults to a success with amount 0; a missing next one defaults to result 2.
    """
    flagged_ops = materialize(hits.select(*OPERATION.names).distinct())
    valid_ops = operations.select(*OPERATION.names).filter(
        F.col("trans_date").isNotNull()
    )
    ops_with_context = with_neighbours(
        prefilter_by_keys(
            valid_ops, flagged_ops.select("card_num").dropna().distinct()
        ).distinct(),
        ["card_num"],
        OPERATION_ORDER,
        minute_bucket(),
        ["amt", "oper_result"],
        {"prev1": -1, "prev2": -2, "next": 1},
    )
    return bloom_join(
        ops_with_context, flagged_ops, OPERATION.names, "left_semi", nulls_match=True
    ).select(
        *OPERATION.names,
        _get_neighbour_field("prev1", "amt", 0).alias("prev1_amt"),
        _get_neighbour_field("prev1", "oper_result", 1).alias("prev1_result"),
        _get_neighbour_field("prev2", "amt", 0).alias("prev2_amt"),
        _get_neighbour_field("prev2", "oper_result", 1).alias("prev2_result"),
        _get_neighbour_field("next", "oper_result", 2).alias("next_result"),
    )


def compute_spend_after_first_hit(
    operations: DataFrame, hit_times: DataFrame
) -> DataFrame:
    """Count and sum each card's successful operations after its first hit, overall and on the same day."""
    first_hits = materialize(
        hit_times.groupBy("card_num").agg(F.min("trans_date").alias("first_hit_dt"))
    )
    is_after_hit = F.col("trans_date") > F.col("first_hit_dt")
    successes = operations.select(*OPERATION.names).filter(is_successful())
    ops_after_hit = lookup_join(
        successes, first_hits, ["card_num"], where=is_after_hit, salt_by="trans_date"
    )
    is_same_day = day_of("trans_date") == day_of("first_hit_dt")
    return (
        ops_after_hit.distinct()
        .unionByName(first_hits, allowMissingColumns=True)
        .groupBy("card_num", "first_hit_dt")
        .agg(
            F.count_if(is_after_hit).alias("later_ops"),
            sum_amount_where(is_after_hit).alias("later_amt"),
            F.count_if(is_same_day).alias("same_day_ops"),
            sum_amount_where(is_same_day).alias("same_day_amt"),
        )
    )


def summarize_activity_before_blacklisting(
    blacklist: DataFrame,
    operations: DataFrame,
    holders: DataFrame,
    lookback_days: int = 30,
) -> DataFrame:
    """Summarize card activity in the `lookback_days` before each cardholder's passport was first blacklisted."""
    first_entries = (
        blacklist.dropna(subset=["passport_num", "entry_dt"])
        .groupBy("passport_num")
        .agg(F.min("entry_dt").alias("entry_dt"))
    )
    cards = materialize(
        skew_join(
            holders.select("card_num", "passport_num").dropna(),
            first_entries,
            ["passport_num"],
        ).distinct()
    )
    daily_totals = (
        semi_join(
            operations.select(*OPERATION.names),
            cards,
            ["card_num"],
            salt_by="trans_date",
        )
        .distinct()
        .groupBy("card_num", day_of("trans_date").alias("day"))
        .agg(
            F.count("*").alias("ops"),
            sum_amount_where(is_successful()).alias("amt"),
            F.max("trans_date").alias("last_op_dt"),
        )
    )
    activity = skew_join(
        daily_totals,
        cards,
        ["card_num"],
        where=F.datediff("entry_dt", "day").between(1, lookback_days),
    )
    is_activity = F.col("day").isNotNull()
    return (
        activity.unionByName(
            cards.withColumn("ops", F.lit(0)), allowMissingColumns=True
        )
        .groupBy(F.col("passport_num").alias("passport"), "entry_dt")
        .agg(
            F.count_if(~is_activity).alias("cards"),
            F.sum("ops").alias("ops"),
            sum_amount_where(is_activity).alias("success_amt"),
            F.max("last_op_dt").alias("last_op_dt"),
        )
    )


def find_expiring_documents(
    operations: DataFrame, holders: DataFrame, day: date, days_ahead: int = 30
) -> DataFrame:
    """Find passports and contracts expiring within `days_ahead` of `day`, for cards with at least one operation."""
    documents = holders.select(
        "card_num",
        "client",
        F.col("passport_valid_to").alias("passport"),
        F.col("valid_to").alias("contract"),
    ).unpivot(
        ["card_num", "client"], ["passport", "contract"], "document", "last_valid_day"
    )
    expiring = (
        documents.withColumn("days_left", F.datediff("last_valid_day", F.lit(day)))
        .filter(F.col("days_left").between(0, days_ahead))
        .distinct()
    )
    usage = operations.groupBy("card_num").agg(
        F.count("*").alias("ops"), F.max("trans_date").alias("last_op_dt")
    )
    return skew_join(expiring, usage, ["card_num"])


def find_points_of_compromise(
    operations: DataFrame,
    verdicts: DataFrame,
    exposure_window: timedelta = timedelta(days=7),
    min_victims: int = 2,
) -> DataFrame:
    """Find terminals used by at least `min_victims` cards in the `exposure_window` before their first confirmed fraud."""
    valid_ops = operations.dropna(subset=["card_num", "trans_date"])
    fraud_ops = semi_join(
        valid_ops, verdicts.filter(F.col("verdict") == 1), ["trans_id"]
    )
    first_frauds = fraud_ops.groupBy("card_num").agg(F.min("trans_date").alias("onset"))
    lead_time = F.col("onset") - F.col("trans_date")
    return (
        lookup_join(
            valid_ops.filter(F.col("terminal").isNotNull()),
            first_frauds,
            ["card_num"],
            "left",
            salt_by="trans_date",
        )
        .groupBy("terminal", "card_num")
        .agg(
            F.bool_or(
                (F.col("trans_date") < F.col("onset"))
                & (lead_time <= F.lit(exposure_window))
            ).alias("exposed")
        )
        .groupBy("terminal")
        .agg(F.count("*").alias("cards"), F.count_if("exposed").alias("victims"))
        .filter(F.col("victims") >= min_victims)
        .withColumn("victim_share", F.col("victims") / F.col("cards"))
    )
