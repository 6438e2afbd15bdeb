"""Detect operations made with a blocked or expired passport, or under an expired account contract."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.functions.times import day_of, midnight
from cardwatch.operators.joins import lookup_join, skew_join
from cardwatch.operators.sieve import bloom_join
from cardwatch.rules import labels


def document_hits(
    operations: DataFrame,
    holders: DataFrame,
    blacklist: DataFrame,
    day: date,
    stay_blocked: bool = False,
    last_day: date | None = None,
) -> DataFrame:
    """Return flagged operations after the start of `day`, with `passport`, `fio`, `phone` and `event_type`.

    A passport is blocked only on its blacklist date or, with `stay_blocked`, from that date onwards.
    Validity end dates are inclusive. The first matching condition sets the alert type. The result may
    contain duplicates, so that callers can deduplicate on just the columns they need.

    Operations are joined only to the few holders who could be flagged by `last_day`, the latest
    operation date. Pass it if known to avoid the scan that computes it.
    """
    blacklist_dates = (
        blacklist.filter(
            F.col("entry_dt").isNotNull() if stay_blocked else F.col("entry_dt") >= day
        )
        .groupBy("passport_num")
        .agg(F.collect_set("entry_dt").alias("listed_days"))
    )
    recent_operations = operations.filter(F.col("trans_date") > midnight(day))
    if last_day is None:
        (last_day,) = recent_operations.select(F.max("trans_date").cast("date")).first()
    candidate_holders = (
        lookup_join(holders, blacklist_dates, ["passport_num"], "left")
        .filter(
            F.col("listed_days").isNotNull()
            | (F.least("passport_valid_to", "valid_to") < last_day)
        )
        .withColumnRenamed("passport_num", "passport")
        .select(
            "card_num",
            "passport",
            "fio",
            "phone",
            "listed_days",
            "passport_valid_to",
            "valid_to",
        )
    )

    operation_date = day_of("trans_date")
    passport_blocked = (
        F.array_min("listed_days") <= operation_date
        if stay_blocked
        else F.array_contains("listed_days", operation_date)
    )
    passport_expired = operation_date > F.col("passport_valid_to")
    contract_ended = operation_date > F.col("valid_to")
    event_type = (
        F.when(passport_blocked, labels.BLOCKED_PASSPORT)
        .when(passport_expired, labels.EXPIRED_PASSPORT)
        .otherwise(labels.ENDED_CONTRACT)
    )
    return bloom_join(
        recent_operations,
        candidate_holders,
        ["card_num"],
        where=passport_blocked | passport_expired | contract_ended,
        salt_by="trans_date",
    ).select(
        *operations.columns, "passport", "fio", "phone", event_type.alias("event_type")
    )


def hits_since_blacklisting(
    operations: DataFrame, holders: DataFrame, blacklist: DataFrame, day: date
) -> DataFrame:
    """Apply the stricter blacklist rule: flag every operation on or after the passport's first blacklist date."""
    first_blacklist_dates = (
        blacklist.dropna()
        .groupBy("passport_num")
        .agg(F.min("entry_dt").alias("listed_on"))
    )
    blacklisted_cards = skew_join(
        holders.select("card_num", "passport_num"),
        first_blacklist_dates,
        ["passport_num"],
    ).distinct()
    days_listed = F.datediff(day_of("trans_date"), "listed_on")
    recent_operations = operations.filter(F.col("trans_date") > midnight(day))
    return (
        lookup_join(
            recent_operations,
            blacklisted_cards,
            ["card_num"],
            where=days_listed >= 0,
            salt_by="trans_date",
        )
        .withColumnRenamed("passport_num", "passport")
        .select(
            "trans_id",
            "trans_date",
            "card_num",
            "passport",
            "listed_on",
            days_listed.alias("days_listed"),
        )
        .distinct()
    )
