"""Entry points for the individual fraud rules, their variants and the evidence for their hits."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from cardwatch.analytics.velocity import get_attempts_before_successes
from cardwatch.plans.common import REPORT_DAY
from cardwatch.rules.cities import (
    CITY_WINDOW,
    city_hits,
    conflict_evidence,
    cross_card_hits,
)
from cardwatch.rules.documents import document_hits, hits_since_blacklisting
from cardwatch.rules.guessing import GUESSING_WINDOW, guessing_hits, long_chains
from cardwatch.rules.holders import MASTER_TABLES, cardholders, read_holders
from cardwatch.sources.extract import Extract


def customer_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join cards, accounts and clients into the cardholder view."""
    extract = Extract(spark, data_dir)
    return cardholders(*[extract[name] for name in MASTER_TABLES])


def rule_passport_contract(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Find transactions made with a blacklisted or expired passport or an expired contract, with cardholder details."""
    extract = Extract(spark, data_dir)
    transactions = extract["fact_transactions"].select(
        "trans_id", "trans_date", "card_num"
    )
    return document_hits(
        transactions, read_holders(extract), extract["passport_blacklist"], day
    ).distinct()


def rule_blocked_since_entry(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Find transactions made on or after the day the cardholder's passport was blacklisted, not only on that day."""
    extract = Extract(spark, data_dir)
    return hits_since_blacklisting(
        extract["fact_transactions"],
        read_holders(extract),
        extract["passport_blacklist"],
        day,
    )


def rule_different_cities(
    spark: SparkSession,
    data_dir: str,
    day: date = REPORT_DAY,
    window: timedelta = CITY_WINDOW,
) -> DataFrame:
    """Find transactions whose card was used in another city in the preceding `window` (default one hour)."""
    extract = Extract(spark, data_dir)
    return city_hits(
        extract["fact_transactions"], extract["terminal_history"], day, window
    )


def city_conflict_evidence(
    spark: SparkSession,
    data_dir: str,
    day: date = REPORT_DAY,
    window: timedelta = CITY_WINDOW,
) -> DataFrame:
    """For each different-cities hit, return the other cities and the time since the card was last used in each."""
    extract = Extract(spark, data_dir)
    return conflict_evidence(
        extract["fact_transactions"], extract["terminal_history"], day, window
    )


def rule_cities_across_cards(
    spark: SparkSession, data_dir: str, window: timedelta = CITY_WINDOW
) -> DataFrame:
    """Find clients with different cards used in different cities within `window` (default one hour)."""
    extract = Extract(spark, data_dir)
    return cross_card_hits(
        extract["fact_transactions"],
        extract["terminal_history"],
        read_holders(extract),
        window,
    )


def rule_amount_guessing(
    spark: SparkSession,
    data_dir: str,
    day: date = REPORT_DAY,
    window: timedelta = GUESSING_WINDOW,
) -> DataFrame:
    """Find successful transactions that follow two rejected attempts, with decreasing amounts.

    All three must occur within `window` (default 20 minutes).
    """
    return guessing_hits(Extract(spark, data_dir)["fact_transactions"], day, window)


def rule_long_guessing_chains(
    spark: SparkSession, data_dir: str, window: timedelta = GUESSING_WINDOW
) -> DataFrame:
    """Find amount-guessing chains of more than three transactions, with their length and initial amount."""
    return long_chains(Extract(spark, data_dir)["fact_transactions"], window)


def recent_attempt_counts(
    spark: SparkSession,
    data_dir: str,
    day: date = REPORT_DAY,
    window: timedelta = GUESSING_WINDOW,
) -> DataFrame:
    """For each successful transaction, count recent attempts with the same card and operation type.

    The count covers the `window` (default 20 minutes) up to and including the transaction.
    """
    return get_attempts_before_successes(
        Extract(spark, data_dir)["fact_transactions"], day, window
    )
