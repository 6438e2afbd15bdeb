"""Alert triage and investigation queries: summaries, cases, context and exposure."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from cardwatch.analytics import alerts, investigations
from cardwatch.analytics.geography import rank_terminals_by_risk
from cardwatch.analytics.verdicts import latest_verdicts
from cardwatch.plans.common import LOAD_DAY, REPORT_DAY, build_screening
from cardwatch.rules.cities import city_hits
from cardwatch.rules.guessing import guessing_hits
from cardwatch.rules.holders import read_holders
from cardwatch.sources.extract import Extract
from cardwatch.sources.scratch import materialize
from cardwatch.warehouse.cleaning import validate_blacklist
from cardwatch.warehouse.inserts import filter_new_rows


def alert_daily_summary(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Summarize alerts by day and type, including the number of people flagged for the first time."""
    return alerts.summarize_daily_alerts(
        build_screening(Extract(spark, data_dir), day).alerts()
    )


def client_alert_profile(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Return one row per flagged person, with counts by alert type and contact details."""
    return alerts.build_person_profiles(
        build_screening(Extract(spark, data_dir), day).alerts()
    )


def alert_cases(
    spark: SparkSession,
    data_dir: str,
    day: date = REPORT_DAY,
    gap: timedelta = alerts.CASE_INACTIVITY_GAP,
) -> DataFrame:
    """Sessionize each person's alerts into cases so that consecutive alerts are investigated together."""
    return alerts.group_alerts_into_cases(
        build_screening(Extract(spark, data_dir), day).alerts(), gap
    )


def alert_review_sample(
    spark: SparkSession,
    data_dir: str,
    day: date = REPORT_DAY,
    size: int = 50,
    seed: int = 0,
) -> DataFrame:
    """Return a reproducible random sample, stratified by alert type, for manual review."""
    return alerts.sample_alerts_by_type(
        materialize(build_screening(Extract(spark, data_dir), day).alerts()), size, seed
    )


def alert_context_operations(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Return each flagged operation with the card's two previous operations and the result of the next one."""
    screening = build_screening(Extract(spark, data_dir), day)
    return investigations.get_hit_context(screening.operations, screening.hits())


def spend_after_first_hit(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Compute each card's spend after its first rule hit, both in total and before the next daily report."""
    screening = build_screening(Extract(spark, data_dir), day)
    return investigations.compute_spend_after_first_hit(
        screening.operations, screening.flagged_moments()
    )


def terminal_risk_ranking(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY, places: int = 5
) -> DataFrame:
    """Return the top `places` terminals per city by amount-guessing and different-cities hits."""
    extract = Extract(spark, data_dir)
    operations = extract["fact_transactions"]
    history = extract["terminal_history"]
    hits = guessing_hits(operations, day).union(city_hits(operations, history, day))
    return rank_terminals_by_risk(operations, hits, history, places)


def blacklist_lookback(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Summarize newly blacklisted clients' card activity in the `days` days before they were blacklisted."""
    extract = Extract(spark, data_dir)
    new_entries = filter_new_rows(
        validate_blacklist(extract["blacklist_feed"]).good(),
        extract["passport_blacklist"],
        "passport_num",
    )
    return investigations.summarize_activity_before_blacklisting(
        new_entries, extract["fact_transactions"], read_holders(extract), days
    )


def expiry_watchlist(
    spark: SparkSession, data_dir: str, day: date = LOAD_DAY, days_ahead: int = 30
) -> DataFrame:
    """Find cards with activity whose holder's passport or contract is about to expire and trigger alerts."""
    extract = Extract(spark, data_dir)
    return investigations.find_expiring_documents(
        extract["fact_transactions"], read_holders(extract), day, days_ahead
    )


def common_compromise_terminals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find terminals used by multiple compromised cards in the week before their first confirmed fraud."""
    extract = Extract(spark, data_dir)
    return investigations.find_points_of_compromise(
        extract["fact_transactions"], latest_verdicts(extract["case_reviews"])
    )
