"""Data quality audits, coverage checks and backtests for the fraud rules."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cardwatch.analytics import backtests, data_audits
from cardwatch.analytics.verdicts import latest_verdicts
from cardwatch.plans.common import REPORT_DAY, build_screening
from cardwatch.rules.holders import MASTER_TABLES, read_holders
from cardwatch.sources.extract import Extract


def master_data_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned and conflicting records in the master tables, which cause missed or duplicate alerts."""
    extract = Extract(spark, data_dir)
    return data_audits.find_master_data_issues(
        *[extract[name] for name in MASTER_TABLES]
    )


def screening_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the transactions per day that can't be screened because their cardholder or city is unknown."""
    extract = Extract(spark, data_dir)
    return data_audits.count_unscreened_operations(
        extract["fact_transactions"], extract["terminal_history"], read_holders(extract)
    )


def rule_window_sweep(
    spark: SparkSession,
    data_dir: str,
    day: date = REPORT_DAY,
    minutes: Sequence[int] = backtests.SWEEP_MINUTES,
) -> DataFrame:
    """Compute the alert volume of the two time-based rules for each window size."""
    extract = Extract(spark, data_dir)
    return backtests.sweep_window_sizes(
        extract["fact_transactions"], extract["terminal_history"], day, minutes
    )


def city_hits_after_repair(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Find different-cities hits caused solely by invalid terminal history."""
    extract = Extract(spark, data_dir)
    return backtests.find_hits_from_invalid_history(
        extract["fact_transactions"], extract["terminal_history"], day
    )


def rule_review_quality(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Compute the precision and recall of each rule against the analysts' verdicts."""
    extract = Extract(spark, data_dir)
    screening = build_screening(extract, day)
    return backtests.compute_precision_recall(
        screening.operations, screening.hits(), latest_verdicts(extract["case_reviews"])
    )
