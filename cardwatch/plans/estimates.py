"""Approximate queries and machine learning jobs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cardwatch.analytics import sketches
from cardwatch.analytics.verdicts import latest_verdicts
from cardwatch.functions.text import trim_to_null
from cardwatch.models.anomalies import score_anomalies
from cardwatch.models.duplicates import find_duplicate_clients
from cardwatch.models.fraud_score import train_and_score
from cardwatch.models.segments import segment_cards
from cardwatch.models.volume_forecast import forecast_week
from cardwatch.operators.bloom import (
    BLOOM_FILTER_SCHEMA,
    build_bloom_filter,
    probe_bloom_filter,
)
from cardwatch.operators.joins import semi_join
from cardwatch.plans.common import HOLDOUT_DAY
from cardwatch.sources.extract import Extract
from cardwatch.sources.scratch import resolve_output_folder
from cardwatch.sources.table import Table


def approx_active_cards(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save card sketches per city and day, and use them to estimate daily and overall distinct card counts."""
    extract = Extract(spark, data_dir)
    sketch_table = Table(
        resolve_output_folder(spark, out_dir) / "card_sketches",
        sketches.CARD_SKETCH_SCHEMA,
    )
    sketch_table.replace(
        sketches.build_card_sketches(
            extract["fact_transactions"], extract["terminal_history"]
        )
    )
    return sketches.estimate_active_cards(sketch_table.read())


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount percentiles per operation type and result, as a basis for alert thresholds."""
    return sketches.estimate_amount_quantiles(
        Extract(spark, data_dir)["fact_transactions"]
    )


def approx_busiest_cards(
    spark: SparkSession, data_dir: str, min_share: float = 0.001
) -> DataFrame:
    """Find heavy-hitter cards, which account for a large share of all operations and can overload the rules."""
    return sketches.find_heavy_hitter_cards(
        Extract(spark, data_dir)["fact_transactions"], min_share
    )


def approx_seen_id_filter(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save a Bloom filter of the stored ids, and use only the filter to identify feed ids that are definitely new."""
    extract = Extract(spark, data_dir)
    bloom_table = Table(
        resolve_output_folder(spark, out_dir) / "seen_id_filter", BLOOM_FILTER_SCHEMA
    )
    bloom_table.replace(build_bloom_filter(extract["fact_transactions"], "trans_id"))
    feed_ids = (
        extract["transaction_feed"]
        .select(trim_to_null("trans_id").alias("trans_id"))
        .dropna()
        .distinct()
    )
    return probe_bloom_filter(feed_ids, "trans_id", bloom_table.read(), "maybe_stored")


def fraud_score_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = HOLDOUT_DAY,
    out_dir: str | None = None,
) -> DataFrame:
    """Train a fraud model on the verdicts for operations before `cutoff`, and score every later operation."""
    extract = Extract(spark, data_dir)
    model_folder = resolve_output_folder(spark, out_dir) / "fraud_score"
    return train_and_score(
        extract["fact_transactions"],
        latest_verdicts(extract["case_reviews"]),
        cutoff,
        model_folder,
    )


def card_behaviour_segments(
    spark: SparkSession, data_dir: str, segments: int = 5, out_dir: str | None = None
) -> DataFrame:
    """Cluster cards by usage pattern so that alert thresholds can be set per segment."""
    return segment_cards(
        Extract(spark, data_dir)["fact_transactions"],
        resolve_output_folder(spark, out_dir) / "segments",
        segments,
    )


def city_volume_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = HOLDOUT_DAY
) -> DataFrame:
    """Return forecast and actual hourly operation counts per city for the week starting at `cutoff`."""
    extract = Extract(spark, data_dir)
    return forecast_week(
        extract["fact_transactions"], extract["terminal_history"], cutoff
    )


def operation_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how anomalous each operation is for its card by amount, hour, city and velocity."""
    extract = Extract(spark, data_dir)
    return score_anomalies(extract["fact_transactions"], extract["terminal_history"])


def client_duplicate_matching(
    spark: SparkSession, data_dir: str, min_confidence: float = 0.0
) -> DataFrame:
    """Find duplicate clients registered with different spellings or a new passport, and flag blacklist evasion."""
    extract = Extract(spark, data_dir)
    return find_duplicate_clients(
        extract["bank_clients"], extract["passport_blacklist"], min_confidence
    )


def new_client_screening(
    spark: SparkSession, data_dir: str, min_confidence: float = 0.0
) -> DataFrame:
    """Find new registrations that match existing clients, and flag blacklist evasion."""
    extract = Extract(spark, data_dir)
    new_clients = extract["new_clients"].drop("registration_id")
    matches = find_duplicate_clients(
        extract["bank_clients"].union(new_clients),
        extract["passport_blacklist"],
        min_confidence,
    )
    return semi_join(matches, new_clients, ["client_id"])
