"""Views of the alert mart for fraud analysts."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.functions.times import day_of
from cardwatch.operators.joins import MIN_SALTS, skew_join
from cardwatch.operators.sessions import merge_sessions
from cardwatch.rules import labels
from cardwatch.sources.scratch import materialize

CASE_INACTIVITY_GAP = timedelta(hours=24)
COUNT_COLUMNS = {
    "guessing_alerts": labels.AMOUNT_GUESSING,
    "city_alerts": labels.DIFFERENT_CITIES,
    "blocked_alerts": labels.BLOCKED_PASSPORT,
    "expired_alerts": labels.EXPIRED_PASSPORT,
    "contract_alerts": labels.ENDED_CONTRACT,
}


def summarize_daily_alerts(alerts: DataFrame) -> DataFrame:
    """Count alerts, distinct passports and passports with no alert on an earlier day, by day and alert type."""
    # Pre-aggregate to at most one row per passport, day and type, regardless of alert volume.
    passport_counts = alerts.groupBy(
        day_of("event_dt").alias("day"), "event_type", "passport"
    ).count()
    first_day = F.min("day").over(Window.partitionBy("passport"))
    return (
        passport_counts.withColumn(
            "is_new", F.col("passport").isNotNull() & (F.col("day") == first_day)
        )
        .groupBy("day", "event_type")
        .agg(
            F.sum("count").alias("alerts"),
            F.count("passport").alias("passports"),
            F.count_if("is_new").alias("new_passports"),
        )
        .withColumn(
            "share_of_day",
            F.col("alerts") / F.sum("alerts").over(Window.partitionBy("day")),
        )
    )


def build_person_profiles(alerts: DataFrame) -> DataFrame:
    """Return one row per passport with counts of distinct alert times by type and the latest contact details."""
    distinct_events = (
        alerts.filter(F.col("passport").isNotNull())
        .groupBy("passport", "event_dt", "event_type")
        .agg(F.max(F.struct("event_dt", "fio", "phone")).alias("contact"))
    )
    latest_contact = F.max("contact")
    return distinct_events.groupBy("passport").agg(
        latest_contact["fio"].alias("fio"),
        latest_contact["phone"].alias("phone"),
        *[
            F.count_if(F.col("event_type") == label).alias(name)
            for name, label in COUNT_COLUMNS.items()
        ],
        F.min("event_dt").alias("first_event_dt"),
        F.max("event_dt").alias("last_event_dt"),
    )


def group_alerts_into_cases(
    alerts: DataFrame, gap: timedelta = CASE_INACTIVITY_GAP
) -> DataFrame:
    """Sessionize each passport's alerts into cases; inactivity longer than `gap` starts a new case."""
    events = alerts.filter(F.col("passport").isNotNull()).select(
        "passport",
        F.col("event_dt").alias("first_dt"),
        F.col("event_dt").alias("last_dt"),
        F.lit(1).alias("alerts"),
        F.array("event_type").alias("types"),
    )
    # There are only five alert types, so the collected sets stay small.
    event_types = F.array_distinct(F.flatten(F.collect_set("types")))
    aggregations = [F.sum("alerts").alias("alerts"), event_types.alias("types")]
    return merge_sessions(materialize(events), "passport", gap, aggregations).select(
        "passport",
        F.col("session_no").alias("case_no"),
        F.col("first_dt").alias("opened_dt"),
        "last_dt",
        "alerts",
        F.size("types").cast("long").alias("event_types"),
    )


def sample_alerts_by_type(alerts: DataFrame, sample_size: int, seed: int) -> DataFrame:
    """Return a uniform sample of `sample_size` alerts per type, with the type's total count as `population`.

    Alerts are ranked by a seeded hash of their content, so the sample doesn't depend on row order or retries.
    The top rows are first selected within salted buckets, so no single task ranks all alerts of a type.
    """
    row_hash = F.xxhash64(F.lit(seed), F.to_json(F.struct(*alerts.columns)))
    num_salts = max(
        MIN_SALTS, int(alerts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )

    def select_top_n(df: DataFrame, *partition_cols: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy("ticket", *alerts.columns)
        )
        return df.withColumn("place", row_number).filter(F.col("place") <= sample_size)

    salted = alerts.withColumn("ticket", row_hash).withColumn(
        "heat", F.pmod("ticket", F.lit(num_salts))
    )
    sampled = select_top_n(
        select_top_n(salted, "event_type", "heat"), "event_type"
    ).select(*alerts.columns)
    return skew_join(
        sampled,
        alerts.groupBy("event_type").agg(F.count("*").alias("population")),
        ["event_type"],
    )
