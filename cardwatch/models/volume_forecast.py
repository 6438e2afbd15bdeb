"""Hourly operation volume forecast per city, used as a baseline to detect incomplete feeds and spikes."""

from collections import Counter
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.functions.times import time_bucket_start, time_bucket
from cardwatch.rules.places import with_city
from cardwatch.sources.scratch import materialize

HOUR, WEEK_HOURS = timedelta(hours=1), 168
# Weight of the global prior in each city's profile, as a pseudo-count of operations.
PRIOR_OPS = 500.0
# A day below this share of the typical daily volume is treated as incomplete and weighted proportionally.
FULL_DAY_SHARE = 0.2
# Days before the cutoff at which the recency weight decays to a quarter. It never reaches zero.
WEIGHT_DECAY_DAYS = 56


def _recency_weight(day_offset: int | Column) -> float | Column:
    return 1 / (1 - day_offset / WEIGHT_DECAY_DAYS) ** 2


@dataclass(frozen=True)
class CommonPattern:
    """Weekly and daily seasonality across all cities. Day and weekday indices are relative to the cutoff.

    `days_seen` is the weighted number of observed days for each weekday.
    """

    days_seen: list[float]
    weekday_factors: list[float]
    clock_shares: list[float]

    @classmethod
    def of(cls, hourly_totals: dict[int, int]) -> "CommonPattern":
        ops_by_day, ops_by_hour = Counter(), Counter()
        for hour, ops in hourly_totals.items():
            ops_by_day[hour // 24] += ops
            ops_by_hour[hour % 24] += ops * _recency_weight(hour // 24)
        typical_ops = sum(ops * ops for ops in ops_by_day.values()) / max(
            ops_by_day.total(), 1
        )
        days_seen, volumes = [0.0] * 7, [0.0] * 7
        for day, ops in sorted(ops_by_day.items()):
            days_seen[day % 7] += _recency_weight(day) * (
                1 if ops >= FULL_DAY_SHARE * typical_ops else ops / typical_ops
            )
            volumes[day % 7] += _recency_weight(day) * ops
        daily_mean = sum(volumes) / (sum(days_seen) or 1)
        return cls(
            days_seen=days_seen,
            weekday_factors=[
                ops / days / daily_mean if days else 1.0
                for ops, days in zip(volumes, days_seen, strict=True)
            ],
            clock_shares=[
                (ops_by_hour[hour_of_day] + 1) / (ops_by_hour.total() + 24)
                for hour_of_day in range(24)
            ],
        )


def forecast_week(operations: DataFrame, history: DataFrame, cutoff: date) -> DataFrame:
    """Return expected and actual hourly operation counts for the week from `cutoff`, for each city seen before it.

    The forecast is the city's weekday volume times its hour-of-day share. Both are smoothed towards the
    global seasonality, more strongly for cities with sparse data. All history is used, weighted by recency.
    """
    cutoff_hour = (cutoff - date.min).days * 24
    hourly_counts = materialize(
        with_city(operations, history)
        .filter(F.col("terminal_city").isNotNull())
        .groupBy(
            "terminal_city",
            (time_bucket("trans_date", HOUR) - cutoff_hour).alias("hour"),
        )
        .agg(F.count("*").alias("ops"))
    )
    training_df = hourly_counts.filter(F.col("hour") < 0)
    prior = CommonPattern.of(
        dict(training_df.groupBy("hour").agg(F.sum("ops")).collect())
    )

    profiles = _build_city_profiles(training_df, prior)
    forecast_hours = profiles.withColumn(
        "hour", F.explode(F.sequence(F.lit(0), F.lit(WEEK_HOURS - 1)))
    )
    return forecast_hours.join(hourly_counts, ["terminal_city", "hour"], "left").select(
        "terminal_city",
        time_bucket_start(F.col("hour") + cutoff_hour, HOUR).alias("hour_start"),
        F.coalesce("ops", F.lit(0)).alias("actual_ops"),
        (
            F.get("day_volumes", _day_index().cast("int"))
            * F.get("clock_shares", F.col("hour") % 24)
        ).alias("expected_ops"),
    )


def _day_index() -> Column:
    return F.floor(F.col("hour") / 24)


def _build_city_profiles(training_df: DataFrame, prior: CommonPattern) -> DataFrame:
    def sum_weighted_ops(condition: Column) -> Column:
        return F.sum(
            F.when(condition, F.col("ops") * _recency_weight(_day_index())).otherwise(0)
        )

    total_ops = sum_weighted_ops(F.lit(True))
    days_seen = prior.days_seen
    daily_mean = total_ops / (sum(days_seen) or 1)
    weekday_factors = [
        (sum_weighted_ops(F.pmod(_day_index(), 7) == weekday) + PRIOR_OPS * factor)
        / (daily_mean * days_seen[weekday] + PRIOR_OPS)
        for weekday, factor in enumerate(prior.weekday_factors)
    ]
    day_volumes = [daily_mean * factor for factor in weekday_factors]
    hourly_shares = [
        (sum_weighted_ops(F.pmod("hour", 24) == hour_of_day) + PRIOR_OPS * share)
        / (total_ops + PRIOR_OPS)
        for hour_of_day, share in enumerate(prior.clock_shares)
    ]
    return training_df.groupBy("terminal_city").agg(
        F.array(*day_volumes).alias("day_volumes"),
        F.array(*hourly_shares).alias("clock_shares"),
    )
