"""Unsupervised anomaly scoring of operations against per-card baselines."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.functions.measures import log_amount
from cardwatch.functions.times import day_of, seconds_between
from cardwatch.operators.frequent import frequent_values
from cardwatch.operators.joins import lookup_join
from cardwatch.operators.neighbours import with_neighbours
from cardwatch.operators.tasks import repartition_by_row_count
from cardwatch.rules.guessing import OPERATION_ORDER, minute_bucket
from cardwatch.rules.places import with_city
from cardwatch.schemas import OPERATION
from cardwatch.sources.scratch import materialize

# Weight of the global prior in each card's baseline, as a pseudo-count of operations.
PRIOR_OPS = 5.0
# Variance floor for log-scaled features, so tiny deviations on a perfectly regular card don't score as anomalies.
MIN_VARIANCE = 0.05
DAY_PARTS = 6
CARD_DAY_CITY_KEY = ["card_num", "day", "terminal_city"]
# A card that reaches both this share and this count of operations is a hot key and is split across tasks.
BUSY_SHARE, BUSY_OPS = 0.001, 1000


def score_anomalies(operations: DataFrame, history: DataFrame) -> DataFrame:
    """Return the distinct operations that have a card and a timestamp, with four component scores and their sum.

    Each component is a surprisal in nats: 0 for the card's most typical behaviour, 3 for something
    about twenty times less likely. The components measure a large amount, a rare time of day, a rare
    city, and a short gap since the previous operation. `main_reason` names the largest.

    The card's baseline excludes the day of the operation, so a burst of fraud can't mask itself by
    contaminating that baseline.
    """
    features = _add_features(materialize(_add_baselines(operations, history)))
    global_stats = (
        features.agg(*_alias_columns(_baseline_aggs())).fillna(0).first().asDict()
    )
    surprisals = {
        "amount": _tail_surprise("size", global_stats, direction=1),
        "hour": _hour_surprise(global_stats),
        "city": F.when(
            F.col("terminal_city").isNotNull(),
            F.log((F.col("located_ops") + 0.5) / (F.col("city_ops") + 0.5)),
        ),
        "pace": _tail_surprise("pause", global_stats, direction=-1),
    }
    scores = {
        f"{reason}_score": F.coalesce(surprisal, F.lit(0.0))
        for reason, surprisal in surprisals.items()
    }
    top_component = F.greatest(
        *[
            F.struct(
                F.col(f"{reason}_score").alias("score"), F.lit(reason).alias("reason")
            )
            for reason in surprisals
        ]
    )
    return features.withColumns(scores).select(
        *OPERATION.names,
        "terminal_city",
        *scores,
        sum(map(F.col, scores)).alias("anomaly_score"),
        F.when(top_component["score"] > 0, top_component["reason"]).alias(
            "main_reason"
        ),
    )


def _add_baselines(operations: DataFrame, history: DataFrame) -> DataFrame:
    """Deduplicate operations and add the city, the `gap` since the previous one, and leave-one-day-out sums."""
    valid_ops = operations.select(*OPERATION.names).dropna(
        subset=["card_num", "trans_date"]
    )
    hot_cards = (
        frequent_values(valid_ops, "card_num", BUSY_SHARE)
        .filter(F.col("count") >= BUSY_OPS)
        .collect()
    )
    is_hot = F.col("card_num").isin([row.item for row in hot_cards])
    ops_with_city = with_city(valid_ops, history)
    columns = [*ops_with_city.columns, "gap", "city_ops", *_baseline_aggs()]
    regular_ops = _add_baselines_by_card(
        ops_with_city.filter(~is_hot), valid_ops.count()
    ).select(*columns)
    return (
        regular_ops.union(
            _add_baselines_by_minute(ops_with_city.filter(is_hot)).select(*columns)
        )
        if hot_cards
        else regular_ops
    )


def _add_baselines_by_card(operations: DataFrame, row_count: int) -> DataFrame:
    """Add baselines for cards that fit in one task. Deduplication and all windows share a single shuffle by card."""
    # The hash only speeds up the sorts.
    card_window, day_window, city_window, city_day_window = [
        Window.partitionBy("card_hash", "card_num", *extra_keys)
        for extra_keys in ([], ["day"], ["terminal_city"], ["terminal_city", "day"])
    ]
    ops_with_gap = (
        repartition_by_row_count(operations, ["card_num"], row_count)
        .distinct()
        .withColumns({"card_hash": F.xxhash64("card_num"), "day": day_of("trans_date")})
        .withColumn("occasion_ops", F.count("*").over(city_day_window))
        .withColumn("city_ops", F.count("*").over(city_window) - F.col("occasion_ops"))
        .withColumn(
            "previous_dt",
            F.lag("trans_date").over(card_window.orderBy("day", *OPERATION_ORDER)),
        )
        .withColumn("gap", seconds_between("previous_dt", "trans_date"))
    )
    baselines = {
        name: agg.over(card_window) - agg.over(day_window)
        for name, agg in _baseline_aggs().items()
    }
    return _add_features(ops_with_gap).withColumns(baselines)


def _add_baselines_by_minute(operations: DataFrame) -> DataFrame:
    """Add baselines for cards of any size: sort within minute buckets, aggregate separately and join back."""
    ops_with_previous = with_neighbours(
        operations.distinct(),
        ["card_num"],
        OPERATION_ORDER,
        minute_bucket(),
        ["trans_date"],
        {"previous": -1},
    )
    gap = seconds_between("previous.trans_date", "trans_date")
    ops_with_gap = materialize(
        ops_with_previous.select(
            *operations.columns, day_of("trans_date").alias("day"), gap.alias("gap")
        )
    )
    return lookup_join(
        ops_with_gap,
        _compute_leave_one_day_out_baselines(_add_features(ops_with_gap)),
        CARD_DAY_CITY_KEY,
        nulls_match=True,
    )


def _add_features(df: DataFrame) -> DataFrame:
    day_part = F.floor(F.hour("trans_date") * DAY_PARTS / 24).cast("int")
    return df.withColumns(
        {"size": log_amount(), "pause": F.log1p("gap"), "day_part": day_part}
    )


def _baseline_aggs() -> dict[str, Column]:
    """Return additive baseline aggregates, so one day can be subtracted. Powers 0 to 2 give mean and variance."""
    moments = {
        f"{feature}_power_{power}": F.sum(F.coalesce(F.pow(feature, power), F.lit(0.0)))
        for feature in ("size", "pause")
        for power in range(3)
    }
    day_part_counts = {
        f"ops_in_part_{part}": F.count_if(F.col("day_part") == part)
        for part in range(DAY_PARTS)
    }
    return {
        "ops": F.count("*"),
        "located_ops": F.count("terminal_city"),
        **moments,
        **day_part_counts,
    }


def _alias_columns(columns: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def _compute_leave_one_day_out_baselines(features: DataFrame) -> DataFrame:
    """Return one baseline row per card, day and city, regardless of the card's operation count."""
    city_day_stats = features.groupBy(*CARD_DAY_CITY_KEY).agg(
        *_alias_columns(_baseline_aggs())
    )
    stat_cols = city_day_stats.drop(*CARD_DAY_CITY_KEY).columns
    card_window, city_window, day_window = [
        Window.partitionBy("card_num", *extra_keys)
        for extra_keys in ([], ["terminal_city"], ["day"])
    ]
    return (
        city_day_stats.withColumns(
            {f"all_{name}": F.sum(name).over(card_window) for name in stat_cols}
        )
        .withColumn("city_ops", F.sum("ops").over(city_window) - F.col("ops"))
        .select(
            *CARD_DAY_CITY_KEY,
            "city_ops",
            *[
                (F.col(f"all_{name}") - F.sum(name).over(day_window)).alias(name)
                for name in stat_cols
            ],
        )
    )


def _tail_surprise(
    value: str, global_stats: dict[str, float], direction: int
) -> Column:
    """Return the one-sided surprisal of a deviation from the card's mean in `direction`, under Student's t."""
    prior_scale = PRIOR_OPS / max(global_stats[f"{value}_power_0"], 1)
    weight, total, sum_squares = [
        F.col(f"{value}_power_{power}")
        + prior_scale * global_stats[f"{value}_power_{power}"]
        for power in range(3)
    ]
    mean = total / weight
    variance = F.greatest(sum_squares / weight - mean * mean, F.lit(MIN_VARIANCE))
    deviation = F.greatest(direction * (F.col(value) - mean), F.lit(0.0))
    return (PRIOR_OPS + 1) / 2 * F.log1p(deviation * deviation / variance / PRIOR_OPS)


def _hour_surprise(global_stats: dict[str, float]) -> Column:
    day_part_cols = [f"ops_in_part_{part}" for part in range(DAY_PARTS)]
    global_shares = {
        name: (global_stats[name] + 1) / (global_stats["ops"] + DAY_PARTS)
        for name in day_part_cols
    }
    weights = F.array(
        *[F.col(name) + PRIOR_OPS * share for name, share in global_shares.items()]
    )
    return F.log(F.array_max(weights) / F.get(weights, "day_part"))
