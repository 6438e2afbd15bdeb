"""Approximate aggregations using sketches whose size doesn't grow with the number of operations."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from cardwatch.functions.times import day_of
from cardwatch.operators.frequent import MAX_SUMMARIES, frequent_values
from cardwatch.rules.places import with_city
from cardwatch.schemas import DAY, LONG, TEXT, build_schema

CARD_SKETCH_SCHEMA = build_schema(
    terminal_city=TEXT, day=DAY, ops=LONG, cards=BinaryType()
)
# 2**14 registers: at most about 8 kB per sketch, with a standard error of 0.8%.
HLL_LOG_REGISTERS = 14
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def build_card_sketches(operations: DataFrame, history: DataFrame) -> DataFrame:
    """Count operations and build a HyperLogLog sketch of card numbers per city and day."""
    return (
        with_city(operations, history)
        .dropna(subset=["terminal_city", "card_num"])
        .groupBy("terminal_city", day_of("trans_date").alias("day"))
        .agg(
            F.count("*").alias("ops"),
            F.hll_sketch_agg(F.xxhash64("card_num"), HLL_LOG_REGISTERS).alias("cards"),
        )
    )


def estimate_active_cards(sketches: DataFrame) -> DataFrame:
    """Estimate distinct cards per city and day, plus a total per city in which `day` is null."""
    return sketches.groupingSets(
        [["terminal_city", "day"], ["terminal_city"]], "terminal_city", "day"
    ).agg(
        F.sum("ops").alias("ops"),
        F.hll_sketch_estimate(F.hll_union_agg("cards")).alias("approx_cards"),
    )


def estimate_amount_quantiles(
    operations: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate amount percentiles per operation type and result, each within `rank_error` of its true rank."""
    estimates = F.percentile_approx(
        F.col("amt").cast("double"), list(QUANTILES.values()), math.ceil(1 / rank_error)
    )
    return (
        operations.filter(F.col("amt").isNotNull())
        .coalesce(MAX_SUMMARIES)
        .groupBy("oper_type", "oper_result")
        .agg(
            F.count("*").alias("ops"),
            *[estimates[index].alias(name) for index, name in enumerate(QUANTILES)]
        )
    )


def find_heavy_hitter_cards(operations: DataFrame, min_share: float) -> DataFrame:
    """Find all cards with at least `min_share` of the operations; may include cards just below the threshold."""
    return frequent_values(operations, "card_num", min_share).toDF(
        "card_num", "approx_ops", "total_ops"
    )
