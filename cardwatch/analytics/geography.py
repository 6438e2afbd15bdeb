"""Statistics by city: turnover, card transitions, and terminal risk and counts."""

import calendar
from datetime import date, timedelta
from itertools import accumulate
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.functions.measures import sum_amount_where, is_rejected, is_successful
from cardwatch.functions.times import day_of, time_bucket, seconds_between
from cardwatch.operators.median import lower_median
from cardwatch.operators.neighbours import with_neighbours
from cardwatch.operators.unions import labelled_union
from cardwatch.rules.places import is_active_version, with_cities, with_city
from cardwatch.schemas import OPERATION
from cardwatch.sources.scratch import materialize


def compute_turnover_rollup(operations: DataFrame, history: DataFrame) -> DataFrame:
    """Roll up operations, rejections, distinct cards and turnover by day, city and operation type.

    `depth` is the number of grouping columns in a row. Each card's totals are sorted once, and its first row
    in each group is flagged. Summing the flags gives distinct card counts, so subtotals can be computed from
    the finest-grained aggregates instead of card-level rows.
    """
    group_cols = ["day", "terminal_city", "oper_type"]
    aggregations = [
        F.count("*").alias("ops"),
        F.count_if(is_rejected()).alias("rejected_ops"),
        sum_amount_where(is_successful()).alias("success_amt"),
    ]
    ops_with_city = with_city(operations, history).withColumn(
        "day", day_of("trans_date")
    )
    # The hash only speeds up the sort.
    card_window = Window.partitionBy(F.xxhash64("card_num"), "card_num").orderBy(
        *group_cols
    )
    changes = [
        F.col("previous").isNull(),
        *[~F.col(name).eqNullSafe(F.col("previous")[name]) for name in group_cols],
    ]
    first_row_flags = {
        f"cards_{depth}": (F.col("card_num").isNotNull() & is_first).cast("long")
        for depth, is_first in enumerate(accumulate(changes, or_))
    }
    sums = [
        F.sum(name).alias(name)
        for name in ("ops", "rejected_ops", "success_amt", *first_row_flags)
    ]
    base_totals = (
        ops_with_city.groupBy(*group_cols, "card_num")
        .agg(*aggregations)
        .withColumn("previous", F.lag(F.struct(*group_cols)).over(card_window))
        .withColumns(first_row_flags)
        .groupBy(*group_cols)
        .agg(*sums)
    )
    # Add a zero-valued row so the rollup produces a grand total even for empty input.
    zero_row = (
        operations.filter("false")
        .agg(*aggregations)
        .withColumns(dict.fromkeys(first_row_flags, F.lit(0)))
    )
    return (
        base_totals.unionByName(zero_row, allowMissingColumns=True)
        .rollup(*group_cols)
        .agg((len(group_cols) - F.bit_count(F.grouping_id())).alias("depth"), *sums)
        .withColumn("cards", F.get(F.array(*first_row_flags), "depth"))
        .filter("ops > 0 OR depth = 0")
        .select("depth", *group_cols, "ops", "rejected_ops", "cards", "success_amt")
    )


def summarize_city_transitions(operations: DataFrame, history: DataFrame) -> DataFrame:
    """Compute transition counts, distinct cards and the median time gap per origin and destination city."""
    order_cols = ["trans_date", "terminal_city"]
    route_cols = ["from_city", "to_city"]
    card_locations = (
        with_city(operations, history)
        .select("card_num", *order_cols)
        .dropna()
        .distinct()
    )
    hour_bucket = time_bucket("trans_date", timedelta(hours=1))
    transitions = materialize(
        with_neighbours(
            card_locations,
            ["card_num"],
            order_cols,
            hour_bucket,
            order_cols,
            {"previous": -1},
        )
        .select(
            "card_num",
            F.col("previous.terminal_city").alias("from_city"),
            F.col("terminal_city").alias("to_city"),
            seconds_between("previous.trans_date", "trans_date").alias("gap"),
        )
        .filter(F.col("from_city") != F.col("to_city"))
    )
    counts = transitions.groupBy(*route_cols).agg(
        F.count("*").alias("moves"),
        F.count_distinct("card_num").alias("cards"),
        F.count_if(F.col("gap") <= 3600).alias("moves_within_hour"),
    )
    return counts.join(
        lower_median(transitions, route_cols, "gap").withColumnRenamed(
            "gap", "median_gap_seconds"
        ),
        route_cols,
    )


def rank_terminals_by_risk(
    operations: DataFrame, hits: DataFrame, history: DataFrame, top_n: int
) -> DataFrame:
    """Return the `top_n` terminals per city by distinct hit count, breaking ties by fewest operations."""
    daily_counts = (
        labelled_union({"ops": operations, "hits": hits}, "counted_as", OPERATION.names)
        .distinct()
        .groupBy("terminal", day_of("trans_date").alias("day"))
        .agg(
            *[
                F.count_if(F.col("counted_as") == name).alias(name)
                for name in ("ops", "hits")
            ]
        )
    )
    rank_window = Window.partitionBy("terminal_city").orderBy(
        F.desc("hits"), "ops", "terminal"
    )
    return (
        with_cities(daily_counts, history, time="day")
        .groupBy(F.col("city").alias("terminal_city"), "terminal")
        .agg(F.sum("ops").alias("ops"), F.sum("hits").alias("hits"))
        .filter(F.col("hits") > 0)
        .select(
            "terminal_city",
            F.row_number().over(rank_window).alias("place"),
            "terminal",
            "ops",
            "hits",
        )
        .filter(F.col("place") <= top_n)
        .withColumn("hit_rate", F.col("hits") / F.col("ops"))
    )


def count_terminals_by_day(history: DataFrame, month: date) -> DataFrame:
    """Count active, added and removed terminals per city for each day of the month containing `month`.

    A terminal's active days in a city are encoded as a bitmask, where bit 0 is the last day of the previous
    month. Terminals with the same bitmask are aggregated before the bitmasks are exploded into days.
    """
    prev_month_end = month.replace(day=1) - timedelta(days=1)
    num_days = calendar.monthrange(month.year, month.month)[1]
    first_bit = F.greatest(
        F.datediff("effective_from", F.lit(prev_month_end)), F.lit(0)
    )
    last_bit = F.least(
        F.datediff("effective_to", F.lit(prev_month_end)), F.lit(num_days)
    )
    bitmask_counts = (
        history.filter(
            is_active_version()
            & F.col("terminal_id").isNotNull()
            & (first_bit <= last_bit)
        )
        .groupBy("terminal_id", "terminal_city")
        .agg(
            F.bit_or(_power_of_two(last_bit + 1) - _power_of_two(first_bit)).alias(
                "presence"
            )
        )
        .groupBy("terminal_city", "presence")
        .count()
    )
    is_active = F.getbit("presence", "place")
    was_active = F.getbit("presence", F.col("place") - 1)
    return (
        bitmask_counts.withColumn(
            "place", F.explode(F.sequence(F.lit(1), F.lit(num_days)))
        )
        .filter(is_active + was_active > 0)
        .groupBy(
            F.date_add(F.lit(prev_month_end), "place").alias("day"), "terminal_city"
        )
        .agg(
            F.sum(F.col("count") * is_active).alias("in_service"),
            F.sum(F.col("count") * is_active * (1 - was_active)).alias("arrived"),
            F.sum(F.col("count") * was_active * (1 - is_active)).alias("departed"),
        )
    )


def _power_of_two(exponent: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), exponent)
