"""Impossible travel rules: detect cards or clients active in different cities within a short time window."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.functions.measures import has_multiple_values
from cardwatch.functions.times import midnight, time_bucket, seconds_between, within
from cardwatch.operators.joins import fits_broadcast, semi_join, lookup_join, skew_join
from cardwatch.operators.lookback import OWN, SLICE, TICK, Lookback, filter_near_events
from cardwatch.operators.sieve import bloom_join, prefilter_by_keys
from cardwatch.rules.places import (
    locate_operations,
    get_terminal_locations,
    with_cities,
)
from cardwatch.schemas import OPERATION
from cardwatch.sources.scratch import materialize

CITY_WINDOW = timedelta(hours=1)
CARD_TIME_KEY = ["card_num", "trans_date"]


def _filter_eligible_operations(
    operations: DataFrame, day: date, window: timedelta
) -> DataFrame:
    return operations.filter(
        F.col("card_num").isNotNull()
        & (F.col("trans_date") > midnight(day, minus=window))
    )


def _get_conflict_candidates(
    operations: DataFrame, history: DataFrame, lookback: Lookback
) -> DataFrame:
    """Return distinct (card, time, city) rows per `lookback` slice, pruning slices that cannot have a conflict.

    Most slices contain a single city. A cheap aggregate identifies them, so only the remaining slices
    are shuffled and sorted. Pruning is skipped for small inputs, where it isn't worth the second scan.
    """
    sliced = lookback.spread(operations.select(*CARD_TIME_KEY, "terminal"))
    locations = get_terminal_locations(sliced, history)
    if not fits_broadcast(operations):
        slice_stats = (
            locate_operations(sliced, locations)
            .groupBy(SLICE)
            .agg(has_multiple_values("city").alias("moves"))
        )
        sliced = prefilter_by_keys(sliced, slice_stats.filter("moves").select(SLICE))
    return (
        locate_operations(sliced, locations)
        .select(SLICE, OWN, TICK, *CARD_TIME_KEY, "city")
        .distinct()
    )


def find_conflict_times(
    operations: DataFrame,
    history: DataFrame,
    day: date,
    window: timedelta = CITY_WINDOW,
) -> DataFrame:
    """Return one row per card and timestamp where the card was used in two cities within the trailing `window`.

    An interval contains two cities if and only if two consecutive rows in it differ in city, so one
    sorted pass replaces a pairwise comparison. `conflict_since` is the start of the shortest such
    interval. Only operations after the start of `day` minus `window` are considered.
    """
    lookback = Lookback(["card_num"], "trans_date", window)
    window_spec = lookback.ordered()
    city_changed = F.lag("city").over(window_spec) != F.col("city")
    with_city_changes = (
        _get_conflict_candidates(
            _filter_eligible_operations(operations, day, window), history, lookback
        )
        .withColumns(
            {
                "left_at": F.when(city_changed, F.lag("trans_date").over(window_spec)),
                "repeats": F.col("trans_date").eqNullSafe(
                    F.lag("trans_date").over(window_spec)
                ),
            }
        )
        .withColumn("conflict_since", F.max("left_at").over(lookback.so_far()))
    )
    in_conflict = within(window, "conflict_since", "trans_date")
    return (
        lookback.gather(with_city_changes)
        .filter(in_conflict & ~F.col("repeats"))
        .select(*CARD_TIME_KEY, "conflict_since")
    )


def conflicting_operations(
    operations: DataFrame,
    history: DataFrame,
    day: date,
    window: timedelta = CITY_WINDOW,
) -> DataFrame:
    """Return distinct operations with a known city that match `find_conflict_times`, adding `conflict_since`."""
    conflict_times = find_conflict_times(operations, history, day, window)
    matched_operations = bloom_join(
        _filter_eligible_operations(operations, day, window),
        conflict_times,
        CARD_TIME_KEY,
    )
    return (
        with_cities(matched_operations, history, how="left_semi")
        .select(*OPERATION.names, "conflict_since")
        .distinct()
    )


def city_hits(
    operations: DataFrame,
    history: DataFrame,
    day: date,
    window: timedelta = CITY_WINDOW,
) -> DataFrame:
    """Return distinct operations whose card was used in another city at most `window` earlier."""
    return conflicting_operations(operations, history, day, window).drop(
        "conflict_since"
    )


def conflict_evidence(
    operations: DataFrame,
    history: DataFrame,
    day: date,
    window: timedelta = CITY_WINDOW,
) -> DataFrame:
    """For each hit, return the card's operation count and latest timestamp in every other city in the window."""
    conflict_times = find_conflict_times(operations, history, day, window)
    nearby_operations = filter_near_events(
        _filter_eligible_operations(operations, day, window),
        conflict_times,
        ["card_num"],
        "trans_date",
        window,
    )
    visits = materialize(
        with_cities(nearby_operations, history)
        .distinct()
        .groupBy(*CARD_TIME_KEY, "city")
        .count()
    )
    other_visits = visits.withColumnRenamed("city", "other_city")

    # Union zero-count probe rows with the other city's visits, then read the window aggregates at each probe.
    probes = _with_other_cities(visits, other_visits, window).withColumn(
        "count", F.lit(0)
    )
    lookback = Lookback(["card_num", "other_city"], "trans_date", window)
    with_visit_stats = lookback.spread(
        other_visits.unionByName(probes, allowMissingColumns=True)
    ).withColumns(
        {
            "other_ops": lookback.sum("count", window),
            "last_other_dt": F.max(
                F.when(F.col("count") > 0, F.col("trans_date"))
            ).over(lookback.so_far()),
        }
    )
    gap = seconds_between("last_other_dt", "trans_date")
    return (
        lookback.gather(with_visit_stats)
        .filter(F.col("count") == 0)
        .select(
            *CARD_TIME_KEY,
            "city",
            "other_city",
            "other_ops",
            "last_other_dt",
            gap.alias("gap_seconds")
        )
    )


def _with_other_cities(
    visits: DataFrame, other_visits: DataFrame, window: timedelta
) -> DataFrame:
    """Join each visit to the other cities in its window, using one pre-aggregated row per city.

    A window spans two time buckets of the same width as itself. It contains a city if it contains the
    city's first visit in the later bucket or its last visit in the earlier one.
    """
    bucket = time_bucket("trans_date", window)
    event_time = F.col("trans_date")
    city_bounds = (
        other_visits.withColumn("ahead", F.explode(F.lit([0, 1])))
        .groupBy("card_num", "other_city", (bucket + F.col("ahead")).alias("block"))
        .agg(
            F.min(F.when(F.col("ahead") == 0, event_time)).alias("first_in_block"),
            F.max(F.when(F.col("ahead") == 1, event_time)).alias("last_before_block"),
        )
    )
    in_window = (F.col("first_in_block") <= event_time) | (
        event_time - F.col("last_before_block") <= F.lit(window)
    )
    is_other_city = F.col("city") != F.col("other_city")
    pairs = skew_join(
        visits.withColumn("block", bucket),
        city_bounds,
        ["card_num", "block"],
        where=is_other_city & in_window,
    )
    return pairs.select(*CARD_TIME_KEY, "city", "other_city")


def cross_card_hits(
    operations: DataFrame,
    history: DataFrame,
    holders: DataFrame,
    window: timedelta = CITY_WINDOW,
) -> DataFrame:
    """Return operations where the same client used another card in another city within the trailing `window`.

    Rows that differ in both card and city are counted by inclusion-exclusion:
    total - same card - same city + same card and city.
    """
    client_cards = holders.select("client", "card_num").dropna()
    multi_card_clients = (
        client_cards.groupBy("client")
        .agg(has_multiple_values("card_num").alias("several"))
        .filter("several")
    )
    eligible_cards = semi_join(client_cards, multi_card_clients, ["client"]).distinct()
    located = materialize(
        with_cities(
            lookup_join(operations, eligible_cards, ["card_num"], salt_by="trans_date"),
            history,
        ).select("client", "trans_id", *CARD_TIME_KEY, "terminal", "city")
    )

    visit_key = ["client", *CARD_TIME_KEY, "city"]
    lookback = Lookback(["client"], "trans_date", window, reaches=2)
    with_counts = lookback.spread(located.select(*visit_key).distinct()).withColumn(
        "rivals", lookback.sum(F.lit(1), window)
    )
    for sign, partition_cols in [
        (-1, ["card_num"]),
        (-1, ["city"]),
        (1, ["card_num", "city"]),
    ]:
        with_counts = with_counts.withColumn(
            "rivals",
            F.col("rivals") + sign * lookback.sum(F.lit(1), window, *partition_cols),
        )
    conflicts = (
        lookback.gather(with_counts).filter(F.col("rivals") > 0).select(*visit_key)
    )
    hits = lookup_join(located, conflicts, visit_key, "left_semi")
    return hits.select(
        "client", "trans_id", "trans_date", "card_num", "terminal"
    ).distinct()
