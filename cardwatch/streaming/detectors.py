"""Streaming detectors for typed operations.

Each detector's result matches the batch computation over all rows received so far, regardless of
arrival order or micro-batch boundaries.
"""

from collections.abc import Callable, Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardwatch.functions.measures import sum_amount_where, is_rejected, is_successful
from cardwatch.functions.times import time_bucket_start, day_of, time_bucket
from cardwatch.operators.joins import lookup_join
from cardwatch.operators.lookback import filter_near_events
from cardwatch.operators.sessions import merge_sessions
from cardwatch.operators.sieve import prefilter_by_keys
from cardwatch.rules.cities import CITY_WINDOW, city_hits
from cardwatch.rules.documents import document_hits
from cardwatch.rules.guessing import (
    GUESSING_WINDOW,
    ATTEMPT_PARTITION_KEYS,
    guessing_hits,
)
from cardwatch.schemas import ALERT, LONG, MONEY, OPERATION, TEXT, TIME, build_schema
from cardwatch.sources.files import Location
from cardwatch.sources.table import Table, day_partition_filter
from cardwatch.streaming.results import RevisableResult, append_distinct
from cardwatch.streaming.runner import batch_label, nearby_days_filter

BURST = build_schema(
    terminal=TEXT, period_start=TIME, ops=LONG, rejected_ops=LONG, rejected_amt=MONEY
)
STEP_TOTAL = build_schema(
    terminal=TEXT, trans_date=TIME, ops=LONG, rejected_ops=LONG, rejected_amt=MONEY
)
SESSION = build_schema(
    card_num=TEXT,
    first_dt=TIME,
    last_dt=TIME,
    ops=LONG,
    rejected_ops=LONG,
    success_amt=MONEY,
)
BURST_STEP = timedelta(minutes=10)
SESSION_GAP = timedelta(minutes=20)


class WindowedDetector:
    """Incrementally maintains findings that depend only on operations with the same `keys` at most `window` apart.

    Each batch loads the stored operations near its own and runs `detect` twice, without and with
    the new rows, then applies the difference. Findings at the edges of the loaded range may be wrong
    for lack of context, but the batch can't affect them, so they cancel out. If `pre_aggregate` is
    given, its output (matching `state_schema`) is used instead of the individual operations.
    """

    def __init__(
        self,
        folder: Location,
        detect: Callable[[DataFrame], DataFrame],
        keys: Sequence[str],
        window: timedelta,
        schema: StructType = OPERATION,
        dated_by: str = "trans_date",
        state_schema: StructType = OPERATION,
        pre_aggregate: Callable[[DataFrame], DataFrame] = lambda operations: operations,
    ):
        self.folder = folder
        self.detect = detect
        self.keys = keys
        self.reach = window
        self.summarise = pre_aggregate
        self.seen = Table(folder / "seen", state_schema, dated_by="trans_date")
        self.findings = RevisableResult(folder / "findings", schema, dated_by)

    def take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_label(batch_id) in self.seen.labels():
            return
        with self.seen.draft(
            self.summarise(batch_df.dropna(subset=[*self.keys, "trans_date"]))
        ) as draft:
            new_df = draft.read()
            state_df = self.seen.read(
                nearby_days_filter(new_df, "trans_date", self.reach)
            )
            context_df = filter_near_events(
                state_df, new_df, self.keys, "trans_date", self.reach
            )
            self.findings.revise(
                self.detect(context_df), self.detect(context_df.union(new_df)), batch_id
            )
            draft.publish(batch_label(batch_id))

    def result(self) -> DataFrame:
        return self.findings.read()


def guessing_detector(
    folder: Location, day: date, window: timedelta = GUESSING_WINDOW
) -> WindowedDetector:
    """Build the amount-guessing detector. A late row can complete a chain, or break one and retract its hit."""
    return WindowedDetector(
        folder,
        lambda df: guessing_hits(df, day, window),
        ATTEMPT_PARTITION_KEYS,
        window,
    )


class CityDetector:
    """Detects card use in different cities. A late row can make an earlier operation a hit but never retracts one.

    The rule therefore runs only once per batch, on the new operations and the stored ones near them.
    """

    def __init__(
        self,
        folder: Location,
        history: DataFrame,
        day: date,
        window: timedelta = CITY_WINDOW,
    ):
        self.folder = folder
        self.history = history
        self.day = day
        self.window = window
        self.seen = Table(folder / "seen", OPERATION, dated_by="trans_date")
        self.hits = Table(folder / "hits", OPERATION, dated_by="trans_date")

    def take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_label(batch_id) in self.seen.labels():
            return
        with self.seen.draft(
            batch_df.dropna(subset=["card_num", "trans_date"])
        ) as draft:
            new_df = draft.read()
            day_filter = nearby_days_filter(new_df, "trans_date", self.window)
            context_df = filter_near_events(
                self.seen.read(day_filter),
                new_df,
                ["card_num"],
                "trans_date",
                self.window,
            )
            hits_df = city_hits(
                context_df.union(new_df), self.history, self.day, self.window
            )
            append_distinct(self.hits, hits_df, day_filter, batch_id)
            draft.publish(batch_label(batch_id))

    def result(self) -> DataFrame:
        return self.hits.read()


def burst_detector(
    folder: Location, step: timedelta = BURST_STEP, min_rejections: int = 3
) -> WindowedDetector:
    """Build the detector for rejection bursts at a terminal. Its state holds only totals per terminal and `step`."""
    detect = partial(rejection_bursts, step=step, min_rejections=min_rejections)
    pre_aggregate = partial(step_totals, step=step)
    return WindowedDetector(
        folder,
        detect,
        ["terminal"],
        step,
        BURST,
        "period_start",
        STEP_TOTAL,
        pre_aggregate,
    )


def step_totals(operations: DataFrame, step: timedelta) -> DataFrame:
    """Aggregate by terminal and `step`-sized bucket starting at `trans_date`. Totals are additive across batches."""
    return operations.groupBy(
        "terminal",
        time_bucket_start(time_bucket("trans_date", step), step).alias("trans_date"),
    ).agg(
        F.count("*").alias("ops"),
        F.count_if(is_rejected()).alias("rejected_ops"),
        sum_amount_where(is_rejected()).alias("rejected_amt"),
    )


def rejection_bursts(
    totals: DataFrame, step: timedelta, min_rejections: int
) -> DataFrame:
    """Find windows in `step_totals` output with at least `min_rejections`. Windows span two steps and slide by one.

    Qualifying windows are identified from the buckets with rejections, and only those windows are fully aggregated.
    """
    bucket = time_bucket("trans_date", step)
    keys = ["terminal", "period"]
    windowed_df = totals.withColumn("period", F.explode(F.array(bucket - 1, bucket)))
    bursts = (
        windowed_df.filter(F.col("rejected_ops") >= min(min_rejections, 1))
        .withColumn("rejections", F.sum("rejected_ops").over(Window.partitionBy(*keys)))
        .filter(F.col("rejections") >= min_rejections)
    )
    return (
        prefilter_by_keys(windowed_df, bursts.select(*keys).distinct())
        .groupBy(*keys)
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("ops", "rejected_ops", "rejected_amt")
            ]
        )
        .filter(F.col("rejected_ops") >= min_rejections)
        .withColumn("period_start", time_bucket_start(F.col("period"), step))
        .select(*BURST.names)
    )


class SessionTracker:
    """Incrementally sessionizes operations by card. The sessions are the only state; no operations are stored."""

    def __init__(self, folder: Location, gap: timedelta = SESSION_GAP):
        self.folder, self.gap = folder, gap
        self.sessions = RevisableResult(
            folder / "sessions", SESSION, dated_by="last_dt"
        )

    def take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.sessions.has(batch_id):
            return
        events = batch_df.dropna(subset=["card_num", "trans_date"]).select(
            "card_num",
            F.col("trans_date").alias("first_dt"),
            F.col("trans_date").alias("last_dt"),
            F.lit(1).alias("ops"),
            is_rejected().cast("int").alias("rejected_ops"),
            F.coalesce(F.when(is_successful(), F.col("amt")), F.lit(0)).alias(
                "success_amt"
            ),
        )
        since = F.min("first_dt") - F.lit(self.gap)
        first_day, event_count = events.select(
            F.unix_date(since.cast("date")), F.count("*")
        ).first()
        nearby_sessions = self._within_reach(events, first_day)
        intervals = nearby_sessions.unionByName(events)
        totals = [
            F.sum(name).alias(name) for name in ("ops", "rejected_ops", "success_amt")
        ]
        merged_df = merge_sessions(
            intervals,
            "card_num",
            self.gap,
            totals,
            event_count + nearby_sessions.count(),
        )
        self.sessions.revise(
            nearby_sessions, merged_df.select(*SESSION.names), batch_id
        )

    def result(self) -> DataFrame:
        return self.sessions.read()

    def _within_reach(self, events: DataFrame, first_day: int | None) -> DataFrame:
        """Return the stored sessions that `events` could extend or merge. All end on or after `first_day`."""
        since = F.min("first_dt") - F.lit(self.gap)
        until = F.max("last_dt") + F.lit(self.gap)
        time_ranges = events.groupBy("card_num").agg(
            since.alias("since"), until.alias("until")
        )
        overlaps = (F.col("last_dt") >= F.col("since")) & (
            F.col("first_dt") <= F.col("until")
        )
        recent_sessions = self.sessions.read(F.unix_date("day") >= first_day)
        return lookup_join(
            recent_sessions, time_ranges, ["card_num"], "left_semi", overlaps
        )


class DocumentDetector:
    """Writes passport and contract alerts, deduplicated across repeated deliveries of an operation."""

    def __init__(
        self, folder: Location, holders: DataFrame, blacklist: DataFrame, day: date
    ):
        self.folder = folder
        self.holders = holders
        self.blacklist = blacklist
        self.day = day
        self.alerts = Table(folder / "alerts", ALERT, dated_by="event_dt")

    def take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        days = [
            day
            for (day,) in batch_df.select(day_of("trans_date"))
            .dropna()
            .distinct()
            .collect()
        ]
        hits_df = document_hits(
            batch_df,
            self.holders,
            self.blacklist,
            self.day,
            last_day=max(days, default=self.day),
        )
        alerts = hits_df.withColumnRenamed("trans_date", "event_dt")
        append_distinct(
            self.alerts,
            alerts,
            day_partition_filter([str(day) for day in days]),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.alerts.read()
