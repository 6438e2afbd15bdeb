"""Data quality checks on the daily feeds for rows that a load would skip, drop or fail on."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.functions.measures import sum_amount_where
from cardwatch.functions.text import null_if_empty, trim_to_null
from cardwatch.functions.times import day_of
from cardwatch.operators.joins import anti_join, semi_join, lookup_join
from cardwatch.schemas import DAY, OPERATION, TEXT, build_schema
from cardwatch.sources.feeds import BLACKLIST, TERMINALS, TRANSACTIONS, Feed
from cardwatch.sources.scratch import materialize
from cardwatch.warehouse.cleaning import validate_blacklist, validate_transactions
from cardwatch.warehouse.inserts import flag_existing_keys, filter_new_rows

# Maximum string lengths declared by the warehouse schema, in characters.
LENGTH_LIMITS = {
    TRANSACTIONS: {
        "trans_id": 20,
        "card_num": 19,
        "oper_type": 20,
        "oper_result": 20,
        "terminal": 10,
    },
    TERMINALS: {
        "terminal_id": 10,
        "terminal_type": 5,
        "terminal_city": 50,
        "terminal_address": 128,
    },
    BLACKLIST: {"passport": 11},
}
OVERLONG_ROW_SCHEMA = build_schema(
    feed=TEXT, feed_date=DAY, overlong_columns=TEXT, row_json=TEXT
)


def _stored_length_columns(feed: Feed) -> dict[str, Column]:
    return {
        name: F.length(
            null_if_empty(F.col(name)) if feed is BLACKLIST else trim_to_null(name)
        )
        for name in LENGTH_LIMITS[feed]
    }


def build_length_report(feed: Feed, raw: DataFrame) -> DataFrame:
    """Report the non-empty count, over-limit count and maximum length per file and length-limited column."""
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(length).alias("filled_values"),
            F.count_if(length > LENGTH_LIMITS[feed][name]).alias("too_long"),
            F.max(length).alias("max_length"),
        )
        for name, length in _stored_length_columns(feed).items()
    ]
    file_stats = raw.groupBy("feed_date").agg(F.array(*column_stats).alias("columns"))
    return file_stats.select(
        F.lit(feed.name).alias("feed"), "feed_date", F.inline("columns")
    )


def find_overlong_rows(feed: Feed, raw: DataFrame) -> DataFrame:
    """Return raw rows with a value over its length limit, using a common schema for all feeds."""
    too_long = {
        name: length > LENGTH_LIMITS[feed][name]
        for name, length in _stored_length_columns(feed).items()
    }
    return raw.filter(reduce(or_, too_long.values())).select(
        F.lit(feed.name).alias("feed"),
        "feed_date",
        F.concat_ws(
            ",", *[F.when(condition, name) for name, condition in too_long.items()]
        ).alias("overlong_columns"),
        F.to_json(F.struct(*feed.fields)).alias("row_json"),
    )


def compute_control_totals(raw: DataFrame, existing: DataFrame) -> DataFrame:
    """Compute control totals per transaction file, counting each row as invalid, already loaded or appended."""
    validated = validate_transactions(raw)
    outcomes = flag_existing_keys(validated.good(), existing, "trans_id").unionByName(
        validated.bad().select("feed_date"), allowMissingColumns=True
    )
    is_appended = ~F.col("known")
    return outcomes.groupBy("feed_date").agg(
        F.count("*").alias("read_rows"),
        F.count_if(F.col("known").isNull()).alias("bad_rows"),
        F.count_if("known").alias("known_rows"),
        F.count_if(is_appended).alias("appended_rows"),
        F.count_if(is_appended & F.col("trans_id").isNull()).alias("null_id_rows"),
        sum_amount_where(is_appended).alias("appended_amt"),
    )


def compute_arrival_delays(raw: DataFrame, existing: DataFrame) -> DataFrame:
    """Summarize each file's appended rows by days from operation to arrival; early rows have a negative delay."""
    delay = F.datediff("feed_date", day_of("trans_date"))
    return (
        filter_new_rows(validate_transactions(raw).good(), existing, "trans_id")
        .groupBy("feed_date", delay.alias("delay_days"))
        .agg(F.count("*").alias("ops"), F.count_distinct("card_num").alias("cards"))
        .withColumn(
            "share_of_file",
            F.col("ops") / F.sum("ops").over(Window.partitionBy("feed_date")),
        )
    )


def find_conflicting_redeliveries(raw: DataFrame, existing: DataFrame) -> DataFrame:
    """Return rows skipped as duplicates that differ from every loaded row with the same transaction ID."""
    incoming = validate_transactions(raw).good()
    skipped = materialize(
        flag_existing_keys(incoming, existing, "trans_id")
        .filter("known")
        .drop("known")
        .distinct()
    )
    all_versions = incoming.withColumnRenamed("feed_date", "kept_from").unionByName(
        existing.select(*OPERATION.names), allowMissingColumns=True
    )
    matching_versions = semi_join(all_versions, skipped, ["trans_id"])
    return anti_join(
        skipped, matching_versions, [*OPERATION.names, "kept_from"], nulls_match=True
    )


def find_blacklist_discontinuities(raw: DataFrame) -> DataFrame:
    """Find passports dropped, redated or backdated between blacklist files, which should be cumulative per month."""
    month_window = Window.partitionBy(F.trunc("feed_date", "month")).orderBy(
        "feed_date"
    )
    file_pairs = (
        raw.select("feed_date")
        .distinct()
        .select(
            F.col("feed_date").alias("this_file"),
            F.lag("feed_date").over(month_window).alias("previous_file"),
        )
    )
    comparisons = file_pairs.dropna().withColumn(
        "feed_date", F.explode(F.array("this_file", "previous_file"))
    )
    entries = validate_blacklist(raw).good().filter(F.col("passport_num").isNotNull())
    in_current_file = F.col("feed_date") == F.col("this_file")
    issue = (
        F.when(~F.col("in_this"), "dropped")
        .when(
            F.col("in_previous") & ~F.col("entry_dt").eqNullSafe(F.col("previous_dt")),
            "redated",
        )
        .when(
            ~F.col("in_previous") & (F.col("entry_dt") <= F.col("previous_file")),
            "backdated",
        )
    )
    return (
        lookup_join(entries, comparisons, ["feed_date"])
        .groupBy("this_file", "previous_file", F.col("passport_num").alias("passport"))
        .agg(
            F.bool_or(in_current_file).alias("in_this"),
            F.bool_or(~in_current_file).alias("in_previous"),
            F.min(F.when(in_current_file, F.col("entry_dt"))).alias("entry_dt"),
            F.min(F.when(~in_current_file, F.col("entry_dt"))).alias("previous_dt"),
        )
        .select(
            F.col("this_file").alias("feed_date"),
            "passport",
            issue.alias("issue"),
            "previous_dt",
            "entry_dt",
        )
        .filter(F.col("issue").isNotNull())
    )
