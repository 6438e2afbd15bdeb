"""Data quality checks for master data and terminal history issues that cause incorrect rule results."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.functions.measures import sum_amount_where, has_multiple_values
from cardwatch.functions.text import trim_to_null
from cardwatch.functions.times import day_of
from cardwatch.operators.joins import lookup_join, skew_join
from cardwatch.rules.places import is_active_version, with_city_count


def _flag_matched_keys(
    df: DataFrame, join_key: str, parent_keys: DataFrame
) -> DataFrame:
    return skew_join(
        df,
        parent_keys.toDF(join_key).distinct().withColumn("linked", F.lit(True)),
        [join_key],
        "left",
    )


def _find_issues_by_key(
    df: DataFrame, key: Column, checks: Mapping[str, Column]
) -> DataFrame:
    issues = F.array_compact(
        F.array(*[F.when(condition, issue) for issue, condition in checks.items()])
    )
    issues_by_key = (
        df.withColumn("key_value", key).groupBy("key_value").agg(issues.alias("issues"))
    )
    return issues_by_key.select(F.explode("issues").alias("issue"), "key_value")


def find_master_data_issues(
    cards: DataFrame, accounts: DataFrame, clients: DataFrame
) -> DataFrame:
    """Find broken references, which cause missed alerts, and conflicting records, which cause duplicate alerts."""
    has_orphans = F.bool_or(F.col("linked").isNull())
    has_key = F.col("key_value").isNotNull()
    findings = [
        _find_issues_by_key(
            _flag_matched_keys(cards, "account", accounts.select("account")),
            trim_to_null("card_num"),
            {
                "card_without_account": has_orphans,
                "card_on_many_accounts": has_key & has_multiple_values("account"),
            },
        ),
        _find_issues_by_key(
            _flag_matched_keys(accounts, "client", clients.select("client_id")),
            F.col("account"),
            {
                "account_without_client": has_orphans,
                "conflicting_account": has_multiple_values(F.struct(*accounts.columns)),
            },
        ),
        _find_issues_by_key(
            clients,
            F.col("client_id"),
            {
                "client_without_passport": F.bool_or(
                    trim_to_null("passport_num").isNull()
                ),
                "conflicting_client": has_multiple_values(F.struct(*clients.columns)),
            },
        ),
        _find_issues_by_key(
            clients,
            trim_to_null("passport_num"),
            {"shared_passport": has_key & has_multiple_values("client_id")},
        ),
    ]
    return reduce(DataFrame.union, findings)


def find_history_issues(history: DataFrame) -> DataFrame:
    """Return the first day of each issue per terminal: inverted date ranges, overlaps, gaps and conflicting cities.

    Every issue can be detected at the start of a version, so a single pass ordered by start date compares
    each version with the earlier version that has the latest end date.
    """
    start = F.col("effective_from")
    end = F.col("effective_to")
    is_valid_range = start <= end
    city = F.when(is_valid_range & is_active_version(), F.col("terminal_city"))
    by_start = (
        history.filter(F.col("terminal_id").isNotNull())
        .groupBy("terminal_id", "effective_from")
        .agg(
            F.bool_or(~is_valid_range).alias("inverted"),
            F.count_if(is_valid_range).alias("versions"),
            F.max(F.when(is_valid_range, end)).alias("last_day"),
            has_multiple_values(city).alias("several_cities"),
            F.max(F.when(city.isNotNull(), F.struct(end, city.alias("city")))).alias(
                "stay"
            ),
        )
    )
    preceding = (
        Window.partitionBy("terminal_id")
        .orderBy(start)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    coverage = by_start.withColumns(
        {
            "covered_to": F.max("last_day").over(preceding),
            "held": F.max("stay").over(preceding),
        }
    )

    has_valid_version = F.col("versions") > 0
    first_uncovered = F.date_add("covered_to", 1)
    has_city_conflict = (F.col("held.effective_to") >= start) & (
        F.col("held.city") != F.col("stay.city")
    )
    first_days = {
        "inverted": F.when(F.col("inverted"), start),
        "overlap": F.when(
            (F.col("versions") > 1) | (has_valid_version & (first_uncovered > start)),
            start,
        ),
        "two_cities": F.when(F.col("several_cities") | has_city_conflict, start),
        "gap": F.when(has_valid_version & (first_uncovered < start), first_uncovered),
    }
    return (
        coverage.groupBy("terminal_id")
        .agg(*[F.min(day).alias(issue) for issue, day in first_days.items()])
        .unpivot("terminal_id", list(first_days), "issue", "first_day")
        .dropna()
    )


def count_unscreened_operations(
    operations: DataFrame, history: DataFrame, holders: DataFrame
) -> DataFrame:
    """Count operations per day with an unknown cardholder or an unknown or ambiguous city.

    City counts are computed from the history, so operations only need to be grouped by day.
    """
    dated_ops = operations.withColumn("day", day_of("trans_date"))
    city_counts = with_city_count(dated_ops, history).select("day", "cities")
    known_cards = holders.select("card_num").distinct()
    unmatched = lookup_join(
        dated_ops, known_cards, ["card_num"], "left_anti", salt_by="trans_date"
    )
    return (
        city_counts.unionByName(
            unmatched.select("day", "amt", F.lit(True).alias("no_holder")),
            allowMissingColumns=True,
        )
        .groupBy("day")
        .agg(
            F.count("cities").alias("ops"),
            F.count_if("no_holder").alias("no_holder_ops"),
            F.count_if(F.col("cities") == 0).alias("no_city_ops"),
            F.count_if(F.col("cities") > 1).alias("many_city_ops"),
            sum_amount_where(F.col("no_holder")).alias("no_holder_amt"),
        )
    )
