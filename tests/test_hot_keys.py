"""Tests for data skew handling: query plans must not send all rows of a hot key to a single task."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from cardwatch.operators.joins import lookup_join, skew_join
from cardwatch.operators.lookback import Lookback
from cardwatch.operators.timelines import resolve_version_overlaps
from cardwatch.plans import rules
from tests.support import settings

NUM_ROWS = 120_000
# Lower the AQE thresholds so this small dataset triggers skew join handling.
SKEW_JOIN_TEST_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture
def skewed(spark):
    """Return a month of transactions, a third of which belong to one card."""
    return spark.range(0, NUM_ROWS, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 'hot', string(id % 5000)) AS card_num",
        "TIMESTAMP_NTZ '2021-02-01 00:00:00' + id * INTERVAL 20 SECONDS AS trans_date",
    )


def get_max_partition_share(df):
    partition_sizes = (
        df.withColumn("task", F.spark_partition_id()).toPandas().task.value_counts()
    )
    return partition_sizes.max() / partition_sizes.sum()


def get_final_plan(df, capsys):
    df.collect()
    df.explain()
    return capsys.readouterr().out


def test_skew_join_splits_skewed_partitions_unlike_plain_join(
    spark, skewed, no_broadcast, capsys
):
    latest_per_card_df = skewed.groupBy("card_num").agg(
        F.max("trans_date").alias("latest")
    )
    latest_count = F.count_if(F.col("trans_date") == F.col("latest"))
    with settings(spark, SKEW_JOIN_TEST_CONF):
        plain_join_plan, skew_join_plan = [
            get_final_plan(joined_df.groupBy("card_num").agg(latest_count), capsys)
            for joined_df in (
                skewed.join(latest_per_card_df, "card_num"),
                skew_join(skewed, latest_per_card_df, ["card_num"]),
            )
        ]
    assert "skew=true" not in plain_join_plan
    assert "skew=true" in skew_join_plan


def test_salting_distributes_hot_key_without_aqe(spark, skewed, no_broadcast):
    card_counts_df = skewed.groupBy("card_num").count()
    with settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "32"},
    ):
        assert (
            get_max_partition_share(lookup_join(skewed, card_counts_df, ["card_num"]))
            > 1 / 3
        )
        assert (
            get_max_partition_share(
                lookup_join(skewed, card_counts_df, ["card_num"], salt_by="trans_date")
            )
            < 2 / 32
        )


def test_lookback_distributes_hot_key_across_time_buckets(spark, skewed):
    lookback = Lookback(["card_num"], "trans_date", timedelta(hours=1))
    rolling_counts_df = lookback.gather(
        lookback.spread(skewed).withColumn(
            "ops", lookback.sum(F.lit(1), lookback.reach)
        )
    )
    with settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "32"},
    ):
        assert get_max_partition_share(rolling_counts_df) < 2 / 32


def test_resolves_version_overlaps_for_hot_key_without_join(spark, capsys):
    versions_df = spark.range(20_000).selectExpr(
        "'hot' AS terminal",
        "id AS state",
        "date_from_unix_date(pmod(hash(id), 3000) - 1500) AS effective_from",
        "effective_from + pmod(hash(id, 1), if(id % 50 = 0, 3000, 3)) AS effective_to",
    )
    resolved_df = resolve_version_overlaps(versions_df, "terminal", ["state"])
    assert "Join" not in get_final_plan(resolved_df, capsys)

    def get_state_by_day(df):
        return {
            day: row.state
            for row in df.orderBy("effective_from", "state").collect()
            for day in range(
                row.effective_from.toordinal(), row.effective_to.toordinal() + 1
            )
        }

    assert get_state_by_day(resolved_df) == get_state_by_day(versions_df)


def test_lookup_join_broadcasts_small_table_without_shuffle(spark, skewed, capsys):
    hot_cards_df = skewed.groupBy("card_num").count().where("count > 1000")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        plan = get_final_plan(
            lookup_join(skewed, hot_cards_df, ["card_num"], salt_by="trans_date"),
            capsys,
        )
    assert "BroadcastHashJoin" in plan
    assert "Exchange hashpartitioning" not in plan


@pytest.mark.parametrize(
    "rule",
    [
        rules.rule_amount_guessing,
        rules.rule_different_cities,
        rules.rule_passport_contract,
    ],
)
def test_rule_time_filter_is_pushed_down_to_all_transaction_scans(
    spark, awkward_dir, capsys, rule
):
    rule(spark, awkward_dir).explain("formatted")
    plan = capsys.readouterr().out
    scans = [
        node
        for node in plan.split("\n\n")
        if "PushedFilters" in node and "trans_date" in node
    ]
    assert scans
    assert all("GreaterThan(trans_date" in scan for scan in scans)
    assert "CartesianProduct" not in plan
    assert "NestedLoop" not in plan
