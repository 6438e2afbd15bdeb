"""Tests that reports and related jobs avoid redundant table scans and recomputation. All data is synthetic."""

from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from cardwatch.operators.joins import materialize_for_size_stats
from cardwatch.operators.sieve import bloom_join, prefilter_by_keys
from cardwatch.operators.tasks import dealt_out
from cardwatch.plans import daily, daily_sql
from cardwatch.rules.cities import find_conflict_times
from cardwatch.rules.holders import MASTER_TABLES, read_holders
from cardwatch.rules.places import locate_operations, get_terminal_locations
from cardwatch.rules.report import RuleSettings
from cardwatch.sources.extract import Extract
from cardwatch.sources.feeds import Delivery
from cardwatch.sources.scratch import materialize
from cardwatch.warehouse import maintenance
from cardwatch.warehouse.inserts import _prefilter_stored_keys
from cardwatch.warehouse.mart import append_report
from cardwatch.warehouse.recent import snapshot_recent_rows
from cardwatch.warehouse.store import Warehouse
from tests.support import (
    DAY,
    assert_matches_sql,
    parse_timestamp,
    to_multiset,
    march,
    make_transaction,
    make_raw_transaction,
    settings,
    table,
    version,
    write_extract,
)

# Two synthetic clients with expired contracts, so each of their transactions raises an alert.
BANK_TABLES = {
    "bank_cards": [("card", "A"), ("card", "A"), ("anonymous", "B")],
    "bank_accounts": [("A", date(2020, 1, 1), "1"), ("B", date(2020, 1, 1), "2")],
    "bank_clients": [
        ("1", "Last", "First", None, "0000 000001", None, "+0"),
        ("2", *[None] * 6),
    ],
    "fact_transactions": [
        make_transaction("2021-02-01 08:00", trans_id="old"),
        make_transaction(None),
        make_transaction("08:00", card=None),
        *[make_transaction("2021-03-03 08:00")] * 2,
        make_transaction("2021-03-02 08:00", card="anonymous"),
    ],
    "transaction_feed": [
        make_raw_transaction("old", march(2), "2021-03-02 09:00:00"),
        make_raw_transaction(None, march(2), "2021-03-02 10:00:00"),
        make_raw_transaction("late", march(2), "2021-03-01 12:00:00"),
    ],
    "load_plan": [(number, march(number)) for number in (1, 2, 3)],
}


@pytest.fixture
def scans(monkeypatch):
    """Count the file scans in executed query plans, keyed by directory name."""
    scan_counts = Counter()

    def patch_action(target_class, action, get_df):
        original_action = getattr(target_class, action)

        def count_scans_and_run(self, *args, **kwargs):
            leaves = get_df(self)._jdf.queryExecution().optimizedPlan().collectLeaves()
            for leaf in map(leaves.apply, range(leaves.size())):
                if leaf.nodeName() == "LogicalRelation":
                    scan_counts.update(
                        [leaf.relation().location().rootPaths().head().getName()]
                    )
            return original_action(self, *args, **kwargs)

        monkeypatch.setattr(target_class, action, count_scans_and_run)

    patch_action(DataFrameWriter, "parquet", lambda writer: writer._df)
    for action in ("collect", "count"):
        patch_action(DataFrame, action, lambda df: df)
    return scan_counts


@pytest.fixture
def extract_with(spark, tmp_path):
    return lambda **tables: Extract(spark, write_extract(tmp_path / "extract", tables))


def test_city_rule_reuses_prepared_inputs_across_both_passes(
    extract_with, scans, no_broadcast
):
    cross_city_rows = [
        make_transaction("11:30"),
        make_transaction("12:30", terminal="south"),
    ]
    rows_with_nulls = [
        make_transaction(None),
        make_transaction("12:00", card=None),
        make_transaction("12:00", terminal=None),
    ]
    history = [
        version("north", "A"),
        version("south", "B"),
        version(None, "C"),
        version("south", None),
    ]
    extract = extract_with(
        fact_transactions=cross_city_rows * 2 + rows_with_nulls,
        terminal_history=history * 2,
    )
    conflicts_df = find_conflict_times(
        extract["fact_transactions"], extract["terminal_history"], DAY
    )
    assert to_multiset(conflicts_df) == to_multiset(
        [("card", parse_timestamp("12:30"), parse_timestamp("11:30"))]
    )
    assert (scans["fact_transactions.parquet"], scans["terminal_history.parquet"]) == (
        3,
        1,
    )


def test_hot_terminal_is_spread_across_partitions_for_transaction_subset(
    spark, no_broadcast
):
    transactions_df = spark.range(30_000).selectExpr(
        "id",
        "'north' AS terminal",
        f"TIMESTAMP_NTZ '{DAY} 00:00:00' + id * INTERVAL 1 SECOND AS trans_date",
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        locations = get_terminal_locations(
            transactions_df, table(spark, "terminal_history", [version("north", "A")])
        )
        rows_per_partition = to_multiset(
            locate_operations(transactions_df.filter("id < 3000"), locations).select(
                F.spark_partition_id()
            )
        )
    assert rows_per_partition.total() == 3000
    assert max(rows_per_partition.values()) < 1000


def test_salted_bloom_join_scans_fact_table_once(extract_with, scans, no_broadcast):
    transactions = [
        make_transaction("10:00", card=card) for card in ("card", "card", "other", None)
    ]
    extract = extract_with(
        fact_transactions=transactions, bank_cards=[("card", "A"), (None, "B")]
    )
    joined_df = bloom_join(
        extract["fact_transactions"],
        extract["bank_cards"],
        ["card_num"],
        salt_by="trans_date",
    )
    assert to_multiset(joined_df) == to_multiset([(*transactions[0], "A")] * 2)
    assert scans["fact_transactions.parquet"] == 1


@pytest.mark.parametrize("size", [0, 100])
def test_materialized_keys_are_not_copied_or_recounted(
    spark, folder, scans, no_broadcast, size
):
    df = spark.range(1000)
    keys_df = materialize(spark.range(size), folder / "wanted")
    assert materialize_for_size_stats(keys_df, df) is keys_df
    candidate_ids = {row.id for row in prefilter_by_keys(df, keys_df).collect()}
    assert candidate_ids.issuperset(range(size)) and len(candidate_ids) < size + 50
    assert scans["wanted"] == 2, "one count, and one pass to build the filter"


def test_initial_extract_is_not_rescanned_after_corrections_rewrite_most_rows(
    extract_with, folder
):
    same_partition_rows = [make_transaction("08:00", amt) for amt in range(40)] + [
        (None, *make_transaction("08:00")[1:])
    ] * 2
    other_partition_rows = [
        make_transaction("2021-02-01 08:00"),
        make_transaction(None),
    ]
    incorrect_rows = [make_transaction("09:00", trans_id="corrected")] * 2
    extract = extract_with(
        fact_transactions=same_partition_rows + other_partition_rows + incorrect_rows,
        transaction_feed=[make_raw_transaction("corrected")],
    )
    warehouse = Warehouse(folder / "warehouse").create(extract)
    maintenance.merge_corrections(warehouse, Delivery(extract["transaction_feed"]))

    fact_table = warehouse.transactions
    corrected_row = make_transaction("10:00", 1, trans_id="corrected")
    assert to_multiset(fact_table.read().drop("feed_date")) == to_multiset(
        [*same_partition_rows, *other_partition_rows, corrected_row]
    )
    assert to_multiset(fact_table.read(version=0).drop("feed_date")) == to_multiset(
        same_partition_rows + other_partition_rows + incorrect_rows
    )
    assert set(fact_table.read().inputFiles()).isdisjoint(
        extract["fact_transactions"].inputFiles()
    )


@pytest.mark.parametrize("share", [0, 2], ids=["whole", "by_day"])
def test_restatement_matches_sql_for_full_and_partition_rewrites(
    spark, awkward_dir, no_broadcast, monkeypatch, share
):
    monkeypatch.setattr(maintenance, "WHOLE_REWRITE_SHARE", share)
    assert assert_matches_sql(
        daily.mart_restatement(spark, awkward_dir), awkward_dir, daily_sql.RESTATED_MART
    )


def test_backfill_scans_initial_extract_once_for_all_reports(
    spark, extract_with, scans
):
    mart_df = daily.daily_run_replay(spark, extract_with(**BANK_TABLES).data_dir)
    # The alert with a null passport is appended by every run that detects it.
    expected = [("03 08:00", 1), ("02 08:00", 1), ("02 08:00", 2), ("02 10:00", 2)]
    assert to_multiset(mart_df.select("event_dt", "report_dt")) == to_multiset(
        (parse_timestamp(f"2021-03-{time}"), march(report_day))
        for time, report_day in expected
    )
    assert (
        scans["fact_transactions.parquet"] == 2
    ), "once for the reports, and once for the ids of the only file"


@pytest.mark.parametrize(
    "opening", [[], BANK_TABLES["fact_transactions"]], ids=["empty", "odd"]
)
def test_recent_rows_snapshot_includes_later_appends(
    spark, extract_with, folder, opening
):
    fact_table = (
        Warehouse(folder / "warehouse")
        .create(extract_with(fact_transactions=opening))
        .transactions
    )
    batch_df = table(
        spark, "fact_transactions", BANK_TABLES["fact_transactions"]
    ).withColumn("feed_date", F.lit(DAY))
    fact_table.replace_days(batch_df.limit(len(opening)), [str(march(2))])
    snapshot = snapshot_recent_rows(fact_table, DAY)
    fact_table.append(batch_df)
    for day in (DAY, march(3), march(4)):
        assert to_multiset(snapshot.since(day)) == to_multiset(
            fact_table.read(F.col("day") >= day)
        )
    with pytest.raises(ValueError, match="begins on"):
        snapshot.since(date(2021, 2, 28))


@pytest.mark.parametrize(
    ("city_minutes", "needed", "alerts"),
    [(60, 5, ["23:40:01", "23:59"]), (5, 4, ["23:40:01"])],
)
def test_report_copies_only_rows_within_rule_lookback_windows(
    extract_with, folder, monkeypatch, city_minutes, needed, alerts
):
    def make_previous_day_row(time, *args, **kwargs):
        return make_transaction(f"2021-02-28 {time}", *args, **kwargs)

    out_of_window_rows = [
        make_transaction(None),
        make_previous_day_row("12:00"),
        make_previous_day_row("23:00"),
    ]
    cross_city_rows = [
        make_previous_day_row("23:00:01", card="anonymous"),
        make_previous_day_row("23:59", card="anonymous", terminal="south"),
    ]
    guessing_rows = [
        make_previous_day_row("23:20:01", 300, 0),
        make_previous_day_row("23:30", 200, 0),
        make_previous_day_row("23:40:01"),
    ]
    history = [version("north", "A"), version("south", "B")]
    extract = extract_with(
        **BANK_TABLES
        | {
            "fact_transactions": out_of_window_rows + cross_city_rows + guessing_rows,
            "terminal_history": history,
        }
    )
    warehouse = Warehouse(folder / "warehouse").create(extract)
    copied_dfs = []
    monkeypatch.setattr(
        "cardwatch.warehouse.mart.dealt_out",
        lambda df: copied_dfs.append(df) or dealt_out(df),
    )

    rule_settings = RuleSettings(city_window=timedelta(minutes=city_minutes))
    append_report(
        warehouse, read_holders(extract), DAY, rule_settings, copy_recent=True
    )
    assert to_multiset(warehouse.mart.read().select("event_dt")) == to_multiset(
        [parse_timestamp(f"2021-02-28 {time}")] for time in alerts
    )
    assert [df.count() for df in copied_dfs] == [needed]


def test_incoming_ids_are_counted_once(spark, folder, scans, no_broadcast):
    stored_df = spark.range(1000).selectExpr("nullif(id % 500, 7) AS id")
    candidate_keys = to_multiset(
        _prefilter_stored_keys(
            stored_df, materialize(spark.range(10), folder / "claims"), "id"
        )
    )
    assert (
        candidate_keys >= to_multiset([key] for key in [*range(10)] * 2 if key != 7)
        and (None,) not in candidate_keys
    )
    assert (scans["claims"], scans.total()) == (
        2,
        3,
    ), "one count, one pass to build the filter, one read of that"


def test_late_alert_recovery_reuses_inputs_from_preceding_runs(
    spark, extract_with, folder, scans
):
    paths = extract_with(**BANK_TABLES).data_dir, (folder / "warehouse").path
    recovered_df = daily.late_alert_recovery(spark, *paths)
    assert to_multiset(
        recovered_df.select("event_dt", "passport", "report_dt")
    ) == to_multiset([(parse_timestamp("12:00"), "0000 000001", DAY)])
    assert [scans[f"{name}.parquet"] for name in MASTER_TABLES] == [1, 1, 1]
    assert (
        scans["fact_transactions.parquet"] == 2
    ), "once for the reports, and once for the ids of the only file"
    assert daily.late_alert_recovery(spark, *paths).isEmpty()
