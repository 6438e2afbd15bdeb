"""Scalability tests that bound the number of rows large jobs shuffle and aggregate."""

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from cardwatch.analytics.data_audits import count_unscreened_operations
from cardwatch.analytics.geography import compute_turnover_rollup
from cardwatch.analytics.investigations import get_hit_context
from cardwatch.models import anomalies
from cardwatch.models.duplicates import find_duplicate_clients, explode_typo_variants
from cardwatch.operators.joins import skew_join
from cardwatch.operators.sieve import bloom_join
from cardwatch.plans.daily import late_alert_recovery
from cardwatch.rules.cities import find_conflict_times
from cardwatch.rules.guessing import guessing_hits
from cardwatch.rules.report import Screening
from cardwatch.sources.extract import Extract
from cardwatch.sources.feeds import Delivery
from cardwatch.streaming.detectors import BURST_STEP, SessionTracker, rejection_bursts
from cardwatch.warehouse.maintenance import merge_corrections
from cardwatch.warehouse.store import Warehouse
from tests.support import (
    DAY,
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

NUM_ROWS = 12_000


def iter_plan_nodes(plan):
    yield plan
    if plan.nodeName() == "AdaptiveSparkPlan":
        yield from iter_plan_nodes(plan.executedPlan())
    elif plan.nodeName().endswith("QueryStage"):
        yield from iter_plan_nodes(plan.plan())
    for index in range(plan.children().size()):
        yield from iter_plan_nodes(plan.children().apply(index))


class PlanMetricsCollector:
    """Tracks rows scanned, rows shuffled and the largest hash aggregate output across executed plans."""

    def __init__(self):
        self.scanned = self.shuffled = self.groups = 0

    def run(self, df):
        result = df.collect()
        for node in iter_plan_nodes(df._jdf.queryExecution().executedPlan()):
            if node.nodeName() == "Exchange":
                self.shuffled += node.longMetric("shuffleRecordsWritten").value()
            elif node.nodeName() == "HashAggregate":
                self.groups = max(self.groups, node.longMetric("numOutputRows").value())
            elif node.nodeName().startswith("Scan parquet"):
                self.scanned += node.longMetric("numOutputRows").value()
        return result


def patch_pre_write_hook(monkeypatch, hook):
    original_write = DataFrameWriter.parquet

    def write_with_hook(writer, *args, **options):
        hook(writer._df)
        original_write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_with_hook)


@pytest.fixture
def meter(monkeypatch):
    """Return a metrics collector that also measures every intermediate Parquet write."""
    collector = PlanMetricsCollector()
    patch_pre_write_hook(monkeypatch, collector.run)
    return collector


def generate_payments(spark, card="id % 100", seconds="id", terminal="'north'"):
    """Generate synthetic successful payments. `card`, `seconds` and `terminal` are SQL expressions over the row `id`."""
    return spark.range(0, NUM_ROWS, numPartitions=2).selectExpr(
        "string(id) AS trans_id",
        f"TIMESTAMP_NTZ '{DAY} 00:00:00' + ({seconds}) * INTERVAL 1 SECOND AS trans_date",
        f"string({card}) AS card_num",
        "'PAYMENT' AS oper_type",
        "CAST(1 + id % 7 AS DECIMAL(38, 2)) AS amt",
        "1 AS oper_result",
        f"string({terminal}) AS terminal",
    )


def test_coverage_audit_avoids_grouping_by_terminal_and_day(spark, meter):
    versions = [
        version("0", "A"),
        version("0", "A", march(2)),
        version("0", "B", march(2), march(2)),
    ]
    transactions = generate_payments(
        spark, card="0", seconds="id % 3 * 86400", terminal="id DIV 3"
    )
    cardholders = spark.sql("SELECT '0' AS card_num")
    result = meter.run(
        count_unscreened_operations(
            transactions, table(spark, "terminal_history", versions), cardholders
        )
    )
    assert to_multiset(result) == to_multiset(
        [
            (march(day), NUM_ROWS // 3, 0, NUM_ROWS // 3 - 1, int(day == 2), 0)
            for day in (1, 2, 3)
        ]
    )
    assert meter.groups < 100


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_bloom_join_matches_skew_join(spark, no_broadcast, how):
    left_df = spark.range(5000).selectExpr("id", "nullif(id % 2500, 7) AS key")
    right_df = spark.range(200).selectExpr("id AS detail", "nullif(id % 150, 7) AS key")
    options = {"where": F.expr("(id + detail) % 3 > 0"), "nulls_match": how != "inner"}
    expected = to_multiset(skew_join(left_df, right_df, ["key"], how, **options))
    assert (
        to_multiset(
            bloom_join(left_df, right_df, ["key"], how, salt_by="id", **options)
        )
        == expected
    )


def test_guessing_rule_does_not_shuffle_transactions_far_from_rejections(
    spark, meter, no_broadcast
):
    chain = [
        make_transaction("10:00", 300, 0),
        make_transaction("10:10", 200, 0),
        make_transaction("10:20", 100),
    ]
    null_card_chain = [(*row[:2], None, *row[3:]) for row in chain]
    transactions = generate_payments(spark).union(
        table(spark, "fact_transactions", chain + null_card_chain)
    )
    assert to_multiset(meter.run(guessing_hits(transactions, DAY))) == to_multiset(
        chain[-1:]
    )
    assert meter.shuffled < NUM_ROWS / 10


def test_city_rule_does_not_shuffle_single_city_cards(spark, meter):
    history = table(
        spark, "terminal_history", [version("north", "A"), version("south", "B")]
    )
    cross_city_df = table(
        spark,
        "fact_transactions",
        [make_transaction("11:30"), make_transaction("12:30", terminal="south")],
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        result = meter.run(
            find_conflict_times(
                generate_payments(spark).union(cross_city_df), history, DAY
            )
        )
    assert to_multiset(result) == to_multiset(
        [("card", parse_timestamp("12:30"), parse_timestamp("11:30"))]
    )
    assert meter.shuffled < NUM_ROWS / 10


def test_enriching_few_alerts_does_not_shuffle_cardholders(spark, meter):
    cardholders = spark.range(NUM_ROWS).selectExpr(
        *[
            f"string(id) AS {name}"
            for name in ("card_num", "passport_num", "fio", "phone")
        ],
        *[f"DATE '2999-12-31' AS {name}" for name in ("valid_to", "passport_valid_to")],
    )
    history = table(
        spark, "terminal_history", [version("north", "A"), version("south", "B")]
    )
    events = [("11:30", "north"), ("12:30", "south")] * 2
    cross_city_rows = [
        make_transaction(time, card=card, terminal=terminal)
        for time, terminal in events
        for card in ("7", None)
    ]
    transactions = generate_payments(spark).union(
        table(spark, "fact_transactions", cross_city_rows)
    )
    warehouse_tables = transactions, history, table(spark, "passport_blacklist", [])
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        result = meter.run(Screening(*warehouse_tables, cardholders, DAY).alerts())
    assert [(alert.event_dt, alert.passport) for alert in result] == [
        (parse_timestamp("12:30"), "7")
    ]
    assert meter.shuffled < NUM_ROWS / 10


def test_merge_corrections_does_not_shuffle_unchanged_rows(
    spark, folder, meter, no_broadcast
):
    warehouse = Warehouse(folder).create()
    warehouse.transactions.append(
        generate_payments(spark).withColumn("feed_date", F.lit(DAY))
    )
    meter.shuffled = 0
    merge_corrections(
        warehouse,
        Delivery(
            table(spark, "transaction_feed", [make_raw_transaction("5", amt="99,00")])
        ),
    )
    amounts = warehouse.transactions.read().select("trans_id", "amt")
    assert to_multiset(amounts) == to_multiset(
        [(str(n), 99 if n == 5 else 1 + n % 7) for n in range(NUM_ROWS)]
    )
    assert meter.shuffled < NUM_ROWS / 10


def test_rollup_does_not_duplicate_card_groups_per_level(spark, meter):
    transactions = generate_payments(
        spark, card="nullif(id DIV 2, 0)", seconds="id % 2 * 86400"
    )
    result = meter.run(
        compute_turnover_rollup(
            transactions, table(spark, "terminal_history", [version("north", "A")])
        )
    )
    assert {(row.depth, row.ops, row.cards) for row in result} == {
        (depth, NUM_ROWS // 2 if depth else NUM_ROWS, NUM_ROWS // 2 - 1)
        for depth in range(4)
    }
    assert meter.groups <= NUM_ROWS


def generate_clients(spark, last_names):
    """Generate synthetic clients that differ only in ID and last name."""
    rows = [
        (f"{index:04}", name, "ivan", "petrovich", None, None, None)
        for index, name in enumerate(last_names)
    ]
    return table(spark, "bank_clients", rows)


def test_duplicate_detection_finds_all_matches_without_shuffling_typo_variants(
    spark, meter
):
    base_name = "abcdefghijklmnopqrstuvwxyz" * 2
    short_names = [
        f"{number:b}"[1:].replace("0", "a").replace("1", "b")
        for number in range(2, 512, 7)
    ]
    transposed_names = [
        base_name[:n] + base_name[n + 1] + base_name[n] + base_name[n + 2 :]
        for n in range(len(base_name) - 1)
    ]
    mistyped_names = [
        base_name[:n] + letter + base_name[n + 1 :]
        for n in range(len(base_name))
        for letter in ("", "я")
    ]
    names = [*short_names, *transposed_names, base_name, *mistyped_names]
    clients = generate_clients(spark, names)
    result = meter.run(
        find_duplicate_clients(clients, table(spark, "passport_blacklist", []))
    )

    variants = (
        explode_typo_variants(clients, "last_name")
        .groupBy("variant")
        .agg(F.collect_set("client_id"))
    )
    expected = {}
    for _, client_ids in variants.collect():
        for client_id in client_ids if len(client_ids) > 1 else []:
            matched_id = (
                max(client_ids) if client_id == min(client_ids) else min(client_ids)
            )
            expected[client_id] = max(matched_id, expected.get(client_id, matched_id))
    assert {row.client_id: row.matched_client for row in result} == expected
    assert meter.shuffled < 50 * len(names)


def count_rows_per_partition(df):
    return [count for _, count in df.groupBy(F.spark_partition_id()).count().collect()]


def test_partition_size_stays_bounded_as_session_count_grows(
    spark, folder, monkeypatch
):
    monkeypatch.setattr("cardwatch.operators.tasks.ROWS_PER_TASK", 500)
    partition_sizes = []
    patch_pre_write_hook(
        monkeypatch, lambda df: partition_sizes.append(count_rows_per_partition(df))
    )
    tracker = SessionTracker(folder)
    tracker.take_batch(generate_payments(spark, card="id"), 0)
    assert tracker.result().count() == sum(partition_sizes[0]) == NUM_ROWS
    assert max(partition_sizes[0]) < 750


def test_low_volume_scoring_uses_one_shuffle_and_matches_high_volume_path(
    spark, meter, monkeypatch
):
    history = table(spark, "terminal_history", [version("0", "A"), version("1", "B")])
    transactions = generate_payments(
        spark, seconds="id * 40 + pmod(hash(id), 900)", terminal="id % 3"
    )
    transactions = transactions.union(
        table(
            spark, "fact_transactions", [make_transaction("10:00", None, card="1")] * 2
        )
    )

    def collect_scores():
        rows = sorted(meter.run(anomalies.score_anomalies(transactions, history)))
        return [
            row[f"{reason}_score"]
            for row in rows
            for reason in ("amount", "hour", "city", "pace")
        ]

    low_volume_scores = collect_scores()
    assert len(low_volume_scores) == 4 * (NUM_ROWS + 1)
    assert meter.shuffled < 1.1 * NUM_ROWS
    for threshold in (1, NUM_ROWS // 100 + 1):
        monkeypatch.setattr(anomalies, "BUSY_OPS", threshold)
        assert collect_scores() == pytest.approx(low_volume_scores, abs=1e-9)


def test_single_day_writes_are_balanced_across_partitions(spark, tmp_path, monkeypatch):
    feed = [make_raw_transaction(str(index)) for index in range(NUM_ROWS)]
    data_dir = write_extract(
        tmp_path, {"transaction_feed": feed, "load_plan": [(1, DAY)]}
    )
    extract = Extract(spark, data_dir)
    partition_sizes = []

    def record_partition_sizes(df):
        if df.dtypes in (
            extract["transaction_feed"].dtypes,
            extract["fact_transactions"].dtypes,
        ):
            partition_sizes.append(count_rows_per_partition(df))

    patch_pre_write_hook(monkeypatch, record_partition_sizes)
    size_keys = ["advisoryPartitionSizeInBytes", "coalescePartitions.minPartitionSize"]
    with settings(spark, {f"spark.sql.adaptive.{key}": "20k" for key in size_keys}):
        assert late_alert_recovery(
            spark, data_dir, str(tmp_path / "warehouse")
        ).isEmpty()
    assert [sum(counts) for counts in partition_sizes] == [
        NUM_ROWS
    ] * 3, "the archive, the report and the recovery copy the day"
    assert all(max(counts) < 0.7 * NUM_ROWS for counts in partition_sizes)


def test_hit_context_does_not_shuffle_cards_without_hits(spark, meter, no_broadcast):
    hit_card_rows = [
        make_transaction("10:00", 300, 0),
        make_transaction("10:10", 200),
        make_transaction("15:00", 100, 0),
    ]
    transactions = generate_payments(spark).union(
        table(spark, "fact_transactions", hit_card_rows)
    )
    result = meter.run(
        get_hit_context(
            transactions, table(spark, "fact_transactions", [hit_card_rows[1]] * 2)
        )
    )
    assert to_multiset(result) == to_multiset([(*hit_card_rows[1], 300, 0, 0, 1, 0)])
    assert meter.shuffled < NUM_ROWS / 10


def test_only_windows_with_rejection_bursts_are_aggregated(spark, meter):
    totals = generate_payments(
        spark, seconds="id % 4 * 600", terminal="id DIV 4"
    ).selectExpr(
        "terminal",
        "trans_date",
        "5 AS ops",
        "CASE trans_id WHEN '1' THEN 3 WHEN '4' THEN 1 WHEN '5' THEN 2 ELSE 0 END AS rejected_ops",
        "rejected_ops * 10 AS rejected_amt",
    )
    bursts = [("0", "00:00"), ("0", "00:10"), ("1", "00:00")]
    expected = [
        (terminal, parse_timestamp(start), 10, 3, 30) for terminal, start in bursts
    ]
    assert to_multiset(
        meter.run(rejection_bursts(totals, BURST_STEP, 3))
    ) == to_multiset(expected)
    assert meter.groups < 100
