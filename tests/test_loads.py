"""Tests for feed validation, the transaction, blacklist and terminal loads, and fact table maintenance."""

from datetime import date
from decimal import Decimal

import pytest

from cardwatch.schemas import OPEN_END_DATE
from cardwatch.sources.extract import Extract
from cardwatch.sources.feeds import BLACKLIST, TRANSACTIONS, Delivery
from cardwatch.sources.table import Table
from cardwatch.warehouse import inserts, key_index, maintenance
from cardwatch.warehouse.cleaning import validate_transactions
from cardwatch.warehouse.inserts import filter_new_rows
from cardwatch.warehouse.key_index import KeyIndex
from cardwatch.warehouse.loads import (
    StaleSnapshotError,
    store_blacklist,
    store_terminals,
    store_transactions,
)
from cardwatch.warehouse.store import Warehouse
from cardwatch.warehouse.terminals import merge_snapshots, merge_snapshots_legacy
from tests.support import (
    DAY,
    parse_timestamp,
    to_multiset,
    make_raw_terminal,
    march,
    make_transaction,
    make_raw_transaction,
    settings,
    table,
    version,
    write_extract,
)

PREVIOUS_DAY = date(2021, 2, 28)


@pytest.fixture
def warehouse_with(spark, folder, tmp_path):
    def create_warehouse(**tables):
        return Warehouse(folder / "warehouse").create(
            Extract(spark, write_extract(tmp_path / "extract", tables))
        )

    return create_warehouse


def test_amounts_are_parsed_strictly_and_rounded_half_away_from_zero(spark):
    valid_amounts = {
        " 1234,56 ": "1234.56",
        "1.005": "1.01",
        "-1,005": "-1.01",
        "+7": "7",
        "9" * 36: "9" * 36,
        "  ": None,
    }
    # Synthetic examples of malformed amounts.
    invalid_amounts = [
        "1 000,00",
        "1.000,00",
        "1e3",
        "NaN",
        ",5",
        "5,",
        "\t1",
        "1\n",
        "٣",
        "9" * 36 + ",995",
    ]
    rows = [
        make_raw_transaction(f"[{text}]", amt=text)
        for text in [*valid_amounts, *invalid_amounts]
    ]
    validated = validate_transactions(table(spark, "transaction_feed", rows))

    amounts = dict(validated.good().select("trans_id", "amt").collect())
    assert amounts == {
        f"[{text}]": value and Decimal(value) for text, value in valid_amounts.items()
    }
    assert dict(validated.bad().select("amt", "reason").collect()) == dict.fromkeys(
        invalid_amounts, "bad_amount"
    )


def test_timestamps_must_be_valid_and_match_exact_format(spark):
    valid_timestamps = {
        " 2020-02-29 23:59:59 ": parse_timestamp("2020-02-29 23:59:59"),
        "2021-03-14 02:30:00": parse_timestamp("2021-03-14 02:30"),
        "": None,
    }
    # Synthetic examples of malformed timestamps.
    invalid_timestamps = [
        "2021-02-29 10:00:00",
        "2021-03-01 24:00:00",
        "2021-03-01 10:00:60",
        "2021-3-1 10:00:00",
        "2021-03-01",
    ]
    invalid_timestamps += [
        "2021-03-01T10:00:00",
        "2021-03-01 10:00:00+03",
        "2021-03-01 10:00:00\n",
        "0000-01-01 00:00:00",
    ]
    rows = [
        make_raw_transaction(f"[{text}]", time=text)
        for text in [*valid_timestamps, *invalid_timestamps]
    ]
    validated = validate_transactions(table(spark, "transaction_feed", rows))

    timestamps = dict(validated.good().select("trans_id", "trans_date").collect())
    assert timestamps == {
        f"[{text}]": value for text, value in valid_timestamps.items()
    }
    assert dict(
        validated.bad().select("trans_date", "reason").collect()
    ) == dict.fromkeys(invalid_timestamps, "bad_time")


def test_transaction_load_keeps_first_valid_delivery_per_id_and_is_idempotent(
    spark, warehouse_with
):
    warehouse = warehouse_with(
        fact_transactions=[make_transaction("09:00", trans_id="stored")]
    )
    first_batch = [
        *map(make_raw_transaction, ["stored", "twice", "twice", None]),
        make_raw_transaction("bad at first", amt="?"),
    ]
    second_batch = [
        make_raw_transaction(trans_id, march(2))
        for trans_id in (" twice ", "bad at first", None)
    ]
    for batch in (
        first_batch,
        first_batch + second_batch,
        first_batch + second_batch,
        [],
    ):
        store_transactions(warehouse, Delivery(table(spark, "transaction_feed", batch)))

    assert to_multiset(
        warehouse.transactions.read().select("trans_id", "feed_date")
    ) == to_multiset(
        [
            ("stored", None),
            ("twice", DAY),
            ("twice", DAY),
            (None, DAY),
            ("bad at first", march(2)),
            (None, march(2)),
        ]
    )
    assert to_multiset(warehouse.quarantine(TRANSACTIONS).read()) == to_multiset(
        [(*first_batch[-1], "bad_amount", "transactions_01032021.txt")]
    )
    assert warehouse.transactions.version() == 2


@pytest.mark.parametrize(
    ("broadcast_limit", "filtered_keys"),
    [("10m", 0), ("-1", 10_000), ("-1", 0)],
    ids=["keys", "filter", "nothing"],
)
def test_existing_keys_are_excluded_regardless_of_broadcast_strategy(
    spark, monkeypatch, broadcast_limit, filtered_keys
):
    monkeypatch.setattr(inserts, "MAX_FILTERED_KEYS", filtered_keys)
    stored_df = spark.range(100_000).selectExpr("string(nullif(id * 2, 0)) AS key")
    incoming_df = spark.range(10_000).selectExpr(
        "string(id) AS key", f"DATE '{DAY}' AS feed_date"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        new_keys = sorted(
            int(row.key)
            for row in filter_new_rows(incoming_df, stored_df, "key").collect()
        )
    assert new_keys == [0, *range(1, 10_000, 2)]


def test_blacklist_load_keeps_first_entry_per_passport_without_trimming(
    spark, warehouse_with
):
    warehouse = warehouse_with(passport_blacklist=[("stored", PREVIOUS_DAY)])
    rows = [
        ("2021-03-01 00:00:00", "stored", DAY),
        ("2021-03-01 00:00:00", "new", DAY),
        ("01.03.2021", "bad", DAY),
    ]
    rows += [("2021-03-02", "new", march(2)), ("", "new ", march(2))]
    store_blacklist(warehouse, Delivery(table(spark, "blacklist_feed", rows)))

    assert to_multiset(warehouse.blacklist.read()) == to_multiset(
        [("stored", PREVIOUS_DAY, None), ("new", DAY, DAY), ("new ", None, march(2))]
    )
    assert [
        row.passport for row in warehouse.quarantine(BLACKLIST).read().collect()
    ] == ["bad"]


HISTORY = [
    version("moves twice", "A"),
    version("returns", "A"),
    version("gets a city", None),
]
SNAPSHOTS = {
    march(1): [("moves twice", "B"), ("gets a city", "A"), ("short-lived", "A")],
    march(2): [("moves twice", "C"), ("gets a city", "B")],
    march(4): [("moves twice", "C"), ("gets a city", "B"), ("returns", "A")],
}
EXPECTED_HISTORY = [
    version("moves twice", "A", last=PREVIOUS_DAY),
    version("moves twice", "B", march(1), march(1)),
    version("moves twice", "C", march(2)),
    version("returns", "A", last=PREVIOUS_DAY),
    version("returns", "A", march(1), march(3), deleted=1),
    version("returns", "A", march(4)),
    version("short-lived", "A", march(1), march(1)),
    version("short-lived", "A", march(2), OPEN_END_DATE, deleted=1),
    version("gets a city", None),
]


def create_snapshots_df(spark, *days):
    return table(
        spark,
        "terminal_feed",
        [
            make_raw_terminal(*row, march(day))
            for day in days
            for row in SNAPSHOTS.get(march(day), [])
        ],
    )


@pytest.mark.parametrize(
    "deliveries", [[(1, 2, 4)], [(1,), (2,), (3,), (4,)], [(1,), (1, 2, 4), (2,)]]
)
def test_terminal_history_is_independent_of_snapshot_batching(
    spark, warehouse_with, deliveries
):
    warehouse = warehouse_with(terminal_history=HISTORY)
    for days in deliveries:
        store_terminals(warehouse, Delivery(create_snapshots_df(spark, *days)))
    assert to_multiset(warehouse.terminals.read()) == to_multiset(EXPECTED_HISTORY)


def test_snapshot_merge_is_idempotent(spark):
    assert to_multiset(
        merge_snapshots(
            table(spark, "terminal_history", EXPECTED_HISTORY),
            create_snapshots_df(spark, 4),
            [march(4)],
        )
    ) == to_multiset(EXPECTED_HISTORY)


def test_stale_snapshot_is_rejected(spark, warehouse_with):
    warehouse = warehouse_with(terminal_history=HISTORY)
    store_terminals(warehouse, Delivery(create_snapshots_df(spark, 2)))
    with pytest.raises(StaleSnapshotError):
        store_terminals(warehouse, Delivery(create_snapshots_df(spark, 1, 4)))
    assert warehouse.terminals.version() == 1


def test_legacy_merge_reopens_closed_versions(spark):
    history_df = merge_snapshots_legacy(
        table(spark, "terminal_history", HISTORY),
        create_snapshots_df(spark, 1, 2),
        [march(1), march(2)],
    )
    end_dates_df = history_df.filter("terminal_id = 'moves twice'").select(
        "terminal_city", "effective_to"
    )
    assert dict(end_dates_df.collect()) == {
        "A": march(1),
        "B": march(1),
        "C": OPEN_END_DATE,
    }


def test_history_repair_preserves_previous_table_version_and_is_idempotent(
    warehouse_with,
):
    corrupt_rows = [
        version("T", "A"),
        version("T", "B", march(2), march(3)),
        version("T", "C", march(9), march(8)),
    ]
    repaired_rows = [
        version("T", "A", last=march(1)),
        corrupt_rows[1],
        version("T", "A", march(4)),
    ]
    warehouse = warehouse_with(terminal_history=corrupt_rows)
    maintenance.repair_terminal_history(warehouse)
    maintenance.repair_terminal_history(warehouse)
    versions = [
        to_multiset(warehouse.terminals.read(version=table_version))
        for table_version in range(3)
    ]
    assert versions == [
        to_multiset(corrupt_rows),
        to_multiset(repaired_rows),
        to_multiset(repaired_rows),
    ]


def test_deduplication_accounts_for_every_row(awkward, folder):
    warehouse = Warehouse(folder).create(awkward)
    deduplicated_df = maintenance.deduplicate_transactions(warehouse)

    published_rows = to_multiset(warehouse.transactions.read().drop("feed_date"))
    removed_rows = [
        row[:-1]
        for row in maintenance.removed_transactions(warehouse).read().collect()
        for _ in range(row.copies)
    ]
    assert published_rows == to_multiset(deduplicated_df.drop("copies"))
    assert published_rows + to_multiset(removed_rows) == to_multiset(
        awkward["fact_transactions"]
    )


def test_deduplication_rewrites_only_affected_partitions(warehouse_with):
    original_row, duplicate_row = (
        make_transaction(time, trans_id="twice")
        for time in ("2021-02-01 08:00", "2021-02-02 08:00")
    )
    same_partition_row = make_transaction("2021-02-02 09:00")
    null_date_row = make_transaction(None)
    warehouse = warehouse_with(
        fact_transactions=[
            original_row,
            duplicate_row,
            same_partition_row,
            null_date_row,
            null_date_row,
        ]
    )
    for _ in range(2):
        maintenance.deduplicate_transactions(warehouse)

    fact_table = warehouse.transactions
    assert fact_table.version() == 1
    assert to_multiset(
        fact_table.written_between(0, 1).drop("feed_date")
    ) == to_multiset([same_partition_row, null_date_row])
    assert to_multiset(fact_table.read().drop("feed_date")) == to_multiset(
        [original_row, same_partition_row, null_date_row]
    )


def test_corrections_replace_all_rows_with_matching_id_and_are_idempotent(
    spark, warehouse_with
):
    unaffected_rows = [
        make_transaction("08:00", trans_id="other"),
        (None, *make_transaction("08:00")[1:]),
    ]
    incorrect_rows = [
        make_transaction(time, trans_id="corrected")
        for time in ("2021-01-01 09:00", "09:00")
    ]
    warehouse = warehouse_with(fact_transactions=unaffected_rows + incorrect_rows)
    rows = [
        make_raw_transaction("corrected", amt="9"),
        make_raw_transaction("corrected", march(2), amt="2"),
        make_raw_transaction(" "),
    ]
    delivery = Delivery(table(spark, "transaction_feed", rows))

    for action in ("updated", "unchanged"):
        assert [
            row.action
            for row in maintenance.merge_corrections(warehouse, delivery).collect()
        ] == [action]
        stored_df = warehouse.transactions.read().drop("feed_date")
        assert to_multiset(stored_df) == to_multiset(
            [*unaffected_rows, make_transaction("10:00", 2, trans_id="corrected")]
        )
    assert [
        row.reason
        for row in maintenance.get_rejected_corrections_table(warehouse)
        .read()
        .collect()
    ] == ["no_id"]


def test_correction_rewrites_only_affected_partitions(spark, warehouse_with):
    other_partition_row = make_transaction("2021-02-01 08:00")
    same_partition_row = make_transaction("2021-02-02 08:00")
    incorrect_rows = [
        make_transaction(time, trans_id="corrected")
        for time in ("2021-02-02 09:00", None)
    ]
    warehouse = warehouse_with(
        fact_transactions=[other_partition_row, same_partition_row, *incorrect_rows]
    )
    for amount, rewritten_rows in ((1, [same_partition_row]), (2, [])):
        corrections_df = table(
            spark,
            "transaction_feed",
            [make_raw_transaction("corrected", amt=str(amount))],
        )
        maintenance.merge_corrections(warehouse, Delivery(corrections_df))
        corrected_row = make_transaction("10:00", amount, trans_id="corrected")
        fact_table = warehouse.transactions
        assert to_multiset(
            fact_table.written_between(amount - 1, amount).drop("feed_date")
        ) == to_multiset([corrected_row, *rewritten_rows])
        assert to_multiset(fact_table.read().drop("feed_date")) == to_multiset(
            [corrected_row, other_partition_row, same_partition_row]
        )


def test_stored_keys_are_filtered_before_any_shuffle(spark, no_broadcast):
    stored_df, incoming_df = (
        spark.range(row_count).selectExpr("string(id) AS key")
        for row_count in (100_000, 1000)
    )
    filtered_df = inserts._prefilter_stored_keys(stored_df, incoming_df, "key")
    assert (
        "hashpartitioning"
        not in filtered_df._jdf.queryExecution().executedPlan().toString()
    )
    assert 1000 <= filtered_df.count() < 2000


def test_large_loads_look_up_stored_ids_in_incrementally_updated_index(
    spark, warehouse_with, no_broadcast, monkeypatch
):
    monkeypatch.setattr(inserts, "MAX_FILTERED_KEYS", 0)
    warehouse = warehouse_with(
        fact_transactions=[make_transaction("08:00", trans_id="old")]
    )
    for day, ids in (
        (march(1), ["old", "first"]),
        (march(2), ["old", "first", "second"]),
    ):
        feed_df = table(
            spark,
            "transaction_feed",
            [make_raw_transaction(trans_id, day) for trans_id in ids],
        )
        store_transactions(warehouse, Delivery(feed_df))

    fact_table = warehouse.transactions
    expected = [("old", None), ("first", march(1)), ("second", march(2))]
    assert to_multiset(
        fact_table.read().select("trans_id", "feed_date")
    ) == to_multiset(expected)
    index_df = spark.read.parquet((fact_table.folder / "index_of_trans_id").path)
    assert to_multiset(index_df.select("trans_id", "version")) == to_multiset(
        [("old", 0), ("first", 1)]
    )


def test_key_index_is_not_shuffled_and_bucket_count_scales_with_batch_size(
    spark, folder, no_broadcast, monkeypatch
):
    monkeypatch.setattr(key_index, "KEYS_PER_BUCKET", 100)
    stored_df = spark.range(5000).selectExpr("string(nullif(id * 2, 0)) AS key")
    key_table = Table(folder / "it's a table", stored_df.schema).create()
    key_table.append(stored_df)
    for batch_size in (10, 1000):
        matched_df = KeyIndex(key_table, "key").stored_among(
            spark.range(batch_size).selectExpr("string(id) AS key")
        )
        assert sorted(int(row.key) for row in matched_df.collect()) == list(
            range(2, batch_size, 2)
        )
        plan_above_scan, scan_plan = (
            matched_df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .split("FileScan", 1)
        )
        assert "Exchange" not in plan_above_scan and "Bucketed: true" in scan_plan
    assert key_table.folder.find("index_of_key/*") == [
        "index_of_key/buckets=22",
        "index_of_key/buckets=8",
    ]
    assert not [entry for entry in spark.catalog.listTables() if not entry.isTemporary]
