"""Streaming tests covering out-of-order rows, multiple micro-batches, crash recovery and restarts."""

import os
import random
import time
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from cardwatch.plans import streams
from cardwatch.sources.extract import Extract
from cardwatch.streaming import detectors
from cardwatch.streaming.runner import run_stream
from tests.support import (
    DAY,
    parse_timestamp,
    to_multiset,
    make_raw_terminal,
    march,
    make_transaction,
    make_raw_transaction,
    table,
    write_extract,
    write_part,
)

NUM_BATCHES = 3
# Each stream's source tables, and whether their files must arrive complete and in date order.
SOURCES = {
    streams.stream_load_transactions: (["transaction_feed"], True),
    streams.stream_terminal_history: (["terminal_feed"], True),
    streams.stream_blacklist_match: (["transaction_feed", "blacklist_feed"], False),
    streams.stream_passport_contract_alerts: (["fact_transactions"], False),
    streams.stream_different_cities: (["fact_transactions"], False),
    streams.stream_amount_guessing: (["fact_transactions"], False),
    streams.stream_terminal_rejections: (["fact_transactions"], False),
    streams.stream_card_sessions: (["fact_transactions"], False),
}


def split(rows, by_feed_date):
    if by_feed_date:
        feed_dates = sorted({row[-1] for row in rows})
        batch_ids = [
            feed_dates.index(row[-1]) * NUM_BATCHES // len(feed_dates) for row in rows
        ]
    else:
        batch_ids = random.Random(0).choices(
            range(NUM_BATCHES), weights=[4, 1, 1], k=len(rows)
        )
    return [
        [
            row
            for row, assigned_id in zip(rows, batch_ids, strict=True)
            if assigned_id == batch_id
        ]
        for batch_id in range(NUM_BATCHES)
    ]


def test_stream_loads_partition_directories_with_multiple_part_files(spark, tmp_path):
    write_part(tmp_path / "data" / "fact_transactions.parquet", "fact_transactions", [])
    for day in (march(1), march(2)):
        feed_df = table(
            spark,
            "transaction_feed",
            map(make_raw_transaction, ["twice", "twice", None]),
        ).repartition(3)
        feed_df.drop("feed_date").write.parquet(
            str(tmp_path / "data" / "transaction_feed.parquet" / f"feed_date={day}")
        )
        loaded_df = streams.stream_load_transactions(
            spark, str(tmp_path / "data"), str(tmp_path / "out")
        )
    assert to_multiset(loaded_df.select("trans_id", "feed_date")) == to_multiset(
        [("twice", DAY)] * 2 + [(None, DAY), (None, march(2))]
    )


def test_second_part_file_for_same_date_appends_only_new_transactions(spark, tmp_path):
    data_dir = write_extract(tmp_path / "data", {})
    for part, ids in enumerate([["first", None], ["first", "second", None]]):
        path = tmp_path / "data" / "transaction_feed.parquet" / f"{part}.parquet"
        write_part(path, "transaction_feed", map(make_raw_transaction, ids))
        loaded_df = streams.stream_load_transactions(
            spark, data_dir, str(tmp_path / "out")
        )
    assert to_multiset(loaded_df.select("trans_id")) == to_multiset(
        zip(["first", "second", None, None])
    )


def test_late_part_file_for_terminal_snapshot_fails_stream(spark, tmp_path):
    data_dir = write_extract(
        tmp_path / "data", {"terminal_feed": [make_raw_terminal("north", "North")]}
    )
    streams.stream_terminal_history(spark, data_dir, str(tmp_path / "out"))
    write_part(
        tmp_path / "data" / "terminal_feed.parquet" / "rest.parquet",
        "terminal_feed",
        [make_raw_terminal("south", "S")],
    )
    with pytest.raises(StreamingQueryException, match="no newer than"):
        streams.stream_terminal_history(spark, data_dir, str(tmp_path / "out"))


def test_polling_stream_discovers_new_files_while_running(spark, folder, tmp_path):
    def write_input_file(num_rows):
        path = tmp_path / "fact_transactions.parquet" / f"{num_rows}.parquet"
        write_part(path, "fact_transactions", [make_transaction("10:00")] * num_rows)

    batch_sizes = []

    def process_batch(batch_df, batch_id):
        batch_sizes.append(batch_df.count())
        if batch_id:
            raise RuntimeError("made to stop")
        write_input_file(2)

    write_input_file(1)
    source = Extract(spark, tmp_path).stream("fact_transactions")
    with pytest.raises(StreamingQueryException, match="made to stop"):
        run_stream(source, folder, process_batch, every=timedelta(milliseconds=200))
    assert batch_sizes == [1, 2]


def test_late_rows_retract_and_restore_guessing_hit(spark, folder):
    success = make_transaction("00:05", 1)
    batches = [
        (
            [
                make_transaction("2021-02-28 23:50", 9, 0),
                make_transaction("00:03", 2, 0),
                success,
            ],
            [success],
        ),
        ([make_transaction("2021-02-28 23:55", 5)], []),
        ([make_transaction("2021-02-28 23:58", 3, 0)], [success]),
    ]
    detector = detectors.guessing_detector(folder, DAY)
    for batch_id, (rows, expected_hits) in enumerate(batches):
        for _attempt in range(2):
            detector.take_batch(table(spark, "fact_transactions", rows), batch_id)
        assert to_multiset(detector.result()) == to_multiset(expected_hits)


def test_late_row_merges_two_sessions_atomically(spark, folder, monkeypatch):
    tracker = detectors.SessionTracker(folder)
    tracker.take_batch(
        table(
            spark,
            "fact_transactions",
            [make_transaction("2021-02-28 23:40"), make_transaction("00:20")],
        ),
        0,
    )
    unmerged_sessions = to_multiset(tracker.result())
    late_df = table(spark, "fact_transactions", [make_transaction("00:00", result=0)])

    with monkeypatch.context() as patch:
        patch.setattr(tracker.sessions.added, "append", lambda *_: None)
        tracker.take_batch(late_df, 1)
    assert len(unmerged_sessions) == 2
    assert to_multiset(tracker.result()) == unmerged_sessions

    tracker.take_batch(late_df, 1)
    tracker.take_batch(table(spark, "fact_transactions", []), 2)
    assert to_multiset(tracker.result()) == to_multiset(
        [
            (
                "card",
                parse_timestamp("2021-02-28 23:40"),
                parse_timestamp("00:20"),
                3,
                1,
                200,
            )
        ]
    )
