"""Streaming jobs. Each processes all available input and returns its cumulative result.

When rerun with the same `out_dir`, a job resumes from its checkpoint and processes only new files.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cardwatch.plans.common import REPORT_DAY, initialize_warehouse
from cardwatch.plans.loads import loaded_rows
from cardwatch.rules.holders import read_holders
from cardwatch.sources.extract import Extract
from cardwatch.sources.feeds import Delivery
from cardwatch.sources.scratch import materialize, resolve_output_folder
from cardwatch.streaming import detectors
from cardwatch.streaming.blacklist_match import BlacklistMatcher, union_feeds
from cardwatch.streaming.runner import batch_label, run_detector, run_stream
from cardwatch.warehouse.loads import store_terminals, store_transactions

# A transaction backlog is processed in micro-batches of up to this many files, each committed separately.
FILES_PER_BATCH = 10_000


def _read_operations_stream(extract: Extract) -> DataFrame:
    return extract.stream("fact_transactions", FILES_PER_BATCH)


def stream_load_transactions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest transaction files incrementally, skipping already loaded transactions, and return the appended rows.

    Data for a business date may arrive in several parts. Each later part is treated as a subsequent file.
    """
    extract = Extract(spark, data_dir)
    warehouse = initialize_warehouse(extract, out_dir)
    checkpoint_dir = warehouse.folder / "transaction_stream"
    run_stream(
        extract.stream("transaction_feed"),
        checkpoint_dir,
        lambda batch_df, batch_id: store_transactions(
            warehouse, Delivery(batch_df, batch_label(batch_id))
        ),
    )
    return loaded_rows(warehouse.transactions)


def stream_terminal_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge full terminal snapshots in date order as they arrive, and return the history.

    Additional rows for an already merged date fail the stream, because they mean its snapshot was incomplete.
    """
    extract = Extract(spark, data_dir)
    warehouse = initialize_warehouse(extract, out_dir)
    checkpoint_dir = warehouse.folder / "terminal_stream"
    run_stream(
        extract.stream("terminal_feed"),
        checkpoint_dir,
        lambda batch_df, batch_id: store_terminals(
            warehouse, Delivery(batch_df, batch_label(batch_id))
        ),
    )
    return warehouse.terminals.read()


def stream_passport_contract_alerts(
    spark: SparkSession,
    data_dir: str,
    day: date = REPORT_DAY,
    out_dir: str | None = None,
) -> DataFrame:
    """Raise passport and contract alerts as transactions arrive, instead of once a day."""
    extract = Extract(spark, data_dir)
    stream_dir = resolve_output_folder(spark, out_dir) / "document_stream"
    detector = detectors.DocumentDetector(
        stream_dir,
        materialize(read_holders(extract)),
        extract["passport_blacklist"],
        day,
    )
    return run_detector(
        _read_operations_stream(extract).select("card_num", "trans_date"), detector
    )


def stream_different_cities(
    spark: SparkSession,
    data_dir: str,
    day: date = REPORT_DAY,
    out_dir: str | None = None,
) -> DataFrame:
    """Detect cards used in two cities within an hour, even if transactions arrive out of order."""
    extract = Extract(spark, data_dir)
    stream_dir = resolve_output_folder(spark, out_dir) / "city_stream"
    return run_detector(
        _read_operations_stream(extract),
        detectors.CityDetector(stream_dir, extract["terminal_history"], day),
    )


def stream_amount_guessing(
    spark: SparkSession,
    data_dir: str,
    day: date = REPORT_DAY,
    out_dir: str | None = None,
) -> DataFrame:
    """Detect amount-guessing chains across micro-batches, and retract hits invalidated by late-arriving rows."""
    stream_dir = resolve_output_folder(spark, out_dir) / "guessing_stream"
    return run_detector(
        _read_operations_stream(Extract(spark, data_dir)),
        detectors.guessing_detector(stream_dir, day),
    )


def stream_terminal_rejections(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Detect bursts of rejections at a terminal, which may indicate card testing or a fault."""
    stream_dir = resolve_output_folder(spark, out_dir) / "burst_stream"
    return run_detector(
        _read_operations_stream(Extract(spark, data_dir)),
        detectors.burst_detector(stream_dir),
    )


def stream_card_sessions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Sessionize transactions by card; a late-arriving row may merge two sessions."""
    stream_dir = resolve_output_folder(spark, out_dir) / "session_stream"
    transactions = _read_operations_stream(Extract(spark, data_dir)).select(
        "card_num", "trans_date", "amt", "oper_result"
    )
    return run_detector(transactions, detectors.SessionTracker(stream_dir))


def stream_blacklist_match(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join the transaction and blacklist streams, so a late entry still flags transactions on its entry date."""
    extract = Extract(spark, data_dir)
    stream_dir = resolve_output_folder(spark, out_dir) / "blacklist_stream"
    combined_stream = union_feeds(
        extract.stream("transaction_feed"), extract.stream("blacklist_feed")
    )
    return run_detector(
        combined_stream,
        BlacklistMatcher(stream_dir, materialize(read_holders(extract))),
    )
