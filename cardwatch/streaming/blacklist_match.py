"""Join the transaction and blacklist streams, regardless of arrival order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.functions.times import day_of
from cardwatch.operators.joins import anti_join, skew_join
from cardwatch.schemas import DAY, TEXT, TIME, build_schema
from cardwatch.sources.files import Location
from cardwatch.sources.table import Table
from cardwatch.streaming.results import append_distinct
from cardwatch.streaming.runner import batch_label, nearby_days_filter
from cardwatch.warehouse.cleaning import validate_blacklist, validate_transactions

CARD_TRANSACTION = build_schema(trans_id=TEXT, trans_date=TIME, card_num=TEXT)
BLOCKED_CARD = build_schema(card_num=TEXT, entry_dt=DAY, passport=TEXT)
MATCH = build_schema(CARD_TRANSACTION, passport=TEXT)


def union_feeds(transactions: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Union the valid rows of both raw streams so they share a single checkpoint."""
    txns = (
        validate_transactions(transactions)
        .good()
        .select(*CARD_TRANSACTION.names)
        .dropna(subset=["trans_date", "card_num"])
    )
    entries = (
        validate_blacklist(blacklist).good().select("passport_num", "entry_dt").dropna()
    )
    return txns.unionByName(entries, allowMissingColumns=True)


class BlacklistMatcher:
    """Finds transactions made on the day the cardholder's passport was blacklisted.

    New transactions are joined to all blacklist entries for the same day, and new entries to that
    day's stored transactions. Entries repeated by the cumulative blacklist trigger no lookup.
    """

    def __init__(self, folder: Location, holders: DataFrame):
        self.folder = folder
        self.cards = holders.select("card_num", "passport_num").dropna()
        self.uses = Table(folder / "uses", CARD_TRANSACTION, dated_by="trans_date")
        self.blocked = Table(folder / "blocked", BLOCKED_CARD, dated_by="entry_dt")
        self.matches = Table(folder / "matches", MATCH, dated_by="trans_date")

    def take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        label = batch_label(batch_id)
        if label in self.blocked.labels():
            return
        txns = batch_df.filter(F.col("card_num").isNotNull()).select(
            *CARD_TRANSACTION.names
        )
        entries = batch_df.select("passport_num", "entry_dt").dropna().distinct()
        blocked_df = skew_join(self.cards, entries, ["passport_num"]).withColumnRenamed(
            "passport_num", "passport"
        )
        new_df = anti_join(
            blocked_df.distinct(),
            self.blocked.read(nearby_days_filter(entries, "entry_dt")),
            BLOCKED_CARD.names,
        )

        self.uses.append(txns, label)
        with self.blocked.draft(new_df) as draft:
            newly_blocked = draft.read()
            txn_days = nearby_days_filter(txns, "trans_date")
            blocked_days = nearby_days_filter(newly_blocked, "entry_dt")
            matches_df = _join_blocked_cards(txns, self.blocked.read(txn_days)).union(
                _join_blocked_cards(self.uses.read(blocked_days), newly_blocked)
            )
            append_distinct(self.matches, matches_df, txn_days | blocked_days, batch_id)
            draft.publish(label)

    def result(self) -> DataFrame:
        return self.matches.read()


def _join_blocked_cards(txns: DataFrame, blocked_df: DataFrame) -> DataFrame:
    txns_with_day = txns.withColumn("entry_dt", day_of("trans_date"))
    return skew_join(txns_with_day, blocked_df, ["card_num", "entry_dt"]).select(
        *MATCH.names
    )
