"""Build the cardholder lookup from the card, account and client master tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.functions.text import full_name, trim_to_null
from cardwatch.operators.joins import skew_join
from cardwatch.schemas import OPEN_END_DATE
from cardwatch.sources.extract import Extract

MASTER_TABLES = ("bank_cards", "bank_accounts", "bank_clients")


def cardholders(cards: DataFrame, accounts: DataFrame, clients: DataFrame) -> DataFrame:
    """Join cards to their accounts and clients. Duplicate master rows fan out in the result.

    Join keys are matched as stored in the master system; text is trimmed only after the joins.
    """
    renamed_clients = clients.withColumnRenamed("client_id", "client")
    return skew_join(
        skew_join(cards, accounts, ["account"]), renamed_clients, ["client"]
    ).select(
        trim_to_null("card_num").alias("card_num"),
        trim_to_null("account").alias("account"),
        "valid_to",
        trim_to_null("client").alias("client"),
        trim_to_null("passport_num").alias("passport_num"),
        F.coalesce("passport_valid_to", F.lit(OPEN_END_DATE)).alias(
            "passport_valid_to"
        ),
        full_name("last_name", "first_name", "patronymic").alias("fio"),
        trim_to_null("phone").alias("phone"),
    )


def read_holders(extract: Extract) -> DataFrame:
    """Read cardholders, deduplicating the master tables to avoid join fan-out. The rules ignore duplicates."""
    return cardholders(*[extract[name].distinct() for name in MASTER_TABLES])
