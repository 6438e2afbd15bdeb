"""Parse raw feed text into typed rows and identify rows that fail validation.

Columns outside the feed's schema, such as `feed_date`, are passed through unchanged.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.functions.parsing import (
    parse_amount,
    parse_day,
    parse_timestamp,
    strip_time_suffix,
)
from cardwatch.functions.text import null_if_empty, trim_to_null
from cardwatch.schemas import BLACKLIST_FILE, TRANSACTION_FILE
from cardwatch.sources.feeds import FIELD_COUNT_ERROR_PREFIX


@dataclass(frozen=True)
class ValidatedFeed:
    """Raw rows, the `typed` expressions that parse their `fields`, and the rejection `reason` (null if valid)."""

    raw: DataFrame
    fields: Sequence[str]
    typed: Mapping[str, Column]
    reason: Column

    def good(self) -> DataFrame:
        """Return the valid rows with typed columns."""
        passthrough_cols = [
            name for name in self.raw.columns if name not in self.fields
        ]
        typed_cols = [expr.alias(name) for name, expr in self.typed.items()]
        return self.raw.filter(self.reason.isNull()).select(
            *typed_cols, *passthrough_cols
        )

    def bad(self) -> DataFrame:
        """Return the invalid rows unchanged, with their rejection `reason`."""
        return self.raw.withColumn("reason", self.reason).filter(
            F.col("reason").isNotNull()
        )


def _is_unparseable(text: Column, parsed: Column) -> Column:
    return text.isNotNull() & parsed.isNull()


def validate_transactions(raw: DataFrame) -> ValidatedFeed:
    """Trim and validate transaction rows. A missing timestamp or amount is allowed; an unparseable one is rejected."""
    trimmed = {name: trim_to_null(name) for name in TRANSACTION_FILE.names}
    typed = {
        "trans_id": trimmed["trans_id"],
        "trans_date": parse_timestamp(trimmed["trans_date"]),
        "card_num": trimmed["card_num"],
        "oper_type": trimmed["oper_type"],
        "amt": parse_amount(trimmed["amt"]),
        "oper_result": trimmed["oper_result"].eqNullSafe("SUCCESS").cast("int"),
        "terminal": trimmed["terminal"],
    }
    bad_time, bad_amount = [
        _is_unparseable(trimmed[name], typed[name]) for name in ("trans_date", "amt")
    ]
    reason = F.when(
        F.col("trans_date").startswith(FIELD_COUNT_ERROR_PREFIX), "bad_field_count"
    )
    reason = reason.when(
        bad_time, F.when(bad_amount, "bad_time_and_amount").otherwise("bad_time")
    )
    return ValidatedFeed(
        raw, TRANSACTION_FILE.names, typed, reason.when(bad_amount, "bad_amount")
    )


def validate_corrections(raw: DataFrame) -> ValidatedFeed:
    """Apply `validate_transactions` and also require the ID of the transaction being corrected."""
    validated = validate_transactions(raw)
    return replace(
        validated,
        reason=validated.reason.when(validated.typed["trans_id"].isNull(), "no_id"),
    )


def validate_blacklist(raw: DataFrame) -> ValidatedFeed:
    """Validate blacklist rows. Passport numbers are not trimmed, so a padded value counts as a different passport."""
    date_text = strip_time_suffix(F.col("entry_date"))
    typed = {
        "passport_num": null_if_empty(F.col("passport")),
        "entry_dt": parse_day(date_text),
    }
    return ValidatedFeed(
        raw,
        BLACKLIST_FILE.names,
        typed,
        F.when(_is_unparseable(date_text, typed["entry_dt"]), "bad_date"),
    )
