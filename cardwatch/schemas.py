"""Schema definitions for the feeds, master data and warehouse tables."""

from datetime import date

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
DAY = DateType()
TIME = TimestampNTZType()
MONEY = DecimalType(38, 2)
INT = IntegerType()
LONG = LongType()

# Sentinel end date for open-ended records, such as a current terminal version or a passport with no expiry.
OPEN_END_DATE = date(2999, 12, 31)


def build_schema(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `bases` followed by `columns`."""
    base_fields = [field for base in bases for field in base.fields]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


TRANSACTION_FILE = build_schema(
    trans_id=TEXT,
    trans_date=TEXT,
    amt=TEXT,
    card_num=TEXT,
    oper_type=TEXT,
    oper_result=TEXT,
    terminal=TEXT,
)
BLACKLIST_FILE = build_schema(entry_date=TEXT, passport=TEXT)
TERMINAL_FILE = build_schema(
    terminal_id=TEXT, terminal_type=TEXT, terminal_city=TEXT, terminal_address=TEXT
)

OPERATION = build_schema(
    trans_id=TEXT,
    trans_date=TIME,
    card_num=TEXT,
    oper_type=TEXT,
    amt=MONEY,
    oper_result=INT,
    terminal=TEXT,
)
BLACKLIST_ENTRY = build_schema(passport_num=TEXT, entry_dt=DAY)
TERMINAL_VERSION = build_schema(
    TERMINAL_FILE, deleted_flg=INT, effective_from=DAY, effective_to=DAY
)
ALERT = build_schema(
    event_dt=TIME, passport=TEXT, fio=TEXT, phone=TEXT, event_type=TEXT
)
MART = build_schema(ALERT, report_dt=DAY)
LOAD_PLAN = build_schema(id=LONG, date_op=DAY)
CLIENT = build_schema(
    client_id=TEXT,
    last_name=TEXT,
    first_name=TEXT,
    patronymic=TEXT,
    passport_num=TEXT,
    passport_valid_to=DAY,
    phone=TEXT,
)

# Schemas of the bank extract, keyed by table name.
EXTRACT_SCHEMAS = {
    "transaction_feed": build_schema(TRANSACTION_FILE, feed_date=DAY),
    "blacklist_feed": build_schema(BLACKLIST_FILE, feed_date=DAY),
    "terminal_feed": build_schema(TERMINAL_FILE, feed_date=DAY),
    "fact_transactions": OPERATION,
    "passport_blacklist": BLACKLIST_ENTRY,
    "terminal_history": TERMINAL_VERSION,
    "bank_cards": build_schema(card_num=TEXT, account=TEXT),
    "bank_accounts": build_schema(account=TEXT, valid_to=DAY, client=TEXT),
    "bank_clients": CLIENT,
    "new_clients": build_schema(build_schema(registration_id=LONG), CLIENT),
    "case_reviews": build_schema(
        review_id=LONG, trans_id=TEXT, is_fraud=INT, reviewed_on=DAY
    ),
    "load_plan": LOAD_PLAN,
}
