"""Boundary tests for the fraud rules. Each case uses a separate card named after its scenario."""

from collections import defaultdict
from datetime import date, timedelta

import pytest

from cardwatch.rules import labels
from cardwatch.rules.cities import city_hits
from cardwatch.rules.documents import document_hits, hits_since_blacklisting
from cardwatch.rules.guessing import guessing_hits, long_chains
from cardwatch.rules.holders import cardholders
from cardwatch.rules.report import RuleSettings, Screening
from cardwatch.schemas import OPEN_END_DATE
from tests.support import (
    DAY,
    parse_timestamp,
    to_multiset,
    march,
    make_transaction,
    table,
    version,
)

PREVIOUS_DAY = date(2021, 2, 28)
HISTORY = [
    version("north", "North"),
    version("south", "South"),
    version("nameless", None),
    version("buried", "South", deleted=1),
    version("moved", "South", last=PREVIOUS_DAY),
    version("moved", "North", first=DAY),
    version("damaged", "North"),
    version("damaged", "South"),
]

# Each case lists attempts as (time, amount, result), then the expected hit times.
AMOUNT_GUESSING_CASES = {
    "exactly twenty minutes": (
        [("10:00", 3, 0), ("10:10", 2, 0), ("10:20", 1, 1)],
        ["10:20"],
    ),
    "a microsecond too slow": (
        [("09:59:59.999999", 3, 0), ("10:10", 2, 0), ("10:20", 1, 1)],
        [],
    ),
    "equal amounts": ([("10:00", 3, 0), ("10:01", 3, 0), ("10:02", 1, 1)], []),
    "null amount": ([("10:00", 3, 0), ("10:01", None, 0), ("10:02", 1, 1)], []),
    "success in between": ([("10:00", 3, 0), ("10:01", 2, 1), ("10:02", 1, 1)], []),
    "never succeeds": ([("10:00", 3, 0), ("10:01", 2, 0), ("10:02", 1, 0)], []),
    "long chain": (
        [(f"10:0{step}", 9 - step, 0) for step in range(4)] + [("10:05", 1, 1)],
        ["10:05"],
    ),
    "repeated middle": (
        [("10:00", 3, 0), ("10:01", 2, 0), ("10:01", 2, 0), ("10:02", 1, 1)],
        [],
    ),
    "repeated ends": (
        [("10:00", 3, 0)] * 2 + [("10:01", 2, 0)] + [("10:02", 1, 1)] * 2,
        ["10:02"],
    ),
    "across midnight": (
        [
            (f"{PREVIOUS_DAY} 23:50", 3, 0),
            (f"{PREVIOUS_DAY} 23:55", 2, 0),
            ("00:05", 1, 1),
        ],
        ["00:05"],
    ),
    "on the lower bound": (
        [
            (f"{PREVIOUS_DAY} 23:30", 3, 0),
            (f"{PREVIOUS_DAY} 23:35", 2, 0),
            (f"{PREVIOUS_DAY} 23:40", 1, 1),
        ],
        [],
    ),
    "from before the lower bound": (
        [
            (f"{PREVIOUS_DAY} 23:21", 3, 0),
            (f"{PREVIOUS_DAY} 23:35", 2, 0),
            (f"{PREVIOUS_DAY} 23:41", 1, 1),
        ],
        [f"{PREVIOUS_DAY} 23:41"],
    ),
    "into the hour that summer time skips": (
        [
            ("2021-03-14 01:50", 3, 0),
            ("2021-03-14 01:55", 2, 0),
            ("2021-03-14 02:05", 1, 1),
        ],
        ["2021-03-14 02:05"],
    ),
}

# Each case lists transactions as (time, terminal), then the expected hit times.
CITY_CASES = {
    "exactly an hour": ([("10:00", "north"), ("11:00", "south")], ["11:00"]),
    "a microsecond too slow": ([("10:00", "north"), ("11:00:00.000001", "south")], []),
    "simultaneous": ([("10:00", "north"), ("10:00", "south")], ["10:00", "10:00"]),
    "stays on": (
        [
            ("10:00", "north"),
            ("10:30", "south"),
            ("10:59", "south"),
            ("11:01", "south"),
        ],
        ["10:30", "10:59"],
    ),
    "null city": ([("10:00", "north"), ("10:01", "nameless")], []),
    "tombstone": ([("10:00", "north"), ("10:01", "buried")], []),
    "unknown terminal amid a conflict": (
        [("10:00", "north"), ("10:01", "south"), ("10:01", "unknown")],
        ["10:01"],
    ),
    "terminal moved at midnight": (
        [(f"{PREVIOUS_DAY} 23:30", "moved"), ("00:10", "moved")],
        ["00:10"],
    ),
    "two cities at once": ([("10:00", "damaged")], ["10:00"]),
    "partner on the lower bound": (
        [(f"{PREVIOUS_DAY} 23:00", "north"), (f"{PREVIOUS_DAY} 23:30", "south")],
        [],
    ),
}


def group_times_by_card(hits_df):
    times_by_card = defaultdict(list)
    for hit in hits_df.orderBy("trans_date").collect():
        times_by_card[hit.card_num].append(hit.trans_date)
    return times_by_card


def create_holders_df(spark, holders):
    """Build a cardholders DataFrame from (card name, passport, passport expiry date, contract end date) tuples."""
    return cardholders(
        table(spark, "bank_cards", [(name, name) for name, *_ in holders]),
        table(
            spark,
            "bank_accounts",
            [(name, contract_end, name) for name, _, _, contract_end in holders],
        ),
        table(
            spark,
            "bank_clients",
            [
                (name, name, "F", "P", passport, passport_expiry, "+0")
                for name, passport, passport_expiry, _ in holders
            ],
        ),
    )


@pytest.fixture(scope="module")
def attempts(spark):
    rows = [
        make_transaction(*attempt, card=case)
        for case, (attempts, _) in AMOUNT_GUESSING_CASES.items()
        for attempt in attempts
    ]
    return table(spark, "fact_transactions", rows)


@pytest.fixture(scope="module")
def guessed(attempts):
    return group_times_by_card(guessing_hits(attempts, DAY))


@pytest.fixture(scope="module")
def conflicts(spark):
    rows = [
        make_transaction(time, card=case, terminal=terminal)
        for case, (transactions, _) in CITY_CASES.items()
        for time, terminal in transactions
    ]
    transactions_df = table(spark, "fact_transactions", rows)
    history_df = table(spark, "terminal_history", HISTORY)
    return group_times_by_card(city_hits(transactions_df, history_df, DAY))


@pytest.mark.parametrize("case", AMOUNT_GUESSING_CASES)
def test_amount_guessing(guessed, case):
    assert guessed[case] == [
        parse_timestamp(time) for time in AMOUNT_GUESSING_CASES[case][1]
    ]


@pytest.mark.parametrize("case", CITY_CASES)
def test_different_cities(conflicts, case):
    assert conflicts[case] == [parse_timestamp(time) for time in CITY_CASES[case][1]]


def test_other_operation_types_do_not_interrupt_guessing_chain(spark):
    rows = [
        make_transaction("10:00", 3, 0),
        make_transaction("10:01", kind="WITHDRAW"),
        make_transaction("10:02", 2, 0),
        make_transaction("10:03", 1),
    ]
    assert to_multiset(
        guessing_hits(table(spark, "fact_transactions", rows), DAY)
    ) == to_multiset(rows[-1:])


def test_rejection_count_is_configurable(attempts):
    assert list(group_times_by_card(guessing_hits(attempts, DAY, rejections=4))) == [
        "long chain"
    ]
    with pytest.raises(ValueError, match="at least one rejection"):
        guessing_hits(attempts, DAY, rejections=0)


def test_chain_length_is_limited_only_by_time_window(spark):
    start = parse_timestamp("10:30")
    rows = [
        make_transaction(
            str(start + timedelta(seconds=step)), 5000 - step, int(step == 1500)
        )
        for step in range(1501)
    ]
    (chain,) = long_chains(table(spark, "fact_transactions", rows)).collect()
    assert (chain.chain_length, chain.first_dt, chain.first_amt, chain.amt) == (
        1201,
        parse_timestamp("10:35"),
        4700,
        3500,
    )


def test_master_tables_join_on_untrimmed_keys_and_output_is_trimmed(spark):
    holders_df = cardholders(
        table(
            spark, "bank_cards", [(" kept ", "A "), ("dropped", "A"), ("orphan", None)]
        ),
        table(spark, "bank_accounts", [("A ", None, "1")]),
        table(
            spark,
            "bank_clients",
            [("1", " Last ", "First", None, " 0000 000001", None, "   ")],
        ),
    )
    assert to_multiset(holders_df) == to_multiset(
        [("kept", "A", None, "1", "0000 000001", OPEN_END_DATE, "Last First ", None)]
    )


def test_passport_and_contract_rules_apply_in_precedence_order(spark):
    holders = [
        ("everything wrong", "listed today", PREVIOUS_DAY, PREVIOUS_DAY),
        ("both ended", "clean", PREVIOUS_DAY, PREVIOUS_DAY),
        ("contract ended", None, None, PREVIOUS_DAY),
        ("last valid day", "clean", DAY, DAY),
        ("no dates", "clean", None, None),
        ("listed yesterday", "listed yesterday", None, None),
        ("listed with padding", "padded", None, None),
    ]
    rows = [
        make_transaction(time, card=name)
        for name, *_ in holders
        for time in ("00:00", "12:00")
    ]
    blacklist_df = table(
        spark,
        "passport_blacklist",
        [("listed today", DAY), ("listed yesterday", PREVIOUS_DAY), ("padded ", DAY)],
    )
    inputs = (
        table(spark, "fact_transactions", rows),
        create_holders_df(spark, holders),
        blacklist_df,
        DAY,
    )

    assert to_multiset(
        document_hits(*inputs).select("card_num", "trans_date", "event_type")
    ) == to_multiset(
        [
            ("everything wrong", parse_timestamp("12:00"), labels.BLOCKED_PASSPORT),
            ("both ended", parse_timestamp("12:00"), labels.EXPIRED_PASSPORT),
            ("contract ended", parse_timestamp("12:00"), labels.ENDED_CONTRACT),
        ]
    )
    blacklist_hits_df = hits_since_blacklisting(*inputs).select(
        "card_num", "days_listed"
    )
    assert to_multiset(blacklist_hits_df) == to_multiset(
        [("everything wrong", 0), ("listed yesterday", 1)]
    )


def test_earliest_stage_suppresses_later_alerts_across_cards_unless_passport_is_null(
    spark,
):
    holders = [
        ("guesser", "shared", PREVIOUS_DAY, None),
        ("second card", "shared", PREVIOUS_DAY, None),
        ("anonymous", None, PREVIOUS_DAY, None),
    ]
    chain = [
        ("10:00", 3, 0, "south"),
        ("10:00", 2, 0, "south"),
        ("10:02", 1, 1, "north"),
    ]
    rows = [make_transaction("10:02", card="second card")] + [
        make_transaction(
            time, amount, result, card, terminal=terminal, trans_id=str(step)
        )
        for card in ("guesser", "anonymous")
        for step, (time, amount, result, terminal) in enumerate(chain)
    ]
    screening = Screening(
        table(spark, "fact_transactions", rows),
        table(spark, "terminal_history", HISTORY),
        table(spark, "passport_blacklist", []),
        create_holders_df(spark, holders),
        DAY,
    )
    later_stages = [labels.DIFFERENT_CITIES, labels.EXPIRED_PASSPORT]

    alerts_at_success = [
        (alert.passport, alert.event_type)
        for alert in screening.alerts().collect()
        if alert.event_dt == parse_timestamp("10:02")
    ]
    assert to_multiset(alerts_at_success) == to_multiset(
        [
            ("shared", labels.AMOUNT_GUESSING),
            (None, labels.AMOUNT_GUESSING),
            *[(None, label) for label in later_stages],
        ]
    )
    assert to_multiset(screening.suppressed()) == to_multiset(
        [
            (parse_timestamp("10:02"), "shared", label, labels.AMOUNT_GUESSING)
            for label in later_stages
        ]
    )


@pytest.mark.parametrize(
    ("settings", "alerted_days"),
    [
        (RuleSettings(), [2]),
        (RuleSettings(stay_blocked=True), [1, 2, 3]),
        (RuleSettings(stay_blocked=True, one_day_only=True), [1]),
    ],
)
def test_settings_control_blacklist_duration_and_report_date_range(
    spark, settings, alerted_days
):
    screening = Screening(
        table(
            spark,
            "fact_transactions",
            map(make_transaction, ["23:59:59", "2021-03-02 00:00", "2021-03-03 12:00"]),
        ),
        table(spark, "terminal_history", HISTORY),
        table(
            spark,
            "passport_blacklist",
            [("listed", PREVIOUS_DAY), ("listed", march(2)), ("listed", None)],
        ),
        create_holders_df(spark, [("card", "listed", None, None)]),
        DAY,
        settings,
    )
    assert (
        sorted(alert.event_dt.day for alert in screening.alerts().collect())
        == alerted_days
    )


def test_wider_windows_require_more_lookback_days():
    assert RuleSettings().first_day_needed(march(5)) == march(4)
    assert RuleSettings(guessing_window=timedelta(hours=13)).first_day_needed(
        march(5)
    ) == march(3)
