"""A small random extract with many ties, nulls, duplicates and boundary values.

All data is synthetic, including the deliberately malformed feed text.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from cardwatch.schemas import OPEN_END_DATE

CARDS = [f"card {i}" for i in range(14)]
TERMINALS = [f"T{i}" for i in range(24)]
CITIES = ["Ёлкино", "Альск", "альск", "Ясный"]
PASSPORTS = [f"0000 {i:06d}" for i in range(40)]
WEEK = [date(2021, 3, day) for day in range(1, 8)]
BUSY_DAYS = [
    date(2021, 2, 1),
    date(2021, 2, 2),
    date(2021, 2, 15),
    date(2021, 2, 22),
    date(2021, 3, 1),
]
TIME_OFFSETS = [timedelta()] * 6 + [
    timedelta(seconds=1),
    timedelta(seconds=-1),
    timedelta(microseconds=1),
]
INVALID_TIMESTAMPS = [
    "2021-02-30 10:00:00",
    "2021-03-01T10:00:00",
    "2021-03-01 24:00:00",
    "2021-03-01 10:00:00\n",
    "\t",
]
EDGE_CASE_AMOUNTS = [
    "1,005",
    "-1.005",
    "+7",
    "1e3",
    "NaN",
    "1 000,00",
    ",5",
    "5,",
    "٣",
    "9" * 37,
    "0" * 40 + "1",
]
EDGE_CASE_DATES = [
    "2021-03-32",
    "01.03.2021",
    "2021-03-01 9:05",
    "2021-03-01\tno clock",
    " 00:00:00",
    " 2021-03-01",
]


class _RandomDataGenerator(random.Random):
    def or_null(self, value, null_probability=0.05):
        return None if self.random() < null_probability else value

    def dirty(self, text):
        return (
            text
            if self.random() < 0.85
            else self.choice([f" {text}  ", f"{text} ", f"\t{text}", "", "  ", None])
        )

    def with_repeats(self, rows):
        rows = rows + self.choices(rows, k=len(rows) // 10)
        self.shuffle(rows)
        return rows

    def day(self):
        return self.choice(BUSY_DAYS + WEEK) + timedelta(days=self.randint(-1, 1))

    def bursts(self, day, num_bursts):
        """Yield bursts of transaction attempts around midnight.

        Within a burst, amounts tend to decrease and usually only the last attempt succeeds.
        """
        for _ in range(num_bursts):
            card = self.choice(CARDS + CARDS[:1] * 4)
            operation_type = self.choice(["PAYMENT", "PAYMENT", "WITHDRAW"])
            timestamp = datetime(day.year, day.month, day.day) + timedelta(
                minutes=5 * self.randint(-30, 60)
            )
            amount = 9
            primary_terminal = self.choice(TERMINALS[:10])
            num_attempts = self.randint(1, 6)
            for attempt in range(num_attempts):
                timestamp += timedelta(minutes=self.choice([0, 0, 5, 5, 5, 10, 20]))
                amount -= self.choice([1, 1, 1, 1, 1, 0, -1])
                is_success = self.random() < (
                    0.9 if attempt == num_attempts - 1 else 0.1
                )
                terminal = (
                    primary_terminal if self.random() < 0.8 else self.choice(TERMINALS)
                )
                yield timestamp, card, operation_type, amount, int(is_success), terminal


def _generate_stored_transactions(rng):
    for day in BUSY_DAYS:
        for timestamp, card, operation_type, amount, result, terminal in rng.bursts(
            day, 45
        ):
            fields = [
                str(rng.randrange(2500)),
                timestamp + rng.choice(TIME_OFFSETS),
                card,
                operation_type,
                Decimal(amount),
            ]
            yield *[rng.or_null(field, 0.02) for field in fields], result, rng.or_null(
                terminal
            )


def _generate_feed_transactions(rng):
    for day in WEEK:
        for timestamp, card, operation_type, amount, result, terminal in rng.bursts(
            day, 12
        ):
            fields = [
                str(rng.randrange(2300, 3000)),
                (
                    rng.choice(INVALID_TIMESTAMPS)
                    if rng.random() < 0.07
                    else str(timestamp)
                ),
                (
                    rng.choice(EDGE_CASE_AMOUNTS)
                    if rng.random() < 0.12
                    else f"{amount},00"
                ),
                card,
                'a;"b"' * 5 if rng.random() < 0.02 else operation_type,
                "SUCCESS" if result else rng.choice(["REJECT", "success"]),
                terminal,
            ]
            feed_date = day + timedelta(days=rng.choice([0, 0, 0, 0, 0, 1, 2, -1]))
            yield *map(rng.dirty, fields), (
                WEEK[6] if feed_date == WEEK[5] else feed_date
            )


def _generate_terminal_attributes(rng, terminal):
    default_city = CITIES[TERMINALS.index(terminal) % 2]
    return (
        rng.choice(["POS"] * 9 + ["ATM"]),
        rng.choice([default_city] * 12 + CITIES),
        rng.choice(["street"] * 9 + ["lane"]),
    )


def _generate_terminal_history(rng):
    for terminal in TERMINALS[:-3]:
        for version in range(rng.choice([1, 1, 2, 3, 6])):
            effective_from = rng.day() if version else date(2020, 1, 1)
            effective_to = rng.choice([OPEN_END_DATE, rng.day()])
            fields = [
                rng.or_null(field, 0.08)
                for field in (terminal, *_generate_terminal_attributes(rng, terminal))
            ]
            yield *fields, int(rng.random() < 0.2), effective_from, effective_to


def _generate_clients(rng):
    for i in range(60):
        client_id = str(i % 8) if i < 10 else str(rng.randrange(8, 55))
        names = [
            rng.dirty(f"{part}{client_id}") for part in ("Фамилия", "Имя", "Отчество")
        ]
        passport = PASSPORTS[i % 6] if i < 10 else rng.choice(PASSPORTS)
        valid_to = rng.choice([None, None, rng.day()])
        yield client_id, *names, (
            None if client_id == "1" else rng.dirty(passport)
        ), valid_to, rng.dirty(f"+0 {rng.randrange(70)}")


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = _RandomDataGenerator(seed)
    transactions = list(_generate_stored_transactions(rng))
    tables = {
        "fact_transactions": transactions,
        "transaction_feed": list(_generate_feed_transactions(rng)),
        "terminal_history": list(_generate_terminal_history(rng)),
        "terminal_feed": [
            (
                *map(
                    rng.dirty, (terminal, *_generate_terminal_attributes(rng, terminal))
                ),
                day,
            )
            for day in WEEK[:3] + WEEK[4:]
            for terminal in rng.sample(TERMINALS, 19) + rng.sample(TERMINALS, 2)
        ],
        "passport_blacklist": [
            (rng.dirty(rng.choice(PASSPORTS[:3])), rng.or_null(rng.day()))
            for _ in range(14)
        ],
        "blacklist_feed": [
            (
                rng.dirty(
                    rng.choice(
                        [str(entry_date), f"{entry_date} 00:00:00"] * 12
                        + EDGE_CASE_DATES
                    )
                ),
                rng.dirty(passport),
                day,
            )
            for day in [date(2021, 2, 28), *WEEK[:4], *WEEK[5:]]
            for passport, entry_date in zip(
                rng.choices(PASSPORTS[:9], k=9), rng.choices(WEEK[:3], k=9), strict=True
            )
        ],
        "bank_cards": [
            (rng.choice([card, f" {card} "]), rng.dirty(f"A{rng.randrange(10)}"))
            for card in CARDS + CARDS[:4]
        ],
        "bank_accounts": [
            (
                f"A{i % 9}",
                rng.choice([None, OPEN_END_DATE, rng.day()]),
                rng.dirty(str(i % 7)),
            )
            for i in range(12)
        ],
        "bank_clients": list(_generate_clients(rng)),
    }
    reviewed_ids = [row[0] for row in rng.choices(transactions, k=150)] + ["unknown"]
    return {name: rng.with_repeats(rows) for name, rows in tables.items()} | {
        "case_reviews": [
            (i, trans_id, rng.choice([0] * 6 + [1, None, 2]), WEEK[0])
            for i, trans_id in enumerate(reviewed_ids)
        ],
        "load_plan": list(
            zip(rng.sample(range(-2000, 5000), 8), WEEK + WEEK[:1], strict=True)
        ),
    }
