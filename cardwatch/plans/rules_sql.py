"""Plain SQL queries for the fraud rules, using explicit self-joins and per-key windows for clarity over speed."""

from datetime import date

from cardwatch.plans.common import REPORT_DAY
from cardwatch.rules import labels

OPERATION_COLUMNS = (
    "trans_id, trans_date, card_num, oper_type, amt, oper_result, terminal"
)
OPERATION_ORDER = """
trans_date, trans_id NULLS FIRST, oper_type NULLS FIRST, amt NULLS FIRST, oper_result, terminal NULLS FIRST
"""
# Point-in-time join condition: matches transaction `f` to the versions `h` of its terminal active on its date.
ACTIVE_VERSION_CONDITION = """
f.terminal = h.terminal_id AND h.deleted_flg = 0 AND f.trans_date::DATE BETWEEN h.effective_from AND h.effective_to
"""

CUSTOMER_VIEW = """
SELECT nullif(trim(c.card_num, ' '), '') AS card_num,
       nullif(trim(a.account, ' '), '') AS account,
       a.valid_to,
       nullif(trim(a.client, ' '), '') AS client,
       nullif(trim(p.passport_num, ' '), '') AS passport_num,
       coalesce(p.passport_valid_to, DATE '2999-12-31') AS passport_valid_to,
       concat(trim(p.last_name, ' '), ' ', trim(p.first_name, ' '), ' ', trim(p.patronymic, ' ')) AS fio,
       nullif(trim(p.phone, ' '), '') AS phone
FROM bank_cards c JOIN bank_accounts a USING (account) JOIN bank_clients p ON p.client_id = a.client
"""


def document_hits_sql(
    day: date, facts: str = "fact_transactions", blacklist: str = "passport_blacklist"
) -> str:
    return f"""
    SELECT DISTINCT * FROM (
        SELECT f.trans_id, f.trans_date, f.card_num, v.passport_num AS passport, v.fio, v.phone,
               CASE WHEN EXISTS (FROM {blacklist} b
                                 WHERE b.passport_num = v.passport_num AND b.entry_dt = f.trans_date::DATE)
                        THEN '{labels.BLOCKED_PASSPORT}'
                    WHEN f.trans_date::DATE > v.passport_valid_to THEN '{labels.EXPIRED_PASSPORT}'
                    WHEN f.trans_date::DATE > v.valid_to THEN '{labels.ENDED_CONTRACT}'
               END AS event_type
        FROM {facts} f JOIN ({CUSTOMER_VIEW}) v USING (card_num)
        WHERE f.trans_date > TIMESTAMP '{day}')
    WHERE event_type IS NOT NULL
    """


def _located_operations_sql(day: date, minutes: int, facts: str, history: str) -> str:
    return f"""
    SELECT DISTINCT f.*, h.terminal_city AS city FROM {facts} f JOIN {history} h ON {ACTIVE_VERSION_CONDITION}
    WHERE h.terminal_city IS NOT NULL AND f.trans_date > TIMESTAMP '{day}' - INTERVAL {minutes} MINUTE
    """


def city_hits_sql(
    day: date,
    minutes: int = 60,
    facts: str = "fact_transactions",
    history: str = "terminal_history",
) -> str:
    return f"""
    WITH sightings AS ({_located_operations_sql(day, minutes, facts, history)})
    SELECT DISTINCT s.* EXCLUDE (city) FROM sightings s SEMI JOIN sightings o
        ON o.card_num = s.card_num AND o.city <> s.city
        AND o.trans_date BETWEEN s.trans_date - INTERVAL {minutes} MINUTE AND s.trans_date
    """


def _numbered_attempts_sql(facts: str) -> str:
    return f"""
    SELECT *, row_number() OVER (PARTITION BY card_num, oper_type ORDER BY {OPERATION_ORDER}) AS place
    FROM {facts} WHERE card_num IS NOT NULL AND oper_type IS NOT NULL AND trans_date IS NOT NULL
    """


def guessing_hits_sql(
    day: date, minutes: int = 20, facts: str = "fact_transactions"
) -> str:
    return f"""
    WITH attempts AS ({_numbered_attempts_sql(facts)})
    SELECT DISTINCT s.* EXCLUDE (place) FROM attempts s
    JOIN attempts b ON b.card_num = s.card_num AND b.oper_type = s.oper_type AND b.place = s.place - 1
    JOIN attempts a ON a.card_num = s.card_num AND a.oper_type = s.oper_type AND a.place = s.place - 2
    WHERE s.oper_result = 1 AND b.oper_result = 0 AND a.oper_result = 0 AND a.amt > b.amt AND b.amt > s.amt
      AND a.trans_date >= s.trans_date - INTERVAL {minutes} MINUTE
      AND s.trans_date > TIMESTAMP '{day}' - INTERVAL {minutes} MINUTE
    """


DOCUMENT_HITS = document_hits_sql(REPORT_DAY)
CITY_HITS = city_hits_sql(REPORT_DAY)
GUESSING_HITS = guessing_hits_sql(REPORT_DAY)

HITS_SINCE_BLACKLISTING = f"""
SELECT DISTINCT trans_id, trans_date, card_num, passport_num AS passport, listed_on,
       (trans_date::DATE - listed_on)::INTEGER AS days_listed
FROM fact_transactions JOIN ({CUSTOMER_VIEW}) USING (card_num)
JOIN (SELECT passport_num, min(entry_dt) AS listed_on FROM passport_blacklist GROUP BY ALL) USING (passport_num)
WHERE trans_date > TIMESTAMP '{REPORT_DAY}' AND listed_on <= trans_date::DATE
"""

CITY_CONFLICT_EVIDENCE = f"""
WITH sightings AS ({_located_operations_sql(REPORT_DAY, 60, "fact_transactions", "terminal_history")})
SELECT s.card_num, s.trans_date, s.city, o.city AS other_city, count(*) AS other_ops,
       max(o.trans_date) AS last_other_dt, date_sub('second', max(o.trans_date), s.trans_date) AS gap_seconds
FROM (SELECT DISTINCT card_num, trans_date, city FROM sightings) s JOIN sightings o
    ON o.card_num = s.card_num AND o.city <> s.city
    AND o.trans_date BETWEEN s.trans_date - INTERVAL 1 HOUR AND s.trans_date
GROUP BY 1, 2, 3, 4
"""

CROSS_CARD_HITS = f"""
WITH sightings AS (
    SELECT DISTINCT v.client, f.trans_id, f.trans_date, f.card_num, f.terminal, h.terminal_city AS city
    FROM fact_transactions f JOIN terminal_history h ON {ACTIVE_VERSION_CONDITION} JOIN ({CUSTOMER_VIEW}) v USING (card_num))
SELECT DISTINCT s.* EXCLUDE (city) FROM sightings s SEMI JOIN sightings o
    ON o.client = s.client AND o.card_num <> s.card_num AND o.city <> s.city
    AND o.trans_date BETWEEN s.trans_date - INTERVAL 1 HOUR AND s.trans_date
"""

LONG_GUESSING_CHAINS = f"""
WITH RECURSIVE attempts AS ({_numbered_attempts_sql("fact_transactions")}),
chains AS (
    SELECT trans_id, trans_date, card_num, oper_type, amt, place,
           1::BIGINT AS chain_length, trans_date AS first_dt, amt AS first_amt
    FROM attempts WHERE oper_result = 1
    UNION ALL
    SELECT c.trans_id, c.trans_date, c.card_num, c.oper_type, c.amt, c.place, c.chain_length + 1, a.trans_date, a.amt
    FROM chains c JOIN attempts a
        ON a.card_num = c.card_num AND a.oper_type = c.oper_type AND a.place = c.place - c.chain_length
    WHERE a.oper_result = 0 AND a.amt > c.first_amt AND a.trans_date >= c.trans_date - INTERVAL 20 MINUTE)
SELECT * EXCLUDE (place) FROM chains WHERE chain_length > 3
QUALIFY chain_length = max(chain_length) OVER (PARTITION BY card_num, oper_type, place)
"""

RECENT_ATTEMPT_COUNTS = f"""
SELECT trans_id, trans_date, card_num, oper_type, amt, count(*) OVER band AS band_ops,
       count(*) FILTER (oper_result = 0) OVER band AS band_rejected,
       max(amt) FILTER (oper_result = 0) OVER band AS max_rejected_amt
FROM fact_transactions WHERE card_num IS NOT NULL AND oper_type IS NOT NULL AND trans_date IS NOT NULL
WINDOW band AS (PARTITION BY card_num, oper_type ORDER BY trans_date RANGE INTERVAL 20 MINUTE PRECEDING)
QUALIFY oper_result = 1 AND trans_date > TIMESTAMP '{REPORT_DAY}' - INTERVAL 20 MINUTE
"""
