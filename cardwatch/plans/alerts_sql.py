"""Reference SQL for the alert and investigation queries."""

from cardwatch.analytics.alerts import COUNT_COLUMNS
from cardwatch.plans.common import LOAD_DAY
from cardwatch.plans.daily_sql import FRAUD_REPORT
from cardwatch.plans.loads_sql import APPENDED_BLACKLIST_ENTRIES
from cardwatch.plans.rules_sql import (
    CITY_HITS,
    CUSTOMER_VIEW,
    DOCUMENT_HITS,
    GUESSING_HITS,
    ACTIVE_VERSION_CONDITION,
    OPERATION_ORDER,
)

VERDICTS = """
SELECT trans_id, arg_max(is_fraud, review_id) AS verdict FROM case_reviews WHERE is_fraud IN (0, 1) GROUP BY ALL
"""
FLAGGED_OPERATIONS = f"""
({GUESSING_HITS}) UNION ({CITY_HITS})
UNION FROM fact_transactions SEMI JOIN ({DOCUMENT_HITS}) USING (card_num, trans_date)
"""

DAILY_SUMMARY = f"""
SELECT day, event_type, count(*) AS alerts, count(DISTINCT passport) AS passports,
       count(DISTINCT passport) FILTER (day = first_day) AS new_passports,
       count(*) / sum(count(*)) OVER (PARTITION BY day) AS share_of_day
FROM (SELECT *, event_dt::DATE AS day, min(event_dt::DATE) OVER (PARTITION BY passport) AS first_day
      FROM ({FRAUD_REPORT}))
GROUP BY day, event_type
"""

_COUNTS_BY_TYPE = ", ".join(
    f"count(DISTINCT event_dt) FILTER (event_type = '{label}') AS {name}"
    for name, label in COUNT_COLUMNS.items()
)
PERSON_PROFILES = f"""
SELECT passport, first(fio ORDER BY event_dt DESC, fio DESC, phone DESC) AS fio,
       first(phone ORDER BY event_dt DESC, fio DESC, phone DESC) AS phone, {_COUNTS_BY_TYPE},
       min(event_dt) AS first_event_dt, max(event_dt) AS last_event_dt
FROM ({FRAUD_REPORT}) WHERE passport IS NOT NULL GROUP BY passport
"""

ALERT_CASES = f"""
WITH paused AS (
    SELECT *, coalesce(event_dt > lag(event_dt) OVER person + INTERVAL 24 HOUR, true) AS opens
    FROM ({FRAUD_REPORT}) WHERE passport IS NOT NULL WINDOW person AS (PARTITION BY passport ORDER BY event_dt))
SELECT passport, case_no, min(event_dt) AS opened_dt, max(event_dt) AS last_dt, count(*) AS alerts,
       count(DISTINCT event_type) AS event_types
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY passport ORDER BY event_dt) AS case_no FROM paused)
GROUP BY ALL
"""

HITS_IN_CONTEXT = f"""
WITH marked AS (
    SELECT * EXCLUDE (flag), bool_or(flag) AS is_hit
    FROM (SELECT *, false AS flag FROM fact_transactions UNION ALL SELECT *, true FROM ({FLAGGED_OPERATIONS}))
    WHERE card_num IS NOT NULL AND trans_date IS NOT NULL GROUP BY ALL)
SELECT * EXCLUDE (is_hit), lag(amt, 1, 0) OVER card AS prev1_amt, lag(oper_result, 1, 1) OVER card AS prev1_result,
       lag(amt, 2, 0) OVER card AS prev2_amt, lag(oper_result, 2, 1) OVER card AS prev2_result,
       lead(oper_result, 1, 2) OVER card AS next_result
FROM marked WINDOW card AS (PARTITION BY card_num ORDER BY {OPERATION_ORDER}) QUALIFY is_hit
"""

SPEND_AFTER_FIRST_HIT = f"""
SELECT h.card_num, first_hit_dt, count(f.card_num) AS later_ops, coalesce(sum(amt), 0) AS later_amt,
       count(*) FILTER (trans_date::DATE = first_hit_dt::DATE) AS same_day_ops,
       coalesce(sum(amt) FILTER (trans_date::DATE = first_hit_dt::DATE), 0) AS same_day_amt
FROM (SELECT card_num, min(trans_date) AS first_hit_dt FROM ({FLAGGED_OPERATIONS}) GROUP BY ALL) h
LEFT JOIN (SELECT DISTINCT * FROM fact_transactions WHERE oper_result = 1) f
    ON f.card_num = h.card_num AND f.trans_date > h.first_hit_dt
GROUP BY 1, 2
"""

RISKIEST_TERMINALS = f"""
WITH located AS (
    SELECT DISTINCT f.*, h.terminal_city
    FROM (SELECT *, false AS is_hit FROM fact_transactions
          UNION SELECT *, true FROM (({GUESSING_HITS}) UNION ({CITY_HITS}))) f
    JOIN terminal_history h ON {ACTIVE_VERSION_CONDITION} WHERE h.terminal_city IS NOT NULL),
counted AS (
    SELECT terminal_city, terminal, count(*) FILTER (NOT is_hit) AS ops, count(*) FILTER (is_hit) AS hits
    FROM located GROUP BY ALL HAVING hits > 0)
SELECT terminal_city,
       row_number() OVER (PARTITION BY terminal_city ORDER BY hits DESC, ops, terminal)::INTEGER AS place,
       terminal, ops, hits, hits / ops AS hit_rate
FROM counted QUALIFY place <= 5
"""

ACTIVITY_BEFORE_BLACKLISTING = f"""
WITH cards AS (
    SELECT DISTINCT passport_num AS passport, entry_dt, card_num
    FROM (SELECT passport_num, min(entry_dt) AS entry_dt FROM ({APPENDED_BLACKLIST_ENTRIES}) GROUP BY ALL)
    JOIN ({CUSTOMER_VIEW}) USING (passport_num) WHERE entry_dt IS NOT NULL AND card_num IS NOT NULL)
SELECT passport, entry_dt, count(DISTINCT c.card_num) AS cards, count(f.card_num) AS ops,
       coalesce(sum(amt) FILTER (oper_result = 1), 0) AS success_amt, max(trans_date) AS last_op_dt
FROM cards c LEFT JOIN (SELECT DISTINCT * FROM fact_transactions) f
    ON f.card_num = c.card_num AND f.trans_date::DATE BETWEEN entry_dt - 30 AND entry_dt - 1
GROUP BY ALL
"""

EXPIRING_DOCUMENTS = f"""
WITH holders AS ({CUSTOMER_VIEW}),
documents AS (
    SELECT card_num, client, 'passport' AS document, passport_valid_to AS last_valid_day FROM holders
    UNION SELECT card_num, client, 'contract', valid_to FROM holders)
SELECT documents.*, (last_valid_day - DATE '{LOAD_DAY}')::INTEGER AS days_left,
       count(*) AS ops, max(trans_date) AS last_op_dt
FROM documents JOIN fact_transactions USING (card_num) WHERE days_left BETWEEN 0 AND 30 GROUP BY ALL
"""

POINTS_OF_COMPROMISE = f"""
WITH timed AS (FROM fact_transactions WHERE card_num IS NOT NULL AND trans_date IS NOT NULL),
onsets AS (
    SELECT card_num, min(trans_date) AS onset
    FROM timed JOIN ({VERDICTS}) USING (trans_id) WHERE verdict = 1 GROUP BY ALL)
SELECT terminal, count(DISTINCT card_num) AS cards,
       count(DISTINCT card_num) FILTER (trans_date < onset AND trans_date >= onset - INTERVAL 168 HOUR) AS victims,
       victims / cards AS victim_share
FROM timed LEFT JOIN onsets USING (card_num) WHERE terminal IS NOT NULL GROUP BY terminal HAVING victims >= 2
"""
