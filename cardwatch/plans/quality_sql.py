"""Plain SQL queries for the data quality audits and backtests."""

from cardwatch.analytics.backtests import SWEEP_MINUTES
from cardwatch.plans.alerts_sql import VERDICTS
from cardwatch.plans.common import REPORT_DAY
from cardwatch.plans.rules_sql import (
    CITY_HITS,
    CUSTOMER_VIEW,
    DOCUMENT_HITS,
    GUESSING_HITS,
    ACTIVE_VERSION_CONDITION,
    city_hits_sql,
    guessing_hits_sql,
)
from cardwatch.plans.terminals_sql import REPAIRED_HISTORY

MASTER_DATA_ISSUES = """
WITH cards AS (SELECT nullif(trim(card_num, ' '), '') AS card, account FROM bank_cards),
passports AS (SELECT nullif(trim(passport_num, ' '), '') AS passport, client_id FROM bank_clients)
SELECT 'card_without_account' AS issue, card AS key_value FROM cards ANTI JOIN bank_accounts USING (account)
UNION SELECT 'card_on_many_accounts', card FROM cards WHERE card IS NOT NULL
      GROUP BY 2 HAVING count(DISTINCT account) > 1
UNION SELECT 'account_without_client', account FROM bank_accounts ANTI JOIN bank_clients ON client = client_id
UNION SELECT 'conflicting_account', account FROM (SELECT DISTINCT * FROM bank_accounts) GROUP BY 2 HAVING count(*) > 1
UNION SELECT 'conflicting_client', client_id FROM (SELECT DISTINCT * FROM bank_clients) GROUP BY 2 HAVING count(*) > 1
UNION SELECT 'client_without_passport', client_id FROM passports WHERE passport IS NULL
UNION SELECT 'shared_passport', passport FROM passports WHERE passport IS NOT NULL
      GROUP BY 2 HAVING count(DISTINCT client_id) > 1
"""

UNSCREENED_OPERATIONS = f"""
SELECT trans_date::DATE AS day, count(*) AS ops, count(*) FILTER (NOT has_holder) AS no_holder_ops,
       count(*) FILTER (cities = 0) AS no_city_ops, count(*) FILTER (cities > 1) AS many_city_ops,
       coalesce(sum(amt) FILTER (NOT has_holder), 0) AS no_holder_amt
FROM (SELECT *, EXISTS (FROM ({CUSTOMER_VIEW}) v WHERE v.card_num = f.card_num) AS has_holder,
             (SELECT count(DISTINCT terminal_city) FROM terminal_history h WHERE {ACTIVE_VERSION_CONDITION}) AS cities
      FROM fact_transactions f)
GROUP BY ALL
"""

WINDOW_SWEEP = " UNION ALL ".join(
    f"""
    SELECT '{rule_name}' AS rule_name, {minutes} AS window_minutes, count(*) AS hits, count(DISTINCT card_num) AS cards
    FROM ({build_query(REPORT_DAY, minutes)})
    """
    for rule_name, build_query in [
        ("amount_guessing", guessing_hits_sql),
        ("different_cities", city_hits_sql),
    ]
    for minutes in SWEEP_MINUTES
)

HITS_FROM_CORRUPT_HISTORY = f"""
SELECT f.*, count(DISTINCT terminal_city) AS own_cities
FROM (({CITY_HITS}) EXCEPT ({city_hits_sql(REPORT_DAY, history=f"({REPAIRED_HISTORY})")})) f
JOIN terminal_history h ON {ACTIVE_VERSION_CONDITION} GROUP BY ALL
"""

PRECISION_AND_RECALL = f"""
WITH verdicts AS (FROM ({VERDICTS}) SEMI JOIN fact_transactions USING (trans_id)),
by_rule AS (
    SELECT 'amount_guessing' AS rule_name, trans_id FROM ({GUESSING_HITS})
    UNION SELECT 'different_cities', trans_id FROM ({CITY_HITS})
    UNION SELECT 'passport_contract', trans_id FROM ({DOCUMENT_HITS}))
SELECT rule_name, count(trans_id) AS flagged, count(verdict) AS reviewed, count(*) FILTER (verdict = 1) AS confirmed,
       confirmed / nullif(reviewed, 0) AS hit_precision,
       confirmed / (SELECT nullif(count(*), 0) FROM verdicts WHERE verdict = 1) AS hit_recall
FROM (SELECT unnest(['amount_guessing', 'different_cities', 'passport_contract', 'any']) AS rule_name)
LEFT JOIN (FROM by_rule UNION SELECT 'any', trans_id FROM by_rule) USING (rule_name)
LEFT JOIN verdicts USING (trans_id) GROUP BY rule_name
"""
