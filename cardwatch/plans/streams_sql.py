"""Plain SQL queries for the final results of streaming jobs that have no equivalent batch query."""

from cardwatch.plans.loads_sql import VALID_BLACKLIST_ENTRIES, VALID_TRANSACTIONS
from cardwatch.plans.rules_sql import CUSTOMER_VIEW, DOCUMENT_HITS

DOCUMENT_ALERTS = f"SELECT DISTINCT trans_date AS event_dt, passport, fio, phone, event_type FROM ({DOCUMENT_HITS})"

REJECTION_BURSTS = """
SELECT terminal, time_bucket(INTERVAL 10 MINUTE, trans_date) - to_minutes(earlier_by) AS period_start, count(*) AS ops,
       count(*) FILTER (oper_result = 0) AS rejected_ops, coalesce(sum(amt) FILTER (oper_result = 0), 0) AS rejected_amt
FROM (SELECT *, unnest([0, 10]) AS earlier_by
      FROM fact_transactions WHERE terminal IS NOT NULL AND trans_date IS NOT NULL)
GROUP BY ALL HAVING rejected_ops >= 3
"""

CARD_SESSIONS = """
WITH paused AS (
    SELECT *,
           trans_date > lag(trans_date) OVER (PARTITION BY card_num ORDER BY trans_date) + INTERVAL 20 MINUTE AS opens
    FROM fact_transactions WHERE card_num IS NOT NULL AND trans_date IS NOT NULL)
SELECT card_num, min(trans_date) AS first_dt, max(trans_date) AS last_dt, count(*) AS ops,
       count(*) FILTER (oper_result = 0) AS rejected_ops, coalesce(sum(amt) FILTER (oper_result = 1), 0) AS success_amt
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY card_num ORDER BY trans_date) AS session_no FROM paused)
GROUP BY card_num, session_no
"""

BLACKLIST_MATCHES = f"""
SELECT DISTINCT trans_id, trans_date, card_num, passport_num AS passport
FROM ({VALID_TRANSACTIONS}) JOIN ({CUSTOMER_VIEW}) USING (card_num) JOIN ({VALID_BLACKLIST_ENTRIES}) USING (passport_num)
WHERE entry_dt = trans_date::DATE
"""
