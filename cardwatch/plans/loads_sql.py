"""Plain SQL queries for the transaction and blacklist loads and their audits."""

from cardwatch.analytics.feed_audits import LENGTH_LIMITS
from cardwatch.plans.rules_sql import OPERATION_COLUMNS

# Raw transaction rows with their parsed values (`typed`) and validation error (`reason`, NULL if valid).
VALIDATED_TRANSACTIONS = r"""
SELECT * EXCLUDE (time_text, amount_text, parsed_time, parsed_amount),
       {'trans_id': nullif(trim(trans_id, ' '), ''), 'trans_date': parsed_time,
        'card_num': nullif(trim(card_num, ' '), ''), 'oper_type': nullif(trim(oper_type, ' '), ''),
        'amt': parsed_amount, 'oper_result': coalesce(trim(oper_result, ' ') = 'SUCCESS', false)::INTEGER,
        'terminal': nullif(trim(terminal, ' '), '')} AS typed,
       'bad_' || nullif(concat_ws('_and_', if(time_text <> '' AND parsed_time IS NULL, 'time', NULL),
                                  if(amount_text <> '' AND parsed_amount IS NULL, 'amount', NULL)), '') AS reason
FROM (SELECT *, trim(trans_date, ' ') AS time_text, trim(amt, ' ') AS amount_text,
             if(regexp_full_match(time_text, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d') AND time_text > '0001',
                TRY_CAST(time_text AS TIMESTAMP), NULL) AS parsed_time,
             if(regexp_full_match(amount_text, '[+-]?\d+([.,]\d+)?'),
                TRY_CAST(replace(amount_text, ',', '.') AS DECIMAL(38, 2)), NULL) AS parsed_amount
      FROM transaction_feed)
"""
VALID_TRANSACTIONS = (
    f"SELECT typed.*, feed_date FROM ({VALIDATED_TRANSACTIONS}) WHERE reason IS NULL"
)
QUARANTINED_TRANSACTIONS = (
    f"SELECT * EXCLUDE (typed) FROM ({VALIDATED_TRANSACTIONS}) WHERE reason IS NOT NULL"
)

VALID_BLACKLIST_ENTRIES = r"""
SELECT nullif(passport, '') AS passport_num, TRY_CAST(day_text AS DATE) AS entry_dt, feed_date
FROM (SELECT *, nullif(regexp_replace(entry_date, '(?s)[ \t\n\v\f\r].{8}$', ''), '') AS day_text FROM blacklist_feed)
WHERE day_text IS NULL
   OR (regexp_full_match(day_text, '\d{4}-\d\d-\d\d') AND TRY_CAST(day_text AS DATE) >= DATE '0001-01-01')
"""


def _new_rows_sql(source_sql: str, target_table: str, join_key: str) -> str:
    return f"""
    WITH good AS ({source_sql})
    SELECT g.* FROM good g ANTI JOIN {target_table} s ON s.{join_key} = g.{join_key}
    ANTI JOIN good e ON e.{join_key} = g.{join_key} AND e.feed_date < g.feed_date
    """


APPENDED_TRANSACTIONS = _new_rows_sql(
    VALID_TRANSACTIONS, "fact_transactions", "trans_id"
)
APPENDED_BLACKLIST_ENTRIES = _new_rows_sql(
    VALID_BLACKLIST_ENTRIES, "passport_blacklist", "passport_num"
)

FEED_LENGTHS = " UNION ALL ".join(f"""
    SELECT '{feed.name}' AS feed, feed_date, '{column}' AS column_name, count(size) AS filled_values,
           count(*) FILTER (size > {limit}) AS too_long, max(size)::INTEGER AS max_length
    FROM (SELECT feed_date, nullif(length({column if column == "passport" else f"trim({column}, ' ')"}), 0) AS size
          FROM {feed.name})
    GROUP BY feed_date
    """ for feed, limits in LENGTH_LIMITS.items() for column, limit in limits.items())

LOAD_TOTALS = f"""
WITH files AS (
    SELECT feed_date, count(*) AS read_rows, count(reason) AS bad_rows FROM ({VALIDATED_TRANSACTIONS}) GROUP BY ALL)
SELECT files.*, read_rows - bad_rows - count(a.feed_date) AS known_rows, count(a.feed_date) AS appended_rows,
       count(a.feed_date) - count(a.trans_id) AS null_id_rows, coalesce(sum(a.amt), 0) AS appended_amt
FROM files LEFT JOIN ({APPENDED_TRANSACTIONS}) a ON a.feed_date = files.feed_date GROUP BY 1, 2, 3
"""

REDELIVERY_CONFLICTS = f"""
WITH kept AS (SELECT *, NULL::DATE AS feed_date FROM fact_transactions UNION ALL ({APPENDED_TRANSACTIONS})),
skipped AS (
    SELECT DISTINCT g.*, k.feed_date AS kept_from FROM ({VALID_TRANSACTIONS}) g JOIN kept k USING (trans_id)
    WHERE k.feed_date IS DISTINCT FROM g.feed_date)
SELECT * FROM skipped s WHERE NOT EXISTS (
    FROM kept k WHERE k.trans_id = s.trans_id
    AND (k.trans_date, k.card_num, k.oper_type, k.amt, k.oper_result, k.terminal)
        IS NOT DISTINCT FROM (s.trans_date, s.card_num, s.oper_type, s.amt, s.oper_result, s.terminal))
"""

ARRIVAL_DELAYS = f"""
SELECT feed_date, (feed_date - trans_date::DATE)::INTEGER AS delay_days, count(*) AS ops,
       count(DISTINCT card_num) AS cards, count(*) / sum(count(*)) OVER (PARTITION BY feed_date) AS share_of_file
FROM ({APPENDED_TRANSACTIONS}) GROUP BY 1, 2
"""

BLACKLIST_DISCONTINUITIES = f"""
WITH files AS (
    SELECT feed_date, lag(feed_date) OVER (PARTITION BY date_trunc('month', feed_date) ORDER BY feed_date) AS previous
    FROM (SELECT DISTINCT feed_date FROM blacklist_feed) QUALIFY previous IS NOT NULL),
entries AS (
    SELECT feed_date AS listed_in, passport_num AS passport, min(entry_dt) AS listed_on
    FROM ({VALID_BLACKLIST_ENTRIES}) WHERE passport_num IS NOT NULL GROUP BY ALL),
newer AS (FROM files JOIN entries ON listed_in = feed_date),
older AS (FROM files JOIN entries ON listed_in = previous)
SELECT feed_date, passport,
       CASE WHEN newer.listed_in IS NULL THEN 'dropped'
            WHEN older.listed_in IS NULL THEN if(newer.listed_on <= previous, 'backdated', NULL)
            WHEN newer.listed_on IS DISTINCT FROM older.listed_on THEN 'redated' END AS issue,
       older.listed_on AS previous_dt, newer.listed_on AS entry_dt
FROM newer FULL JOIN older USING (feed_date, previous, passport) WHERE issue IS NOT NULL
"""

DEDUPLICATED_TRANSACTIONS = f"""
SELECT *, count(*) OVER (PARTITION BY trans_id) AS copies FROM fact_transactions WHERE trans_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY trans_id ORDER BY {OPERATION_COLUMNS}) = 1
UNION ALL
SELECT *, count(*) FROM fact_transactions WHERE trans_id IS NULL GROUP BY ALL
"""

MERGED_CORRECTIONS = f"""
WITH winners AS (
    FROM ({VALID_TRANSACTIONS}) WHERE trans_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY trans_id ORDER BY feed_date DESC, trans_date DESC, card_num DESC,
                               oper_type DESC, amt DESC, oper_result DESC, terminal DESC) = 1)
SELECT w.*, CASE WHEN count(f.trans_id) = 0 THEN 'inserted'
                 WHEN count(*) = 1 AND bool_and(
                     (f.trans_date, f.card_num, f.oper_type, f.amt, f.oper_result, f.terminal)
                     IS NOT DISTINCT FROM (w.trans_date, w.card_num, w.oper_type, w.amt, w.oper_result, w.terminal))
                 THEN 'unchanged' ELSE 'updated' END AS action
FROM winners w LEFT JOIN fact_transactions f ON f.trans_id = w.trans_id GROUP BY ALL
"""
