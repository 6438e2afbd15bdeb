"""Reference SQL for card activity and for graph analytics on cards and clients."""

from cardwatch.plans.alerts_sql import VERDICTS
from cardwatch.plans.rules_sql import ACTIVE_VERSION_CONDITION

OPERATIONS_WITH_CITY = f"""
SELECT *, (SELECT first(terminal_city ORDER BY effective_from DESC, terminal_city DESC)
           FROM terminal_history h WHERE {ACTIVE_VERSION_CONDITION}) AS terminal_city
FROM fact_transactions f
"""

CARD_VELOCITY = """
SELECT *, lag(trans_date) OVER (PARTITION BY card_num ORDER BY trans_date) AS previous_dt
FROM (SELECT DISTINCT card_num, trans_date, count(*) OVER last_20m AS ops_20m,
             count(*) FILTER (oper_result = 0) OVER last_20m AS rejected_20m,
             count(DISTINCT terminal) OVER last_1h AS terminals_1h, count(*) OVER last_24h AS ops_24h,
             coalesce(sum(amt) FILTER (oper_result = 1) OVER last_24h, 0) AS success_amt_24h
      FROM fact_transactions WHERE card_num IS NOT NULL AND trans_date IS NOT NULL
      WINDOW last_20m AS (PARTITION BY card_num ORDER BY trans_date RANGE INTERVAL 20 MINUTE PRECEDING),
             last_1h AS (PARTITION BY card_num ORDER BY trans_date RANGE INTERVAL 1 HOUR PRECEDING),
             last_24h AS (PARTITION BY card_num ORDER BY trans_date RANGE INTERVAL 24 HOUR PRECEDING))
"""

CITY_TRANSITIONS = f"""
WITH sightings AS (
    SELECT DISTINCT card_num, trans_date, terminal_city FROM ({OPERATIONS_WITH_CITY})
    WHERE card_num IS NOT NULL AND terminal_city IS NOT NULL),
steps AS (
    SELECT card_num, lag(terminal_city) OVER card AS from_city, terminal_city AS to_city,
           date_sub('second', lag(trans_date) OVER card, trans_date) AS gap
    FROM sightings WINDOW card AS (PARTITION BY card_num ORDER BY trans_date, terminal_city))
SELECT from_city, to_city, count(*) AS moves, count(DISTINCT card_num) AS cards,
       count(*) FILTER (gap <= 3600) AS moves_within_hour,
       list(gap ORDER BY gap)[(count(*) + 1) // 2] AS median_gap_seconds
FROM steps WHERE from_city <> to_city GROUP BY 1, 2
"""

CITY_TURNOVER = f"""
SELECT (3 - grouping(day) - grouping(terminal_city) - grouping(oper_type))::INTEGER AS depth,
       day, terminal_city, oper_type,
       count(*) AS ops, count(*) FILTER (oper_result = 0) AS rejected_ops, count(DISTINCT card_num) AS cards,
       coalesce(sum(amt) FILTER (oper_result = 1), 0) AS success_amt
FROM (SELECT *, trans_date::DATE AS day FROM ({OPERATIONS_WITH_CITY})) GROUP BY ROLLUP (day, terminal_city, oper_type)
"""

# `reach` holds every pair of connected clients and the shortest path length between them.
_REACHABILITY_CTE = """
WITH RECURSIVE clients AS (
    SELECT client_id, nullif(trim(passport_num, ' '), '') AS passport_num, nullif(trim(phone, ' '), '') AS phone
    FROM bank_clients),
links AS (
    SELECT a.client_id, b.client_id AS other FROM clients a JOIN clients b USING (passport_num)
    UNION SELECT a.client_id, b.client_id FROM clients a JOIN clients b USING (phone)),
reach (origin, client_id, hops) USING KEY (origin, client_id) AS (
    SELECT DISTINCT client_id, client_id, 0 FROM clients
    UNION ALL
    SELECT DISTINCT r.origin, l.other, r.hops + 1 FROM reach r JOIN links l USING (client_id)
    ANTI JOIN recurring.reach known ON known.origin = r.origin AND known.client_id = l.other)
"""

CLIENT_GROUPS = f"{_REACHABILITY_CTE} SELECT client_id, min(origin) AS group_id, count(*) AS group_size FROM reach GROUP BY ALL"

DISTANCE_TO_BLACKLIST = f"""
{_REACHABILITY_CTE}
SELECT client_id, min(hops) AS hops, first(origin ORDER BY hops, origin) AS nearest_listed FROM reach
WHERE origin IN (SELECT client_id FROM clients JOIN passport_blacklist USING (passport_num)) GROUP BY client_id
"""

_RISK_ITERATIONS = ", ".join(f"""
    risk_{iteration + 1} AS (
        SELECT card_num, confirmed, 0.15 * confirmed + 0.85 * avg(terminal_risk) AS risk
        FROM (SELECT *, avg(risk) OVER (PARTITION BY terminal) AS terminal_risk
              FROM links JOIN risk_{iteration} USING (card_num))
        GROUP BY 1, 2)
    """ for iteration in range(10))
PROPAGATED_RISK = f"""
WITH links AS (SELECT DISTINCT card_num, terminal FROM fact_transactions WHERE terminal IS NOT NULL),
risk_0 AS (
    SELECT card_num, coalesce(max(verdict), 0) AS confirmed, confirmed::DOUBLE AS risk
    FROM fact_transactions LEFT JOIN ({VERDICTS}) USING (trans_id) GROUP BY card_num),
{_RISK_ITERATIONS}
FROM risk_10
"""
