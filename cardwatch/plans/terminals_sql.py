"""Plain SQL queries for the terminal history loads, views and audits."""

from datetime import date, timedelta

from cardwatch.plans.common import LOAD_DAY, MID_MONTH, REPORT_DAY
from cardwatch.plans.rules_sql import ACTIVE_VERSION_CONDITION

# SQL has no loops, so the daily statements are unrolled over this week.
LOAD_WEEK = [LOAD_DAY + timedelta(days=offset) for offset in range(7)]
ATTRIBUTES = "terminal_type, terminal_city, terminal_address"
# True if snapshot row `c` differs from current version `h`, ignoring changes to or from NULL.
ATTRIBUTES_CHANGED_CONDITION = """
(c.terminal_type <> h.terminal_type OR c.terminal_city <> h.terminal_city OR c.terminal_address <> h.terminal_address)
"""


def active_terminals_sql(day: date, history: str = "terminal_history") -> str:
    return f"""
    SELECT terminal_id, {ATTRIBUTES} FROM {history}
    WHERE deleted_flg = 0 AND effective_from <= DATE '{day}' AND DATE '{day}' <= effective_to
    """


def _snapshot_sql(day: date) -> str:
    return f"""
    SELECT nullif(trim(COLUMNS('terminal_.*'), ' '), '') AS '\\0' FROM terminal_feed WHERE feed_date = DATE '{day}'
    """


def _changes_cte(day: date, history: str) -> str:
    return f"""
    listed AS ({_snapshot_sql(day)}),
    cut AS (FROM listed WHERE terminal_id IS NOT NULL QUALIFY row_number() OVER (
        PARTITION BY terminal_id ORDER BY terminal_type DESC, terminal_city DESC, terminal_address DESC) = 1),
    live AS (FROM ({active_terminals_sql(day, history)}) WHERE terminal_id IS NOT NULL AND EXISTS (FROM listed)),
    changes AS (
        SELECT DISTINCT terminal_id,
               CASE WHEN h.terminal_id IS NULL THEN 'new' WHEN c.terminal_id IS NULL THEN 'deleted'
                    WHEN {ATTRIBUTES_CHANGED_CONDITION} THEN 'changed' END AS change_type
        FROM cut c FULL JOIN live h USING (terminal_id) WHERE change_type IS NOT NULL)
    """


def merged_history_sql(day: date, history: str = "terminal_history") -> str:
    return f"""
    WITH {_changes_cte(day, history)}
    SELECT h.* REPLACE (if(change_type IS NOT NULL AND DATE '{day}' BETWEEN effective_from AND effective_to,
                           DATE '{day}' - 1, effective_to) AS effective_to)
    FROM {history} h LEFT JOIN changes USING (terminal_id)
    UNION ALL SELECT *, 0, DATE '{day}', DATE '2999-12-31' FROM cut SEMI JOIN changes USING (terminal_id)
    UNION ALL SELECT *, 1, DATE '{day}', DATE '2999-12-31' FROM live ANTI JOIN cut USING (terminal_id)
    """


MERGED_HISTORY = merged_history_sql(LOAD_DAY)
TERMINALS_AFTER_LOAD = active_terminals_sql(LOAD_DAY, f"({MERGED_HISTORY})")
ACTIVE_TERMINALS = active_terminals_sql(MID_MONTH)

_HISTORY_BY_DAY_CTE = "WITH history_0 AS (FROM terminal_history)" + "".join(
    f", history_{i + 1} AS MATERIALIZED ({merged_history_sql(day, f'history_{i}')})"
    for i, day in enumerate(LOAD_WEEK)
)
BACKFILLED_HISTORY = f"{_HISTORY_BY_DAY_CTE} FROM history_{len(LOAD_WEEK)}"

CHURN_PER_SNAPSHOT = _HISTORY_BY_DAY_CTE + " UNION ALL ".join(f"""
    FROM (WITH {_changes_cte(day, f"history_{i}")}
          SELECT DATE '{day}' AS feed_date, (SELECT count(*) FROM cut) AS listed,
                 count(*) FILTER (change_type <> 'deleted') AS opened,
                 count(*) FILTER (change_type = 'deleted') AS deleted
          FROM changes HAVING EXISTS (FROM listed))
    SELECT *, deleted / nullif(listed + deleted, 0) AS deleted_share
    """ for i, day in enumerate(LOAD_WEEK))

LEGACY_MERGED_HISTORY = f"""
WITH cut AS ({_snapshot_sql(LOAD_DAY)}), live AS (FROM ({active_terminals_sql(LOAD_DAY)}) WHERE EXISTS (FROM cut)),
added AS (
    SELECT *, 0 AS deleted_flg, false AS closes FROM cut ANTI JOIN live USING (terminal_id)
    UNION ALL SELECT c.*, 0, true FROM cut c JOIN live h USING (terminal_id) WHERE {ATTRIBUTES_CHANGED_CONDITION}
    UNION ALL SELECT *, 1, true FROM live ANTI JOIN cut USING (terminal_id))
SELECT * REPLACE (if(terminal_id IN (SELECT terminal_id FROM added WHERE closes),
                     DATE '{LOAD_DAY}' - 1, effective_to) AS effective_to)
FROM terminal_history
UNION ALL SELECT * EXCLUDE (closes), DATE '{LOAD_DAY}', DATE '2999-12-31' FROM added
"""

SNAPSHOT_DIFF = f"""
WITH {_changes_cte(LOAD_DAY, "terminal_history")},
compared AS (
    SELECT terminal_id, bool_or(c.terminal_type IS DISTINCT FROM h.terminal_type) AS type_differs,
           bool_or(c.terminal_city IS DISTINCT FROM h.terminal_city) AS city_differs,
           bool_or(c.terminal_address IS DISTINCT FROM h.terminal_address) AS address_differs
    FROM cut c JOIN live h USING (terminal_id) GROUP BY ALL HAVING type_differs OR city_differs OR address_differs)
SELECT * REPLACE (coalesce(change_type, 'overlooked') AS change_type)
FROM changes FULL JOIN compared USING (terminal_id)
"""

TRANSACTIONS_WITH_TERMINAL = f"""
SELECT f.*, {ATTRIBUTES}, effective_from FROM fact_transactions f JOIN terminal_history h ON {ACTIVE_VERSION_CONDITION}
"""

# `versions` holds the valid history rows; `days` holds the dates on which a terminal's effective versions can change.
_BOUNDARY_DAYS_CTE = """
versions AS (FROM terminal_history WHERE terminal_id IS NOT NULL AND effective_from <= effective_to),
days AS (
    SELECT *, lead(day) OVER (PARTITION BY terminal_id ORDER BY day) - 1 AS last_day
    FROM (SELECT terminal_id, effective_from AS day FROM versions
          UNION SELECT terminal_id, effective_to + 1 FROM versions))
"""

HISTORY_ISSUES = f"""
WITH {_BOUNDARY_DAYS_CTE},
coverage AS (
    SELECT d.terminal_id, day, count(v.terminal_id) AS covering,
           count(DISTINCT terminal_city) FILTER (deleted_flg = 0) AS cities
    FROM days d LEFT JOIN versions v ON v.terminal_id = d.terminal_id AND day BETWEEN effective_from AND effective_to
    WHERE last_day IS NOT NULL GROUP BY ALL)
SELECT terminal_id, 'inverted' AS issue, min(effective_from) AS first_day FROM terminal_history
WHERE terminal_id IS NOT NULL AND effective_from > effective_to GROUP BY 1
UNION ALL SELECT terminal_id, 'overlap', min(day) FROM coverage WHERE covering > 1 GROUP BY 1
UNION ALL SELECT terminal_id, 'two_cities', min(day) FROM coverage WHERE cities > 1 GROUP BY 1
UNION ALL SELECT terminal_id, 'gap', min(day) FROM coverage WHERE covering = 0 GROUP BY 1
"""

REPAIRED_HISTORY = f"""
WITH {_BOUNDARY_DAYS_CTE},
winners AS (
    SELECT terminal_id, {ATTRIBUTES}, deleted_flg, day, last_day
    FROM days JOIN versions USING (terminal_id) WHERE day BETWEEN effective_from AND effective_to
    QUALIFY row_number() OVER (PARTITION BY terminal_id, day ORDER BY effective_from DESC, deleted_flg DESC,
                               terminal_type DESC, terminal_city DESC, terminal_address DESC) = 1),
runs AS (
    SELECT *, last_day - sum(last_day - day + 1) OVER (
        PARTITION BY terminal_id, {ATTRIBUTES}, deleted_flg ORDER BY day)::INTEGER AS run
    FROM winners)
SELECT terminal_id, {ATTRIBUTES}, deleted_flg, min(day) AS effective_from, max(last_day) AS effective_to
FROM runs GROUP BY terminal_id, {ATTRIBUTES}, deleted_flg, run
"""

FLEET_BY_DAY = f"""
WITH presence AS (
    SELECT DISTINCT terminal_id, terminal_city,
           unnest(generate_series(greatest(effective_from, DATE '{REPORT_DAY}' - 1),
                                  least(effective_to, last_day(DATE '{REPORT_DAY}')), INTERVAL 1 DAY))::DATE AS day
    FROM terminal_history WHERE deleted_flg = 0 AND terminal_id IS NOT NULL),
compared AS (
    SELECT terminal_id, terminal_city, day + shift AS day, bool_or(shift = 0) AS today, bool_or(shift = 1) AS day_before
    FROM (SELECT *, unnest([0, 1]) AS shift FROM presence) GROUP BY ALL)
SELECT day, terminal_city, count(*) FILTER (today) AS in_service, count(*) FILTER (today AND NOT day_before) AS arrived,
       count(*) FILTER (day_before AND NOT today) AS departed
FROM compared WHERE day BETWEEN DATE '{REPORT_DAY}' AND last_day(DATE '{REPORT_DAY}') GROUP BY ALL
"""
