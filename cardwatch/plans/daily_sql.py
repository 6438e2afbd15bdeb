"""Reference SQL for the fraud report, the mart and the daily runs."""

from collections.abc import Sequence
from datetime import date

from cardwatch.plans.common import LOAD_DAY, MID_MONTH, REPORT_DAY
from cardwatch.plans.loads_sql import (
    VALID_BLACKLIST_ENTRIES,
    VALID_TRANSACTIONS,
    MERGED_CORRECTIONS,
)
from cardwatch.plans.rules_sql import (
    CUSTOMER_VIEW,
    city_hits_sql,
    document_hits_sql,
    guessing_hits_sql,
)
from cardwatch.plans.terminals_sql import (
    LOAD_WEEK,
    REPAIRED_HISTORY,
    merged_history_sql,
)
from cardwatch.rules import labels
from cardwatch.sources.feeds import FEEDS
from cardwatch.warehouse.schedule import DEFAULT_PLAN_DAYS

STORED_TABLES = ("fact_transactions", "passport_blacklist", "terminal_history")


def _candidates(day: date, tables: Sequence[str]) -> str:
    facts, blacklist, history = tables
    return f"""
    SELECT trans_date AS event_dt, passport_num AS passport, fio, phone, event_type, stage
    FROM (SELECT *, '{labels.AMOUNT_GUESSING}' AS event_type, 1 AS stage FROM ({guessing_hits_sql(day, facts=facts)})
          UNION ALL SELECT *, '{labels.DIFFERENT_CITIES}', 2 FROM ({city_hits_sql(day, facts=facts, history=history)}))
    JOIN ({CUSTOMER_VIEW}) USING (card_num)
    UNION SELECT trans_date, passport, fio, phone, event_type, 3 FROM ({document_hits_sql(day, facts, blacklist)})
    """


def report_sql(day: date, tables: Sequence[str] = STORED_TABLES) -> str:
    return f"""
    WITH candidates AS ({_candidates(day, tables)})
    SELECT c.* EXCLUDE (stage), DATE '{day}' AS report_dt FROM candidates c
    ANTI JOIN candidates e ON e.event_dt = c.event_dt AND e.passport = c.passport AND e.stage < c.stage
    """


def _table_names_after_runs(num_runs: int) -> list[str]:
    return [f"{name}_{num_runs}" for name in STORED_TABLES]


def _daily_runs_cte(days: Sequence[date], from_stored: bool = True) -> str:
    """Build a WITH clause in which the CTE `<table>_n` holds the table's state after n runs."""
    ctes = {
        name: f"FROM {table} WHERE {from_stored}"
        for name, table in zip(_table_names_after_runs(0), STORED_TABLES, strict=True)
    }
    ctes |= {
        "good_transactions": VALID_TRANSACTIONS,
        "good_listings": VALID_BLACKLIST_ENTRIES,
    }
    for run_idx, day in enumerate(days):
        facts, blacklist, history = _table_names_after_runs(run_idx)
        load_queries = [
            _append_new_rows_sql(
                facts,
                f"SELECT * EXCLUDE (feed_date) FROM good_transactions WHERE feed_date = '{day}'",
                "trans_id",
            ),
            _append_new_rows_sql(
                blacklist,
                f"SELECT * EXCLUDE (feed_date) FROM good_listings WHERE feed_date = '{day}'",
                "passport_num",
            ),
            merged_history_sql(day, history),
        ]
        ctes |= zip(_table_names_after_runs(run_idx + 1), load_queries, strict=True)
        alerts = report_sql(day, _table_names_after_runs(run_idx + 1))
        ctes[f"mart_{run_idx + 1}"] = (
            _append_new_rows_sql(f"mart_{run_idx}", alerts, "event_dt, passport")
            if run_idx
            else alerts
        )
    return "WITH " + ",\n".join(
        f"{name} AS MATERIALIZED ({sql})" for name, sql in ctes.items()
    )


def _append_new_rows_sql(table: str, source_sql: str, join_key: str) -> str:
    return f"FROM {table} UNION ALL FROM ({source_sql}) ANTI JOIN {table} USING ({join_key})"


FRAUD_REPORT = report_sql(REPORT_DAY)
ACCUMULATED_MART = f"WITH mart AS ({report_sql(MID_MONTH)}) {_append_new_rows_sql('mart', FRAUD_REPORT, 'event_dt, passport')}"

RESTATED_MART = f"""
WITH corrections AS MATERIALIZED (SELECT * EXCLUDE (feed_date, action) FROM ({MERGED_CORRECTIONS})),
corrected AS MATERIALIZED ({_append_new_rows_sql("corrections", "FROM fact_transactions", "trans_id")}),
repaired AS MATERIALIZED ({REPAIRED_HISTORY}),
stated AS MATERIALIZED ({FRAUD_REPORT}),
restated AS MATERIALIZED ({report_sql(REPORT_DAY, ("corrected", "passport_blacklist", "repaired"))})
SELECT *, 'kept' AS status FROM (FROM stated INTERSECT FROM restated)
UNION ALL SELECT *, 'withdrawn' FROM (FROM stated EXCEPT FROM restated)
UNION ALL SELECT *, 'added' FROM (FROM restated EXCEPT FROM stated)
"""

SUPPRESSED_ALERTS = f"""
WITH candidates AS ({_candidates(REPORT_DAY, STORED_TABLES)})
SELECT event_dt, passport, c.event_type, arg_min(e.event_type, e.stage) AS winning_type
FROM candidates c JOIN candidates e USING (event_dt, passport) WHERE e.stage < c.stage GROUP BY ALL
"""

MART_AFTER_ONE_RUN = f"{_daily_runs_cte([LOAD_DAY])} FROM mart_1"
MART_AFTER_COLD_START = f"{_daily_runs_cte(DEFAULT_PLAN_DAYS, from_stored=False)} FROM mart_{len(DEFAULT_PLAN_DAYS)}"
MART_AFTER_WEEK = f"{_daily_runs_cte(LOAD_WEEK)} FROM mart_{len(LOAD_WEEK)}"

RECOVERED_ALERTS = f"""
{_daily_runs_cte(LOAD_WEEK)}
FROM ({report_sql(LOAD_DAY, _table_names_after_runs(len(LOAD_WEEK)))}) ANTI JOIN mart_{len(LOAD_WEEK)} USING (event_dt, passport)
WHERE passport IS NOT NULL
"""

TOTALS_AFTER_ONE_RUN = _daily_runs_cte([LOAD_DAY]) + " UNION ALL ".join(
    f"""
    SELECT '{name}' AS table_name, count(*) AS row_count, count(DISTINCT {key}) AS distinct_keys,
           count(*) - count({key}) AS null_keys FROM {table}_1
    """
    for name, table, key in [
        ("transactions", "fact_transactions", "trans_id"),
        ("blacklist", "passport_blacklist", "passport_num"),
        ("terminals", "terminal_history", "terminal_id"),
        ("mart", "mart", "passport"),
    ]
)

INTAKE_LEDGER = " UNION ALL ".join(f"""
    SELECT strftime(date_op, '{feed.file_prefix}%d%m%Y{feed.file_suffix}') AS file_name, date_op AS feed_date,
           if(count(f.feed_date) > 0, 'processed', 'missing') AS status, count(f.feed_date) AS row_count,
           if(count(f.feed_date) > 0, if(date_op <= DATE '{DEFAULT_PLAN_DAYS[-1]}', 1, 2), NULL) AS taken_in_pass
    FROM (SELECT DISTINCT date_op FROM load_plan) LEFT JOIN {feed.name} f ON f.feed_date = date_op GROUP BY date_op
    """ for feed in FEEDS)

ROTATED_PLAN = f"""
SELECT *, strftime(date_op, '%d%m%Y') AS file_stamp, id = min(id) OVER () AS is_next
FROM (SELECT id, coalesce(lead(date_op) OVER (ORDER BY id), first(date_op) OVER (ORDER BY id)) AS date_op FROM load_plan
      UNION ALL
      SELECT range + 1, DATE '{DEFAULT_PLAN_DAYS[0]}' + range::INTEGER FROM range(3) WHERE NOT EXISTS (FROM load_plan))
"""
