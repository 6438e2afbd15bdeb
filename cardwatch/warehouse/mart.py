"""Incremental loads of fraud reports into the alert mart.

Alerts are matched on event time and passport, regardless of type. Only a restatement changes existing alerts.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.functions.times import midnight
from cardwatch.operators.joins import anti_join
from cardwatch.operators.tasks import dealt_out
from cardwatch.rules.report import ALERT_KEY, DEFAULT_SETTINGS, RuleSettings, Screening
from cardwatch.schemas import MART
from cardwatch.sources.scratch import materialize
from cardwatch.sources.table import Table
from cardwatch.warehouse.recent import RecentRowsSnapshot
from cardwatch.warehouse.store import Warehouse


def append_report(
    warehouse: Warehouse,
    cardholders: DataFrame,
    day: date,
    settings: RuleSettings = DEFAULT_SETTINGS,
    copy_recent: bool = False,
    recent: RecentRowsSnapshot | None = None,
) -> None:
    """Run the fraud rules from `day` onwards and append the alerts that are not yet in the mart.

    Alerts with a null passport can't be matched against the mart. To avoid duplicating them on a
    restart, the commit is labelled with the date and the versions of the source tables.

    `copy_recent` materializes the relevant transactions first, so the rules don't each scan the
    whole fact table. This helps when they are a small fraction of it, as in a daily run. Pass a
    `recent` snapshot to share that remaining scan across multiple reports.
    """
    source_tables = warehouse.transactions, warehouse.terminals, warehouse.blacklist
    label = "_".join([str(day), *[f"v{table.version()}" for table in source_tables]])
    if label not in warehouse.mart.labels():
        warehouse.mart.append(
            _find_unreported_alerts(
                warehouse, cardholders, day, settings, copy_recent, recent
            ),
            label,
        )


def backfill_alerts(
    warehouse: Warehouse,
    cardholders: DataFrame,
    start_day: date,
    settings: RuleSettings = DEFAULT_SETTINGS,
    recent: RecentRowsSnapshot | None = None,
) -> DataFrame:
    """Append and return the alerts missed since `start_day` because of late-arriving rows or missing files.

    Alerts with a null passport are excluded, since there is no way to tell if they were already reported.
    See `append_report` for `recent`.
    """
    missed_alerts = _find_unreported_alerts(
        warehouse, cardholders, start_day, settings, copy_recent=True, recent=recent
    )
    backfilled_alerts = materialize(missed_alerts.filter(F.col("passport").isNotNull()))
    warehouse.mart.append(backfilled_alerts)
    return backfilled_alerts


def get_withdrawn_alerts_table(warehouse: Warehouse) -> Table:
    """Return the audit table of alerts removed from the mart by restatements."""
    return warehouse.side_table("withdrawn_alerts", MART)


def restate_report(
    warehouse: Warehouse,
    cardholders: DataFrame,
    day: date,
    settings: RuleSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Recompute and replace the alerts reported for `day` using current data, e.g. after corrections or a repair.

    Returns the distinct alerts of both reports with their `status`: 'kept', 'withdrawn' or 'added'. The
    mart is updated in one commit. Alerts from other reports are preserved and not reported again.
    """
    mart = warehouse.mart
    is_report_day = F.col("report_dt") == day
    old_alerts = mart.read().filter(is_report_day)
    other_alerts = mart.read().filter(~is_report_day)
    new_alerts = anti_join(
        _build_report(warehouse, cardholders, day, settings, copy_recent=False),
        other_alerts,
        ALERT_KEY,
    )
    status = F.when(F.min("status") == F.max("status"), F.min("status")).otherwise(
        "kept"
    )
    combined_alerts = old_alerts.withColumn("status", F.lit("withdrawn")).union(
        new_alerts.withColumn("status", F.lit("added"))
    )
    report_diff = materialize(
        combined_alerts.groupBy(*MART.names).agg(status.alias("status"))
    )
    get_withdrawn_alerts_table(warehouse).append(
        report_diff.filter("status = 'withdrawn'"), f"from_version_{mart.version()}"
    )
    mart.replace(
        other_alerts.union(report_diff.filter("status <> 'withdrawn'").drop("status"))
    )
    return report_diff


def _find_unreported_alerts(
    warehouse: Warehouse,
    cardholders: DataFrame,
    day: date,
    settings: RuleSettings,
    copy_recent: bool,
    recent: RecentRowsSnapshot | None = None,
) -> DataFrame:
    existing_alerts = warehouse.mart.read(
        days=F.col("day") >= settings.first_day_needed(day)
    )
    return anti_join(
        _build_report(warehouse, cardholders, day, settings, copy_recent, recent),
        existing_alerts,
        ALERT_KEY,
    )


def _build_report(
    warehouse: Warehouse,
    cardholders: DataFrame,
    day: date,
    settings: RuleSettings,
    copy_recent: bool,
    recent: RecentRowsSnapshot | None = None,
) -> DataFrame:
    first_day = settings.first_day_needed(day)
    fact_rows = (
        recent.since(first_day)
        if recent
        else warehouse.transactions.read(days=F.col("day") >= first_day)
    )
    transactions = fact_rows.drop("feed_date")
    if copy_recent:
        lookback_rows = transactions.filter(
            F.col("trans_date") > midnight(day, minus=settings.look_back)
        )
        transactions = materialize(dealt_out(lookback_rows))
    screening = Screening(
        transactions,
        warehouse.terminals.read(),
        warehouse.blacklist.read(),
        cardholders,
        day,
        settings,
    )
    return screening.alerts()
