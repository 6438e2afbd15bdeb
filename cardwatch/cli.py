"""The command line: run the daily job, or any ready-made query, against a bank extract."""

import argparse
import inspect
import logging
import signal
import sys
from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from cardwatch.plans import (
    activity,
    alerts,
    daily,
    estimates,
    loads,
    quality,
    rules,
    streams,
    terminals,
)
from cardwatch.rules.holders import read_holders
from cardwatch.rules.report import DEFAULT_SETTINGS, RuleSettings
from cardwatch.session import build_session
from cardwatch.sources.export import export_alerts
from cardwatch.sources.extract import Extract
from cardwatch.sources.feeds import FeedTables, Inbox
from cardwatch.sources.files import Location
from cardwatch.warehouse.daily import DailyJob
from cardwatch.warehouse.mart import append_report, backfill_alerts
from cardwatch.warehouse.schedule import LoadPlan, get_planned_days
from cardwatch.warehouse.store import Warehouse


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the `cardwatch.plans` functions whose first parameters are `(spark, data_dir)`, keyed by name."""
    modules = (
        daily,
        loads,
        terminals,
        rules,
        alerts,
        quality,
        activity,
        streams,
        estimates,
    )
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def _build_job(spark: SparkSession, args: argparse.Namespace) -> DailyJob:
    extract = Extract(spark, args.data)
    warehouse = Warehouse(Location(spark, args.warehouse)).create(
        opening=extract if args.take_over else None
    )
    source = (
        Inbox(Location(spark, args.inbox), args.line_breaks)
        if args.inbox
        else FeedTables(extract)
    )
    settings = RuleSettings(
        args.guessing_minutes,
        args.guessing_rejections,
        args.city_minutes,
        args.stay_blocked,
        args.one_day_only,
    )
    return DailyJob(
        warehouse, source, read_holders(extract), settings, args.legacy_terminals
    )


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """load one business date, report fraud and export the mart"""
    _build_job(spark, args).run(args.date)


def _catch_up(spark: SparkSession, args: argparse.Namespace) -> None:
    """run the unfinished ones of several business dates in order"""
    _build_job(spark, args).catch_up(
        args.dates or get_planned_days(Extract(spark, args.data)["load_plan"])
    )


def _run_rehearsal(spark: SparkSession, args: argparse.Namespace) -> None:
    """run the next date of the cyclic rehearsal plan"""
    job = _build_job(spark, args)
    plan = LoadPlan(job.warehouse)
    if args.from_start:
        plan.reset()
    plan.advance()
    job.run(plan.next_day())


def _run_report(spark: SparkSession, args: argparse.Namespace) -> None:
    """screen the warehouse from a date onwards and add to the mart, without loading"""
    job = _build_job(spark, args)
    append_report(job.warehouse, job.holders, args.date, job.settings)


def _run_recovery(spark: SparkSession, args: argparse.Namespace) -> None:
    """add the alerts that the runs since a date missed through late rows or missing files"""
    job = _build_job(spark, args)
    print(
        f"recovered {backfill_alerts(job.warehouse, job.holders, args.since, job.settings).count()} alerts"
    )


def _run_export(spark: SparkSession, args: argparse.Namespace) -> None:
    """export the whole mart as text in event time order"""
    warehouse = Warehouse(Location(spark, args.warehouse))
    print(export_alerts(warehouse.mart.read(), warehouse.exports).path)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """run a ready-made query; `query --help` lists them"""
    query = discover_queries()[args.name]
    query_parameters = inspect.signature(query).parameters
    date_parameter = next(
        (name for name in ("day", "cutoff", "month") if name in query_parameters),
        "date",
    )
    options = {
        name: value
        for name, value in [(date_parameter, args.date), ("out_dir", args.out_dir)]
        if value
    }
    if unknown := sorted(options.keys() - query_parameters.keys()):
        sys.exit(f"{args.name} takes no {' and no '.join(unknown)}")
    result = query(spark, args.data, **options)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=False)


def _parse_minutes(text: str) -> timedelta:
    return timedelta(minutes=int(text))


def _build_job_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--data",
        required=True,
        help="the extract: master tables and, without --inbox, feed tables",
    )
    parser.add_argument(
        "--warehouse",
        required=True,
        help="the warehouse folder; absent tables are created",
    )
    parser.add_argument(
        "--take-over",
        action="store_true",
        help="start absent tables with the extract's stored rows",
    )
    parser.add_argument(
        "--inbox", help="a folder of daily .txt and .xlsx files to take the feeds from"
    )
    parser.add_argument(
        "--line-breaks",
        action="store_true",
        help="quoted values in .txt files may span lines",
    )
    parser.add_argument(
        "--guessing-minutes",
        type=_parse_minutes,
        default=DEFAULT_SETTINGS.guessing_window,
    )
    parser.add_argument(
        "--guessing-rejections", type=int, default=DEFAULT_SETTINGS.guessing_rejections
    )
    parser.add_argument(
        "--city-minutes", type=_parse_minutes, default=DEFAULT_SETTINGS.city_window
    )
    parser.add_argument(
        "--stay-blocked",
        action="store_true",
        help="alert on listed passports on later days too",
    )
    parser.add_argument(
        "--one-day-only",
        action="store_true",
        help="don't report on days after the business date",
    )
    parser.add_argument(
        "--legacy-terminals",
        action="store_true",
        help="merge terminals as the old warehouse does",
    )
    return parser


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse command-line arguments. Call `args.action(spark, args)` on the result to run the command."""
    parser = argparse.ArgumentParser(prog="cardwatch", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    job_parser = _build_job_parser()

    def add_command(
        name: str, action: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        return subparser

    parse_date = date.fromisoformat
    add_command("run", _run, job_parser).add_argument(
        "--date", type=parse_date, help="default: yesterday"
    )
    add_command("catch-up", _catch_up, job_parser).add_argument(
        "--dates", type=parse_date, nargs="+", help="default: the load plan"
    )
    add_command("rehearse", _run_rehearsal, job_parser).add_argument(
        "--from-start", action="store_true", help="reset the plan first"
    )
    add_command("report", _run_report, job_parser).add_argument(
        "--date", type=parse_date, required=True
    )
    add_command("recover", _run_recovery, job_parser).add_argument(
        "--since", type=parse_date, required=True
    )
    add_command("export", _run_export).add_argument("--warehouse", required=True)

    query_parser = add_command("query", _run_query)
    queries = discover_queries()
    query_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    query_parser.epilog = "\n".join(
        f"{name}: {function.__doc__.splitlines()[0]}"
        for name, function in queries.items()
    )
    query_parser.add_argument("name", choices=queries, metavar="NAME")
    query_parser.add_argument("--data", required=True, help="the extract")
    query_parser.add_argument(
        "--date",
        type=parse_date,
        help="the business date, cutoff or month, for queries that take one",
    )
    query_parser.add_argument(
        "--out-dir",
        help="where a query that writes tables keeps them, and resumes from",
    )
    query_parser.add_argument(
        "--save",
        help="write the result here as Parquet instead of showing its first rows",
    )
    return parser.parse_args(argv)


def main(argv: Sequence[str] | None = None) -> None:
    args = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cardwatch").setLevel(logging.INFO)
    # Convert SIGTERM to SystemExit so the run still cleans up its staging directories.
    signal.signal(signal.SIGTERM, lambda signum, _: sys.exit(128 + signum))
    args.action(build_session(), args)
