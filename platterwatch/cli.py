"""Predict hard-disk failures from daily SMART logs."""

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from platterwatch.jobs.disk_store import DiskStore
from platterwatch.jobs.end_to_end import predict_failures
from platterwatch.jobs.replacements import WorkOrders, compute_daily_budgets
from platterwatch.jobs.scoring import AlertLog, ScoringJob
from platterwatch.jobs.training import TrainingJob
from platterwatch.models.boosting import Boosting
from platterwatch.models.members import Ensemble, load_members
from platterwatch.models.pipeline import build_scoring_pipeline
from platterwatch.models.training import GRID
from platterwatch.plans.catalog import get_all_queries
from platterwatch.settings import (
    DEFAULT_HOLIDAYS,
    SCORING_DAYS,
    TRAINING_WINDOWS,
    DayRange,
    Windows,
    get_required_periods,
)
from platterwatch.sources.csv_files import FileNames, SiteFolders
from platterwatch.sources.exports import AlertExport
from platterwatch.sources.fleet import CsvFleet, Fleet, ParquetFleet, load_full_history
from platterwatch.sources.scratch import transient_scratch
from platterwatch.streaming import feeds
from platterwatch.streaming.daily import DailyAlerts, vote_with
from platterwatch.streaming.episodes import AlertEpisodes
from platterwatch.streaming.outcomes import AlertOutcomes
from platterwatch.streaming.retraining import Retrainer
from platterwatch.streaming.silence import DiskPresenceTracker, InactiveDiskMonitor

_NAME_FIELDS = dataclasses.fields(FileNames)


def _build_file_names(args: argparse.Namespace) -> FileNames:
    return FileNames(*(getattr(args, f"{field.name}_name") for field in _NAME_FIELDS))


def _open_fleet(spark: SparkSession, args: argparse.Namespace) -> Fleet:
    if args.csv:
        return CsvFleet(
            SiteFolders(spark, args.csv, _build_file_names(args)), args.holidays
        )
    return ParquetFleet(spark, args.data)


def _get_training_windows(args: argparse.Namespace) -> Windows:
    return dict(enumerate(args.window)) if args.window else TRAINING_WINDOWS


def _build_param_grid(args: argparse.Namespace) -> list[Boosting]:
    return [
        dataclasses.replace(params, bins=args.bins) for params in args.setting or GRID
    ]


def _days(args: argparse.Namespace) -> DayRange:
    return DayRange(args.first_day, args.last_day)


def _load_ensemble(
    spark: SparkSession, fleet: Fleet, args: argparse.Namespace
) -> Ensemble:
    if args.trees:
        return load_members(spark.read.parquet(args.trees), args.voters)
    return TrainingJob(spark, fleet, args.state).models.load(args.voters)


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stage, train, score and export in one go."""
    predict_failures(
        spark,
        _open_fleet(spark, args),
        args.state,
        args.export,
        _get_training_windows(args),
        _days(args),
        grid=_build_param_grid(args),
        positives_only=args.positives_only,
        train=not args.skip_training,
        voters=args.voters,
    )


def stage(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store the labelled training months that are still missing."""
    fleet = _open_fleet(spark, args)
    months = TrainingJob(spark, fleet, args.state).months
    months.stage(fleet, get_required_periods(_get_training_windows(args)))
    if args.relabel:
        months.relabel(fleet.fault_log).groupBy("period", "change").count().show()


def train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train and save the ensemble."""
    job = TrainingJob(spark, _open_fleet(spark, args), args.state)
    job.train(_get_training_windows(args), _build_param_grid(args), args.positives_only)


def score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score a day or a range of days and export its alerts."""
    fleet = _open_fleet(spark, args)
    days = _days(args)
    job = ScoringJob(spark, fleet, args.state)
    votes = job.score(days, _load_ensemble(spark, fleet, args))
    AlertExport(spark, args.export).replace(job.alerts.read(days))
    if args.replace_one_in:
        budgets = compute_daily_budgets(votes, days, args.replace_one_in)
        WorkOrders(spark, f"{args.state}/work_orders").plan(job.alerts.read(), budgets)


def package(spark: SparkSession, args: argparse.Namespace) -> None:
    """Save the members and all else that scoring needs as one pyspark.ml pipeline."""
    fleet = _open_fleet(spark, args)
    ensemble = _load_ensemble(spark, fleet, args)
    build_scoring_pipeline(ensemble, _days(args), fleet.first_use, fleet.holidays).save(
        args.out
    )


def reconcile(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score past days again with their late rows, and store which alerts would change."""
    fleet = _open_fleet(spark, args)
    job = ScoringJob(spark, fleet, args.state)
    job.reconcile(_days(args), _load_ensemble(spark, fleet, args)).groupBy(
        "change"
    ).count().show()


def watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score daily files as they arrive, and keep the exported alerts current."""
    fleet = _open_fleet(spark, args)
    if args.train_on:
        vote_fn = Retrainer(
            spark, args.state, fleet, args.train_on, _build_param_grid(args)
        ).vote
    else:
        vote_fn = vote_with(_load_ensemble(spark, fleet, args))
    export = AlertExport(spark, args.export) if args.export else None
    job = DailyAlerts(
        spark, args.state, _days(args), fleet, vote_fn, args.wait_days, export
    )
    if args.csv:
        feed = feeds.daily_csv_feed(
            SiteFolders(spark, args.landing, _build_file_names(args))
        )
    else:
        feed = feeds.daily_log_feed(spark, args.landing)
    job.start(feed, args.every).awaitTermination()


def listen(spark: SparkSession, args: argparse.Namespace) -> None:
    """Raise an alarm for each disk that drops out of the daily files, and show the open ones."""
    job = InactiveDiskMonitor(spark, f"{args.state}/silent_disks")
    if args.sites:
        folders = SiteFolders(spark, args.landing, FileNames(daily=args.daily_name))
        tracker = DiskPresenceTracker(spark, f"{args.state}/roll_call", folders.names)
        tracker.catch_up(feeds.daily_line_feed(folders))
        if args.every:
            tracker.start(feeds.daily_line_feed(folders), args.every)
        presence_stream = tracker.stream()
    else:
        presence_stream = feeds.daily_log_stream(spark, args.landing)
    spark.streams.resetTerminated()
    job.start(presence_stream, args.every)
    spark.streams.awaitAnyTermination()
    job.read().filter("cleared_on is null").show(truncate=False)


def follow(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the new alerts into episodes, and confirm or expire them by the new fault reports."""
    landing_dir = f"{args.state}/alert_feed"
    AlertLog(spark, f"{args.state}/alerts").hand_over(landing_dir)
    alerts = feeds.alert_stream(spark, landing_dir, args.sites)
    AlertEpisodes(spark, f"{args.state}/episodes").catch_up(alerts)
    outcomes = AlertOutcomes(spark, f"{args.state}/outcomes")
    reports = feeds.dated_report_stream(spark, args.reports, args.sites)
    outcomes.catch_up(alerts, reports, args.through)
    outcomes.read().groupBy("outcome").count().show()


def store(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add all logs, or one day's files, to the history that is stored by disk."""
    fleet = _open_fleet(spark, args)
    logs = (
        fleet.daily_rows(DayRange(args.day, args.day))
        if args.day
        else load_full_history(fleet)
    )
    disk_store = DiskStore(spark, f"{args.state}/disks", args.buckets)
    disk_store.add(logs, fleet.first_use)
    if args.compact:
        disk_store.compact()


def history(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the latest stored readings of one disk."""
    readings = DiskStore(spark, f"{args.state}/disks").history(*args.disk)
    readings.orderBy("dt", ascending=False).show(truncate=False)


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query."""
    result = get_all_queries()[args.name](spark, args.data)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(truncate=False)


def numbers(text: str) -> list[int]:
    return [int(number) for number in text.split(",")]


def setting(text: str) -> Boosting:
    learning_rate, max_trees, max_leaves = text.split(",")
    return Boosting(float(learning_rate), int(max_trees), int(max_leaves))


def _add_fleet_options(parser: argparse.ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--data", help="folder of the fleet's Parquet tables")
    source_group.add_argument(
        "--csv", help="folder under which the fleet's CSV files lie"
    )
    csv_group = parser.add_argument_group("with --csv")
    for field in _NAME_FIELDS:
        option = f"--{field.name.replace('_', '-')}-name"
        csv_group.add_argument(option, default=field.default, metavar=field.default)
    csv_group.add_argument(
        "--holidays",
        nargs="*",
        type=date.fromisoformat,
        default=DEFAULT_HOLIDAYS,
        metavar="DATE",
    )


def _add_scoring_options(parser: argparse.ArgumentParser) -> None:
    for option, day in (
        ("--first-day", SCORING_DAYS.first),
        ("--last-day", SCORING_DAYS.last),
    ):
        parser.add_argument(
            option, type=date.fromisoformat, default=day, metavar=str(day)
        )
    parser.add_argument(
        "--voters", type=numbers, metavar="0,1,..", help="default: all members"
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="platterwatch", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    fleet_commands = (run, stage, train, score, reconcile, watch, package, store)
    parsers = {}
    for command in (*fleet_commands, history, listen, follow, query):
        parsers[command] = subparsers.add_parser(
            command.__name__,
            help=command.__doc__,
            description=command.__doc__,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        parsers[command].set_defaults(command=command)

    for command in fleet_commands:
        _add_fleet_options(parsers[command])
    for command in (*fleet_commands, history, listen, follow):
        parsers[command].add_argument(
            "--state", required=True, help="folder of all that is kept"
        )
    for command in (run, score, reconcile, watch, package):
        _add_scoring_options(parsers[command])
    for command in (run, stage, train):
        parsers[command].add_argument(
            "--window",
            type=numbers,
            action="append",
            metavar="yyyyMM,..",
            help="repeatable",
        )
    for command in (run, train, watch):
        parsers[command].add_argument(
            "--setting", type=setting, action="append", metavar="RATE,TREES,LEAVES"
        )
        parsers[command].add_argument(
            "--bins", type=int, default=Boosting.bins, help="per input"
        )
    for command in (run, train):
        parsers[command].add_argument(
            "--positives-only", type=numbers, default=(), metavar="yyyyMM,.."
        )
    for command in (run, score):
        parsers[command].add_argument(
            "--export", required=True, help="folder for the alert files"
        )
    for command in (score, reconcile, watch, package):
        parsers[command].add_argument(
            "--trees", help="a table of trees, instead of the saved members"
        )
    for command in (watch, listen):
        parsers[command].add_argument(
            "--landing", required=True, help="where the daily files arrive"
        )
        parsers[command].add_argument(
            "--every", help="such as '10 minutes'; default: catch up and end"
        )

    parsers[run].add_argument(
        "--skip-training", action="store_true", help="use the saved members"
    )
    parsers[stage].add_argument(
        "--relabel", action="store_true", help="also update the stored months"
    )
    parsers[score].add_argument(
        "--replace-one-in", type=int, metavar="DISKS", help="order replacements"
    )
    parsers[package].add_argument(
        "--out", required=True, help="new folder for the pipeline"
    )
    parsers[watch].add_argument("--export", help="folder for the alert files")
    parsers[watch].add_argument(
        "--wait-days", type=int, default=0, help="for sites that deliver late"
    )
    date_kwargs = {"type": date.fromisoformat, "metavar": "DATE"}
    parsers[watch].add_argument(
        "--train-on", nargs="+", help="days on which to retrain", **date_kwargs
    )
    parsers[store].add_argument("--day", help="default: all logs", **date_kwargs)
    parsers[store].add_argument(
        "--buckets", type=int, help="fixed when the store is first written"
    )
    parsers[store].add_argument(
        "--compact", action="store_true", help="merge all additions afterwards"
    )
    parsers[history].add_argument(
        "disk", nargs="+", help="manufacturer, model, serial and any site"
    )
    parsers[listen].add_argument(
        "--sites", action="store_true", help="the sites' CSV files land there"
    )
    parsers[listen].add_argument(
        "--daily-name", default=FileNames.daily, metavar=FileNames.daily
    )
    parsers[follow].add_argument(
        "--reports", required=True, help="where the fault reports arrive"
    )
    parsers[follow].add_argument(
        "--through", help="all alerts and reports up to it are in", **date_kwargs
    )
    parsers[follow].add_argument(
        "--sites", action="store_true", help="alerts and reports name a site"
    )

    queries = get_all_queries()
    parsers[query].add_argument("name", choices=queries, metavar="name")
    parsers[query].add_argument(
        "--data", required=True, help="folder of the fleet's Parquet tables"
    )
    parsers[query].add_argument(
        "--out", help="new Parquet folder; default: show the first rows"
    )
    parsers[query].epilog = "\n".join(
        f"{name}\n    {inspect.getdoc(query_fn).splitlines()[0]}"
        for name, query_fn in queries.items()
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("platterwatch").setLevel(logging.INFO)
    spark = (
        SparkSession.builder.appName("platterwatch")
        .config("spark.ui.enabled", False)
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", True)
        .getOrCreate()
    )
    if args.command is query:
        query(spark, args)
    else:
        with transient_scratch(spark):
            args.command(spark, args)
