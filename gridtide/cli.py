"""Load, check, score and report on electricity-grid time series with Spark."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gridtide.clock import TIME_ZONE_KEY, to_grid_time
from gridtide.feeds import DEFAULT_FEED_CATALOG
from gridtide.operators.calendar import get_previous_days, count_rows_per_day
from gridtide.operators.requests import find_requests_to_retry
from gridtide.plans.backfill import BACKFILL_DAYS, Backfill, Outcome
from gridtide.plans.loads import emissions_load, nightly_run, ratio_load
from gridtide.plans.views import VIEWS
from gridtide.queries import all_queries
from gridtide.session import get_session
from gridtide.sources.inputs import read_responses
from gridtide.sources.service import (
    HttpService,
    ReplayService,
    ingest_responses,
    plan_requests,
)
from gridtide.sources.warehouse import Warehouse
from gridtide.streaming.gauges import GaugeStream
from gridtide.streaming.readings import (
    AlertStream,
    BoardStream,
    HourlyStream,
    IntakeStream,
)
from gridtide.streaming.responses import EmissionsStream, RatioStream, ReadinessStream

BATCH_LOADERS = {"emissions": emissions_load, "ratios": ratio_load}
STREAMING_JOBS = {
    job.name: job
    for job in (
        EmissionsStream,
        RatioStream,
        ReadinessStream,
        IntakeStream,
        HourlyStream,
        BoardStream,
        AlertStream,
        GaugeStream,
    )
}


def _fetch(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Fetch feeds and land the answers in the feed_responses table of the input folder."""
    dates = get_previous_days(options.run_date, options.days)
    feeds = [feed for feed in DEFAULT_FEED_CATALOG if feed.name in options.feeds]
    if options.missing:
        requests = find_requests_to_retry(
            read_responses(spark, options.input), feeds, dates[0], dates[-1]
        )
    else:
        regions = spark.createDataFrame(
            [(region,) for region in options.regions], "region string"
        )
        requests = plan_requests(regions, dates[0], dates[-1], feeds)
    service = (
        HttpService(options.url, tasks=options.tasks)
        if options.url
        else ReplayService(spark, options.saved)
    )
    return (
        ingest_responses(requests, service, options.input)
        .groupBy("feed", "status")
        .count()
        .orderBy("feed", "status")
    )


def _nightly(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Load the day before the run date into the emissions and ratio tables."""
    return nightly_run(spark, options.input, options.output, options.run_date).orderBy(
        "job", "region"
    )


def _load(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Load all dates, or the given ones, into the emissions or the ratio table."""
    table = BATCH_LOADERS[options.table](
        spark, options.input, options.output, options.dates
    )
    return count_rows_per_day(table, keys=()).orderBy("date")


def _backfill(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Rebuild the hourly table, taking up a stopped run where it left off."""
    backfill = Backfill(
        options.input, Warehouse(spark, options.output), options.run_date, options.days
    )
    outcome = backfill.run(options.days_per_step, options.max_steps)
    if outcome is not Outcome.REPLACED:
        raise SystemExit(outcome.value)
    return backfill.report().orderBy("region", "date")


def _follow(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a streaming job over the input files that are new since its last run."""
    job = STREAMING_JOBS[options.job](Warehouse(spark, options.output))
    job.run(options.input)
    return job.result()


def _view(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Give a dashboard's data from the tables in the output folder."""
    return VIEWS[options.name](Warehouse(spark, options.output), options.day)


def _query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run any query by name."""
    query = all_queries()[options.name]
    offered = {
        "output_dir": options.output,
        "run_date": options.run_date,
        "day": options.day,
    }
    accepted = inspect.signature(query).parameters
    return query(
        spark,
        options.input,
        **{name: value for name, value in offered.items() if name in accepted}
    )


def _positive(text: str) -> int:
    if int(text) < 1:
        raise argparse.ArgumentTypeError("must be at least 1")
    return int(text)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="gridtide", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    shared = {
        "--input": {"required": True, "help": "folder of the input tables"},
        "--output": {"required": True, "help": "folder of the tables that jobs write"},
        "--run-date": {
            "type": date.fromisoformat,
            "help": "default: today, in the time zone",
        },
    }

    def command(action: Callable, *flags: str) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            action.__name__.lstrip("_"), help=action.__doc__, description=action.__doc__
        )
        sub.set_defaults(action=action, run_date=None)
        for flag in flags:
            sub.add_argument(flag, **shared[flag])
        sub.add_argument(
            "--time-zone",
            metavar="ZONE",
            help="zone of the grid's clocks; default: this machine's",
        )
        sub.add_argument(
            "--save", metavar="FOLDER", help="write the whole result to this new folder"
        )
        sub.add_argument(
            "--format",
            choices=["parquet", "json"],
            default="parquet",
            help="format for --save",
        )
        sub.add_argument(
            "--rows", type=_positive, default=50, help="rows to print without --save"
        )
        return sub

    fetch = command(_fetch, "--input", "--run-date")
    origin, wanted = (
        fetch.add_mutually_exclusive_group(required=True) for _ in range(2)
    )
    origin.add_argument("--url", help="address of the feed service")
    origin.add_argument(
        "--saved", metavar="FOLDER", help="folder of saved responses to use instead"
    )
    wanted.add_argument("--regions", nargs="+")
    wanted.add_argument(
        "--missing", action="store_true", help="fetch what the known regions still lack"
    )
    feed_names = [feed.name for feed in DEFAULT_FEED_CATALOG]
    fetch.add_argument("--feeds", nargs="+", choices=feed_names, default=feed_names)
    fetch.add_argument(
        "--days", type=_positive, default=1, help="days before the run date to fetch"
    )
    fetch.add_argument(
        "--tasks",
        type=_positive,
        help="tasks that send requests; default: one per core",
    )

    command(_nightly, "--input", "--output", "--run-date")

    load = command(_load, "--input", "--output")
    load.add_argument("table", choices=BATCH_LOADERS)
    load.add_argument("--dates", nargs="+", type=date.fromisoformat)

    backfill = command(_backfill, "--input", "--output", "--run-date")
    backfill.add_argument("--days", type=_positive, default=BACKFILL_DAYS)
    backfill.add_argument(
        "--days-per-step",
        type=_positive,
        default=10,
        help="progress is saved after each step",
    )
    backfill.add_argument(
        "--max-steps", type=_positive, help="pause after this many steps"
    )

    command(_follow, "--input", "--output").add_argument("job", choices=STREAMING_JOBS)

    view = command(_view, "--output")
    view.add_argument("name", choices=VIEWS)
    view.add_argument("--day", type=date.fromisoformat)

    query = command(_query, "--input", "--run-date")
    query.add_argument(
        "name", choices=sorted(all_queries()), metavar="NAME", help="one of %(choices)s"
    )
    query.add_argument("--output", help="folder for the tables that the query writes")
    query.add_argument("--day", help="the day, for the queries that take one")
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command, and print or save its result."""
    options = _build_parser().parse_args(arguments)
    spark = get_session(
        {TIME_ZONE_KEY: options.time_zone} if options.time_zone else None
    )
    options.run_date = options.run_date or to_grid_time(spark).date()
    result = options.action(spark, options)
    if options.save:
        result.write.save(options.save, options.format)
    else:
        result.show(options.rows, truncate=40)
