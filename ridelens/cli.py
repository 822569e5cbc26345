"""Command-line interface for running named queries, batch jobs and streaming jobs, and listing their output."""

from __future__ import annotations

import argparse
import inspect
import logging
import re
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ridelens.jobs import listings, messages, metrics, routes
from ridelens.plans.directory import named_queries, public_functions
from ridelens.session import build_session
from ridelens.streaming.alerts import CrowdingAlerts
from ridelens.streaming.catalog import CatalogService
from ridelens.streaming.hourly import HourlyTripCounts, LastHourLeaders
from ridelens.streaming.ingest import (
    OccupancyPerTrip,
    RouteIngest,
    TripIngest,
    UniqueTrips,
)
from ridelens.streaming.leaders import Leaders, LeastOccupiedRoute
from ridelens.streaming.loader import EvolvingMetricsLoader, MetricsLoader
from ridelens.streaming.routes import RouteCache, RouteTable
from ridelens.streaming.service import KeyedResultsService, MetricsService
from ridelens.streaming.totals import NetworkOccupancy, PassengersPerRoute, TypeTotals

STREAMING_JOBS = (
    MetricsService,
    KeyedResultsService,
    CatalogService,
    MetricsLoader,
    EvolvingMetricsLoader,
    TripIngest,
    RouteIngest,
    UniqueTrips,
    RouteTable,
    RouteCache,
    OccupancyPerTrip,
    PassengersPerRoute,
    TypeTotals,
    NetworkOccupancy,
    Leaders,
    LeastOccupiedRoute,
    HourlyTripCounts,
    LastHourLeaders,
    CrowdingAlerts,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("ridelens").setLevel(logging.INFO)
    handler = options.pop("run")
    show = options.pop("show")
    save_path = options.pop("save")
    result = handler(build_session(), **options)
    if save_path:
        result.write.parquet(save_path)
    elif show:
        result.show(show, truncate=40)


def _run_stream(
    job_class: type, spark: SparkSession, every: str | None, **options: str
) -> DataFrame:
    job = job_class(spark, **options)
    if every is None:
        return job.catch_up()
    job.start(every)
    spark.streams.awaitAnyTermination()
    return job.result()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ridelens", description="Analytics for public-transport trips and routes."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command_group(
        name: str, summary: str
    ) -> Callable[..., argparse.ArgumentParser]:
        return (
            subparsers.add_parser(name, help=summary)
            .add_subparsers(required=True, metavar="NAME")
            .add_parser
        )

    add_query = add_command_group("query", "run a named query over a folder of tables")
    for query in named_queries().values():
        command = _add_command(add_query, query, query, show=20)
        command.add_argument(
            "--tables",
            dest="folder",
            required=True,
            help="the folder that holds <table>.parquet",
        )

    add_job = add_command_group("job", "run a batch job between locations")
    for job in public_functions(metrics, routes, messages).values():
        _add_command(add_job, job, job, show=0)

    add_stream = add_command_group("stream", "run a streaming job")
    for job_class in STREAMING_JOBS:
        command = _add_command(
            add_stream, job_class, partial(_run_stream, job_class), show=0
        )
        command.add_argument(
            "--every", help="keep running at this interval, such as '30 seconds'"
        )

    for listing in public_functions(listings).values():
        _add_command(subparsers.add_parser, listing, listing, show=20)
    return parser


def _add_command(
    add_parser: Callable, target: Callable, handler: Callable, show: int
) -> argparse.ArgumentParser:
    """Register a subcommand based on the name, docstring and keyword parameters of ``target``."""
    name = re.sub(r"(?<=.)([A-Z])", r"_\1", target.__name__).lower()
    description = inspect.getdoc(target).replace("``", "")
    command = add_parser(
        name, help=description.splitlines()[0], description=description
    )
    command.set_defaults(run=handler)
    _add_keyword_options(command, target)
    command.add_argument(
        "--show", type=int, default=show, help="how many rows of the result to print"
    )
    command.add_argument(
        "--save", help="write the result to this new Parquet folder instead"
    )
    return command


def _add_keyword_options(command: argparse.ArgumentParser, target: Callable) -> None:
    for name, parameter in inspect.signature(target).parameters.items():
        option = f"--{name.replace('_', '-')}"
        is_required = parameter.default is parameter.empty
        if parameter.annotation == "bool":
            command.add_argument(option, action="store_true")
        elif parameter.kind is parameter.KEYWORD_ONLY:
            command.add_argument(
                option,
                type=int if parameter.annotation.startswith("int") else str,
                required=is_required,
                default=None if is_required else parameter.default,
            )
