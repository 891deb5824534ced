"""Command-line interface: ``python -m tillhouse <command>``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

import tillhouse.queries
from tillhouse.plans import curation, daily_customers, landing
from tillhouse.session import build_session
from tillhouse.sources import feeds
from tillhouse.sources.layout import Feed
from tillhouse.tables.namespace import Warehouse

FEED_OPTIONS = {
    "sales": feeds.SALES,
    "orders": feeds.ORDERS,
    "consumers": feeds.CONSUMERS,
    "events": feeds.EVENTS,
}
MAX_DISPLAY_ROWS = 50


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the ``(spark, data_dir) -> DataFrame`` functions in ``tillhouse.queries``, keyed by name."""
    queries = {}
    for module_info in pkgutil.iter_modules(
        tillhouse.queries.__path__, "tillhouse.queries."
    ):
        for name, function in inspect.getmembers(
            importlib.import_module(module_info.name), inspect.isfunction
        ):
            has_query_params = list(inspect.signature(function).parameters) == [
                "spark",
                "data_dir",
            ]
            if has_query_params and function.__annotations__["return"] == "DataFrame":
                queries[name] = function
    return queries


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and display its report or write it to Parquet."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in discover_queries().items():
            print(f"{name}: {inspect.getdoc(query)}")
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    report = options.run(build_session(), options)
    if options.output:
        report.write.parquet(options.output)
    else:
        report.show(MAX_DISPLAY_ROWS, truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillhouse", description=tillhouse.__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the queries.")

    def add_command(
        name: str, handler: Callable, uses_warehouse: bool = True
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        command.add_argument(
            "--output",
            help="write the result to this new Parquet folder instead of showing it",
        )
        if uses_warehouse:
            command.add_argument(
                "--raw", default="raw", help="database of the raw tables"
            )
            command.add_argument(
                "--curated", default="curated", help="database of the curated tables"
            )
            now = datetime.now(timezone.utc)
            command.add_argument(
                "--clock",
                type=datetime.fromisoformat,
                default=now,
                help="load time; default now",
            )
            command.add_argument(
                "--strict",
                action="store_true",
                help="fail on refused files and invalid values",
            )
        return command

    for command in (
        add_command("land", _land),
        add_command("land-and-curate", _land_and_curate),
    ):
        for option, feed in FEED_OPTIONS.items():
            command.add_argument(
                f"--{option}",
                nargs="+",
                required=True,
                metavar="PATH",
                help=f"files of {feed.name}",
            )
    add_command("curate", _curate).add_argument(
        "--run-id", help="name of the run; give it again to resume the run"
    )
    customers_cmd = add_command("load-customers", _load_customers)
    customers_cmd.add_argument(
        "paths", nargs="+", help="files whose names end in yyyyMMdd, or folders of them"
    )
    customers_cmd.add_argument(
        "--resume",
        action="store_true",
        help="skip the dates that have been loaded before",
    )
    query_cmd = add_command("query", _run_query, uses_warehouse=False)
    query_cmd.add_argument(
        "name",
        choices=discover_queries(),
        metavar="name",
        help="one of those that `list` shows",
    )
    query_cmd.add_argument("data_dir", help="folder of Parquet tables")
    return parser


def _land(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Overwrite the raw tables with data from the source files."""
    raw = _open_warehouse(spark, options).raw
    landing.land_feeds(raw, _get_feed_locations(options), options.clock, options.strict)
    return landing.landing_report(raw, FEED_OPTIONS.values(), options.clock)


def _curate(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Curate the raw tables."""
    warehouse = _open_warehouse(spark, options)
    load_ts = curation.curate(
        warehouse.curated,
        warehouse.raw_rows,
        options.clock,
        options.run_id,
        strict=options.strict,
    )
    return _build_curation_report(warehouse, load_ts)


def _land_and_curate(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Land the source files and curate them."""
    warehouse = _open_warehouse(spark, options)
    curation.land_and_curate(
        warehouse, _get_feed_locations(options), options.clock, options.strict
    )
    return _build_curation_report(warehouse, options.clock)


def _load_customers(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Load daily customer files into the history and current tables."""
    warehouse = _open_warehouse(spark, options)
    return daily_customers.load_customer_files(
        warehouse, options.paths, options.clock, options.resume, options.strict
    )


def _run_query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a query against a directory of tables."""
    return discover_queries()[options.name](spark, options.data_dir)


def _open_warehouse(spark: SparkSession, options: argparse.Namespace) -> Warehouse:
    return Warehouse.open(spark, options.raw, options.curated)


def _get_feed_locations(options: argparse.Namespace) -> dict[Feed, list[str]]:
    return {feed: getattr(options, option) for option, feed in FEED_OPTIONS.items()}


def _build_curation_report(warehouse: Warehouse, load_ts: datetime) -> DataFrame:
    curation.report_unrouted(warehouse.curated, load_ts)
    return curation.control_totals(warehouse.curated, load_ts, lambda table: [])
