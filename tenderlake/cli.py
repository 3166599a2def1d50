"""Command-line interface. Each command is a single schedulable task and exits with status 1 on failure."""

from __future__ import annotations

import datetime
import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields, is_dataclass, replace
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession

from tenderlake.catalog import QUERIES, TOPICS, Query
from tenderlake.errors import TenderlakeError, UsageError
from tenderlake.marts.build import read_marts
from tenderlake.plans.customer_updates import MergedCustomerMart
from tenderlake.plans.ingest import land_drops, land_folder
from tenderlake.plans.latest_orders import LatestOrders
from tenderlake.plans.payment_updates import MonthlyPaymentMart
from tenderlake.plans.refresh import (
    build_finance_marts,
    finance_full_refresh,
    open_warehouse,
    refresh_from_folder,
    validate,
)
from tenderlake.reports.stored import get_available_reports
from tenderlake.session import build_session, create_small_df
from tenderlake.settings import ENV_PREFIX, Settings
from tenderlake.sinks.database import quote_identifier
from tenderlake.sinks.warehouse import Warehouse
from tenderlake.sources.csv_drops import read_drops
from tenderlake.sources.lake import open_lake
from tenderlake.streaming.alerts import HighValueAlerts, UnmatchedPayments
from tenderlake.streaming.arrivals import DropLanding
from tenderlake.streaming.hourly_orders import HourlyOrders
from tenderlake.streaming.payment_matching import PaymentMatching
from tenderlake.streaming.totals import (
    CustomerValue,
    DailyStateRevenue,
    PaymentMethodTotals,
)

log = logging.getLogger(__name__)

Command = Callable[[SparkSession, Settings, Namespace], DataFrame]

INCREMENTAL_TABLES = {
    "payments": MonthlyPaymentMart,
    "customers": MergedCustomerMart,
    "orders": LatestOrders,
}
STREAM_JOBS = {
    "landing": DropLanding,
    "method-totals": PaymentMethodTotals,
    "hourly-orders": HourlyOrders,
    "high-value-alerts": HighValueAlerts,
    "unmatched-payments": UnmatchedPayments,
    "payment-matching": PaymentMatching,
}
STREAM_JOBS_ON_LAKE = {
    "daily-revenue": DailyStateRevenue,
    "customer-value": CustomerValue,
}

# Parsers for query parameter values, keyed by type annotation.
_PARAMETER_PARSERS = {
    "int": int,
    "float": float,
    "str": str,
    "str | None": str,
    "datetime.date": datetime.date.fromisoformat,
}


def _ingest(spark: SparkSession, settings: Settings, arguments: Namespace) -> DataFrame:
    """Ingest the source CSV files as raw Parquet tables."""
    settings.require("input_dir", "lake_dir")
    if arguments.drops:
        return land_drops(
            read_drops(spark, settings.input_dir),
            settings.lake_dir,
            load_date=arguments.load_date,
        )
    row_counts = land_folder(
        spark, settings.input_dir, settings.lake_dir, arguments.load_date
    )
    return create_small_df(
        spark, row_counts.items(), "table_name string, row_count bigint"
    )


def _build(spark: SparkSession, settings: Settings, _: Namespace) -> DataFrame:
    """Build the four marts from the raw lake and load them into the warehouse."""
    return build_finance_marts(
        spark,
        settings.lake_dir,
        settings.require("lake_dir", "marts_dir", "warehouse_dir"),
    )


def _require_warehouse(spark: SparkSession, settings: Settings) -> Warehouse:
    warehouse = open_warehouse(spark, settings.require("warehouse_dir"))
    warehouse.attach()
    return warehouse


def _validate(spark: SparkSession, settings: Settings, _: Namespace) -> DataFrame:
    """Count the rows of each table of an existing warehouse."""
    return validate(_require_warehouse(spark, settings))


def _refresh(
    spark: SparkSession, settings: Settings, arguments: Namespace
) -> DataFrame:
    """Run ingest, build and validate in order, retrying a failed stage once."""
    settings.require("input_dir", "lake_dir", "marts_dir", "warehouse_dir")
    if arguments.drops:
        return finance_full_refresh(spark, settings.input_dir, settings)
    return refresh_from_folder(spark, settings)


def _sql(spark: SparkSession, settings: Settings, arguments: Namespace) -> DataFrame:
    """Run a SQL statement on the warehouse tables."""
    _require_warehouse(spark, settings).require_tables()
    spark.sql(f"USE {quote_identifier(settings.database)}")
    return spark.sql(arguments.statement)


def _report(spark: SparkSession, settings: Settings, arguments: Namespace) -> DataFrame:
    """Run a dashboard report against the stored marts."""
    reports = get_available_reports(
        read_marts(spark, settings.require("marts_dir").marts_dir)
    )
    if arguments.name not in reports:
        raise UsageError(
            f"The marts cannot answer {arguments.name}, only: {', '.join(reports)}"
        )
    return reports[arguments.name]()


def _flatten_parameter_types(
    name: str, annotation: str, default: object
) -> dict[str, str]:
    """Map a parameter to its annotation if supported, flattening dataclasses to dotted names like ``terms.margin``."""
    if not is_dataclass(default):
        return {name: annotation} if annotation in _PARAMETER_PARSERS else {}
    field_types = (
        _flatten_parameter_types(
            f"{name}.{field.name}", field.type, getattr(default, field.name)
        )
        for field in fields(default)
    )
    return reduce(or_, field_types)


def _replace_nested_field(
    instance: object, path: Sequence[str], value: object
) -> object:
    return (
        replace(
            instance,
            **{
                path[0]: _replace_nested_field(
                    getattr(instance, path[0]), path[1:], value
                )
            },
        )
        if path
        else value
    )


def _parse_query_parameters(
    query: Query, assignments: Sequence[str]
) -> dict[str, object]:
    """Parse ``name=value`` strings into typed keyword arguments."""
    optional_params = list(inspect.signature(query).parameters.values())[2:]
    types = reduce(
        or_,
        (
            _flatten_parameter_types(param.name, param.annotation, param.default)
            for param in optional_params
        ),
        {},
    )
    parameters = {param.name: param.default for param in optional_params}
    for name, _, value in (assignment.partition("=") for assignment in assignments):
        if name not in types:
            raise UsageError(
                f"{query.__name__} has no parameter {name}; it takes: {', '.join(types) or 'none'}"
            )
        parameter, *path = name.split(".")
        try:
            parameters[parameter] = _replace_nested_field(
                parameters[parameter], path, _PARAMETER_PARSERS[types[name]](value)
            )
        except ValueError as error:
            raise UsageError(f"Cannot read {name}: {error}") from error
    return parameters


def _query(spark: SparkSession, settings: Settings, arguments: Namespace) -> DataFrame:
    """Run a named query on the raw lake. Use `list` to see the available queries."""
    if arguments.name not in QUERIES:
        raise UsageError(f"There is no query {arguments.name}")
    query = QUERIES[arguments.name]
    signature_params = inspect.signature(query).parameters
    kwargs = _parse_query_parameters(query, arguments.parameters)
    if "settings" in signature_params:
        kwargs["settings"] = settings
    dir_setting = "input_dir" if "drops_dir" in signature_params else "lake_dir"
    return query(spark, getattr(settings.require(dir_setting), dir_setting), **kwargs)


def _update(spark: SparkSession, settings: Settings, arguments: Namespace) -> DataFrame:
    """Run the initial load of a table or, with --since, merge newly loaded rows into it."""
    table = INCREMENTAL_TABLES[arguments.table](spark, arguments.state_dir)
    raw = open_lake(spark, settings.require("lake_dir").lake_dir)
    if arguments.since:
        return table.update(raw, arguments.since)
    table.initialise(raw)
    return table.read()


def _stream(spark: SparkSession, settings: Settings, arguments: Namespace) -> DataFrame:
    """Run a streaming job on new files in its inbox, once or at a trigger interval."""
    if arguments.job in STREAM_JOBS:
        job = STREAM_JOBS[arguments.job](spark, arguments.state_dir)
    else:
        job = STREAM_JOBS_ON_LAKE[arguments.job](
            spark, arguments.state_dir, settings.require("lake_dir").lake_dir
        )
    job.run(arguments.inbox_dir, arguments.every)
    return job.read()


def _build_common_parser() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    parser.add_argument(
        "--show",
        type=int,
        default=40,
        metavar="ROWS",
        help="rows of the result to print",
    )
    parser.add_argument(
        "--output",
        metavar="DIR",
        help="write the whole result to this new Parquet folder instead",
    )
    settings = parser.add_argument_group(
        "settings", f"Each can also be a variable such as {ENV_PREFIX}LAKE_DIR."
    )
    # The password has no help text, so it gets no CLI option: command lines are visible to other users on the host.
    for setting in fields(Settings):
        if "help" in setting.metadata:
            settings.add_argument(
                f"--{setting.name.replace('_', '-')}", help=setting.metadata["help"]
            )
    return parser


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tenderlake", description="Payment analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    common = _build_common_parser()

    def add_command(name: str, command: Command) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=[common], help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser

    ingest = add_command("ingest", _ingest)
    refresh = add_command("refresh", _refresh)
    ingest.add_argument(
        "--load-date",
        type=datetime.date.fromisoformat,
        help="add the rows as the load of this day",
    )
    for landing_parser in (ingest, refresh):
        landing_parser.add_argument(
            "--drops",
            action="store_true",
            help="read the table of files csv_drops.parquet",
        )
    add_command("build", _build)
    add_command("validate", _validate)
    add_command("sql", _sql).add_argument("statement")
    add_command("report", _report).add_argument("name")

    query = add_command("query", _query)
    query.add_argument("name")
    query.add_argument("parameters", nargs="*", metavar="PARAMETER=VALUE")
    subparsers.add_parser("list", help="List the queries.").set_defaults(command=None)

    update = add_command("update", _update)
    stream = add_command("stream", _stream)
    update.add_argument("table", choices=INCREMENTAL_TABLES)
    update.add_argument(
        "--since",
        type=datetime.date.fromisoformat,
        help="first load date that is not merged yet",
    )
    stream.add_argument("job", choices=[*STREAM_JOBS, *STREAM_JOBS_ON_LAKE])
    stream.add_argument(
        "--inbox-dir",
        required=True,
        help="folder with a subfolder of Parquet files per source",
    )
    stream.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, with a batch every '1 minute' or the like",
    )
    for stateful_parser in (update, stream):
        stateful_parser.add_argument(
            "--state-dir",
            required=True,
            help="folder of the stored tables and checkpoints",
        )
    return parser


def _format_query_list() -> str:
    lines = []
    for topic, queries in TOPICS.items():
        lines += [
            f"{topic}:",
            *(
                f"  {query.__name__:<36}{query.__doc__.splitlines()[0]}"
                for query in queries
            ),
        ]
    return "\n".join(lines).replace("``", "")


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command, in the given session or a new one, and return the exit status."""
    arguments = _build_parser().parse_args(argv)
    if arguments.command is None:
        print(_format_query_list())
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tenderlake").setLevel(logging.INFO)
    try:
        settings = Settings.from_env(
            **{
                field.name: getattr(arguments, field.name, None)
                for field in fields(Settings)
            }
        )
        result_df = arguments.command(spark or build_session(), settings, arguments)
    except TenderlakeError as error:
        log.error("%s", error)
        return 1
    if arguments.output:
        result_df.write.parquet(arguments.output)
    else:
        result_df.show(arguments.show, truncate=False)
    return 0
