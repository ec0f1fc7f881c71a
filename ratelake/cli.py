"""Load exchange rates into a warehouse and report on them. A step that fails ends with a non-zero exit code."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelake.config import START_DATE
from ratelake.etl.extract import extract
from ratelake.etl.jobs import run_etl
from ratelake.etl.load import LoadResult, load, load_fact_files
from ratelake.etl.transform import transform, transform_files
from ratelake.operators.currencies import Codes
from ratelake.plans.directory import PLANS
from ratelake.session import build_session
from ratelake.sources.live_feed import (
    backfill,
    build_slice_requests,
    find_pending_requests,
)
from ratelake.sources.payloads import read_payload_files, read_payload_table
from ratelake.sources.quote_files import read_quote_files
from ratelake.warehouse.star import Warehouse


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ratelake").setLevel(logging.INFO)
    if arguments.command == "list":
        for name, plan in PLANS.items():
            print(f"{name:32} {_get_docstring_summary(plan)}")
    else:
        arguments.run(spark or build_session(arguments.master), arguments)


def _fetch(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Fetch a date range from a live feed and save the answers as a payload table."""
    feeds = spark.sql(
        "SELECT bigint(:id) AS source_id, :url AS feed_url",
        args={"id": arguments.source_id, "url": arguments.url},
    )
    end_date = arguments.end_date or datetime.now(UTC).date()
    requests = build_slice_requests(feeds, arguments.start_date, end_date)
    if failed := find_pending_requests(
        requests, backfill(requests, arguments.output)
    ).count():
        raise SystemExit(
            f"{failed} requests got no good answer; run the command again to retry them"
        )


def _etl(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Extract, transform and load in turn."""
    warehouse = _init_warehouse(spark, arguments)
    payloads = _read_payloads(warehouse, arguments)
    options = {"resume": arguments.resume, "only_new": arguments.only_new}
    _print_summary(
        run_etl(
            payloads, warehouse, arguments.start_date, arguments.end_date, **options
        ),
        arguments,
    )


def _extract(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Turn feed payloads into a CSV folder of quotes."""
    warehouse = Warehouse(spark, arguments.warehouse)
    extract(
        _read_payloads(warehouse, arguments),
        arguments.output,
        warehouse.log,
        arguments.start_date,
        arguments.end_date,
    )


def _transform(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Turn quotes into CSV folders of pair rates and year-to-date metrics."""
    outputs = (
        arguments.output,
        arguments.output_ytd,
        Warehouse(spark, arguments.warehouse).log,
    )
    if arguments.source_id is None:
        transform(spark, arguments.input, *outputs)
    else:
        transform_files(
            read_quote_files(spark, arguments.input, arguments.source_id), *outputs
        )


def _load(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Load the transform step's pair rates, or plain CSV files of both facts, into the warehouse."""
    warehouse = _init_warehouse(spark, arguments)
    if arguments.input_ytd:
        _print_summary(
            load_fact_files(arguments.input, arguments.input_ytd, warehouse)[0],
            arguments,
        )
    else:
        _print_summary(load(arguments.input, warehouse), arguments)


def _print_summary(result: LoadResult, arguments: argparse.Namespace) -> None:
    if not arguments.no_summary:
        result.report()


def _run(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a plan over a data folder or a warehouse."""
    plan = PLANS[arguments.plan]
    result = plan(
        spark,
        arguments.data,
        **dict(_parse_setting(plan, setting) for setting in arguments.set),
    )
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.orderBy(*map(F.desc, arguments.top_by), *result.columns).show(
            arguments.rows, truncate=False
        )


def _read_payloads(warehouse: Warehouse, arguments: argparse.Namespace) -> DataFrame:
    # An input that can't be opened is logged as a failed extract.
    with warehouse.log.step("extract"):
        if arguments.source_id is None:
            return read_payload_table(warehouse.spark, arguments.input)
        return read_payload_files(warehouse.spark, arguments.input, arguments.source_id)


def _init_warehouse(spark: SparkSession, arguments: argparse.Namespace) -> Warehouse:
    warehouse = Warehouse(
        spark, arguments.warehouse, arguments.grain, buckets=arguments.buckets
    )
    warehouse.seed_currencies()
    return warehouse


def _parse_setting(plan: Callable, setting: str) -> tuple[str, object]:
    """A NAME=VALUE option as a keyword argument of the type that the plan declares."""
    name, _, text = setting.partition("=")
    parameters = dict(list(inspect.signature(plan).parameters.items())[2:])
    if name not in parameters:
        raise SystemExit(
            f"{plan.__name__} has no parameter {name!r}; it takes: {', '.join(parameters) or 'none'}"
        )
    declared = parameters[name].annotation
    if declared is date:
        return name, date.fromisoformat(text)
    if declared in (datetime, datetime | None):
        return name, datetime.fromisoformat(text)
    if declared in (Codes, Codes | None):
        return name, text.split(",")
    if declared is bool:
        return name, text.lower() == "true"
    return name, int(text) if declared is int else text


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ratelake", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the plans.")

    def command(run: Callable) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__.lstrip("_"),
            help=_get_docstring_summary(run),
            description=_get_docstring_summary(run),
        )
        added.set_defaults(run=run)
        return added

    fetching, whole, extracting, transforming, loading, running = map(
        command, (_fetch, _etl, _extract, _transform, _load, _run)
    )
    for step in (whole, extracting, transforming, loading):
        step.add_argument(
            "--input", required=True, help="the step's input table or folder"
        )
        step.add_argument(
            "--warehouse",
            required=True,
            help="the warehouse's root folder, which holds the run log",
        )
    for step in (whole, loading):
        step.add_argument(
            "--grain",
            choices=("day", "month", "year"),
            help="span of a new warehouse's partitions",
        )
        step.add_argument(
            "--buckets", type=int, help="number of a new warehouse's source buckets"
        )
        step.add_argument(
            "--no-summary",
            action="store_true",
            help="don't scan both facts for a closing summary",
        )
    for step in (whole, extracting, transforming):
        step.add_argument(
            "--source-id",
            type=int,
            help="read the input as loose JSON or CSV files of this source",
        )
    for step in (fetching, whole, extracting):
        step.add_argument("--start-date", type=date.fromisoformat, default=START_DATE)
        step.add_argument(
            "--end-date", type=date.fromisoformat, help="by default today"
        )
    for step in (fetching, extracting, transforming):
        step.add_argument("--output", required=True, help="the step's output folder")
    fetching.add_argument(
        "--url",
        required=True,
        help="the feed's address, to which /START..END is appended",
    )
    fetching.add_argument("--source-id", type=int, required=True)
    whole.add_argument(
        "--resume",
        action="store_true",
        help="skip the steps that the last attempt completed",
    )
    whole.add_argument(
        "--only-new",
        action="store_true",
        help="skip the payloads that earlier such runs dealt with",
    )
    loading.add_argument(
        "--input-ytd",
        help="year-to-date rows to load as they are, with --input as plain pair rates",
    )
    transforming.add_argument(
        "--output-ytd", help="a folder for each run's year-to-date metrics"
    )

    running.add_argument("plan", choices=PLANS, metavar="plan")
    running.add_argument(
        "--data", required=True, help="the folder that holds the input tables"
    )
    running.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the plan",
    )
    running.add_argument(
        "--output", help="a new folder for the whole result, as Parquet"
    )
    running.add_argument(
        "--rows",
        type=int,
        default=20,
        help="rows to print if there is no output folder",
    )
    running.add_argument(
        "--top-by",
        action="append",
        default=[],
        metavar="COLUMN",
        help="print its highest rows first",
    )
    return parser
