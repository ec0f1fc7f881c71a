"""Input readers and warehouse setup helpers shared by the plans."""

from collections.abc import Callable
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from ratelake.operators import batches
from ratelake.operators.currencies import (
    Codes,
    collect_dimension_codes,
    filter_pairs,
    with_normalized_codes,
)
from ratelake.operators.lookups import filter_by_date_range
from ratelake.operators.ytd import ytd_metrics
from ratelake.plans.defaults import RUN_TIME
from ratelake.schemas import DAILY_COLUMNS, RATE_KEY, YTD_COLUMNS
from ratelake.sources.tables import read_table
from ratelake.warehouse.star import Warehouse
from ratelake.workspace import new_unique_path


def stored_rates(
    spark: SparkSession,
    data_dir: str,
    bases: Codes | None = None,
    quotes: Codes | None = None,
    first: date = date.min,
    last: date = date.max,
) -> DataFrame:
    """Read the daily rates from `data_dir`, optionally filtered by pair.

    `first` and `last` are used only for partition pruning in a warehouse, so rows outside that range may be returned.
    """
    warehouse = Warehouse.at(spark, data_dir)
    daily = (
        warehouse.daily.read_dates(first, last)
        if warehouse
        else read_table(spark, data_dir, "daily_rates")
    )
    return filter_pairs(daily.selectExpr(*DAILY_COLUMNS), bases, quotes)


def read_stored_ytd(
    spark: SparkSession,
    data_dir: str,
    compute_ytd: Callable[[DataFrame], DataFrame] = ytd_metrics,
    bases: Codes | None = None,
    quotes: Codes | None = None,
    year: int | None = None,
) -> DataFrame:
    """Read a warehouse's stored YTD rows, optionally filtered by pair or year.

    A plain data directory has no YTD table, so `compute_ytd` derives the required rows from its daily rates.
    """
    date_range = (date(year, 1, 1), date(year, 12, 31)) if year else ()
    warehouse = Warehouse.at(spark, data_dir)
    df = (
        warehouse.ytd.read_dates(*date_range)
        if warehouse
        else read_table(spark, data_dir, "daily_rates")
    )
    df = filter_pairs(
        filter_by_date_range(df, *date_range) if date_range else df, bases, quotes
    )
    return df.selectExpr(*RATE_KEY, *YTD_COLUMNS) if warehouse else compute_ytd(df)


def get_pending_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rates that loading the staged batches would write, deduplicated by key."""
    staged_rates = with_normalized_codes(read_table(spark, data_dir, "staged_rates"))
    rejected_batches = batches.find_rejected_batches(
        staged_rates,
        collect_dimension_codes(read_table(spark, data_dir, "dim_currencies")),
    )
    return batches.deduplicate_rates(
        batches.filter_accepted_lines(staged_rates, rejected_batches)
    )


def open_warehouse(
    spark: SparkSession, output_dir: str | None, run_time: datetime | None
) -> Warehouse:
    """Open the warehouse in `output_dir`, or an empty trial warehouse if no directory is given.

    Without a `run_time`, row timestamps use the current time, or the fixed `RUN_TIME` in a trial warehouse.
    """
    if output_dir:
        return Warehouse(spark, output_dir, run_time=run_time)
    return Warehouse(
        spark, new_unique_path(spark, "warehouse"), run_time=run_time or RUN_TIME
    )


def open_seeded_warehouse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    run_time: datetime | None,
) -> Warehouse:
    """Open a warehouse and seed its currency dimension from `data_dir`."""
    warehouse = open_warehouse(spark, output_dir, run_time)
    warehouse.seed_currencies(read_table(spark, data_dir, "dim_currencies"))
    return warehouse


def open_warehouse_with_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    run_time: datetime | None,
) -> Warehouse:
    """Open a warehouse and load the currencies and daily rates from `data_dir`, along with their YTD metrics."""
    warehouse = open_seeded_warehouse(spark, data_dir, output_dir, run_time)
    warehouse.import_history(read_table(spark, data_dir, "daily_rates"))
    return warehouse
