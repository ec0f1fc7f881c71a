"""Conversion of local-currency sales to euros, and related revenue reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ratelake.config import START_DATE
from ratelake.operators import conversion
from ratelake.operators.batches import detect_rate_changes
from ratelake.operators.ticks import filter_valid_ticks
from ratelake.plans.starting_points import get_pending_rates, stored_rates
from ratelake.sources.tables import read_table


def convert_amounts(
    spark: SparkSession, data_dir: str, since: date = START_DATE
) -> DataFrame:
    """Convert each sale to euros at the rate for the exact sale date."""
    converted = conversion.convert_at_exact_date(
        _read_sales(spark, data_dir), stored_rates(spark, data_dir), since
    )
    return converted.selectExpr(
        "sale_id",
        "sale_date",
        "product_id",
        "amount_local_currency",
        "local_currency",
        "fx_to_eur",
        "amount_eur",
    )


def convert_amounts_last_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each sale to euros at the last known rate as of the sale date, to cover weekends and holidays."""
    converted = conversion.convert_at_last_known_rate(
        _read_sales(spark, data_dir), stored_rates(spark, data_dir)
    )
    return converted.selectExpr(
        "sale_id", "sale_date", "currency", "rate_date", "fx_to_eur", "amount_eur"
    )


def convert_amounts_at_tick(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each sale to euros at the latest intraday rate as of the sale time."""
    return conversion.convert_at_latest_tick(
        _read_sales(spark, data_dir),
        filter_valid_ticks(read_table(spark, data_dir, "rate_ticks")),
    )


def revenue_eur_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up euro revenue by month and currency, reporting subtotals and unconverted sales."""
    return conversion.revenue_rollup(convert_amounts_last_known(spark, data_dir))


def constant_currency_revenue(
    spark: SparkSession, data_dir: str, since: date = START_DATE
) -> DataFrame:
    """Compute the FX impact on each month's euro revenue relative to start-of-year rates."""
    return conversion.constant_currency_revenue(
        _read_sales(spark, data_dir), stored_rates(spark, data_dir), since
    )


def sales_restatement(
    spark: SparkSession, data_dir: str, since: date = START_DATE
) -> DataFrame:
    """Find sales whose euro amount would change if the staged rates were loaded."""
    changes = detect_rate_changes(
        get_pending_rates(spark, data_dir), stored_rates(spark, data_dir)
    )
    return conversion.find_restated_sales(_read_sales(spark, data_dir), changes, since)


def _read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "local_sales")
