"""Cross rate calculation, rate lookups and time series analysis."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelake.config import CURRENCIES, PIVOT_CURRENCY
from ratelake.operators import lookups, timeseries
from ratelake.operators.cross_rates import cross_rates as derive_cross_rates
from ratelake.operators.currencies import Codes, collect_dimension_codes, filter_pairs
from ratelake.operators.quotes import usable_quotes
from ratelake.plans.defaults import AS_OF
from ratelake.plans.starting_points import stored_rates
from ratelake.schemas import RATE_KEY
from ratelake.sources.tables import read_table


def cross_rates(
    spark: SparkSession, data_dir: str, currencies: Codes = CURRENCIES
) -> DataFrame:
    """Derive daily cross rates for every ordered pair of `currencies` from each source's euro quotes."""
    quotes = usable_quotes(read_table(spark, data_dir, "raw_quotes"))
    return derive_cross_rates(quotes, "quote_id", currencies=currencies)


def cross_rates_all_currencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive cross rates for all active currencies in the currency dimension."""
    active_codes = collect_dimension_codes(
        read_table(spark, data_dir, "dim_currencies"), active_only=True
    )
    return cross_rates(spark, data_dir, active_codes)


def rate_lookup(
    spark: SparkSession,
    data_dir: str,
    base: str = "EUR",
    quote: str = "NOK",
    day: date = date(2024, 12, 15),
) -> DataFrame:
    """Look up a pair's rate on an exact date for every source that has one."""
    return lookups.filter_by_date(
        stored_rates(spark, data_dir, base, quote, day, day), day
    )


def rate_range_scan(
    spark: SparkSession,
    data_dir: str,
    base: str = "EUR",
    quotes: Codes = ("NOK", "SEK", "PLN"),
    start_date: date = date(2024, 1, 1),
    end_date: date = date(2024, 12, 31),
) -> DataFrame:
    """Return the rates of `base` against the given quote currencies over a date range."""
    rates = stored_rates(spark, data_dir, base, quotes, start_date, end_date)
    return lookups.filter_by_date_range(rates, start_date, end_date).selectExpr(
        *RATE_KEY, "exchange_rate"
    )


def latest_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest rate for each source and pair."""
    return lookups.latest_rates(stored_rates(spark, data_dir))


def latest_rates_for(
    spark: SparkSession,
    data_dir: str,
    base: str = "EUR",
    basket: Codes = ("EUR", "NOK", "SEK"),
) -> DataFrame:
    """Return the latest rates for a base currency and for all pairs within a currency basket."""
    daily = stored_rates(spark, data_dir)
    base_rates = lookups.latest_rates(filter_pairs(daily, base)).withColumn(
        "selection", F.lit("base")
    )
    basket_rates = lookups.latest_rates(filter_pairs(daily, basket, basket)).withColumn(
        "selection", F.lit("basket")
    )
    return base_rates.union(basket_rates).selectExpr(
        "selection", "source_id", "currency_pair", "rate_date", "exchange_rate"
    )


def recent_rates(
    spark: SparkSession,
    data_dir: str,
    base: str = "EUR",
    quote: str = "NOK",
    count: int = 10,
) -> DataFrame:
    """Return a pair's latest `count` stored rows for each source."""
    return lookups.get_latest_rows(stored_rates(spark, data_dir, base, quote), count)


def daily_change(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    days: int = 30,
    base: str | None = None,
    quote: str | None = None,
) -> DataFrame:
    """Return recent rates with the previous rate and the percent change."""
    rates = stored_rates(
        spark, data_dir, base, quote, first=as_of - timedelta(days=days)
    )
    return timeseries.daily_change(rates, as_of, days)


def rolling_volatility(
    spark: SparkSession,
    data_dir: str,
    rows: int = 30,
    base: str | None = None,
    quote: str | None = None,
) -> DataFrame:
    """Compute each pair's rolling standard deviation over a window of `rows` rates."""
    return timeseries.rolling_volatility(
        stored_rates(spark, data_dir, base, quote), rows
    )


def monthly_rates(
    spark: SparkSession,
    data_dir: str,
    base: str | None = None,
    quote: str | None = None,
) -> DataFrame:
    """Compute monthly open, high, low, close and mean rates for period-end reporting."""
    return timeseries.aggregate_monthly_rates(
        stored_rates(spark, data_dir, base, quote)
    )


def return_correlations(
    spark: SparkSession, data_dir: str, base: str = PIVOT_CURRENCY, min_days: int = 20
) -> DataFrame:
    """Compute pairwise correlations of currency returns against `base` for each source."""
    return timeseries.compute_return_correlations(
        stored_rates(spark, data_dir, base), min_days
    )
