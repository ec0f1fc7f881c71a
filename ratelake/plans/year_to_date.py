"""Year-to-date (YTD) metrics and reports.

Reports read a warehouse's stored YTD fact table. For a plain data directory, they derive only the rows they need.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ratelake.config import PIVOT_CURRENCY
from ratelake.operators import ytd, ytd_reports
from ratelake.operators.cross_rates import cross_rates
from ratelake.operators.currencies import Codes
from ratelake.operators.lookups import filter_by_date_range
from ratelake.operators.quotes import usable_quotes
from ratelake.plans.defaults import AS_OF
from ratelake.plans.starting_points import stored_rates, read_stored_ytd
from ratelake.sources.tables import read_table


def ytd_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute nine running YTD metrics for every stored rate."""
    return ytd.ytd_metrics(stored_rates(spark, data_dir))


def euro_moves_from_quotes(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Rank currencies by YTD change against the euro, computed directly from the raw quotes."""
    quotes = filter_by_date_range(
        usable_quotes(read_table(spark, data_dir, "raw_quotes")),
        date(as_of.year, 1, 1),
        as_of,
    )
    return ytd_reports.rank_by_ytd_change(
        ytd.ytd_at_year_close(cross_rates(quotes, "quote_id")), PIVOT_CURRENCY
    )


def latest_ytd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest YTD metrics for each source and pair."""
    return ytd_reports.latest_ytd(
        read_stored_ytd(spark, data_dir, ytd.ytd_at_year_close)
    )


def latest_ytd_for(
    spark: SparkSession, data_dir: str, base: str = "EUR", quote: str = "NOK"
) -> DataFrame:
    """Return a pair's latest YTD metrics for each source."""
    return ytd_reports.latest_ytd(
        read_stored_ytd(spark, data_dir, ytd.ytd_at_year_close, base, quote)
    )


def ytd_snapshot(
    spark: SparkSession, data_dir: str, base: str = "EUR", quote: str = "NOK"
) -> DataFrame:
    """Return a pair's latest YTD summary for each source, including its first and current rates."""
    return ytd_reports.get_ytd_snapshot(
        read_stored_ytd(spark, data_dir, ytd.ytd_at_year_close, base, quote)
    )


def ytd_month_ends(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    base: str | None = None,
    quote: str | None = None,
) -> DataFrame:
    """Return YTD metrics at each calendar month end in the year of `as_of`."""
    metrics = read_stored_ytd(
        spark, data_dir, ytd.ytd_at_month_close, base, quote, as_of.year
    )
    return ytd_reports.get_month_end_metrics(metrics, as_of.year)


def ytd_leaderboard(
    spark: SparkSession, data_dir: str, base: str = "EUR", quotes: Codes | None = None
) -> DataFrame:
    """Rank currencies by YTD change against `base` for each source."""
    metrics = read_stored_ytd(spark, data_dir, ytd.ytd_at_year_close)
    return ytd_reports.rank_by_ytd_change(metrics, base, quotes).drop("std_dev_ytd")


def currency_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank currencies by their mean YTD change against all other currencies."""
    return ytd_reports.currency_strength(
        read_stored_ytd(spark, data_dir, ytd.ytd_at_year_close)
    )


def volatility_ranking(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Return each source's `top` pairs by YTD volatility."""
    return ytd_reports.volatility_ranking(
        read_stored_ytd(spark, data_dir, ytd.ytd_at_year_close), top
    )
