"""Fact table lookups: rates by date, rates by date range, and the latest rates."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratelake.functions.codes import CURRENCY_PAIR
from ratelake.schemas import RATE_KEY, SERIES_KEY


def filter_by_date(rates: DataFrame, rate_date: date) -> DataFrame:
    """Return the rates for `rate_date`, with no fallback to an earlier date."""
    return rates.filter(F.col("rate_date") == rate_date).selectExpr(
        *RATE_KEY, "exchange_rate", f"{CURRENCY_PAIR} AS currency_pair"
    )


def filter_by_date_range(df: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Return the rows between `start_date` and `end_date`, inclusive."""
    return df.filter(F.col("rate_date").between(start_date, end_date))


def latest_rates(rates: DataFrame) -> DataFrame:
    """Return the latest rate for each source and pair, regardless of age."""
    return (
        rates.groupBy(*SERIES_KEY)
        .agg(
            F.expr("max(rate_date) AS rate_date"),
            F.expr("max_by(exchange_rate, rate_date) AS exchange_rate"),
        )
        .selectExpr(*RATE_KEY, "exchange_rate", f"{CURRENCY_PAIR} AS currency_pair")
    )


def get_latest_rows(facts: DataFrame, limit: int) -> DataFrame:
    """Return the latest `limit` rows for each source and pair, with `rank` 1 for the most recent.

    Spark applies the limit both before and after the shuffle, so older rows are not shuffled.
    """
    rank_window = Window.partitionBy(*SERIES_KEY).orderBy(F.desc("rate_date"))
    return facts.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= limit
    )
