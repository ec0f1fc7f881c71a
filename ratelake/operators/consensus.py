"""Consensus rates across sources per date and currency, and each source's deviation from them.

`source_rates` holds one rate per source, date and currency. Date and currency groups grow with the number of
sources, and the data may be skewed towards one source, so every median uses `MedianPreprocessor`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelake.config import PIVOT_CURRENCY
from ratelake.operators.currencies import filter_pairs
from ratelake.operators.medians import MedianPreprocessor
from ratelake.operators.quotes import usable_quotes, winning_quotes
from ratelake.operators.skew import skew_join
from ratelake.workspace import materialize

MARKET_KEY = ("rate_date", "quote_currency")


def get_final_source_rates(
    raw_quotes: DataFrame, known_codes: Sequence[str]
) -> DataFrame:
    """Return each source's final rate per date and known currency, materialised because every caller rereads it."""
    currencies = [code for code in known_codes if code != PIVOT_CURRENCY]
    return materialize(
        winning_quotes(filter_pairs(usable_quotes(raw_quotes), quotes=currencies))
    )


def consensus_rates(source_rates: DataFrame) -> DataFrame:
    """Return the source count and the exact median, minimum and maximum rate per date and currency."""
    return (
        MedianPreprocessor(source_rates, MARKET_KEY)
        .band(source_rates, "exchange_rate")
        .groupBy(*MARKET_KEY)
        .agg(
            F.expr("count(*) AS source_count"),
            F.expr("median(banded) AS consensus_rate"),
            F.expr("min(exchange_rate) AS min_rate"),
            F.expr("max(exchange_rate) AS max_rate"),
        )
    )


def source_deviation(
    source_rates: DataFrame, min_sources: int = 3, outlier_pct: float = 1.0
) -> DataFrame:
    """Return each source's median and maximum percentage deviation from the consensus, and its outlier count."""
    consensus = consensus_rates(source_rates).filter(
        F.col("source_count") >= min_sources
    )
    deviations = skew_join(source_rates, consensus, MARKET_KEY, "inner").selectExpr(
        "source_id", "abs(exchange_rate / consensus_rate - 1) * 100 AS deviation"
    )
    return (
        MedianPreprocessor(source_rates, ["source_id"])
        .band(deviations, "deviation")
        .groupBy("source_id")
        .agg(
            F.expr("count(*) AS quotes_compared"),
            F.expr("median(banded) AS median_deviation_pct"),
            F.expr("max(deviation) AS max_deviation_pct"),
            F.count_if(F.col("deviation") > outlier_pct).alias("outliers"),
        )
    )


def weighted_consensus(source_rates: DataFrame, iterations: int = 5) -> DataFrame:
    """Refine the median by iteratively reweighted means of the log rates.

    A rate's weight decreases with its residual from the current estimate and with its source's median absolute
    residual. Each iteration materialises only the new estimates, one row per date and currency.
    """
    estimates = (
        MedianPreprocessor(source_rates, MARKET_KEY)
        .band(source_rates, "exchange_rate")
        .groupBy(*MARKET_KEY)
        .agg(F.expr("count(*) AS source_count"), F.expr("median(ln(banded)) AS centre"))
    )
    log_rates = source_rates.selectExpr(
        "source_id", *MARKET_KEY, "ln(exchange_rate) AS log_rate"
    )
    source_preprocessor = MedianPreprocessor(source_rates, ["source_id"])
    for _ in range(iterations):
        residuals = skew_join(
            log_rates, materialize(estimates), MARKET_KEY, "inner"
        ).selectExpr("*", "log_rate - centre AS error")
        spreads = (
            source_preprocessor.band(residuals, "abs(error)")
            .groupBy("source_id")
            .agg(F.expr("median(banded) AS spread"))
        )
        estimates = (
            skew_join(residuals, spreads, ["source_id"], "inner")
            .selectExpr("*", "1 / (1E-8 + spread * spread + error * error) AS weight")
            .groupBy(*MARKET_KEY)
            .agg(
                F.expr("count(*) AS source_count"),
                F.expr("sum(weight * log_rate) / sum(weight) AS centre"),
            )
        )
    return estimates.selectExpr(
        *MARKET_KEY, "source_count", "exp(centre) AS consensus_rate"
    )
