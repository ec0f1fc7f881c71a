"""Approximate aggregates across all sources. Sketches are small and merge before the shuffle, which avoids skew."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratelake.functions.codes import normalize_code
from ratelake.functions.dates import utc_hour, utc_month
from ratelake.operators.timeseries import lag_expr
from ratelake.schemas import PAIR_KEY

# Theta sketches of 2^14 entries count exactly up to that size, and within about 0.8 percent beyond it.
_THETA_BITS = 14


def change_quantiles(daily_df: DataFrame, accuracy: int = 5000) -> DataFrame:
    """Estimate quantiles of each pair's daily percent change, with a rank error of at most 1 / accuracy."""
    change_pct = (
        f"(double(exchange_rate) / double({lag_expr('exchange_rate')}) - 1) * 100"
    )
    quantiles = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}
    return (
        daily_df.selectExpr(*PAIR_KEY, f"{change_pct} AS change")
        .filter("change IS NOT NULL")
        .groupBy(*PAIR_KEY)
        .agg(
            F.expr("count(*) AS change_count"),
            *_quantile_columns("change", quantiles, accuracy),
        )
    )


def tick_consensus(ticks_df: DataFrame, accuracy: int = 500) -> DataFrame:
    """Compute the hourly low, high and quartiles of each pair's distinct ticks. Rank error is at most 1 / accuracy."""
    return ticks_df.groupBy(
        *PAIR_KEY, F.expr(f"{utc_hour('quoted_at')} AS hour_start")
    ).agg(
        F.expr("count(*) AS tick_count"),
        F.expr("min(exchange_rate) AS low_rate"),
        F.expr("max(exchange_rate) AS high_rate"),
        *_quantile_columns(
            "exchange_rate",
            {"p25_rate": 0.25, "median_rate": 0.5, "p75_rate": 0.75},
            accuracy,
        ),
    )


def quote_coverage(raw_quotes_df: DataFrame) -> DataFrame:
    """Count rows and estimate distinct sources and quotes received in each UTC month, plus a `total` row.

    The total is the union of the monthly sketches, so the quotes are read once.
    """
    key_hash = f"xxhash64(source_id, rate_date, {normalize_code('quote_currency')})"
    monthly_df = (
        raw_quotes_df.filter("rate_date IS NOT NULL AND quote_currency IS NOT NULL")
        .groupBy(F.expr(f"{utc_month('received_at')} AS month_start"))
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr(f"theta_sketch_agg(source_id, {_THETA_BITS}) AS sources"),
            F.expr(f"theta_sketch_agg({key_hash}, {_THETA_BITS}) AS keys"),
        )
    )
    total_df = monthly_df.selectExpr(
        "'total'",
        "coalesce(sum(row_count), 0)",
        f"theta_union_agg(sources, {_THETA_BITS})",
        f"theta_union_agg(keys, {_THETA_BITS})",
    )
    return (
        monthly_df.selectExpr(
            "date_format(month_start, 'yyyy-MM') AS period",
            "row_count",
            "sources",
            "keys",
        )
        .union(total_df)
        .selectExpr(
            "period",
            "row_count",
            "theta_sketch_estimate(sources) AS approx_sources",
            "theta_sketch_estimate(keys) AS approx_keys",
        )
    )


def _quantile_columns(
    value_expr: str, quantiles: Mapping[str, float], accuracy: int
) -> list[Column]:
    """Return one named column per quantile, all computed from the same sketch."""
    sketch = f"percentile_approx({value_expr}, array({', '.join(map(str, quantiles.values()))}), {accuracy})"
    return [
        F.expr(f"{sketch}[{index}] AS {name}") for index, name in enumerate(quantiles)
    ]
