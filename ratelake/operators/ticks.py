"""Intraday ticks. A pair's ticks are ordered by `quoted_at`, then `tick_id`, regardless of arrival time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelake.functions.codes import is_usable_rate
from ratelake.functions.dates import utc_date, utc_floor, utc_hour
from ratelake.operators.currencies import with_normalized_codes
from ratelake.operators.skew import SkewAwareWindow
from ratelake.schemas import SERIES_KEY

TICK_ORDER = "struct(quoted_at, tick_id)"
SESSION_GAP_SECONDS = 30 * 60


def filter_valid_ticks(ticks_df: DataFrame) -> DataFrame:
    """Keep ticks with a timestamp, both currency codes and a usable rate, and normalize the codes. Keeps duplicates."""
    is_complete = "quoted_at IS NOT NULL AND base_currency IS NOT NULL AND quote_currency IS NOT NULL"
    valid_df = with_normalized_codes(
        ticks_df.filter(f"{is_complete} AND {is_usable_rate('exchange_rate')}")
    )
    return valid_df.selectExpr("tick_id", *SERIES_KEY, "quoted_at", "exchange_rate")


def with_rate_date(ticks_df: DataFrame) -> DataFrame:
    """Add `rate_date`, the UTC date on which a tick was quoted."""
    return ticks_df.selectExpr("*", f"{utc_date('quoted_at')} AS rate_date")


def get_latest_ticks(
    ticks_df: DataFrame, keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Return the latest tick for each key. Duplicates do not affect the result."""
    latest_df = ticks_df.groupBy(*keys).agg(
        F.expr("max(struct(quoted_at, tick_id, exchange_rate)) AS tick")
    )
    return latest_df.selectExpr(
        *keys, "tick.tick_id", "tick.quoted_at", "tick.exchange_rate"
    )


def to_single_tick_bars(ticks_df: DataFrame) -> DataFrame:
    """Convert each tick to its own hourly OHLC bar. Bars store the sort keys of their first and last tick."""
    return ticks_df.selectExpr(
        *SERIES_KEY,
        f"{utc_hour('quoted_at')} AS hour_start",
        *(
            f"exchange_rate AS {name}_rate"
            for name in ("open", "high", "low", "close", "avg")
        ),
        "1L AS tick_count",
        f"{TICK_ORDER} AS first_tick",
        f"{TICK_ORDER} AS last_tick",
    )


def merge_bars(bars: DataFrame) -> DataFrame:
    """Merge bars into one per source, pair and hour. The input bars must not share any ticks."""
    return bars.groupBy(*SERIES_KEY, "hour_start").agg(
        F.expr("min_by(open_rate, first_tick) AS open_rate"),
        F.expr("max(high_rate) AS high_rate"),
        F.expr("min(low_rate) AS low_rate"),
        F.expr("max_by(close_rate, last_tick) AS close_rate"),
        F.expr(
            "if(count(*) = 1, max(avg_rate), sum(avg_rate * tick_count) / sum(tick_count)) AS avg_rate"
        ),
        F.expr("sum(tick_count) AS tick_count"),
        F.expr("min(first_tick) AS first_tick"),
        F.expr("max(last_tick) AS last_tick"),
    )


def with_previous_tick(ticks_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Add `previous`, a struct of `fields` from the pair's preceding tick. Ticks must be deduplicated."""
    window = SkewAwareWindow(
        ticks_df, SERIES_KEY, ["unix_micros(quoted_at)", "tick_id"]
    )
    return window.with_previous(ticks_df, f"struct({', '.join(fields)})", "previous")


def filter_rate_jumps(lagged_df: DataFrame, threshold_pct: float = 1.0) -> DataFrame:
    """Filter the output of `with_previous_tick` to rates that changed by more than `threshold_pct` percent."""
    return lagged_df.selectExpr(
        "tick_id",
        *SERIES_KEY,
        "quoted_at",
        "exchange_rate",
        "previous.exchange_rate AS previous_rate",
        "(exchange_rate / previous.exchange_rate - 1) * 100 AS change_pct",
    ).filter(F.abs("change_pct") > threshold_pct)


def aggregate_activity_spans(
    ticks_df: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Aggregate each source's distinct ticks into `gap_seconds` tumbling windows, which cannot contain a session gap."""
    return (
        ticks_df.groupBy(
            "source_id", F.expr(f"{utc_floor('quoted_at', gap_seconds)} AS slot")
        )
        .agg(
            F.expr("min(quoted_at) AS first_tick_at"),
            F.expr("max(quoted_at) AS last_tick_at"),
            F.expr("count(*) AS tick_count"),
        )
        .drop("slot")
    )


def merge_sessions(
    spans: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Merge each source's spans and sessions that are at most `gap_seconds` apart.

    The number of spans per source is bounded by the time range, regardless of tick volume.
    """
    window_spec = "PARTITION BY source_id ORDER BY first_tick_at, last_tick_at"
    previous_end = f"max(last_tick_at) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        spans.selectExpr(
            "*", f"unix_micros(first_tick_at) - unix_micros({previous_end}) AS silence"
        )
        .selectExpr(
            "*",
            f"count_if(silence > {gap_seconds * 1_000_000}) OVER ({window_spec}) AS session",
        )
        .groupBy("source_id", "session")
        .agg(
            F.expr("min(first_tick_at) AS first_tick_at"),
            F.expr("max(last_tick_at) AS last_tick_at"),
            F.expr("sum(tick_count) AS tick_count"),
        )
        .drop("session")
    )
