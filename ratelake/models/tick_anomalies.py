"""Unsupervised tick anomaly detection, based on a volatility profile per currency pair and hour of day."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelake.operators.medians import MedianPreprocessor
from ratelake.operators.skew import skew_join
from ratelake.operators.ticks import with_previous_tick, with_rate_date
from ratelake.schemas import RATE_KEY, PAIR_KEY, SERIES_KEY

PROFILE_KEY = (*PAIR_KEY, "hour_of_day")

# The upper quartile of a normal variable's absolute value, in standard deviations.
_QUARTILE_Z_SCORE = 1.15

# The tick count at which an hour's own scale has the same weight as the pair-level scale.
_PRIOR_TICKS = 20

# A floor of 0.1 basis points, to avoid division by zero for pegged pairs.
_MIN_SCALE = 1e-5


def compute_tick_features(ticks: DataFrame) -> DataFrame:
    """Compute two absolute log distances for each distinct valid tick.

    `step` is measured from the previous tick, and `offset` from the median for its source, pair and UTC day.
    """
    dated_ticks = with_rate_date(ticks)
    daily_medians = (
        MedianPreprocessor(dated_ticks, RATE_KEY)
        .band(dated_ticks, "exchange_rate")
        .groupBy(*RATE_KEY)
        .agg(F.expr("median(banded) AS level"))
    )
    return skew_join(
        with_previous_tick(dated_ticks, ["exchange_rate"]),
        daily_medians,
        RATE_KEY,
        "inner",
    ).selectExpr(
        "tick_id",
        *SERIES_KEY,
        "quoted_at",
        "exchange_rate",
        "int(pmod(unix_seconds(quoted_at), 86400) div 3600) AS hour_of_day",
        "abs(ln(exchange_rate) - ln(previous.exchange_rate)) AS step",
        "abs(ln(exchange_rate) - ln(level)) AS offset",
    )


def fit_profile(features: DataFrame) -> DataFrame:
    """Estimate `step_scale` and `offset_scale` for each pair and hour of day, across all sources.

    Scales are derived from quartiles, which are robust to the anomalies themselves. Hours with few ticks are
    shrunk toward the pair's median across hours.
    """
    hourly_stats = features.groupBy(*PROFILE_KEY).agg(
        F.expr("count(*) AS ticks"),
        *(
            F.expr(f"percentile_approx({name}, 0.75) / {_QUARTILE_Z_SCORE} AS {name}")
            for name in ("step", "offset")
        ),
    )

    def smoothed_scale_expr(name: str) -> str:
        pair_median = f"median({name}) OVER (PARTITION BY {', '.join(PAIR_KEY)})"
        weighted_mean = f"(ticks * coalesce({name}, {pair_median}) + {_PRIOR_TICKS} * {pair_median}) / (ticks + {_PRIOR_TICKS})"
        return f"greatest({weighted_mean}, {_MIN_SCALE}) AS {name}_scale"

    return hourly_stats.selectExpr(
        *PROFILE_KEY,
        "ticks",
        smoothed_scale_expr("step"),
        smoothed_scale_expr("offset"),
    )


def score(features: DataFrame, profile: DataFrame, threshold: float = 6.0) -> DataFrame:
    """Compute each tick's `anomaly_score`, the smaller of its two distances in standard deviations.

    A spike is far from both the previous tick and the daily median. A tick that reverts from a spike, or a rate
    that has drifted, is far from only one. Pairs and hours missing from the profile get a null score.
    """
    return (
        skew_join(features, profile, PROFILE_KEY)
        .selectExpr(
            "tick_id",
            *SERIES_KEY,
            "quoted_at",
            "exchange_rate",
            "least(step / step_scale, offset / offset_scale) AS anomaly_score",
        )
        .withColumn("is_anomaly", F.col("anomaly_score") > threshold)
    )
