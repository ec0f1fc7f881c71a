"""Model training and inference on historical data."""

import logging
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelake.config import PIVOT_CURRENCY
from ratelake.models import forecast, quote_errors, tick_anomalies, volatility
from ratelake.operators.quotes import usable_quotes
from ratelake.operators.ticks import filter_valid_ticks
from ratelake.plans.defaults import CUTOFF, CUTOFF_DATE
from ratelake.plans.starting_points import stored_rates
from ratelake.sources.tables import read_table
from ratelake.workspace import materialize, new_unique_path

logger = logging.getLogger(__name__)


def forecast_next_day_rate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = CUTOFF_DATE,
) -> DataFrame:
    """Train on euro rates before `cutoff`, save the model, and predict the next rate for each remaining row."""
    model_path = new_unique_path(spark, "next-rate-model", output_dir)
    features = materialize(
        forecast.build_forecast_features(stored_rates(spark, data_dir, PIVOT_CURRENCY))
    )
    forecast.train(features, cutoff, model_path)
    logger.info("saved the next-rate model to %s", model_path)
    return forecast.predict(features.filter(F.col("rate_date") >= cutoff), model_path)


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a forecast based on the previous day's return against a no-change baseline, by month."""
    return forecast.backtest(stored_rates(spark, data_dir, PIVOT_CURRENCY))


def erroneous_quote_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Train a classifier on labeled quotes before `cutoff`, save the model, and score every usable quote."""
    model_path = new_unique_path(spark, "quote-error-model", output_dir)
    quotes = usable_quotes(read_table(spark, data_dir, "raw_quotes"))
    labeled_quotes = quote_errors.with_labels_and_split(
        quotes, read_table(spark, data_dir, "quote_reviews"), cutoff
    )
    features = materialize(
        quote_errors.build_quote_features(labeled_quotes, market=quotes).drop(
            "received_at"
        )
    )
    quote_errors.train(features, model_path)
    scored = quote_errors.score(features, model_path)
    logger.info(
        "saved the quote error model to %s; held-out AUC: %s",
        model_path,
        quote_errors.held_out_auc(scored),
    )
    return scored.selectExpr("quote_id", "split", "error_score")


def tick_anomaly_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save a baseline profile of each pair's intraday changes, and score every valid tick against it."""
    profile_path = new_unique_path(spark, "tick-profile", output_dir)
    ticks = materialize(
        filter_valid_ticks(read_table(spark, data_dir, "rate_ticks")).distinct()
    )
    features = materialize(tick_anomalies.compute_tick_features(ticks))
    profile = tick_anomalies.fit_profile(features)
    profile.write.parquet(profile_path)
    logger.info("saved the tick profile to %s", profile_path)
    return tick_anomalies.score(
        features, spark.read.schema(profile.schema).parquet(profile_path)
    )


def volatility_forecast(
    spark: SparkSession, data_dir: str, horizon: int = 5
) -> DataFrame:
    """Fit a GARCH model per source and pair, and forecast daily volatility over `horizon` days."""
    return volatility.forecast_volatility(
        volatility.fit_garch(stored_rates(spark, data_dir)), horizon
    )
