"""Streaming jobs that replay historical data. Each returns its output table once all input is processed."""

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ratelake.config import START_DATE
from ratelake.plans.defaults import END_DATE
from ratelake.plans.starting_points import open_warehouse, stored_rates
from ratelake.sources.tables import read_table
from ratelake.streaming.failures import FailureAlerts
from ratelake.streaming.rates import CrossRates, DailyClose, PayloadIngest, YtdMetrics
from ratelake.streaming.replay import replay
from ratelake.streaming.sales import SalesTotals
from ratelake.streaming.ticks import FeedSessions, HourlyBars, JumpAlerts, LatestRates
from ratelake.workspace import new_unique_path


def stream_payload_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start_date: date = START_DATE,
    end_date: date = END_DATE,
    run_time: datetime | None = None,
) -> DataFrame:
    """Ingest feed payloads into an empty daily fact table as they arrive."""
    warehouse = open_warehouse(spark, output_dir, run_time)
    job = PayloadIngest(
        warehouse, f"{warehouse.root}/payload_ingest", start_date, end_date
    )
    return replay(read_table(spark, data_dir, "feed_payloads"), "payload_id", job)


def stream_daily_close(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Update the daily fact table with each day's closing pair rates from the tick stream."""
    warehouse = open_warehouse(spark, output_dir, run_time)
    warehouse.import_daily(stored_rates(spark, data_dir))
    job = DailyClose(warehouse, f"{warehouse.root}/daily_close")
    return replay(read_table(spark, data_dir, "rate_ticks"), "tick_id", job)


def stream_cross_rates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update cross rates as quotes and their revisions arrive."""
    return replay(
        read_table(spark, data_dir, "raw_quotes"),
        "quote_id",
        CrossRates(spark, _folder(spark, output_dir)),
    )


def stream_ytd_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each pair's YTD metrics as daily rates arrive."""
    return replay(
        stored_rates(spark, data_dir),
        "id",
        YtdMetrics(spark, _folder(spark, output_dir)),
    )


def stream_latest_rates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a table of the latest tick for each source and pair."""
    return replay(
        read_table(spark, data_dir, "rate_ticks"),
        "tick_id",
        LatestRates(spark, _folder(spark, output_dir)),
    )


def stream_hourly_bars(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate ticks into hourly open, high, low, close and mean rates."""
    return replay(
        read_table(spark, data_dir, "rate_ticks"),
        "tick_id",
        HourlyBars(spark, _folder(spark, output_dir)),
    )


def stream_jump_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Record an alert for every tick whose rate changed by more than one percent."""
    return replay(
        read_table(spark, data_dir, "rate_ticks"),
        "tick_id",
        JumpAlerts(spark, _folder(spark, output_dir)),
    )


def stream_feed_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize each feed's ticks, ending a session after more than 30 minutes of inactivity."""
    return replay(
        read_table(spark, data_dir, "rate_ticks"),
        "tick_id",
        FeedSessions(spark, _folder(spark, output_dir)),
    )


def stream_sales_eur(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain running sales totals in euros per day and currency."""
    job = SalesTotals(
        spark,
        _folder(spark, output_dir),
        partial(stored_rates, spark, data_dir, None, None),
    )
    return replay(read_table(spark, data_dir, "local_sales"), "sale_id", job)


def stream_failure_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Record an alert for every failed step, with its consecutive failure count."""
    return replay(
        read_table(spark, data_dir, "run_log"),
        "id",
        FailureAlerts(spark, _folder(spark, output_dir)),
    )


def _folder(spark: SparkSession, output_dir: str | None) -> str:
    return output_dir or new_unique_path(spark, "stream")
