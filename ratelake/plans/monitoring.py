"""Pipeline monitoring reports based on the run log."""

from pyspark.sql import DataFrame, SparkSession

from ratelake.operators import runs
from ratelake.sources.tables import read_table


def recent_runs(spark: SparkSession, data_dir: str, count: int = 20) -> DataFrame:
    """Return the latest run log rows. `rows_processed` is null on int overflow; the log keeps the full value."""
    latest_runs = runs.get_recent_runs(read_table(spark, data_dir, "run_log"), count)
    return latest_runs.withColumn(
        "rows_processed", latest_runs["rows_processed"].try_cast("int")
    )


def run_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each logged start to its outcome, to identify steps that crashed."""
    return runs.attempts(read_table(spark, data_dir, "run_log"))


def step_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize starts, successes, failures, row counts and durations by step and month."""
    return runs.step_reliability(read_table(spark, data_dir, "run_log"))
