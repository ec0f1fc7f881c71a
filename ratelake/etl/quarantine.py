"""Validate raw quotes and quarantine invalid ones before any rates are derived."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ratelake.functions.dates import utc_date
from ratelake.operators.quotes import screen_quotes
from ratelake.schemas import INPUT_SCHEMAS
from ratelake.session import run_concurrently
from ratelake.warehouse.layouts import DatePartitioning
from ratelake.warehouse.table import Table


class Quarantine:
    """Tables of accepted quotes (normalized codes) and rejected quotes (unmodified), partitioned by month received."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = INPUT_SCHEMAS["raw_quotes"]
        partitioning = DatePartitioning("received_month", utc_date("received_at"))
        self.accepted = Table(spark, f"{folder}/accepted_quotes", schema, partitioning)
        self.rejected = Table(
            spark,
            f"{folder}/quarantined_quotes",
            f"{schema}, reason string",
            partitioning,
        )

    def screen(self, raw_quotes: DataFrame, known_codes: Sequence[str]) -> None:
        """Validate each quote and insert it into the accepted or rejected table. Reruns are idempotent."""
        accepted, rejected = screen_quotes(raw_quotes, known_codes)
        run_concurrently(
            raw_quotes.sparkSession,
            lambda: self.accepted.insert_missing(accepted, ["quote_id"]),
            lambda: self.rejected.insert_missing(rejected, ["quote_id"]),
        )
