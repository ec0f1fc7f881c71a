"""Streaming jobs that maintain daily rates and their year-to-date metrics."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ratelake.config import PIVOT_CURRENCY, START_DATE
from ratelake.etl.jobs import judge_payloads, newest_payload_rates
from ratelake.operators.cross_rates import daily_legs, pair_rates, pairs_per_day
from ratelake.operators.currencies import filter_pairs
from ratelake.operators.quotes import usable_quotes
from ratelake.operators.skew import skew_join
from ratelake.operators.ticks import TICK_ORDER, filter_valid_ticks, with_rate_date
from ratelake.operators.ytd import ytd_at_year_close
from ratelake.schemas import (
    INPUT_SCHEMAS,
    RATE_KEY,
    PAIR_RATES,
    SERIES_KEY,
    YTD_COLUMNS,
    YTD_RATES,
)
from ratelake.session import run_concurrently
from ratelake.streaming.job import StreamJob
from ratelake.warehouse.facts import refresh_ytd, upsert_daily
from ratelake.warehouse.layouts import SOURCE_BUCKETS, DatePartitioning, with_buckets
from ratelake.warehouse.star import Warehouse
from ratelake.warehouse.table import Table
from ratelake.workspace import ScratchFolder

_BY_MONTH = DatePartitioning("rate_month", "rate_date")


class CrossRates(StreamJob):
    """Computes pair rates from a stream of raw quotes.

    The state is one row per source and day with the latest quote for each currency. A new or revised quote
    replaces all pairs for that day.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int = SOURCE_BUCKETS):
        super().__init__(spark, folder)
        self.pairs = Table(
            spark,
            f"{folder}/pair_rates",
            PAIR_RATES,
            with_buckets(_BY_MONTH, buckets),
            compact=True,
        )

    def updates(self, stream: DataFrame) -> DataFrame:
        return daily_legs(usable_quotes(stream), "quote_id")

    def apply(self, batch: DataFrame, batch_id: int, scratch: ScratchFolder) -> None:
        self.pairs.replace_days(
            pair_rates(self.pairs.dealt(batch, pairs_per_day())), batch
        )

    def result(self) -> DataFrame:
        return self.pairs.read()


class YtdMetrics(StreamJob):
    """Maintains year-to-date metrics per series and year from a stream of daily rates with unique keys.

    The state is one fixed-size aggregate per series and year. Late-arriving days merge into it like any other day.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int = SOURCE_BUCKETS):
        super().__init__(spark, folder)
        layout = with_buckets(DatePartitioning("year", "rate_date", "year"), buckets)
        self.figures = Table(
            spark, f"{folder}/ytd_figures", f"{YTD_RATES}, rate_year int", layout
        )

    def updates(self, stream: DataFrame) -> DataFrame:
        return ytd_at_year_close(stream).selectExpr("*", "year(rate_date) AS rate_year")

    def apply(self, batch: DataFrame, batch_id: int, scratch: ScratchFolder) -> None:
        self.figures.replace(batch, [*SERIES_KEY, "rate_year"])

    def result(self) -> DataFrame:
        return self.figures.read().selectExpr(
            *SERIES_KEY, "rate_year", "rate_date", *YTD_COLUMNS
        )


class PayloadIngest(StreamJob):
    """Upserts rates from incoming feed payloads into the daily fact table. Failed payloads are quarantined.

    The stream is stateless, because each stored rate records its payload id and only a newer payload overwrites it.
    With `with_ytd`, each batch also refreshes the year-to-date fact table.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        folder: str,
        start_date: date = START_DATE,
        end_date: date | None = None,
        with_ytd: bool = False,
    ):
        super().__init__(warehouse.spark, folder)
        self.warehouse = warehouse
        self.with_ytd = with_ytd
        self.dates = (start_date, end_date)
        failed_schema = f"{INPUT_SCHEMAS['feed_payloads']}, error_message string"
        self.failed = Table(self.spark, f"{folder}/failed_payloads", failed_schema)

    def updates(self, stream: DataFrame) -> DataFrame:
        return stream

    def apply(self, batch: DataFrame, batch_id: int, scratch: ScratchFolder) -> None:
        validated = scratch.keep(judge_payloads(batch, *self.dates))
        errors = validated.filter("error_message IS NOT NULL").select(
            "payload_id", "error_message"
        )
        failed_payloads = skew_join(batch, errors, ["payload_id"], "inner").distinct()
        run_concurrently(
            self.spark,
            lambda: self.failed.insert_missing(failed_payloads, ["payload_id"]),
            lambda: self._load(
                scratch.keep(
                    newest_payload_rates(validated, scratch.keep), compression="zstd"
                )
            ),
        )

    def result(self) -> DataFrame:
        return self.warehouse.daily.read().selectExpr(
            *RATE_KEY, "exchange_rate", "payload_id"
        )

    def _load(self, rates: DataFrame) -> None:
        upsert_daily(self.warehouse, rates, keep_newer_payloads=True)
        if self.with_ytd:
            refresh_ytd(self.warehouse, rates)


class DailyClose(StreamJob):
    """Upserts pair rates derived from each day's closing ticks into the daily fact table.

    The state is one row per source and day with the latest tick for each currency. A journal records each
    key's value from before the stream first wrote it. That value is restored if the final close gives the
    pair no storable rate, so the result doesn't depend on which intermediate ticks were processed. With
    `with_ytd`, each batch also refreshes the year-to-date fact table.
    """

    def __init__(self, warehouse: Warehouse, folder: str, with_ytd: bool = False):
        super().__init__(warehouse.spark, folder)
        self.warehouse = warehouse
        self.with_ytd = with_ytd
        layout = with_buckets(
            DatePartitioning(f"rate_{warehouse.grain}", "rate_date", warehouse.grain),
            warehouse.buckets,
        )
        self.journal = Table(
            self.spark,
            f"{folder}/closes",
            f"{PAIR_RATES}, previous_rate decimal(18,8)",
            layout,
        )

    def updates(self, stream: DataFrame) -> DataFrame:
        return daily_legs(
            with_rate_date(
                filter_pairs(filter_valid_ticks(stream), bases=PIVOT_CURRENCY)
            ),
            TICK_ORDER,
        )

    def apply(self, batch: DataFrame, batch_id: int, scratch: ScratchFolder) -> None:
        daily_table = self.warehouse.daily
        journal_entries = self.journal.read_for_update(batch).selectExpr(
            *RATE_KEY, "previous_rate", "true AS seen"
        )
        stored_rates = daily_table.read_for_update(batch).selectExpr(
            *RATE_KEY, "exchange_rate AS stored_rate"
        )
        closing_rates = scratch.keep(
            pair_rates(batch, keep_unstorable=True)
            .join(journal_entries, list(RATE_KEY), "left")
            .join(stored_rates, list(RATE_KEY), "left")
            .selectExpr(
                *RATE_KEY,
                "exchange_rate",
                "if(seen, previous_rate, stored_rate) AS previous_rate",
                "stored_rate",
            )
        )
        self.journal.replace(closing_rates, RATE_KEY)

        changes = closing_rates.filter(
            "exchange_rate IS NOT NULL OR previous_rate IS DISTINCT FROM stored_rate"
        )
        rates = changes.selectExpr(
            *RATE_KEY, "coalesce(exchange_rate, previous_rate) AS exchange_rate"
        )
        upsert_daily(self.warehouse, rates.filter("exchange_rate IS NOT NULL"))
        daily_table.delete(rates.filter("exchange_rate IS NULL"), RATE_KEY)
        if self.with_ytd:
            refresh_ytd(self.warehouse, batch)

    def result(self) -> DataFrame:
        """Return the stored rates derived from ticks, each with the rate that it replaced."""
        journal_entries = (
            self.journal.read()
            .filter("exchange_rate IS NOT NULL")
            .drop("exchange_rate")
        )
        stored_rates = self.warehouse.daily.read(
            self.journal.partitions() & self.warehouse.daily.partitions()
        )
        return stored_rates.join(journal_entries, list(RATE_KEY)).selectExpr(
            *RATE_KEY, "exchange_rate", "previous_rate"
        )
