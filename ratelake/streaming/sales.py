"""Running totals of streaming sales in euros."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelake.config import START_DATE
from ratelake.operators.conversion import convert_at_exact_date, daily_revenue
from ratelake.operators.lookups import filter_by_date_range
from ratelake.streaming.job import StreamJob
from ratelake.streaming.totals import RunningTotals
from ratelake.warehouse.layouts import DatePartitioning
from ratelake.workspace import ScratchFolder

_MEASURES = ("sale_count", "converted_count", "revenue_eur")


class SalesTotals(StreamJob):
    """Maintains sale counts and euro revenue per date and currency, converted at the rate for the exact sale date.

    The output table is the only state. Each batch calls `read_rates` (e.g. a warehouse's `daily.read_dates`) with its
    minimum and maximum sale dates, so only the rate partitions in that range are scanned.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        read_rates: Callable[[date, date], DataFrame],
        since: date = START_DATE,
    ):
        super().__init__(spark, folder)
        self.read_rates = read_rates
        self.since = since
        schema = "sale_date date, currency string, sale_count bigint, converted_count bigint, revenue_eur decimal(28,2)"
        self.totals = RunningTotals(
            self.spark,
            f"{folder}/totals",
            schema,
            DatePartitioning("sale_year", "sale_date", "year"),
        )

    def updates(self, stream: DataFrame) -> DataFrame:
        return stream.filter(F.col("sale_date") >= self.since).drop(
            "sold_at", "product_id"
        )

    def apply(self, batch: DataFrame, batch_id: int, scratch: ScratchFolder) -> None:
        min_date, max_date = batch.selectExpr(
            "min(sale_date)", "max(sale_date)"
        ).first()
        if min_date is not None:
            converted = convert_at_exact_date(
                batch,
                filter_by_date_range(
                    self.read_rates(min_date, max_date), min_date, max_date
                ),
                self.since,
            )
            self.totals.add(
                scratch.keep(daily_revenue(converted)), batch_id, _sum_totals
            )

    def result(self) -> DataFrame:
        return self.totals.read()


def _sum_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy("sale_date", "currency").agg(
        *(F.expr(f"sum({name}) AS {name}") for name in _MEASURES)
    )
