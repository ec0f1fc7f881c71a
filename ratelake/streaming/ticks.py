"""Streaming jobs over intraday ticks: latest rates, hourly bars, feed sessions and jump alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelake.functions.dates import utc_date
from ratelake.operators import ticks
from ratelake.operators.skew import skew_join
from ratelake.schemas import RATE_KEY, SERIES_KEY
from ratelake.session import run_concurrently
from ratelake.streaming.job import StreamJob
from ratelake.streaming.totals import RunningTotals
from ratelake.warehouse.layouts import (
    SOURCE_BUCKETS,
    DatePartitioning,
    SourceBucketing,
    PartitionLevel,
    with_buckets,
)
from ratelake.warehouse.table import Table
from ratelake.workspace import ScratchFolder

_SERIES_FIELDS = "source_id bigint, base_currency string, quote_currency string"
_TICK_FIELDS = (
    f"{_SERIES_FIELDS}, tick_id bigint, quoted_at timestamp, exchange_rate double"
)
_SPAN_FIELDS = "source_id bigint, first_tick_at timestamp, last_tick_at timestamp, tick_count bigint"


def _daily_partition_layout(
    timestamp_expr: str, buckets: int
) -> tuple[PartitionLevel, ...]:
    return with_buckets(
        DatePartitioning("tick_day", utc_date(timestamp_expr), "day"), buckets
    )


class SeenTicks:
    """Tracks all processed tick ids to detect duplicates no matter how late they arrive.

    The ids are stored in a table rather than the state store, and each batch reads only its own days and buckets.
    """

    def __init__(self, spark: SparkSession, base_path: str, buckets: int):
        schema = (
            "tick_id bigint, source_id bigint, quoted_at timestamp, batch_id bigint"
        )
        self._table = Table(
            spark,
            f"{base_path}/seen_ticks",
            schema,
            _daily_partition_layout("quoted_at", buckets),
        )

    def first_sightings(
        self, batch_df: DataFrame, batch_id: int, scratch: ScratchFolder
    ) -> DataFrame:
        """Deduplicate ticks within and across batches and record the new ids. A replay returns the same rows."""
        seen_df = self._table.read_for_update(batch_df).filter(f"batch_id < {batch_id}")
        # Put the batch on the right so Spark can broadcast it and avoid shuffling the stored ids.
        duplicates_df = seen_df.join(
            batch_df.select("tick_id").distinct(), "tick_id", "left_semi"
        )
        new_df = scratch.keep(
            batch_df.distinct().join(duplicates_df, "tick_id", "left_anti")
        )
        self._table.append(new_df.withColumn("batch_id", F.lit(batch_id)))
        return new_df


class LatestRates(StreamJob):
    """Maintains the latest tick per source and currency pair. Only that tick is held in streaming state."""

    def __init__(
        self, spark: SparkSession, base_path: str, buckets: int = SOURCE_BUCKETS
    ):
        super().__init__(spark, base_path)
        self.board = Table(
            spark, f"{base_path}/latest_rates", _TICK_FIELDS, SourceBucketing(buckets)
        )

    def updates(self, stream_df: DataFrame) -> DataFrame:
        return ticks.get_latest_ticks(ticks.filter_valid_ticks(stream_df))

    def apply(self, batch_df: DataFrame, batch_id: int, scratch: ScratchFolder) -> None:
        self.board.replace(batch_df, SERIES_KEY)

    def result(self) -> DataFrame:
        return self.board.read()


class HourlyBars(StreamJob):
    """Aggregates hourly OHLC bars per source and currency pair. A late tick updates the bar for its event time."""

    def __init__(
        self, spark: SparkSession, base_path: str, buckets: int = SOURCE_BUCKETS
    ):
        super().__init__(spark, base_path)
        self.seen = SeenTicks(spark, base_path, buckets)
        rate_fields = ", ".join(
            f"{name}_rate double" for name in ("open", "high", "low", "close", "avg")
        )
        boundary_fields = ", ".join(
            f"{name}_tick struct<quoted_at: timestamp, tick_id: bigint>"
            for name in ("first", "last")
        )
        schema = f"{_SERIES_FIELDS}, hour_start timestamp, {rate_fields}, tick_count bigint, {boundary_fields}"
        self.bars = RunningTotals(
            spark,
            f"{base_path}/hourly_bars",
            schema,
            _daily_partition_layout("hour_start", buckets),
        )

    def updates(self, stream_df: DataFrame) -> DataFrame:
        return ticks.filter_valid_ticks(stream_df)

    def apply(self, batch_df: DataFrame, batch_id: int, scratch: ScratchFolder) -> None:
        self.bars.add(
            ticks.to_single_tick_bars(
                self.seen.first_sightings(batch_df, batch_id, scratch)
            ),
            batch_id,
            ticks.merge_bars,
        )

    def result(self) -> DataFrame:
        return self.bars.read().drop("first_tick", "last_tick")


class FeedSessions(StreamJob):
    """Sessionizes ticks by source. A late tick may extend a session or merge two sessions."""

    def __init__(
        self, spark: SparkSession, base_path: str, buckets: int = SOURCE_BUCKETS
    ):
        super().__init__(spark, base_path)
        self.seen = SeenTicks(spark, base_path, buckets)
        # Partition each session by the last day on which a tick could still extend it.
        expiry_expr = f"last_tick_at + INTERVAL {ticks.SESSION_GAP_SECONDS} SECONDS"
        self.sessions = RunningTotals(
            spark,
            f"{base_path}/sessions",
            _SPAN_FIELDS,
            _daily_partition_layout(expiry_expr, buckets),
        )

    def updates(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter("quoted_at IS NOT NULL").select(
            "tick_id", "source_id", "quoted_at"
        )

    def apply(self, batch_df: DataFrame, batch_id: int, scratch: ScratchFolder) -> None:
        spans_df = ticks.aggregate_activity_spans(
            self.seen.first_sightings(batch_df, batch_id, scratch)
        )
        self.sessions.add(
            spans_df,
            batch_id,
            ticks.merge_sessions,
            reaches_from=utc_date("first_tick_at"),
        )

    def result(self) -> DataFrame:
        return self.sessions.read()


class JumpAlerts(StreamJob):
    """Emits an alert for each tick whose rate differs from the previous tick by more than `threshold_pct` percent.

    A late tick can fall between any two others, so the full history is stored, partitioned by day. Each batch
    reads only the affected days in full, and just the first and last tick of the other days. Alerts are
    then recomputed for the batch's ticks and for the ticks that immediately follow them.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        threshold_pct: float = 1.0,
        buckets: int = SOURCE_BUCKETS,
    ):
        super().__init__(spark, base_path)
        self.threshold_pct = threshold_pct
        tick_schema = f"{_TICK_FIELDS}, rate_date date"
        layout = with_buckets(DatePartitioning("tick_day", "rate_date", "day"), buckets)
        self.history = Table(spark, f"{base_path}/ticks", tick_schema, layout)
        self.day_edges = Table(spark, f"{base_path}/day_edges", tick_schema, layout)
        alert_schema = f"{_TICK_FIELDS}, previous_rate double, change_pct double"
        self.alerts = Table(
            spark,
            f"{base_path}/jump_alerts",
            alert_schema,
            _daily_partition_layout("quoted_at", buckets),
        )

    def updates(self, stream_df: DataFrame) -> DataFrame:
        return ticks.with_rate_date(ticks.filter_valid_ticks(stream_df))

    def apply(self, batch_df: DataFrame, batch_id: int, scratch: ScratchFolder) -> None:
        day_keys_df = scratch.keep(batch_df.select(*RATE_KEY).distinct())
        history_df = skew_join(
            self.history.read_for_update(day_keys_df),
            day_keys_df,
            RATE_KEY,
            "left_semi",
        )
        self.day_edges.recover()
        bucket_boundaries_df = self.day_edges.read(
            self.day_edges.partitions_spanned(day_keys_df)
        )
        boundaries_df = skew_join(
            bucket_boundaries_df,
            day_keys_df.select(*SERIES_KEY).distinct(),
            SERIES_KEY,
            "left_semi",
        )
        combined_df = scratch.keep(
            batch_df.withColumn("is_new", F.lit(True))
            .unionByName(
                history_df.unionByName(boundaries_df).withColumn("is_new", F.lit(False))
            )
            .groupBy(*batch_df.columns)
            .agg(F.expr("max(is_new) AS is_new"))
        )
        updated_boundaries_df = self._edges(
            skew_join(combined_df, day_keys_df, RATE_KEY, "left_semi")
        )
        # A replayed batch is appended twice, which is safe because ticks are deduplicated on read.
        run_concurrently(
            self.spark,
            lambda: self._decide(combined_df, scratch),
            lambda: self.day_edges.replace(
                updated_boundaries_df, RATE_KEY, scope=day_keys_df
            ),
            lambda: self.history.append(combined_df.filter("is_new")),
        )

    def result(self) -> DataFrame:
        return self.alerts.read().selectExpr("tick_id", "* EXCEPT (tick_id)")

    def _decide(self, ticks_df: DataFrame, scratch: ScratchFolder) -> None:
        lagged_df = ticks.with_previous_tick(ticks_df, ["exchange_rate", "is_new"])
        affected_df = scratch.keep(lagged_df.filter("is_new OR previous.is_new"))
        self.alerts.replace(
            ticks.filter_rate_jumps(affected_df, self.threshold_pct),
            ["tick_id"],
            scope=affected_df,
        )

    @staticmethod
    def _edges(ticks_df: DataFrame) -> DataFrame:
        tick_expr = "struct(quoted_at, tick_id, exchange_rate)"
        boundaries_df = ticks_df.groupBy(*RATE_KEY).agg(
            F.expr(f"array(min({tick_expr}), max({tick_expr})) AS ends")
        )
        return boundaries_df.selectExpr(*RATE_KEY, "inline(ends)")
