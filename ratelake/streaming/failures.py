"""Failure alerts from a streaming run log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelake.operators.runs import STEP_KEY, failure_streaks
from ratelake.operators.skew import skew_join
from ratelake.session import run_concurrently
from ratelake.streaming.job import StreamJob
from ratelake.warehouse.layouts import SOURCE_BUCKETS, SourceBucketing, with_buckets
from ratelake.warehouse.run_log import BY_LOG_MONTH
from ratelake.warehouse.table import Table
from ratelake.workspace import ScratchFolder

_FAILURE_FIELDS = "id bigint, source_id bigint, etl_step string, execution_date timestamp, error_message string"


class FailureAlerts(StreamJob):
    """Maintains a table of one alert per failed step, with its consecutive failure count. Sends no notifications.

    A batch normally needs only the *tail* of each affected step: its last success and all later rows.
    A late row that precedes the last success splits or extends an older failure streak, so the full outcome
    history is also stored, and is read only for those steps.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int = SOURCE_BUCKETS):
        super().__init__(spark, folder)
        layout = with_buckets(BY_LOG_MONTH, buckets)
        self.outcomes = Table(
            spark,
            f"{folder}/outcomes",
            f"{_FAILURE_FIELDS}, status string",
            layout,
            STEP_KEY,
        )
        self.tails = Table(
            spark,
            f"{folder}/tails",
            f"{_FAILURE_FIELDS}, status string",
            SourceBucketing(buckets),
        )
        alert_schema = (
            f"{_FAILURE_FIELDS}, last_success_id bigint, failures_in_a_row bigint"
        )
        self.alerts = Table(spark, f"{folder}/failure_alerts", alert_schema, layout)

    def updates(self, stream: DataFrame) -> DataFrame:
        outcomes = stream.filter("status IN ('success', 'failed')")
        return outcomes.selectExpr(
            "id", *STEP_KEY, "execution_date", "error_message", "status"
        )

    def apply(self, batch: DataFrame, batch_id: int, scratch: ScratchFolder) -> None:
        earliest_ids = scratch.keep(
            batch.groupBy(*STEP_KEY).agg(F.expr("min(id) AS earliest_id"))
        )
        tails = skew_join(
            self.tails.read_for_update(batch), earliest_ids, STEP_KEY, "inner"
        )
        late_steps = tails.filter("status = 'success' AND id >= earliest_id").select(
            *STEP_KEY
        )
        history = batch.unionByName(tails.drop("earliest_id"))
        if not late_steps.isEmpty():
            stored_outcomes = self.outcomes.read(
                self.outcomes.partitions_spanned(late_steps)
            )
            history = history.unionByName(
                skew_join(stored_outcomes, late_steps, STEP_KEY, "left_semi")
            )
        history = scratch.keep(history.distinct())

        # Only alerts at or after a step's earliest new row can change.
        affected = skew_join(
            history.filter("status = 'failed'"), earliest_ids, STEP_KEY
        ).filter("id >= earliest_id")
        alerts = skew_join(failure_streaks(history), earliest_ids, STEP_KEY).filter(
            "id >= earliest_id"
        )
        run_concurrently(
            self.spark,
            lambda: self.alerts.replace(alerts, ["id"], scope=affected),
            lambda: self.outcomes.append(batch),
        )

        # Write the tails last, because a replayed batch relies on the outcomes table for rows trimmed from them.
        # A replay appends its batch again, which is harmless because rows are deduplicated on read.
        last_successes = (
            history.filter("status = 'success'")
            .groupBy(*STEP_KEY)
            .agg(F.expr("max(id) AS from_id"))
        )
        new_tails = skew_join(history, last_successes, STEP_KEY).filter(
            "from_id IS NULL OR id >= from_id"
        )
        self.tails.replace(new_tails, STEP_KEY, scope=earliest_ids)

    def result(self) -> DataFrame:
        return self.alerts.read()
