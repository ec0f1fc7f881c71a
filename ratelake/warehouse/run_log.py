"""The append-only run log. A step processes many runs at once, so its log entries are also written with Spark."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelake.functions.dates import utc_date
from ratelake.schemas import INPUT_SCHEMAS
from ratelake.warehouse.layouts import DatePartitioning
from ratelake.warehouse.table import Table

logger = logging.getLogger(__name__)

# A run is one payload, file or batch from a single source. Source-level operations have a null `run_id`.
RUN_KEY = ("run_id", "source_id")
OUTCOME_SCHEMA = (
    "run_id bigint, source_id bigint, rows_processed bigint, error_message string"
)

# Rows with a null `execution_date` go to the Unix epoch partition.
BY_LOG_MONTH = DatePartitioning(
    "log_month", f"coalesce({utc_date('execution_date')}, DATE '1970-01-01')"
)


class RunLog:
    """Logs `running` when a step starts and `success` or `failed` when it ends. Write errors only emit a warning."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(
            spark, path, INPUT_SCHEMAS["run_log"], BY_LOG_MONTH, id_column="id"
        )

    @contextmanager
    def step(self, name: str) -> Iterator["Step"]:
        """Log one step. An exception in the block marks all of its runs as failed and is re-raised."""
        step = Step(self.table, name)
        try:
            yield step
        except Exception as error:
            step.fail(error)
            raise


class Step:
    """Writes the log entries for a single execution of a step."""

    def __init__(self, table: Table, name: str):
        self._table = table
        self._name = name
        self._started_at = datetime.now(UTC)
        self._runs: DataFrame | None = None

    def start(self, runs_df: DataFrame) -> None:
        """Log `running` for each run."""
        self._runs = runs_df.select(*RUN_KEY)
        self._append(
            self._runs.selectExpr(
                "*", "0 AS rows_processed", "string(NULL) AS error_message"
            ),
            ended=False,
        )

    def finish(self, outcomes_df: DataFrame) -> None:
        """Log `failed` for the runs with an `error_message`, and `success` with `rows_processed` for the others."""
        self._append(outcomes_df, ended=True)

    def fail(self, error: Exception) -> None:
        """Mark all runs as failed. If the runs are unknown or unreadable, log a step-level failure instead."""
        failure_cols = {
            "rows_processed": F.lit(0),
            "error_message": F.lit(f"{type(error).__name__}: {error}"),
        }
        if self._runs is None or not self._append(
            self._runs.withColumns(failure_cols), ended=True
        ):
            self.start(
                self._table.spark.sql(
                    "SELECT bigint(NULL) AS run_id, bigint(NULL) AS source_id"
                )
            )
            self.finish(self._runs.withColumns(failure_cols))

    def _append(self, entries_df: DataFrame, ended: bool) -> bool:
        now = datetime.now(UTC)
        duration_seconds = int((now - self._started_at).total_seconds())
        try:
            log_df = entries_df.selectExpr(
                *RUN_KEY,
                f"TIMESTAMP '{now}' AS execution_date",
                f"'{self._name}' AS etl_step",
                f"if({ended}, if(error_message IS NULL, 'success', 'failed'), 'running') AS status",
                "if(error_message IS NULL, rows_processed, 0) AS rows_processed",
                "error_message",
                f"TIMESTAMP '{self._started_at}' AS start_time",
                f"if({ended}, TIMESTAMP '{now}', NULL) AS end_time",
                f"if({ended}, {duration_seconds}, NULL) AS duration_seconds",
            )
            self._table.append(log_df, gather=False)
        except Exception:
            logger.warning(
                "could not write the run log for step %s", self._name, exc_info=True
            )
            return False
        return True
