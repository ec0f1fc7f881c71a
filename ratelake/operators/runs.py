"""Reports over the run log, in which a step writes `running` and later `success` or `failed`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelake.functions.dates import utc_month
from ratelake.operators.skew import SkewAwareWindow

STEP_KEY = ("source_id", "etl_step")


def get_recent_runs(run_log_df: DataFrame, limit: int = 20) -> DataFrame:
    """Return the `limit` most recent rows, ranked from 1. Null execution dates sort last."""
    detail_columns = (
        "etl_step",
        "status",
        "rows_processed",
        "duration_seconds",
        "error_message",
    )
    recent_df = run_log_df.orderBy(
        F.desc_nulls_last("execution_date"), F.desc("id")
    ).limit(limit)
    row_struct = F.struct("execution_date", "id", "source_id", *detail_columns)
    return (
        recent_df.agg(F.sort_array(F.collect_list(row_struct), asc=False).alias("rows"))
        .selectExpr("posexplode(rows)")
        .selectExpr("pos + 1 AS rank", "col.*")
        .selectExpr("rank", "id", "source_id", "execution_date", *detail_columns)
    )


def get_latest_statuses(run_log_df: DataFrame) -> DataFrame:
    """Return the latest status for each source and step."""
    return run_log_df.groupBy(*STEP_KEY).agg(
        F.expr("max_by(status, struct(execution_date, id)) AS status")
    )


def attempts(run_log_df: DataFrame) -> DataFrame:
    """Match each start to the outcome logged directly after it for the same step and run, or mark it `unfinished`."""
    events_df = run_log_df.filter("execution_date IS NOT NULL").selectExpr(
        "id",
        *STEP_KEY,
        "run_id",
        "status",
        "execution_date",
        "unix_micros(execution_date) AS micros",
    )
    descending_window = SkewAwareWindow(
        events_df, [*STEP_KEY, "run_id"], ["micros", "id"], descending=True
    )
    return (
        descending_window.with_previous(
            events_df, "struct(id, status, micros)", "following"
        )
        .filter("status = 'running'")
        .selectExpr(
            "*",
            "if(following.status IN ('success', 'failed'), following, NULL) AS ending",
        )
        .selectExpr(
            "id AS start_id",
            *STEP_KEY,
            "execution_date AS started_at",
            "coalesce(ending.status, 'unfinished') AS outcome",
            "ending.id AS end_id",
            "(ending.micros - micros) div 1000000 AS elapsed_seconds",
        )
    )


def failure_streaks(run_log_df: DataFrame) -> DataFrame:
    """Return each failure with the last preceding success, ordered by id, and the consecutive failure count."""
    outcomes_df = run_log_df.filter("status IN ('success', 'failed')")
    window = SkewAwareWindow(outcomes_df, STEP_KEY, ["id"])
    failures_df = (
        window.with_previous(
            outcomes_df, "if(status = 'success', id, NULL)", "last_success_id"
        )
        .filter("status = 'failed'")
        .selectExpr(
            "id", *STEP_KEY, "execution_date", "error_message", "last_success_id"
        )
    )
    return window.with_row_number(
        failures_df, "failures_in_a_row", restart_by=["last_success_id"]
    )


def step_reliability(run_log_df: DataFrame) -> DataFrame:
    """Compute status counts, rows processed and exact duration percentiles per step and UTC month.

    Percentiles come from a histogram of whole seconds, which avoids shuffling a month's rows to one task.
    """
    histogram_df = (
        run_log_df.filter("execution_date IS NOT NULL")
        .groupBy(
            F.expr(f"{utc_month('execution_date')} AS month_start"),
            "etl_step",
            F.expr("if(status = 'success', duration_seconds, NULL) AS seconds"),
        )
        .agg(
            F.expr("count_if(status = 'running') AS started"),
            F.expr("count_if(status = 'success') AS succeeded"),
            F.expr("count_if(status = 'failed') AS failed"),
            F.expr(
                "sum(if(status = 'success', coalesce(rows_processed, 0), 0)) AS rows_processed"
            ),
        )
    )
    duration_count = "sum(if(seconds IS NULL, 0, succeeded))"
    return (
        histogram_df.selectExpr(
            "*",
            f"{duration_count} OVER (PARTITION BY month_start, etl_step ORDER BY seconds) AS reached",
            f"{duration_count} OVER (PARTITION BY month_start, etl_step) AS total",
        )
        .groupBy("month_start", "etl_step")
        .agg(
            *(
                F.expr(f"sum({name}) AS {name}")
                for name in ("started", "succeeded", "failed", "rows_processed")
            ),
            F.expr(
                "min(seconds) FILTER (WHERE reached * 2 >= total) AS median_seconds"
            ),
            F.expr(
                "min(seconds) FILTER (WHERE reached * 100 >= total * 95) AS p95_seconds"
            ),
            F.expr("max(seconds) AS max_seconds"),
        )
    )
