"""Staging data passed between ETL steps: a CSV folder with a nested per-run status report."""

from pyspark.sql import DataFrame, SparkSession

from ratelake import schemas
from ratelake.sources.csv_folders import read_csv, write_csv
from ratelake.warehouse.run_log import OUTCOME_SCHEMA, RUN_KEY
from ratelake.workspace import Folder

QUOTES_SCHEMA = f"run_id bigint, {schemas.QUOTES}"
PAIR_RATES_SCHEMA = f"run_id bigint, {schemas.PAIR_RATES}"
YTD_RATES_SCHEMA = f"run_id bigint, {schemas.YTD_RATES}"

# Readers skip paths that start with an underscore. Overwriting the parent folder deletes them.
_REPORT_PATH = "_report/runs"
COMPLETION_MARKER = "_COMPLETE"


def write_report(outcomes: DataFrame, folder: str) -> DataFrame:
    """Write each run's row count or error, mark the folder as complete, and return the report."""
    row_count_expr = "if(error_message IS NULL, rows_processed, 0) AS rows_processed"
    write_csv(
        outcomes.selectExpr(*RUN_KEY, row_count_expr, "error_message"),
        f"{folder}/{_REPORT_PATH}",
    )
    Folder(outcomes.sparkSession, folder).mark(COMPLETION_MARKER)
    return read_report(outcomes.sparkSession, folder)


def read_report(spark: SparkSession, folder: str) -> DataFrame:
    """Read the per-run outcomes of the step that wrote `folder`."""
    return read_csv(spark, f"{folder}/{_REPORT_PATH}", OUTCOME_SCHEMA)


def read_successful_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the runs that succeeded in the step that wrote `folder`."""
    return read_report(spark, folder).filter("error_message IS NULL")
