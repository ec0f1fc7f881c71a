"""Transform step: derive pair rates and year-to-date metrics from each run's quotes and write them as CSV."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelake.config import CURRENCIES, PIVOT_CURRENCY
from ratelake.etl import handover
from ratelake.functions.codes import is_usable_rate
from ratelake.operators.cross_rates import (
    daily_legs,
    deal_years,
    pair_rates,
    pairs_per_day,
)
from ratelake.operators.currencies import Codes
from ratelake.operators.dealing import PARTITION_COLUMN
from ratelake.operators.skew import skew_join
from ratelake.operators.ytd import ytd_metrics
from ratelake.schemas import PAIR_KEY
from ratelake.session import run_concurrently
from ratelake.sources.csv_folders import read_csv, write_csv
from ratelake.sources.quote_files import HEADER, parse_quote_files
from ratelake.warehouse.run_log import RUN_KEY, RunLog
from ratelake.workspace import ScratchFolder

INVALID_RATE_MESSAGE = "a rate is not a finite number above zero"

_LINE_ERROR_EXPR = f"""CASE
    WHEN status != 'ok' THEN concat('a line does not parse: ', status)
    WHEN {" OR ".join(f"{name} IS NULL" for name in HEADER)} THEN 'a field is empty'
    WHEN base_currency != '{PIVOT_CURRENCY}' THEN 'a quote is not against {PIVOT_CURRENCY}'
    WHEN NOT {is_usable_rate("exchange_rate")} THEN '{INVALID_RATE_MESSAGE}'
END"""


def transform(
    spark: SparkSession,
    quotes_folder: str,
    pairs_folder: str,
    ytd_folder: str | None,
    log: RunLog,
    currencies: Codes = CURRENCIES,
) -> None:
    """Transform the output of the extract step.

    The metrics in `ytd_folder` cover only the dates within each run. The load step doesn't need them, since it
    recomputes them over the stored history; pass None to skip them.
    """
    with log.step("transform") as step:
        runs = handover.read_successful_runs(spark, quotes_folder)
        step.start(runs)
        # Extracted keys are unique within a run, so line order doesn't matter.
        lines = read_csv(spark, quotes_folder, handover.QUOTES_SCHEMA).selectExpr(
            "*", "'ok' AS status", "0 AS line_no"
        )
        step.finish(_transform_lines(runs, lines, pairs_folder, ytd_folder, currencies))


def transform_files(
    files: DataFrame,
    pairs_folder: str,
    ytd_folder: str | None,
    log: RunLog,
    currencies: Codes = CURRENCIES,
) -> None:
    """Transform quote files, one run per file. Within a file, keep the last line per date and currency."""
    with log.step("transform") as step:
        runs = files.selectExpr("file_id AS run_id", "source_id")
        step.start(runs)
        lines = parse_quote_files(files).withColumnRenamed("file_id", "run_id")
        step.finish(_transform_lines(runs, lines, pairs_folder, ytd_folder, currencies))


def _transform_lines(
    runs: DataFrame,
    lines: DataFrame,
    pairs_folder: str,
    ytd_folder: str | None,
    currencies: Codes,
) -> DataFrame:
    """Write outputs for runs with no invalid lines, and return the outcome of every run."""
    with ScratchFolder(lines.sparkSession) as scratch:
        # Materialize one compact row per run and day so the text is parsed only once.
        validated_lines = lines.selectExpr("*", f"{_LINE_ERROR_EXPR} AS error")
        daily_quotes = scratch.keep(
            daily_legs(
                validated_lines, "line_no", (*RUN_KEY, "rate_date", "error"), currencies
            )
        )
        valid_quotes = daily_quotes.filter("error IS NULL").drop("error")
        failed_runs = (
            daily_quotes.filter("error IS NOT NULL").select("run_id").distinct()
        )
        accepted_quotes = skew_join(valid_quotes, failed_runs, ["run_id"], "left_anti")
        pairs = pair_rates(
            deal_years(accepted_quotes, RUN_KEY, pairs_per_day(currencies))
            if ytd_folder
            else accepted_quotes
        )
        writes = [partial(write_csv, pairs.drop(PARTITION_COLUMN), pairs_folder)]
        if ytd_folder:
            writes.append(
                partial(
                    write_csv,
                    ytd_metrics(
                        pairs, series=(*RUN_KEY, *PAIR_KEY, PARTITION_COLUMN)
                    ).drop(PARTITION_COLUMN),
                    ytd_folder,
                )
            )
        run_concurrently(lines.sparkSession, *writes)
        return handover.write_report(
            _build_run_outcomes(runs, daily_quotes, pair_rates(valid_quotes)),
            pairs_folder,
        )


def _build_run_outcomes(
    runs: DataFrame, daily_quotes: DataFrame, pairs: DataFrame
) -> DataFrame:
    return (
        runs.select(*RUN_KEY)
        .unionByName(
            daily_quotes.selectExpr(*RUN_KEY, "error", "true AS has_lines"),
            allowMissingColumns=True,
        )
        .unionByName(
            pairs.groupBy(*RUN_KEY).agg(F.expr("count(*) AS pair_rows")),
            allowMissingColumns=True,
        )
        .groupBy(*RUN_KEY)
        .agg(
            # Each pair rate has one corresponding year-to-date row.
            F.expr("2 * coalesce(sum(pair_rows), 0) AS rows_processed"),
            F.expr(
                "if(count(has_lines) = 0, 'the file holds no quote', min(error)) AS error_message"
            ),
        )
    )
