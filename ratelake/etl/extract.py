"""Extract step: parse feed payloads into a CSV folder of quotes against the pivot currency."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame

from ratelake.config import CURRENCIES, START_DATE
from ratelake.etl import handover
from ratelake.operators.currencies import Codes
from ratelake.schemas import RATE_KEY
from ratelake.sources.csv_folders import write_csv
from ratelake.sources.payloads import (
    flatten_payloads,
    filter_payload_quotes,
    parse_payloads,
)
from ratelake.warehouse.run_log import RunLog
from ratelake.workspace import ScratchFolder


def extract(
    payloads: DataFrame,
    quotes_folder: str,
    log: RunLog,
    start_date: date = START_DATE,
    end_date: date | None = None,
    currencies: Codes = CURRENCIES,
) -> None:
    """Overwrite `quotes_folder` with the quotes from all payloads, and report payloads with no quotes."""
    with log.step("extract") as step, ScratchFolder(payloads.sparkSession) as scratch:
        step.start(payloads.selectExpr("payload_id AS run_id", "source_id").distinct())
        runs = scratch.keep(extract_runs(payloads, start_date, end_date, currencies))
        write_csv(
            flatten_payloads(runs).selectExpr(
                "payload_id AS run_id", *RATE_KEY, "exchange_rate"
            ),
            quotes_folder,
        )
        outcomes = runs.selectExpr(
            "*", "payload_id AS run_id", "size(quotes) AS rows_processed"
        )
        step.finish(handover.write_report(outcomes, quotes_folder))


def extract_runs(
    payloads: DataFrame,
    start_date: date = START_DATE,
    end_date: date | None = None,
    currencies: Codes = CURRENCIES,
) -> DataFrame:
    """Return each distinct payload with its `quotes` in the date range, or an `error_message` if it has none.

    `end_date` defaults to today (UTC).
    """
    filtered = filter_payload_quotes(
        parse_payloads(payloads),
        start_date,
        end_date or datetime.now(UTC).date(),
        currencies,
    )
    return filtered.selectExpr(
        "*",
        """CASE
            WHEN status = 'http_error' THEN 'the feed did not answer with status 200'
            WHEN status = 'malformed' THEN 'the body is not a valid table of rates'
            WHEN size(quotes) = 0 THEN 'no quote for the requested dates and currencies'
        END AS error_message""",
    )
