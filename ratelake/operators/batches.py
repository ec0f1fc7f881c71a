"""Profiling, validation and upsert previews for staged batches of pair rates.

`lines` are staged rows with normalised currency codes. Each batch is accepted or rejected as a whole, and
duplicate keys are resolved by keeping the highest `line_id`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelake.operators.constraints import daily_rules, first_broken
from ratelake.operators.skew import skew_join
from ratelake.schemas import RATE_KEY


def profile_batches(lines: DataFrame) -> DataFrame:
    """Return the row count, date range, and distinct date and pair counts of each batch."""
    return lines.groupBy("batch_id").agg(
        F.expr("count(*) AS row_count"),
        F.expr("min(rate_date) AS first_date"),
        F.expr("max(rate_date) AS last_date"),
        F.expr("count(DISTINCT rate_date) AS date_count"),
        F.expr("count(DISTINCT base_currency, quote_currency) AS pair_count"),
    )


def find_key_conflicts(lines: DataFrame, daily: DataFrame) -> DataFrame:
    """Return staged keys that would conflict on insert because they are duplicated or already stored."""
    staged = (
        lines.dropna(subset=list(RATE_KEY))
        .groupBy(*RATE_KEY)
        .agg(
            F.expr("count(*) AS staged_rows"),
            F.expr("count(DISTINCT batch_id) AS batch_count"),
            F.expr("max(line_id) AS last_line_id"),
        )
    )
    return (
        staged.join(
            daily.selectExpr(*RATE_KEY, "true AS already_stored"),
            list(RATE_KEY),
            "left",
        )
        .fillna({"already_stored": False})
        .filter("staged_rows > 1 OR already_stored")
    )


def find_rejected_batches(lines: DataFrame, known_codes: Sequence[str]) -> DataFrame:
    """Return the batches with any constraint violation, each with one violated `rule`."""
    violations = lines.withColumn(
        "rule", first_broken(daily_rules(known_codes))
    ).filter("rule IS NOT NULL")
    return violations.groupBy("batch_id").agg(F.expr("min(rule) AS rule"))


def filter_accepted_lines(lines: DataFrame, rejected_batches: DataFrame) -> DataFrame:
    """Exclude the lines of the batches returned by `find_rejected_batches`."""
    return skew_join(lines, rejected_batches, ["batch_id"], "left_anti")


def deduplicate_rates(accepted_lines: DataFrame) -> DataFrame:
    """Keep the last accepted rate for each key, rounded half up to 8 decimal places."""
    last_rate = F.expr(
        "CAST(max_by(exchange_rate, line_id) AS DECIMAL(18, 8)) AS exchange_rate"
    )
    return accepted_lines.groupBy(*RATE_KEY).agg(last_rate)


def upsert_counts(
    lines: DataFrame, rejected_batches: DataFrame, daily: DataFrame
) -> DataFrame:
    """Count the inserted, updated and rejected lines in each batch.

    Only the first accepted line for a new key is an insert; the rest are updates, even if the rate is unchanged.
    """
    inserts = (
        filter_accepted_lines(lines, rejected_batches)
        .groupBy(*RATE_KEY)
        .agg(F.expr("min_by(batch_id, line_id) AS batch_id"))
        .join(daily, list(RATE_KEY), "left_anti")
        .groupBy("batch_id")
        .agg(F.expr("count(*) AS inserts"))
    )
    return (
        lines.groupBy("batch_id")
        .agg(F.expr("count(*) AS lines"))
        .join(rejected_batches, "batch_id", "left")
        .join(inserts, "batch_id", "left")
        .selectExpr(
            "batch_id",
            "rule IS NULL AS accepted",
            "coalesce(inserts, 0) AS rows_inserted",
            "if(rule IS NULL, lines - coalesce(inserts, 0), 0) AS rows_updated",
            "if(rule IS NULL, 0, lines) AS rows_refused",
        )
    )


def detect_rate_changes(incoming: DataFrame, daily: DataFrame) -> DataFrame:
    """Return new or changed incoming rates with the stored `old_rate`, which is null for a new key."""
    stored = daily.selectExpr(*RATE_KEY, "exchange_rate AS old_rate")
    return incoming.join(stored, list(RATE_KEY), "left").filter(
        "exchange_rate IS DISTINCT FROM old_rate"
    )
