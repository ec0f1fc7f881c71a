"""Warehouse-wide data quality checks."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelake.config import CURRENCIES
from ratelake.operators import constraints, coverage
from ratelake.operators.currencies import collect_dimension_codes
from ratelake.operators.dealing import PARTITION_COLUMN, deal, choose_num_partitions
from ratelake.operators.runs import get_latest_statuses
from ratelake.operators.triangles import check_triangulation
from ratelake.operators.ytd import SALTED_SERIES_KEY, ytd_metrics
from ratelake.schemas import RATE_KEY, PAIR_KEY, SERIES_KEY, YTD_COLUMNS
from ratelake.workspace import materialize

# Maximum number of findings allowed for each check to pass.
TOLERANCES = {
    "missing_pairs": 0,
    "incomplete_dates": 0,
    "missing_trading_days": 0,
    "broken_triangles": 0,
    "days_behind": 1,
    "unsuccessful_steps": 0,
}


def build_validation_report(
    daily: DataFrame, holidays: DataFrame, run_log: DataFrame, as_of: date
) -> DataFrame:
    """Return the number of findings and the pass/fail result for each stored source and check."""
    expected_pairs = len(CURRENCIES) * (len(CURRENCIES) - 1)
    days = materialize(coverage.day_coverage(daily))
    pairs = materialize(coverage.pair_coverage(daily))
    sources = pairs.groupBy("source_id").agg(
        F.expr(f"{expected_pairs} - count(*) AS missing_pairs"),
        F.datediff(F.lit(as_of), F.max("last_date")).alias("days_behind"),
    )
    failures = {
        "incomplete_dates": coverage.find_incomplete_dates(days, pairs),
        "missing_trading_days": coverage.filter_trading_days(
            coverage.date_spine(days), holidays
        ).filter("records_found = 0"),
        "broken_triangles": check_triangulation(daily).filter("NOT consistent"),
        "unsuccessful_steps": get_latest_statuses(run_log).filter(
            "status != 'success'"
        ),
    }
    failure_counts = (
        df.groupBy("source_id").agg(F.expr(f"count(*) AS {name}"))
        for name, df in failures.items()
    )
    findings = reduce(
        lambda acc, df: acc.join(df, "source_id", "left"), failure_counts, sources
    )

    checks = ", ".join(
        f"'{name}', greatest({name}, 0L), {tolerance}"
        for name, tolerance in TOLERANCES.items()
    )
    return findings.selectExpr(
        "source_id",
        f"stack({len(TOLERANCES)}, {checks}) AS (check_name, findings, tolerance)",
    ).selectExpr(
        "source_id", "check_name", "findings", "findings <= tolerance AS passed"
    )


def audit_constraints(
    currencies: DataFrame, daily: DataFrame, ytd: DataFrame, run_log: DataFrame
) -> DataFrame:
    """Count the stored rows that violate each constraint, per table.

    Loads validate their own rows, but other writers can add unvalidated files to a Parquet table.
    """
    codes = collect_dimension_codes(currencies)
    return coverage.union_reports(
        {
            "dim_currencies": constraints.violation_counts(
                currencies, constraints.currency_rules(), ["currency_code"]
            ),
            "daily_rates": constraints.violation_counts(
                daily, constraints.daily_rules(codes), RATE_KEY
            ),
            "ytd_rates": constraints.violation_counts(
                ytd, constraints.ytd_rules(codes), RATE_KEY
            ),
            "run_log": constraints.violation_counts(
                run_log, constraints.run_log_rules(), ["id"]
            ),
        }
    )


def audit_ytd(daily: DataFrame, ytd: DataFrame) -> DataFrame:
    """Reconcile each series' stored year-to-date rows with those recomputed from its daily rates.

    Counts missing, orphaned and outdated rows, and returns the earliest affected date as `rebuild_from`.
    The `reported_` columns hold the values that reports currently show, which may be incorrect.
    """
    metrics_struct = f"struct({', '.join(YTD_COLUMNS)})"
    # Co-partition both fact tables by series, so recomputing and comparing need no further shuffle.
    num_partitions = choose_num_partitions(
        daily.sparkSession, daily.count() + ytd.count()
    )
    daily, ytd = (
        deal(fact, ["bigint(source_id)", *PAIR_KEY], num_partitions)
        for fact in (daily, ytd)
    )
    expected = ytd_metrics(daily, SALTED_SERIES_KEY).selectExpr(
        *RATE_KEY, PARTITION_COLUMN, f"{metrics_struct} AS expected"
    )
    joined = expected.join(
        ytd.selectExpr(*RATE_KEY, PARTITION_COLUMN, f"{metrics_struct} AS stored"),
        [*RATE_KEY, PARTITION_COLUMN],
        "full",
    )
    stored_date = "if(stored IS NOT NULL, rate_date, NULL)"
    measures = {
        "daily_rows": "count(expected)",
        "ytd_rows": "count(stored)",
        "daily_latest": "max(if(expected IS NOT NULL, rate_date, NULL))",
        "ytd_latest": f"max({stored_date})",
        "missing_rows": "count_if(stored IS NULL)",
        "orphan_rows": "count_if(expected IS NULL)",
        "outdated_rows": "count_if(stored != expected)",
        "rebuild_from": "min(if(stored IS DISTINCT FROM expected, rate_date, NULL))",
        "reported_avg_rate": f"max_by(stored.ytd_avg_rate, {stored_date})",
        "reported_change_pct": f"max_by(stored.ytd_change_pct, {stored_date})",
    }
    return joined.groupBy(*SERIES_KEY).agg(
        *(F.expr(f"{measure} AS {name}") for name, measure in measures.items())
    )
