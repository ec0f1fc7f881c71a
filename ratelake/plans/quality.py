"""Data quality checks for the fact tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ratelake.operators import checklist, coverage, rate_matrices, timeseries, triangles
from ratelake.operators.cross_rates import cross_rates
from ratelake.operators.currencies import filter_pairs
from ratelake.operators.quotes import usable_quotes
from ratelake.operators.reconcile import reconcile
from ratelake.plans.defaults import AS_OF
from ratelake.plans.starting_points import stored_rates, read_stored_ytd
from ratelake.sources.tables import read_table


def warehouse_validation_report(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Check each source's pair coverage, date completeness, gaps, triangulation, freshness and step outcomes."""
    holidays = read_table(spark, data_dir, "market_holidays")
    run_log = read_table(spark, data_dir, "run_log")
    return checklist.build_validation_report(
        stored_rates(spark, data_dir), holidays, run_log, as_of
    )


def warehouse_constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that violate each constraint of each warehouse table."""
    return checklist.audit_constraints(
        *_read_warehouse_tables(spark, data_dir).values()
    )


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each of the four warehouse tables."""
    return coverage.row_counts(_read_warehouse_tables(spark, data_dir))


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row with both fact tables' row counts, the latest date and the pair count."""
    return coverage.load_summary(
        stored_rates(spark, data_dir), read_stored_ytd(spark, data_dir)
    )


def freshness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the date range and coverage of both fact tables for each source."""
    fact_tables = {
        "Daily Rates": stored_rates(spark, data_dir),
        "YTD Metrics": read_stored_ytd(spark, data_dir),
    }
    return coverage.freshness(fact_tables)


def ytd_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each pair's missing, orphaned and stale YTD rows, and the date from which to rebuild them."""
    return checklist.audit_ytd(
        stored_rates(spark, data_dir), read_stored_ytd(spark, data_dir)
    )


def pair_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day count, first date and last date for each pair."""
    return coverage.pair_coverage(stored_rates(spark, data_dir))


def incomplete_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dates on which a source has fewer pairs than expected for its currencies."""
    daily = stored_rates(spark, data_dir)
    return coverage.find_incomplete_dates(
        coverage.day_coverage(daily), coverage.pair_coverage(daily)
    )


def date_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a date spine over each source's history, with the number of stored rates per calendar day."""
    return coverage.date_spine(coverage.day_coverage(stored_rates(spark, data_dir)))


def calendar_gaps(
    spark: SparkSession,
    data_dir: str,
    base: str | None = None,
    quote: str | None = None,
) -> DataFrame:
    """Find calendar days with no rate for a pair, with the weekday to distinguish weekends from missing data."""
    return filter_pairs(
        coverage.find_calendar_gaps(stored_rates(spark, data_dir)), base, quote
    )


def missing_day_ranges(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Find the ranges of missing trading days to backfill for each source."""
    holidays = read_table(spark, data_dir, "market_holidays")
    return coverage.find_missing_day_ranges(
        stored_rates(spark, data_dir), holidays, as_of
    )


def triangulation_check(
    spark: SparkSession,
    data_dir: str,
    base: str = "EUR",
    via: str = "SEK",
    quote: str = "NOK",
) -> DataFrame:
    """Compare a pair's stored rate with the cross rate through a third currency, on each date."""
    return triangles.check_triangulation(
        stored_rates(spark, data_dir), base, via, quote
    )


def cycle_check(
    spark: SparkSession,
    data_dir: str,
    start: str = "EUR",
    second: str = "NOK",
    third: str = "SEK",
) -> DataFrame:
    """Check whether a round-trip conversion through two other currencies preserves the amount, on each date."""
    return triangles.compute_cycle_products(
        stored_rates(spark, data_dir), start, second, third
    )


def triangulation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored rates that fail triangulation and flag those most likely to be incorrect."""
    return triangles.audit_triangulation(stored_rates(spark, data_dir))


def arbitrage_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dates on which a source's rates contain an arbitrage cycle."""
    return rate_matrices.find_arbitrage_cycles(stored_rates(spark, data_dir))


def consistent_rate_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a consistent set of euro rates to each day's pairs, for repairing inconsistent or missing rates."""
    return rate_matrices.fit_consistent_rates(stored_rates(spark, data_dir))


def frozen_rate_runs(
    spark: SparkSession, data_dir: str, min_days: int = 5
) -> DataFrame:
    """Find runs of unchanged rates, which indicate a stale feed or a currency peg."""
    return timeseries.find_constant_rate_runs(stored_rates(spark, data_dir), min_days)


def rate_spike_flags(
    spark: SparkSession, data_dir: str, lookback: int = 9, threshold_pct: int = 5
) -> DataFrame:
    """Detect rate spikes relative to each pair's recent rates."""
    return timeseries.detect_spikes(
        stored_rates(spark, data_dir), lookback, threshold_pct
    )


def reconcile_quotes_with_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile stored rates with rates recomputed from the raw quotes, by source and month."""
    derived = cross_rates(
        usable_quotes(read_table(spark, data_dir, "raw_quotes")), "quote_id"
    )
    return reconcile(stored_rates(spark, data_dir), derived)


def _read_warehouse_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        "dim_currencies": read_table(spark, data_dir, "dim_currencies"),
        "daily_rates": stored_rates(spark, data_dir),
        "ytd_rates": read_stored_ytd(spark, data_dir),
        "run_log": read_table(spark, data_dir, "run_log"),
    }
