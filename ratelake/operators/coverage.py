"""Completeness and freshness metrics for the fact tables.

Fact table keys are unique, so row counts equal distinct date or pair counts. A source's rows are aggregated
by day or pair before they are shuffled into a single partition.
"""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratelake.operators.skew import skew_join
from ratelake.operators.timeseries import series_window
from ratelake.schemas import RATE_KEY, PAIR_KEY, SERIES_KEY, SOURCE_DAY_KEY


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the name and row count of each table."""
    return union_reports(
        {
            name: table.selectExpr("count(*) AS row_count")
            for name, table in tables.items()
        }
    )


def freshness(facts: Mapping[str, DataFrame]) -> DataFrame:
    """Return the date range and distinct date and pair counts of each fact table, per source."""
    measures = (
        F.expr("min(rate_date) AS oldest_date"),
        F.expr("max(rate_date) AS latest_date"),
        F.expr("count(DISTINCT rate_date) AS unique_dates"),
        F.expr("count(DISTINCT base_currency, quote_currency) AS unique_pairs"),
    )
    report = union_reports(
        {name: fact.groupBy("source_id").agg(*measures) for name, fact in facts.items()}
    )
    return report.selectExpr("source_id", "* EXCEPT (source_id)")


def load_summary(daily: DataFrame, ytd: DataFrame) -> DataFrame:
    """Summarise the warehouse in one row: both fact table row counts, the latest date and the distinct pair count."""
    return control_totals(daily, ytd).select(
        "daily_rows", "ytd_rows", "latest_date", "pair_count"
    )


def control_totals(
    daily: DataFrame, ytd: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute counts and exact sums of both fact tables for each group, to verify a load or a copy."""
    daily_pairs = daily.groupBy(*dict.fromkeys([*group_cols, *PAIR_KEY])).agg(
        F.expr("count(*) AS daily_rows"),
        F.expr("max(rate_date) AS latest_date"),
        F.expr("sum(exchange_rate) AS rate_sum"),
    )
    ytd_groups = ytd.groupBy(*group_cols).agg(
        F.expr("count(*) AS ytd_rows"),
        F.expr("sum(ytd_avg_rate) AS ytd_avg_sum"),
        F.expr("sum(ytd_days_count) AS ytd_days_sum"),
        F.expr("count_if(ytd_variance IS NULL) AS null_variances"),
    )
    return (
        daily_pairs.unionByName(ytd_groups, allowMissingColumns=True)
        .groupBy(*group_cols)
        .agg(
            F.expr("coalesce(sum(daily_rows), 0) AS daily_rows"),
            F.expr("coalesce(sum(ytd_rows), 0) AS ytd_rows"),
            F.expr("max(latest_date) AS latest_date"),
            F.expr("count(daily_rows) AS pair_count"),
            F.expr("CAST(sum(rate_sum) AS DECIMAL(28, 8)) AS rate_sum"),
            F.expr("CAST(sum(ytd_avg_sum) AS DECIMAL(28, 8)) AS ytd_avg_sum"),
            F.expr("sum(ytd_days_sum) AS ytd_days_sum"),
            F.expr("sum(null_variances) AS null_variances"),
        )
    )


def pair_coverage(daily: DataFrame) -> DataFrame:
    """Return the day count, first date and last date for each source and pair."""
    return daily.groupBy(*SERIES_KEY).agg(
        F.expr("count(*) AS days_available"),
        F.expr("min(rate_date) AS first_date"),
        F.expr("max(rate_date) AS last_date"),
    )


def day_coverage(daily: DataFrame) -> DataFrame:
    """Count the pairs for each source and stored date."""
    return daily.groupBy(*SOURCE_DAY_KEY).agg(F.expr("count(*) AS pair_count"))


def find_incomplete_dates(days: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return `day_coverage` rows with fewer than n(n-1) pairs, for n currencies in the source's `pair_coverage`."""
    expected = (
        pairs.selectExpr(
            "source_id", "explode(array(base_currency, quote_currency)) AS currency"
        )
        .groupBy("source_id")
        .agg(
            F.expr(
                "count(DISTINCT currency) * (count(DISTINCT currency) - 1) AS expected_pairs"
            )
        )
    )
    return days.join(expected, "source_id").filter("pair_count < expected_pairs")


def date_spine(days: DataFrame, end_date: date | None = None) -> DataFrame:
    """Expand `day_coverage` to every calendar day, starting at each source's first date.

    The spine ends on `end_date`, which defaults to the source's last date. Each stored day is exploded to
    cover the gap after it, which avoids joining a calendar table.
    """
    source_window = Window.partitionBy("source_id").orderBy("rate_date")
    last_day = F.lit(end_date) if end_date else F.col("rate_date")
    return (
        days.filter(F.col("rate_date") <= last_day)
        .withColumn(
            "until",
            F.coalesce(
                F.date_sub(F.lead("rate_date").over(source_window), 1), last_day
            ),
        )
        .selectExpr("*", "explode(sequence(rate_date, until)) AS check_date")
        .selectExpr(
            "source_id",
            "check_date",
            "if(check_date = rate_date, pair_count, 0) AS records_found",
        )
    )


def filter_trading_days(spine: DataFrame, holidays: DataFrame) -> DataFrame:
    """Filter a `date_spine` to the days on which rates are expected: weekdays, excluding holidays."""
    holiday_dates = holidays.selectExpr("holiday_date AS check_date")
    return spine.filter("weekday(check_date) < 5").join(
        holiday_dates, "check_date", "left_anti"
    )


def find_missing_day_ranges(
    daily: DataFrame, holidays: DataFrame, as_of: date
) -> DataFrame:
    """Return ranges of consecutive trading days, up to `as_of`, on which a source has no rates."""
    running_window = (
        Window.partitionBy("source_id")
        .orderBy("check_date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        filter_trading_days(date_spine(day_coverage(daily), as_of), holidays)
        .withColumn("rows_so_far", F.sum("records_found").over(running_window))
        .filter("records_found = 0")
        .groupBy("source_id", "rows_so_far")
        .agg(
            F.expr("min(check_date) AS from_date"),
            F.expr("max(check_date) AS to_date"),
            F.expr("count(*) AS missing_days"),
        )
        .drop("rows_so_far")
    )


def find_calendar_gaps(daily: DataFrame) -> DataFrame:
    """Return each pair's missing dates between its source's first and last date."""
    date_ranges = daily.groupBy("source_id").agg(
        F.expr("min(rate_date) AS first_date"), F.expr("max(rate_date) AS last_date")
    )
    adjacent_dates = {
        "before": F.lag("rate_date").over(series_window()),
        "after": F.lead("rate_date").over(series_window()),
    }
    gap_boundaries = (
        daily.select(*RATE_KEY)
        .withColumns(adjacent_dates)
        .filter("before IS NULL OR NOT after <=> rate_date + 1")
    )
    leading_gap = "first_date, if(before IS NULL, rate_date - 1, NULL)"
    following_gap = "rate_date + 1, coalesce(after - 1, last_date)"
    return (
        skew_join(gap_boundaries, date_ranges, ["source_id"], "inner")
        .selectExpr(
            *SERIES_KEY,
            f"stack(2, {leading_gap}, {following_gap}) AS (gap_start, gap_end)",
        )
        .filter("gap_start <= gap_end")
        .selectExpr(*SERIES_KEY, "explode(sequence(gap_start, gap_end)) AS check_date")
        .selectExpr(
            "*", "0L AS records_found", "date_format(check_date, 'EEEE') AS day_of_week"
        )
    )


def union_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union per-table reports, adding a `table_name` column to identify each."""
    labelled = (
        df.select(F.lit(name).alias("table_name"), "*") for name, df in reports.items()
    )
    return reduce(DataFrame.union, labelled)
