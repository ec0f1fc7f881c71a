"""Reports over year-to-date rows.

They accept the stored YTD table, or just the rows they need from `ratelake.operators.ytd`. Rankings run
after filtering to a single date, when a source has at most one row per pair.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratelake.functions.codes import CURRENCY_PAIR
from ratelake.functions.exact import percent, quotient
from ratelake.operators.currencies import Codes, filter_pairs
from ratelake.operators.lookups import get_latest_rows
from ratelake.schemas import RATE_KEY, PAIR_KEY, SOURCE_DAY_KEY

LATEST_YTD_COLUMNS = (
    *RATE_KEY,
    f"{CURRENCY_PAIR} AS currency_pair",
    "ytd_avg_rate",
    "ytd_min_rate",
    "ytd_max_rate",
    "ytd_change_pct",
    "ytd_days_count",
)


def latest_ytd(ytd: DataFrame) -> DataFrame:
    """Return the latest YTD metrics for each source and pair, regardless of age."""
    return get_latest_rows(ytd, 1).selectExpr(*LATEST_YTD_COLUMNS)


def get_ytd_snapshot(ytd: DataFrame) -> DataFrame:
    """Return the latest YTD summary for each source and pair, including its first and current rates."""
    return get_latest_rows(ytd, 1).selectExpr(
        *SOURCE_DAY_KEY,
        f"{CURRENCY_PAIR} AS currency_pair",
        "ytd_avg_rate AS avg_rate_ytd",
        "ytd_min_rate AS min_rate_ytd",
        "ytd_max_rate AS max_rate_ytd",
        "ytd_first_rate AS rate_jan_1",
        "ytd_last_rate AS rate_current",
        "ytd_change_pct AS change_pct_ytd",
        "ytd_days_count AS trading_days",
    )


def get_month_end_metrics(ytd: DataFrame, year: int) -> DataFrame:
    """Return YTD metrics at each calendar month end of `year`, omitting months with no rate on that day."""
    return ytd.filter(
        f"rate_date = last_day(rate_date) AND year(rate_date) = {year:d}"
    ).selectExpr(
        "source_id",
        "rate_date AS month_end",
        *PAIR_KEY,
        "ytd_avg_rate",
        "ytd_change_pct",
        "ytd_days_count",
    )


def filter_latest_date(ytd: DataFrame) -> DataFrame:
    """Filter to each source's latest date across all pairs. Pairs with no row on that date are excluded."""
    latest_rows = get_latest_rows(ytd, 1).selectExpr(
        "*", "max(rate_date) OVER (PARTITION BY source_id) AS latest_date"
    )
    return latest_rows.filter("rate_date = latest_date").drop("rank", "latest_date")


def rank_by_ytd_change(
    ytd: DataFrame, base: str, quotes: Codes | None = None
) -> DataFrame:
    """Rank the pairs of `base` by YTD change, as of each source's latest date across all pairs."""
    # Compute the latest date separately so that metrics are read or derived only for the selected pairs.
    latest_dates = ytd.groupBy("source_id").agg(F.expr("max(rate_date) AS rate_date"))
    latest_rows = filter_pairs(ytd, base, quotes).join(
        latest_dates, list(SOURCE_DAY_KEY), "left_semi"
    )
    metrics = latest_rows.selectExpr("*", f"{CURRENCY_PAIR} AS currency_pair")
    return metrics.withColumn(
        "rank", _rank_in_source("ytd_change_pct", ["currency_pair"])
    ).selectExpr(
        "source_id",
        "currency_pair",
        "rate_date",
        "rank",
        "ytd_first_rate AS rate_jan_1",
        "ytd_last_rate AS rate_latest",
        "ytd_change_pct AS change_pct",
        "ytd_min_rate AS min_ytd",
        "ytd_max_rate AS max_ytd",
        "ytd_avg_rate AS avg_ytd",
        "ytd_std_dev AS std_dev_ytd",
        "ytd_days_count AS days",
    )


def currency_strength(ytd: DataFrame) -> DataFrame:
    """Rank currencies by mean YTD change on each source's latest date, including their worst and best changes."""
    group_cols = ("source_id", "base_currency", "rate_date")
    return (
        filter_latest_date(ytd)
        .groupBy(*group_cols)
        .agg(
            F.expr("count(*) AS pairs_count"),
            F.expr(
                f"{quotient('sum(ytd_change_pct)', 'count(ytd_change_pct)', 14, 8)} AS avg_ytd_change"
            ),
            F.expr("min(ytd_change_pct) AS worst_pair"),
            F.expr("max(ytd_change_pct) AS best_pair"),
        )
        .withColumn("rank", _rank_in_source("avg_ytd_change", ["base_currency"]))
        .selectExpr(
            *group_cols,
            "rank",
            "pairs_count",
            "avg_ytd_change",
            "worst_pair",
            "best_pair",
        )
    )


def volatility_ranking(ytd: DataFrame, top: int = 10) -> DataFrame:
    """Return each source's `top` pairs by coefficient of variation, which is comparable across pairs."""
    return (
        filter_latest_date(ytd)
        .selectExpr(
            "*",
            f"{percent('coalesce(ytd_std_dev, 0BD)', 'ytd_avg_rate', 10, 4)} AS volatility_pct",
        )
        .withColumn("rank", _rank_in_source("volatility_pct", PAIR_KEY))
        .filter(F.col("rank") <= top)
        .selectExpr(
            "source_id",
            "rank",
            "rate_date",
            *PAIR_KEY,
            "ytd_avg_rate",
            "ytd_std_dev",
            "volatility_pct",
        )
    )


def _rank_in_source(metric_col: str, tiebreak_cols: Sequence[str]) -> Column:
    return F.row_number().over(
        Window.partitionBy("source_id").orderBy(
            F.desc_nulls_last(metric_col), *tiebreak_cols
        )
    )
