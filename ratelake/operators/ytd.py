"""Year-to-date statistics: mean, min, max, first and last rate, count, variance, standard deviation and change.

The functions here build *summaries* (partial aggregates) over date ranges of one series and year, merge them,
and derive the nine `ytd_` columns. Summaries merge before the shuffle, so computing only
year-end or month-end metrics doesn't shuffle the full history. A series has at most 366 rates
per year, so there are no hot keys. Input keys must be unique, as they are in the warehouse.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratelake.functions.exact import percent_change, to_units
from ratelake.operators import moments
from ratelake.operators.dealing import PARTITION_COLUMN, deal, choose_num_partitions
from ratelake.schemas import PAIR_KEY, SERIES_KEY

# Series key for pre-partitioned rates, where each full year of a series is in a single partition.
SALTED_SERIES_KEY = (*SERIES_KEY, PARTITION_COLUMN)


def ytd_metrics(rates: DataFrame, series: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Return one row per rate, with the statistics of its series from 1 January through its date.

    If `series` includes `PARTITION_COLUMN`, the existing partitioning is preserved.
    """
    return _finalize_metrics(
        _accumulate_ytd(
            _to_daily_summaries(_repartition_and_sort(rates, series), series), series
        ),
        series,
    )


def compute_stored_ytd_metrics(rates: DataFrame) -> DataFrame:
    """Compute `ytd_metrics` with bounded partition sizes. `rates` should be cheap to count."""
    return ytd_metrics(
        deal(
            rates, SERIES_KEY, choose_num_partitions(rates.sparkSession, rates.count())
        ),
        SALTED_SERIES_KEY,
    ).drop(PARTITION_COLUMN)


def compute_ytd_metrics_since(
    rates: DataFrame, output_filter: Column, series: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Return `ytd_metrics` for the rows matching `output_filter`. Other rows still contribute to the statistics."""
    flagged_df = _repartition_and_sort(
        rates.withColumn("is_wanted", output_filter), series
    )
    return _finalize_metrics(
        _accumulate_ytd(
            _to_daily_summaries(flagged_df, (*series, "is_wanted")), series
        ).filter("is_wanted"),
        series,
    )


def ytd_at_year_close(rates: DataFrame) -> DataFrame:
    """Return the last row of `ytd_metrics` for each series and year. Also supports streaming input."""
    return _finalize_metrics(_merge_summaries(_to_daily_summaries(with_year(rates))))


def ytd_at_month_close(rates: DataFrame) -> DataFrame:
    """Return the last row of `ytd_metrics` for each series and month."""
    return _finalize_metrics(
        _accumulate_ytd(
            _merge_summaries(
                _to_daily_summaries(with_year(rates)), F.month("rate_date")
            )
        )
    )


def with_year(rates: DataFrame) -> DataFrame:
    """Add `rate_year`."""
    return rates.withColumn("rate_year", F.year("rate_date"))


def _repartition_and_sort(rates: DataFrame, series: Sequence[str]) -> DataFrame:
    """Partition and sort the narrow rate rows up front, to avoid shuffling and sorting the wide summaries."""
    keys = (*series, "rate_year")
    partitioned_df = (
        with_year(rates)
        if PARTITION_COLUMN in series
        else with_year(rates).repartition(*keys)
    )
    return partitioned_df.sortWithinPartitions(*keys, "rate_date")


def _to_daily_summaries(
    rates: DataFrame, series: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Convert each rate to a one-day summary. `rate_date` is the last day that a summary covers."""
    return rates.selectExpr("*", f"{to_units('exchange_rate')} AS units").selectExpr(
        *series,
        "rate_year",
        "rate_date",
        *(
            f"exchange_rate AS ytd_{name}_rate"
            for name in ("min", "max", "first", "last")
        ),
        *moments.moment_terms("units"),
    )


def _merge_summaries(summaries_df: DataFrame, *period_columns: Column) -> DataFrame:
    aggregates = {
        "rate_date": "max(rate_date)",
        "ytd_min_rate": "min(ytd_min_rate)",
        "ytd_max_rate": "max(ytd_max_rate)",
        "ytd_first_rate": "min_by(ytd_first_rate, rate_date)",
        "ytd_last_rate": "max_by(ytd_last_rate, rate_date)",
        **{name: f"sum({name})" for name in moments.SUM_COLUMNS},
    }
    return summaries_df.groupBy(*SERIES_KEY, "rate_year", *period_columns).agg(
        *(F.expr(f"{aggregate} AS {name}") for name, aggregate in aggregates.items())
    )


def _accumulate_ytd(
    summaries_df: DataFrame, series: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Make each summary cumulative from the start of its year."""
    year_window = Window.partitionBy(*series, "rate_year").orderBy("rate_date")
    ytd_window = year_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    agg_funcs = {
        "ytd_min_rate": "min",
        "ytd_max_rate": "max",
        "ytd_first_rate": "first",
    }
    agg_funcs |= dict.fromkeys(moments.SUM_COLUMNS, "sum")
    return summaries_df.withColumns(
        {
            name: F.expr(f"{func}({name})").over(ytd_window)
            for name, func in agg_funcs.items()
        }
    )


def _finalize_metrics(
    summaries_df: DataFrame, series: Sequence[str] = SERIES_KEY
) -> DataFrame:
    change_pct = percent_change("ytd_last_rate", "ytd_first_rate", 10, 4)
    return moments.with_statistics(summaries_df).selectExpr(
        *(column for column in series if column not in PAIR_KEY),
        "rate_date",
        *PAIR_KEY,
        "mean AS ytd_avg_rate",
        "ytd_min_rate",
        "ytd_max_rate",
        "ytd_first_rate",
        "ytd_last_rate",
        "int(n) AS ytd_days_count",
        "if(ytd_min_rate < ytd_max_rate, variance, NULL) AS ytd_variance",
        "if(ytd_min_rate < ytd_max_rate, deviation, NULL) AS ytd_std_dev",
        f"if(ytd_first_rate = 0, 0BD, {change_pct}) AS ytd_change_pct",
    )
