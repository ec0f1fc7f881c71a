"""Time series statistics for each source and pair.

A series has one rate per date, so every window partition is bounded by the date range, regardless of source size.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ratelake.functions.exact import percent_change, quotient, to_units
from ratelake.functions.sql import bind
from ratelake.operators import moments
from ratelake.operators.dealing import choose_num_partitions
from ratelake.schemas import RATE_KEY, SERIES_KEY, SOURCE_DAY_KEY


def series_window() -> WindowSpec:
    """Return a window partitioned by source and pair, ordered by ascending date."""
    return Window.partitionBy(*SERIES_KEY).orderBy("rate_date")


def lag_expr(value_expr: str, offset: int = 1) -> str:
    """Build a SQL expression that lags `value_expr` by `offset` rows within its series."""
    return f"lag({value_expr}, {offset}) OVER (PARTITION BY {', '.join(SERIES_KEY)} ORDER BY rate_date)"


def with_log_returns(rates_df: DataFrame) -> DataFrame:
    """Add `log_return`, the log of the ratio of each rate to the previous one; null on a series' first row."""
    return rates_df.selectExpr(
        "*",
        f"ln(double(exchange_rate) / double({lag_expr('exchange_rate')})) AS log_return",
    )


def daily_change(
    rates_df: DataFrame, as_of: date, lookback_days: int = 30
) -> DataFrame:
    """Keep rates from `lookback_days` before `as_of` onward, then add the previous rate and the percent change."""
    return (
        rates_df.filter(F.col("rate_date") >= as_of - timedelta(days=lookback_days))
        .selectExpr(
            *RATE_KEY, "exchange_rate", f"{lag_expr('exchange_rate')} AS previous_rate"
        )
        .selectExpr(
            "*",
            f"{percent_change('exchange_rate', 'previous_rate', 18, 2)} AS daily_change_pct",
        )
    )


def rolling_volatility(rates_df: DataFrame, rows: int = 30) -> DataFrame:
    """Compute the rolling population standard deviation over the last `rows` rates of each series."""
    if not 1 <= rows <= moments.MAX_RATES:
        raise ValueError(f"rows must be between 1 and {moments.MAX_RATES}")
    terms_df = (
        rates_df.repartition(*SERIES_KEY)
        .sortWithinPartitions(*SERIES_KEY, "rate_date")
        .selectExpr(*RATE_KEY, "exchange_rate", f"{to_units('exchange_rate')} AS units")
        .selectExpr(*RATE_KEY, "exchange_rate", *moments.moment_terms("units"))
    )
    # Spark recomputes a sliding frame for every row; subtracting two cumulative sums is O(1) per row.
    cumulative_window = series_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    cumulative_df = terms_df.withColumns(
        {name: F.sum(name).over(cumulative_window) for name in moments.SUM_COLUMNS}
    )
    rolling_df = cumulative_df.selectExpr(
        *RATE_KEY,
        "exchange_rate",
        *(
            f"{name} - coalesce({lag_expr(name, rows)}, 0) AS {name}"
            for name in moments.SUM_COLUMNS
        ),
    )
    return moments.with_statistics(rolling_df, deviation_scale=6).selectExpr(
        *RATE_KEY, "exchange_rate", f"deviation AS rolling_{rows}d_stddev"
    )


def aggregate_monthly_rates(rates_df: DataFrame) -> DataFrame:
    """Compute the monthly open, close, min, max and mean rate, and the change from the previous calendar month."""
    monthly_df = rates_df.groupBy(
        *SERIES_KEY, F.trunc("rate_date", "month").alias("month_start")
    ).agg(
        F.expr("min_by(exchange_rate, rate_date) AS open_rate"),
        F.expr("max_by(exchange_rate, rate_date) AS close_rate"),
        F.expr("max(rate_date) AS close_date"),
        F.expr("min(exchange_rate) AS min_rate"),
        F.expr("max(exchange_rate) AS max_rate"),
        F.expr("sum(exchange_rate) AS total"),
        F.expr("int(count(*)) AS days"),
    )
    return monthly_df.withColumn(
        "previous_close", _previous_month_value("close_rate")
    ).selectExpr(
        *SERIES_KEY,
        "month_start",
        "open_rate",
        "close_rate",
        "close_date",
        "min_rate",
        "max_rate",
        f"{quotient('total', 'days', 18, 8)} AS avg_rate",
        "days",
        f"{percent_change('close_rate', 'previous_close', 10, 4)} AS change_pct",
    )


def find_constant_rate_runs(rates_df: DataFrame, min_days: int = 5) -> DataFrame:
    """Find runs of at least `min_days` consecutive rows of a series with exactly the same rate.

    Counts the input first to choose a partition count, so that partition size doesn't grow with the table.
    """
    run_start = F.expr("if(exchange_rate <=> previous_rate, NULL, rate_date)")
    return (
        rates_df.repartition(
            max(choose_num_partitions(rates_df.sparkSession, rates_df.count()), 2),
            *SERIES_KEY,
        )
        .selectExpr(
            *RATE_KEY, "exchange_rate", f"{lag_expr('exchange_rate')} AS previous_rate"
        )
        .withColumn("next_rate", F.lead("exchange_rate").over(series_window()))
        # Filter early: most rates differ from both adjacent rows and would form single-row groups.
        .filter(
            f"{min_days:d} <= 1 OR exchange_rate <=> previous_rate OR exchange_rate <=> next_rate"
        )
        .withColumn(
            "from_date",
            F.max(run_start).over(
                series_window().rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy(*SERIES_KEY, "from_date")
        .agg(
            F.expr("max(rate_date) AS to_date"),
            F.expr("count(*) AS days"),
            F.expr("max(exchange_rate) AS exchange_rate"),
        )
        .filter(F.col("days") >= min_days)
    )


def detect_spikes(
    rates_df: DataFrame, lookback: int = 9, threshold_pct: int = 5
) -> DataFrame:
    """Return rates that deviate more than `threshold_pct` percent from the median of the previous `lookback` rates."""
    if lookback % 2 == 0:
        raise ValueError(
            "lookback must be odd, so that the median is one of the stored rates"
        )
    lagged_rates = ", ".join(
        lag_expr("exchange_rate", offset) for offset in range(1, lookback + 1)
    )
    # Spark inlines the array sort for every reference to the median in a filter, so bind it once.
    is_spike = bind(
        "usual",
        "reference_rate",
        f"abs(exchange_rate - usual) * 100 > usual * {threshold_pct}",
    )
    return (
        rates_df.selectExpr(
            *RATE_KEY, "exchange_rate", f"array({lagged_rates}) AS recent"
        )
        .filter(f"recent[{lookback - 1}] IS NOT NULL")
        .selectExpr(
            *RATE_KEY,
            "exchange_rate",
            f"sort_array(recent)[{lookback // 2}] AS reference_rate",
        )
        .filter(is_spike)
        .selectExpr(
            "*",
            f"{percent_change('exchange_rate', 'reference_rate', 18, 4)} AS deviation_pct",
        )
    )


def compute_return_correlations(rates_df: DataFrame, min_days: int = 20) -> DataFrame:
    """Compute pairwise Pearson correlations between the daily log returns of each source's currencies.

    `rates_df` must have a single base currency, so each source and day has at most one return per known currency.
    """
    daily_returns_df = (
        with_log_returns(rates_df)
        .filter("log_return IS NOT NULL")
        .groupBy(*SOURCE_DAY_KEY)
        .agg(F.expr("collect_list(struct(quote_currency, log_return)) AS moves"))
    )
    has_variance = "min(a) < max(a) AND min(b) < max(b)"
    pearson = "try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b))"
    return (
        daily_returns_df.selectExpr(
            "source_id", "moves", "inline(moves) AS (currency_a, a)"
        )
        .selectExpr("source_id", "currency_a", "a", "inline(moves) AS (currency_b, b)")
        .filter("currency_a < currency_b")
        .groupBy("source_id", "currency_a", "currency_b")
        .agg(
            F.expr("count(*) AS days"),
            F.expr(
                f"if({has_variance}, greatest(-1D, least(1D, {pearson})), NULL) AS correlation"
            ),
        )
        .filter(F.col("days") >= min_days)
    )


def _previous_month_value(column: str) -> Column:
    month_window = Window.partitionBy(*SERIES_KEY).orderBy("month_start")
    is_adjacent = F.lag("month_start").over(month_window) == F.add_months(
        "month_start", -1
    )
    return F.when(is_adjacent, F.lag(column).over(month_window))
