"""Conversion of local-currency sales to euros, using the rates of each sale's source.

Rates grow with the number of sources, so they are never force-broadcast. Sales are skewed, so they are never
windowed by source and currency alone. The two are joined using `ratelake.operators.skew`.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratelake.config import PIVOT_CURRENCY, START_DATE
from ratelake.functions.codes import normalize_code
from ratelake.functions.exact import quotient
from ratelake.operators.currencies import filter_pairs
from ratelake.operators.skew import SkewAwareWindow, skew_join

_SERIES_KEY = ("source_id", "currency")
_RATE_KEY = (*_SERIES_KEY, "sale_date")


def convert_at_exact_date(
    sales: DataFrame, daily: DataFrame, since: date = START_DATE
) -> DataFrame:
    """Convert sales on or after `since` at the sale date's rate, adding `currency`, `fx_to_eur` and `amount_eur`.

    The rate and amount are null on dates without a rate, and for sales in euros, which have no stored pair.
    """
    sales_with_rates = skew_join(
        _filter_sales_since(sales, since),
        _select_euro_rates(daily, "exchange_rate AS fx_to_eur"),
        _RATE_KEY,
    )
    return sales_with_rates.selectExpr(
        "*", f"{_euro_amount_expr('fx_to_eur')} AS amount_eur"
    )


def convert_at_last_known_rate(sales: DataFrame, daily: DataFrame) -> DataFrame:
    """As-of join each sale to the latest rate on or before its date, adding `rate_date` and `amount_eur`.

    Rates are forward-filled over the distinct sale dates, which keeps the window bounded, and then joined
    back to the sales. Euros convert at 1.
    """
    sales = _with_currency(sales)
    sale_days = sales.select(*_RATE_KEY).dropna().distinct()
    rates = _select_euro_rates(daily, "struct(rate_date, exchange_rate) AS rate")
    fill_window = (
        Window.partitionBy(*_SERIES_KEY)
        .orderBy("sale_date", F.isnull("rate"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    effective_rates = (
        rates.unionByName(sale_days, allowMissingColumns=True)
        .withColumn("known", F.last("rate", ignorenulls=True).over(fill_window))
        .filter("rate IS NULL AND known IS NOT NULL")
        .drop("rate")
    )
    return (
        skew_join(sales, effective_rates, _RATE_KEY)
        .selectExpr(
            "* EXCEPT (known)",
            f"if(currency = '{PIVOT_CURRENCY}', sale_date, known.rate_date) AS rate_date",
            f"if(currency = '{PIVOT_CURRENCY}', 1BD, known.exchange_rate) AS fx_to_eur",
        )
        .selectExpr("*", f"{_euro_amount_expr('fx_to_eur')} AS amount_eur")
    )


def convert_at_latest_tick(
    sales: DataFrame, ticks: DataFrame, max_age: timedelta = timedelta(hours=24)
) -> DataFrame:
    """As-of join each sale to the latest valid tick at or before `sold_at`, if it is at most `max_age` old.

    Sales and ticks are unioned and ordered by time, so no sale is ever paired with more than one tick.
    """
    sale_events = _with_currency(sales).selectExpr(
        *_SERIES_KEY,
        "coalesce(unix_micros(sold_at), 0) AS micros",
        "1L AS is_sale",
        "sale_id AS id",
        "sold_at",
        "amount_local_currency",
    )
    tick_events = filter_pairs(ticks, bases=PIVOT_CURRENCY).selectExpr(
        "source_id",
        "quote_currency AS currency",
        "unix_micros(quoted_at) AS micros",
        "0L AS is_sale",
        "tick_id AS id",
        "struct(tick_id, quoted_at, exchange_rate AS fx_to_eur) AS tick",
    )
    events = sale_events.unionByName(tick_events.distinct(), allowMissingColumns=True)
    events_with_duplicates = sale_events.unionByName(
        tick_events, allowMissingColumns=True
    )
    is_fresh = f"unix_micros(sold_at) - unix_micros(last_tick.quoted_at) <= {max_age // timedelta(microseconds=1)}"
    return (
        SkewAwareWindow(
            events_with_duplicates, _SERIES_KEY, ["micros", "is_sale", "id"]
        )
        .with_previous(events, "tick", "last_tick")
        .filter("is_sale = 1")
        .selectExpr(
            "id AS sale_id",
            "sold_at",
            "amount_local_currency",
            f"if({is_fresh}, last_tick, NULL) AS tick",
        )
        .selectExpr(
            "sale_id",
            "sold_at",
            "tick.*",
            "double(amount_local_currency) / tick.fx_to_eur AS amount_eur",
        )
    )


def revenue_rollup(converted: DataFrame) -> DataFrame:
    """Roll up euro revenue by month and currency, labelling subtotals `total` and missing values `none`."""
    measures = ("sale_count", "unconverted_count", "revenue_eur")
    monthly_totals = converted.groupBy(
        F.trunc("sale_date", "month").alias("month_start"), "currency"
    ).agg(
        F.expr("count(*) AS sale_count"),
        F.expr("count(*) - count(amount_eur) AS unconverted_count"),
        F.expr("coalesce(sum(amount_eur), 0BD) AS revenue_eur"),
    )
    labelled = monthly_totals.selectExpr(
        "explode(array(coalesce(date_format(month_start, 'yyyy-MM'), 'none'), 'total')) AS month",
        "currency",
        *measures,
    ).selectExpr(
        "month",
        "explode(array(coalesce(currency, 'none'), 'total')) AS currency",
        *measures,
    )
    # Keeps the grand total in the report when there are no sales.
    zero_total = converted.sparkSession.sql("SELECT 'total', 'total', 0L, 0L, 0BD")
    return (
        labelled.union(zero_total)
        .groupBy("month", "currency")
        .agg(
            F.expr("sum(sale_count) AS sale_count"),
            F.expr("sum(unconverted_count) AS unconverted_count"),
            F.expr("CAST(sum(revenue_eur) AS DECIMAL(28, 2)) AS revenue_eur"),
        )
    )


def daily_revenue(converted: DataFrame) -> DataFrame:
    """Return the sale count, converted sale count and euro revenue per date and currency."""
    return (
        converted.filter("currency IS NOT NULL")
        .groupBy("sale_date", "currency")
        .agg(
            F.expr("count(*) AS sale_count"),
            F.expr("count(amount_eur) AS converted_count"),
            F.expr("coalesce(sum(amount_eur), 0BD) AS revenue_eur"),
        )
    )


def constant_currency_revenue(
    sales: DataFrame, daily: DataFrame, since: date = START_DATE
) -> DataFrame:
    """Compute monthly revenue at daily rates and at each year's opening rates; the difference is the FX effect."""
    year_window = (
        "PARTITION BY source_id, quote_currency, year(rate_date) ORDER BY rate_date"
    )
    rates = _select_euro_rates(
        daily.filter(F.col("rate_date") >= since.replace(month=1, day=1)),
        "exchange_rate",
        f"first(exchange_rate) OVER ({year_window}) AS opening_rate",
    )
    # Constant-currency amounts are only summed, so they may exceed the precision of a single amount's type.
    constant_amount = f"coalesce({_euro_amount_expr('opening_rate')}, round(amount_local_currency / opening_rate, 2))"
    return (
        skew_join(_filter_sales_since(sales, since), rates, _RATE_KEY, "inner")
        .selectExpr(
            "*",
            f"{_euro_amount_expr('exchange_rate')} AS actual",
            f"{constant_amount} AS constant",
        )
        .filter("actual IS NOT NULL")
        .groupBy(F.trunc("sale_date", "month").alias("month_start"), "currency")
        .agg(
            F.expr("count(*) AS sale_count"),
            F.expr("sum(amount_local_currency) AS amount_local"),
            F.expr("sum(actual) AS actual_eur"),
            F.expr("try_cast(sum(constant) AS DECIMAL(28, 2)) AS constant_eur"),
        )
        .selectExpr(
            "*",
            "try_cast(actual_eur - constant_eur AS DECIMAL(28, 2)) AS fx_effect_eur",
        )
    )


def find_restated_sales(
    sales: DataFrame, rate_changes: DataFrame, since: date = START_DATE
) -> DataFrame:
    """Return sales whose euro amount differs between the `old_rate` and the `exchange_rate` in `rate_changes`."""
    rates = _select_euro_rates(rate_changes, "old_rate", "exchange_rate AS new_rate")
    return (
        skew_join(_filter_sales_since(sales, since), rates, _RATE_KEY, "inner")
        .selectExpr(
            "sale_id",
            "sale_date",
            "old_rate",
            "new_rate",
            f"{_euro_amount_expr('old_rate')} AS old_amount_eur",
            f"{_euro_amount_expr('new_rate')} AS new_amount_eur",
        )
        .filter("old_amount_eur IS DISTINCT FROM new_amount_eur")
        .selectExpr(
            "*",
            "try_cast(new_amount_eur - old_amount_eur AS DECIMAL(18, 2)) AS difference_eur",
        )
    )


def _with_currency(sales: DataFrame) -> DataFrame:
    return sales.selectExpr("*", f"{normalize_code('local_currency')} AS currency")


def _filter_sales_since(sales: DataFrame, since: date) -> DataFrame:
    return _with_currency(sales.filter(F.col("sale_date") >= since))


def _select_euro_rates(rates: DataFrame, *value_exprs: str) -> DataFrame:
    """Select euro-based rates, renaming the key columns to match the sales join key."""
    return filter_pairs(rates, bases=PIVOT_CURRENCY).selectExpr(
        "source_id",
        "quote_currency AS currency",
        "rate_date AS sale_date",
        *value_exprs,
    )


def _euro_amount_expr(rate: str) -> str:
    return quotient("amount_local_currency", rate, 18, 2)
