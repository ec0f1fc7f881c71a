from decimal import Decimal

from ratelake.operators import conversion
from ratelake.operators.ticks import filter_valid_ticks
from tests.support import column, daily, day, make_df, make_timestamp


def make_sales(spark, *rows):
    """Build a `local_sales` DataFrame from (date, time, currency) tuples, each with amount 100 and source 1."""
    sales_rows = (
        (n, 1, sale_date, sale_time, 7, Decimal(100), currency)
        for n, (sale_date, sale_time, currency) in enumerate(rows)
    )
    return make_df(spark, "local_sales", sales_rows)


def test_weekend_and_eur_sales_convert_only_at_last_known_rate(spark):
    rates = daily(
        spark,
        [(day(4), "EUR/NOK", 12.5), (day(7), "EUR/NOK", 10), (day(6), "NOK/EUR", 0.5)],
    )
    sales = make_sales(
        spark,
        (day(4), None, " nok"),
        (day(6), None, "NOK"),
        (day(6), None, "EUR"),
        (day(3), None, "NOK"),
    )
    assert column(
        conversion.convert_at_exact_date(sales, rates), "amount_eur", "sale_id"
    ) == [8, None, None, None]
    assert column(
        conversion.convert_at_last_known_rate(sales, rates), "amount_eur", "sale_id"
    ) == [8, 8, 100, None]


def test_tick_is_valid_from_its_timestamp_for_24_hours_inclusive(spark):
    ticks = [
        (n, 1, make_timestamp(minutes), "EUR", "NOK", rate)
        for n, minutes, rate in ((5, 0, 10.0), (6, 0, 20.0), (7, 9, 0.0))
    ]
    sale_times = (
        make_timestamp(-0.001),
        make_timestamp(0),
        make_timestamp(24 * 60),
        make_timestamp(24 * 60 + 0.001),
        None,
    )
    sales = make_sales(spark, *((None, sale_time, "NOK") for sale_time in sale_times))
    converted_df = conversion.convert_at_latest_tick(
        sales, filter_valid_ticks(make_df(spark, "rate_ticks", ticks * 2))
    )
    assert column(converted_df, "amount_eur", "sale_id") == [None, 5, 5, None, None]
