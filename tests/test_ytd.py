from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ratelake.operators import ytd, ytd_reports
from ratelake.operators.lookups import latest_rates
from ratelake.schemas import YTD_COLUMNS
from ratelake.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    column,
    daily,
    day,
    collect_sorted_rows,
    make_rate_series,
)


def test_computes_all_ytd_metrics_for_partial_year(spark):
    metrics = collect_sorted_rows(
        ytd.ytd_metrics(make_rate_series(spark, [11, 12, 10, 13])),
        "rate_date",
        *YTD_COLUMNS
    )
    assert [row[1:] for row in metrics] == [
        (11, 11, 11, 11, 11, 1, None, None, 0),
        (
            Decimal("11.5"),
            11,
            12,
            11,
            12,
            2,
            Decimal("0.25"),
            Decimal("0.5"),
            Decimal("9.0909"),
        ),
        (
            11,
            10,
            12,
            11,
            10,
            3,
            Decimal("0.66666667"),
            Decimal("0.81649658"),
            Decimal("-9.0909"),
        ),
        (
            Decimal("11.5"),
            10,
            13,
            11,
            13,
            4,
            Decimal("1.25"),
            Decimal("1.11803399"),
            Decimal("18.1818"),
        ),
    ]


def test_ytd_metrics_reset_each_year(spark):
    rates = {date(2023, 12, 28): 10, date(2023, 12, 29): 12, date(2024, 1, 2): 11}
    metrics = ytd.ytd_metrics(
        daily(
            spark, [(rate_date, "EUR/NOK", rate) for rate_date, rate in rates.items()]
        )
    )
    assert column(metrics, "ytd_days_count") == [1, 2, 1]
    assert column(metrics, "ytd_change_pct") == [0, 20, 0]


@pytest.mark.parametrize(
    ("rates", "variance", "deviation", "change"),
    [
        (["7.5", "7.5", "7.5"], None, None, 0),
        (["1.00000000", "1.00000002"], 0, Decimal("0.00000001"), 0),
        (["0", "5"], Decimal("6.25"), Decimal("2.5"), 0),
        (
            ["0.00000001", "9999999999.99999998"],
            None,
            Decimal("4999999999.99999999"),
            None,
        ),
    ],
    ids=["constant", "tiny variance", "first rate zero", "too large for the type"],
)
def test_numeric_edge_cases_return_null_or_zero(
    spark, rates, variance, deviation, change
):
    year_close_metrics = ytd.ytd_at_year_close(make_rate_series(spark, rates))
    assert collect_sorted_rows(
        year_close_metrics, "ytd_variance", "ytd_std_dev", "ytd_change_pct"
    ) == [(variance, deviation, change)]


@pytest.mark.parametrize(
    "since", [date(2023, 12, 20), date(2024, 1, 1), date(2024, 12, 16)]
)
def test_incremental_metrics_match_full_recompute(spark, small_data, since):
    rates = read_table(spark, small_data, "daily_rates")
    date_filter = F.col("rate_date") >= since
    assert_same_rows(
        ytd.compute_ytd_metrics_since(rates.repartition(5), date_filter),
        ytd.ytd_metrics(rates).filter(date_filter),
    )


@pytest.mark.parametrize(
    "report",
    [
        ytd_reports.latest_ytd,
        ytd_reports.currency_strength,
        ytd_reports.volatility_ranking,
    ],
)
def test_reports_match_for_full_and_year_close_metrics(spark, small_data, report):
    rates = read_table(spark, small_data, "daily_rates")
    assert_same_rows(
        report(ytd.ytd_metrics(rates)), report(ytd.ytd_at_year_close(rates))
    )


def test_month_end_metrics_omit_months_ending_on_weekend(spark):
    dates = (date(2024, 1, 1) + timedelta(days=n) for n in range(366))
    rates = daily(
        spark,
        [(rate_date, "EUR/NOK", 11) for rate_date in dates if rate_date.weekday() < 5],
    )
    month_end_rows = collect_sorted_rows(
        ytd_reports.get_month_end_metrics(ytd.ytd_at_month_close(rates), 2024),
        "month_end",
        "ytd_days_count",
    )
    assert [month_end.month for month_end, _ in month_end_rows] == [
        1,
        2,
        4,
        5,
        7,
        9,
        10,
        12,
    ]
    assert month_end_rows[-1][1] == 262


def test_stale_pair_has_latest_rate_but_is_excluded_from_ranking(spark):
    rates = daily(
        spark,
        [(day(0), "EUR/NOK", 11), (day(0), "EUR/SEK", 10), (day(1), "EUR/SEK", 12)],
    )
    assert collect_sorted_rows(
        latest_rates(rates), "currency_pair", "exchange_rate"
    ) == [("EUR/NOK", 11), ("EUR/SEK", 12)]
    ranking = ytd_reports.rank_by_ytd_change(ytd.ytd_metrics(rates), "eur")
    assert collect_sorted_rows(ranking, "rank", "currency_pair", "change_pct") == [
        (1, "EUR/SEK", 20)
    ]


def test_ranking_selects_latest_date_before_filtering_by_base_currency(spark):
    rates = daily(spark, [(day(0), "EUR/NOK", 11), (day(1), "SEK/NOK", 1)])
    assert ytd_reports.rank_by_ytd_change(ytd.ytd_metrics(rates), "EUR").isEmpty()
