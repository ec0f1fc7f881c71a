from datetime import date
from decimal import Decimal

import pytest

from ratelake.operators import timeseries
from tests.support import column, daily, day, collect_sorted_rows, make_rate_series


def test_daily_change_ignores_rates_before_lookback_window(spark):
    changes = timeseries.daily_change(
        make_rate_series(spark, [9, 10, 11]), as_of=day(31)
    )
    assert collect_sorted_rows(
        changes, "exchange_rate", "previous_rate", "daily_change_pct"
    ) == [(10, None, None), (11, 10, 10)]


def test_rolling_volatility_starts_with_partial_windows_then_slides(spark):
    stddevs = column(
        timeseries.rolling_volatility(make_rate_series(spark, range(1, 32))),
        "rolling_30d_stddev",
    )
    assert stddevs[:2] + stddevs[-2:] == [
        0,
        Decimal("0.5"),
        Decimal("8.655441"),
        Decimal("8.655441"),
    ]


def test_outlier_does_not_affect_volatility_after_leaving_window(spark):
    volatility = timeseries.rolling_volatility(
        make_rate_series(spark, ["9999999999.99999999", 2, 2, 2]), rows=3
    )
    assert column(volatility, "rolling_3d_stddev")[-1] == 0


def test_monthly_change_requires_consecutive_months(spark):
    rates = {
        date(2023, 12, 29): 8,
        date(2024, 1, 2): 9,
        date(2024, 1, 30): 10,
        date(2024, 3, 1): 20,
    }
    monthly_rates = timeseries.aggregate_monthly_rates(
        daily(
            spark, [(rate_date, "EUR/NOK", rate) for rate_date, rate in rates.items()]
        )
    )
    assert column(monthly_rates, "change_pct", order="month_start") == [None, 25, None]
    assert column(monthly_rates, "avg_rate", order="month_start") == [
        8,
        Decimal("9.5"),
        20,
    ]


def test_recurring_rate_starts_new_constant_rate_run(spark):
    runs = timeseries.find_constant_rate_runs(
        make_rate_series(spark, [7] * 5 + [8] * 4 + [7] * 6)
    )
    assert collect_sorted_rows(runs, "from_date", "to_date", "days") == [
        (day(0), day(4), 5),
        (day(9), day(14), 6),
    ]


def test_spike_detection_uses_exclusive_threshold_and_requires_full_window(spark):
    spikes = timeseries.detect_spikes(
        make_rate_series(
            spark, [100] * 8 + [500, 105, 95, "105.00000001", "94.99999999"]
        )
    )
    assert collect_sorted_rows(
        spikes, "rate_date", "reference_rate", "deviation_pct"
    ) == [(day(11), 100, 5), (day(12), 100, -5)]


def test_correlation_is_signed_and_null_for_constant_returns(spark):
    nok_rates = [1 + n * n % 7 for n in range(25)]
    rates_by_currency = {
        "NOK": nok_rates,
        "SEK": [3 * x for x in nok_rates],
        "PLN": [840 // x for x in nok_rates],
    }
    rates_by_currency["DKK"] = [2**n for n in range(25)]
    rates = daily(
        spark,
        [
            (day(n), f"EUR/{currency}", x)
            for currency, values in rates_by_currency.items()
            for n, x in enumerate(values)
        ],
    )
    correlations = collect_sorted_rows(
        timeseries.compute_return_correlations(rates),
        "currency_a",
        "currency_b",
        "correlation",
    )
    assert [value for _, _, value in correlations] == pytest.approx(
        [None, None, None, -1, 1, -1]
    )
