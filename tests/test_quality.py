from decimal import Decimal

import pytest
from ratelake.operators import checklist, coverage, triangles
from ratelake.operators.ytd import ytd_metrics
from tests.support import DAY, column, daily, day, make_df, collect_sorted_rows


def test_constraint_audit_counts_violations_in_every_table(spark):
    currencies_df = make_df(
        spark, "dim_currencies", [("EUR", "Euro"), ("NOK", None), ("NOK", "n" * 101)]
    )
    rates_df = daily(
        spark,
        [
            (DAY, "EUR/NOK", 11),
            (DAY, "EUR/NOK", 0),
            (DAY, "EUR/XXX", 1),
            (DAY, "EUR/EUR", 1),
        ],
    )
    run_log_df = make_df(
        spark, "run_log", [(1, 1, None, "load", None), (2, 1, None, "load", "success")]
    )
    audit_df = checklist.audit_constraints(
        currencies_df, rates_df, ytd_metrics(rates_df.filter("id = 3")), run_log_df
    )
    assert audit_df.count() == 16
    assert collect_sorted_rows(audit_df.filter("violations > 0")) == [
        ("daily_rates", "distinct_currencies", 1),
        ("daily_rates", "known_currency", 1),
        ("daily_rates", "positive_rate", 1),
        ("daily_rates", "unique_key", 2),
        ("dim_currencies", "not_null", 1),
        ("dim_currencies", "type", 1),
        ("dim_currencies", "unique_key", 2),
        ("run_log", "not_null", 1),
        ("ytd_rates", "known_currency", 1),
    ]


def test_calendar_gaps_include_weekends(spark):
    rates_df = daily(spark, [(day(4), "EUR/NOK", 11), (day(7), "EUR/NOK", 11)])
    assert column(
        coverage.date_spine(coverage.day_coverage(rates_df)),
        "records_found",
        "check_date",
    ) == [1, 0, 0, 1]
    gaps = collect_sorted_rows(
        coverage.find_calendar_gaps(rates_df), "check_date", "day_of_week"
    )
    assert gaps == [(day(5), "Saturday"), (day(6), "Sunday")]


def test_rates_on_non_business_days_do_not_split_missing_range(spark):
    rates_df = daily(spark, [(day(n), "EUR/NOK", 11) for n in (2, 5, 7, 9, 30)])
    ranges_df = coverage.find_missing_day_ranges(
        rates_df, make_df(spark, "market_holidays", [(day(7),)]), as_of=day(13)
    )
    assert collect_sorted_rows(ranges_df, "from_date", "to_date", "missing_days") == [
        (day(3), day(8), 3),
        (day(10), day(11), 2),
    ]


@pytest.mark.parametrize(
    ("legs", "calculated", "difference", "consistent"),
    [
        (("10", "2", "5.00004997"), Decimal("10.00009994"), Decimal("0.000999"), True),
        (("10", "1", "10.00009995"), Decimal("10.00009995"), Decimal("0.001"), False),
        (("0.00000001", "9999999999", "9999999999"), None, None, False),
    ],
)
def test_triangulation_consistency_uses_rounded_difference(
    spark, legs, calculated, difference, consistent
):
    rates_df = daily(
        spark,
        [
            (DAY, pair, rate)
            for pair, rate in zip(("EUR/NOK", "EUR/SEK", "SEK/NOK"), legs)
        ],
    )
    check_rows = collect_sorted_rows(
        triangles.check_triangulation(rates_df),
        "calculated_rate",
        "difference_pct",
        "consistent",
    )
    assert check_rows == [(calculated, difference, consistent)]
    audit_rows = collect_sorted_rows(
        triangles.audit_triangulation(rates_df), "worst_gap_pct", "suspect"
    )
    assert audit_rows == ([] if consistent else [(difference, False)])


@pytest.mark.parametrize(
    ("legs", "consistent"),
    [
        (("1.00000999", 1, 1), True),
        (("1.00001", 1, 1), False),
        (("0.99999", 1, 1), False),
        (("9999999999",) * 3, False),
    ],
)
def test_cycle_consistency_uses_exact_product(spark, legs, consistent):
    rates_df = daily(
        spark,
        [
            (DAY, pair, rate)
            for pair, rate in zip(("EUR/NOK", "NOK/SEK", "SEK/EUR"), legs)
        ],
    )
    assert collect_sorted_rows(
        triangles.compute_cycle_products(rates_df), "consistent"
    ) == [(consistent,)]


def test_triangulation_audit_flags_modified_rate_as_suspect(spark):
    levels = {"EUR": 1, "NOK": 10, "SEK": 8, "PLN": 4}
    rates_by_pair = {
        f"{a}/{b}": levels[b] / levels[a] for a in levels for b in levels if a != b
    } | {"NOK/SEK": 0.9}
    audit_df = triangles.audit_triangulation(
        daily(spark, [(DAY, pair, rate) for pair, rate in rates_by_pair.items()])
    )
    assert audit_df.count() == 5
    assert collect_sorted_rows(
        audit_df.filter("suspect"), "base_currency", "quote_currency", "triangles"
    ) == [("NOK", "SEK", 2)]
