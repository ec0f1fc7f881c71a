"""Compare sketch estimates with exact results."""

import math
import random
from itertools import pairwise

import pytest

from ratelake.operators import sketches
from ratelake.operators.ticks import filter_valid_ticks
from ratelake.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    make_df,
    make_timestamp,
    collect_sorted_rows,
    make_rate_series,
)


def assert_near_quantile(
    estimate: float, values: list[float], quantile: float, error: float
) -> None:
    sorted_values, n = sorted(values), len(values)
    lower = max(math.floor((quantile - error) * n) - 1, 0)
    upper = min(math.ceil((quantile + error) * n), n - 1)
    assert sorted_values[lower] <= estimate <= sorted_values[upper]


@pytest.mark.parametrize("days", [2, 3, 30_000])
def test_change_quantiles_are_within_rank_error(spark, days):
    rng = random.Random(7)
    rates = [
        rng.choice((10, round(rng.lognormvariate(2, 0.3), 8))) for _ in range(days)
    ]
    changes = [(new / old - 1) * 100 for old, new in pairwise(rates)]
    ((_, _, count, *estimates),) = collect_sorted_rows(
        sketches.change_quantiles(make_rate_series(spark, rates))
    )
    assert count == len(changes)
    for estimate, quantile in zip(
        estimates, (0.01, 0.05, 0.5, 0.95, 0.99), strict=True
    ):
        assert_near_quantile(estimate, changes, quantile, 0.001)


def test_tick_consensus_aggregates_sources_by_utc_hour(spark):
    rng = random.Random(8)
    rates = [rng.lognormvariate(2, 0.1) for _ in range(20_000)]
    ticks = [
        (n, n % 9, make_timestamp(n % 60), "EUR", rng.choice(("NOK", "nok ")), rate)
        for n, rate in enumerate(rates)
    ]
    edge_cases = (
        (-1, make_timestamp(60), 3.0),
        (-2, None, 1.0),
        (-3, make_timestamp(), math.nan),
    )
    edge_case_ticks = [
        (n, 1, timestamp, "EUR", "NOK", rate) for n, timestamp, rate in edge_cases
    ]
    first_hour, second_hour = collect_sorted_rows(
        sketches.tick_consensus(
            filter_valid_ticks(
                make_df(spark, "rate_ticks", ticks + edge_case_ticks)
            ).repartition(6)
        )
    )
    assert second_hour == ("EUR", "NOK", make_timestamp(60), 1, 3, 3, 3, 3, 3)
    assert first_hour[2:6] == (make_timestamp(), len(rates), min(rates), max(rates))
    for estimate, quantile in zip(first_hour[6:], (0.25, 0.5, 0.75), strict=True):
        assert_near_quantile(estimate, rates, quantile, 0.01)


def test_quote_coverage_estimates_are_within_tolerance_and_ignore_order_and_duplicates(
    spark, medium_data
):
    quotes_df = read_table(spark, medium_data, "raw_quotes")
    normalized_rows = [
        (f"{received_at:%Y-%m}", source, rate_date, code.strip(" ").upper())
        for received_at, source, rate_date, code in collect_sorted_rows(
            quotes_df, "received_at", "source_id", "rate_date", "quote_currency"
        )
        if rate_date is not None and code is not None
    ]
    coverage_df = sketches.quote_coverage(quotes_df)
    assert coverage_df.count() == len({row[0] for row in normalized_rows}) + 1
    for period, row_count, source_count, key_count in collect_sorted_rows(coverage_df):
        rows = [row[1:] for row in normalized_rows if period in (row[0], "total")]
        assert row_count == len(rows)
        assert (source_count, key_count) == pytest.approx(
            (len({row[0] for row in rows}), len(set(rows))), rel=0.03
        )
    duplicated_coverage_df = sketches.quote_coverage(
        quotes_df.union(quotes_df).repartition(5)
    )
    assert_same_rows(
        duplicated_coverage_df.drop("row_count"), coverage_df.drop("row_count")
    )
