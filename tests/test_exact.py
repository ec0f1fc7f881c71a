"""Compare rounding with exact rational arithmetic over the full range of decimal(18,8)."""

import math
import random
from decimal import ROUND_HALF_EVEN, Decimal
from fractions import Fraction

import pytest

from ratelake.functions import exact
from ratelake.operators import moments
from tests.support import make_df, round_half_up, rounded_sqrt, collect_sorted_rows

MAX_RATE_UNITS = 10**18 - 1


def random_units(rng: random.Random) -> int:
    return rng.randrange(1, 10 ** rng.randint(1, 18))


def rate(units: int) -> Decimal:
    return Decimal(units).scaleb(-8)


def test_round_rate_uses_exact_binary_value(spark):
    rng = random.Random(1)
    ties = (
        [(random_units(rng) + 0.5) / 1e8 for _ in range(4000)]
        + [n / 512 for n in range(1, 600, 2)]
        + [5e-9, 1e10]
    )
    values = sorted(
        {
            x
            for tie in ties
            for x in (tie, math.nextafter(tie, 0), math.nextafter(tie, math.inf))
        }
    )
    result_df = make_df(spark, "x double", zip(values)).selectExpr(
        "x", f"if({exact.is_storable('x')}, {exact.round_rate('x')}, NULL) AS stored"
    )
    for value, actual in collect_sorted_rows(result_df):
        expected = Decimal(value).quantize(rate(1), ROUND_HALF_EVEN)
        assert actual == (expected if 0 < expected < 10**10 else None), value


def test_quotient_and_percent_change_avoid_double_rounding(spark):
    rng = random.Random(2)
    cases = [(random_units(rng), random_units(rng)) for _ in range(3000)] + [
        (MAX_RATE_UNITS, 1),
        (1, MAX_RATE_UNITS),
        (0, 5),
        (5, 0),
    ]
    for _ in range(1000):
        # Cover rounding ties for either formula and the closest values the denominator allows.
        step, odd = (
            rng.randrange(1, 10 ** rng.randint(1, 11)),
            2 * rng.randrange(10**6) + 1,
        )
        cases += [(odd * step + offset, 2_000_000 * step) for offset in (-1, 0, 1)]
    rows = [
        (Decimal(sign * numer).scaleb(-2), rate(numer), rate(denom))
        for numer, denom in cases
        for sign in (1, -1)
    ]
    result_df = make_df(
        spark, "amount decimal(18,2), new decimal(18,8), old decimal(18,8)", rows
    ).selectExpr(
        "*",
        f"{exact.quotient('amount', 'old', 18, 2)} AS euros",
        f"{exact.percent_change('new', 'old', 10, 4)} AS pct",
    )
    for amount, new, old, euros, change in collect_sorted_rows(result_df):
        assert euros == (
            round_half_up(Fraction(amount) / Fraction(old), 2) if old else None
        )
        assert change == (
            round_half_up(100 * (Fraction(new) / Fraction(old) - 1), 4, precision=10)
            if old
            else None
        )


@pytest.mark.parametrize("deviation_scale", [8, 6])
def test_moments_are_exact_across_full_rate_range(spark, deviation_scale):
    rng = random.Random(3)
    groups = [
        [1, MAX_RATE_UNITS] * 199 + [1],
        [MAX_RATE_UNITS] * moments.MAX_RATES,
        [10**12 - 1, 10**12] * 100,
        [5],
    ]
    for _ in range(1500):
        level, spread = random_units(rng), random_units(rng)
        groups.append(
            [
                min(level + rng.randrange(spread), MAX_RATE_UNITS)
                for _ in range(rng.choice((2, 2, 3, 8, 30)))
            ]
        )
        # Two rates an odd number of rounding increments apart put the standard deviation exactly on a tie.
        gap = (spread // 400 * 2 + 1) * 10 ** (8 - deviation_scale)
        groups.append([level // 2, level // 2 + gap] * rng.choice((1, 7)))
    groups += [
        [7, 7 + 10_000 * odd, 7 + 10_000 * odd, 7 + 20_000 * odd]
        for odd in (1, 3, 999_999)
    ]

    units_df = make_df(
        spark,
        "g int, units bigint",
        ((g, value) for g, group in enumerate(groups) for value in group),
    )
    sums_df = (
        units_df.selectExpr("g", *moments.moment_terms("units"))
        .groupBy("g")
        .sum(*moments.SUM_COLUMNS)
        .toDF("g", *moments.SUM_COLUMNS)
    )
    for g, *actual in collect_sorted_rows(
        moments.with_statistics(sums_df, deviation_scale),
        "g",
        "mean",
        "variance",
        "deviation",
    ):
        values = [Fraction(value, 10**8) for value in groups[g]]
        mean = sum(values) / len(values)
        variance = sum((value - mean) ** 2 for value in values) / len(values)
        assert actual == [
            round_half_up(mean, 8),
            round_half_up(variance, 8),
            rounded_sqrt(variance, deviation_scale),
        ], groups[g]
