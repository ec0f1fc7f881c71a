"""Exact mean, variance and standard deviation of decimal(18,8) rates, from plain bigint sums.

An unscaled rate is up to 10^18 units, so its square needs 36 digits. Each rate and each square is therefore
split into base-10^12 digits, which are summed separately. These sums are cheap and can
be merged in any order, which lets grouped, running, sliding and streaming aggregates share one
definition: sum the `moment_terms`, then call `with_statistics`.
"""

from pyspark.sql import DataFrame

from ratelake.functions.exact import divide_half_away, from_units, round_to_units
from ratelake.functions.sql import bind

SUM_COLUMNS = ("n", "sum_1", "sum_0", "square_2", "square_1", "square_0")

# For up to this many rates, the sum of squared deviations from the mean always fits in 38 digits.
MAX_RATES = 399

_BASE = 10**12
_SQRT_BASE = 10**6


def moment_terms(units: str) -> list[str]:
    """Return SQL expressions for one unscaled rate's contribution to each of the `SUM_COLUMNS`."""
    exprs = ("1L", f"{units} div {_BASE}", f"{units} % {_BASE}", *_square_digits(units))
    return [f"{expr} AS {name}" for expr, name in zip(exprs, SUM_COLUMNS)]


def with_statistics(sums: DataFrame, deviation_scale: int = 8) -> DataFrame:
    """Add `mean` and the population `variance` and `deviation`, each rounded half up from the exact value."""
    step = 10 ** (8 - deviation_scale)
    estimated = _center_moments(sums).selectExpr(
        "*",
        "(n * ((spread_2 * 1E12 + spread_1) * 1E12 + spread_0) - rest * rest) / (n * n) AS rough_variance",
    )
    approx_stddev = f"(sqrt(rough_variance) / {step})"
    sum_of_squares = f"(spread_2 * {_BASE}BD + spread_1) * {_BASE}BD + spread_0"
    # These branches are long and rarely taken. With codegen, they would make a method too large for the JVM to optimise.
    exact_variance = bind(
        "spread",
        sum_of_squares,
        divide_half_away("spread * n - rest * rest", "n * n * 100000000BD"),
    )
    exact_stddev = bind(
        "spread", sum_of_squares, _exact_stddev_expr(approx_stddev, step)
    )
    return estimated.selectExpr(
        "*",
        f"{from_units('centre + int(2 * rest >= n)')} AS mean",
        f"{from_units(round_to_units('(rough_variance / 1E8)', exact_variance))} AS variance",
        f"{from_units(round_to_units(approx_stddev, exact_stddev), scale=deviation_scale)} AS deviation",
    )


def _square_digits(units: str) -> tuple[str, str, str]:
    """Square by long multiplication, returning three base-10^12 digits, most significant first, without carrying."""
    high = f"({units} div {_BASE})"
    middle = f"({units} div {_SQRT_BASE} % {_SQRT_BASE})"
    low = f"({units} % {_SQRT_BASE})"
    upper_cross = f"(2 * {high} * {middle})"
    lower_cross = f"(2 * {middle} * {low})"
    return (
        f"({high} * {high} + {upper_cross} div {_SQRT_BASE})",
        f"({upper_cross} % {_SQRT_BASE} * {_SQRT_BASE} + 2 * {high} * {low} + {middle} * {middle} + {lower_cross} div {_SQRT_BASE})",
        f"({lower_cross} % {_SQRT_BASE} * {_SQRT_BASE} + {low} * {low})",
    )


def _center_moments(sums: DataFrame) -> DataFrame:
    """Split the total into n * centre + rest, and add the digits of `spread`, the sum of (rate - centre)^2.

    The variance is then (n * spread - rest^2) / n^2. All cancellation happens here, in exact integer arithmetic.
    """
    low_with_carry = f"(sum_1 % n * {_BASE} + sum_0)"
    high, middle, low = _square_digits("centre")
    with_centre = sums.selectExpr(
        "*",
        f"sum_1 div n * {_BASE} + {low_with_carry} div n AS centre",
        f"{low_with_carry} % n AS rest",
    )
    return with_centre.selectExpr(
        "*",
        f"square_2 - n * {high} AS spread_2",
        f"square_1 - n * {middle} - 2 * rest * (centre div {_BASE}) AS spread_1",
        f"square_0 - n * {low} - 2 * rest * (centre % {_BASE}) AS spread_0",
    )


def _exact_stddev_expr(estimate: str, step: int) -> str:
    """Build SQL for the standard deviation in multiples of `step` units: one Newton step, then exact half-up rounding."""

    def build_residual_expr(candidate: str) -> str:
        """Build SQL for 4 * n^2 * (variance - ((candidate + 1/2) * step)^2)."""
        square = f"{candidate} * {step * step}BD * ({candidate} + 1) * n"
        return f"((spread - {square}) * (4 * n) - (4 * rest * rest + n * n * {step * step}))"

    initial_guess = f"floor({estimate})"
    correction = f"double({build_residual_expr(initial_guess)}) / ({4 * step * step}D * n * n * ({estimate} + {initial_guess} + 0.5D))"
    return bind(
        "whole",
        f"{initial_guess} + floor({correction} + 0.5D)",
        f"whole + int({build_residual_expr('whole')} >= 0)",
    )
