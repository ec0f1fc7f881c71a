"""Fixed-point arithmetic that rounds the exact value once, so results never depend on row order or partitioning.

A decimal with scale s is represented as an integer number of *units* of 10^-s (its unscaled value). Spark's
decimal division rounds twice and is slow, and doubles can round ties incorrectly. Results are therefore
estimated in double precision, falling back to high-precision decimals only when too close to a tie.
"""

# Upper bound on an estimate's relative error after a few floating-point operations.
_ESTIMATE_ERROR = "4E-15"

# Overflow sentinel for results beyond 18 digits: it still compares and sorts, and `from_units` maps it to null.
_MAX_ESTIMATE = "2E18"


def to_units(value: str, scale: int = 8) -> str:
    """Convert a decimal of up to 18 digits to its unscaled integer value."""
    return f"bigint({value} * {10**scale})"


def from_units(units: str, precision: int = 18, scale: int = 8) -> str:
    """Convert an unscaled integer value to a decimal; null on overflow."""
    return f"CAST(try_cast({units} AS DECIMAL({precision}, 0)) * 1E-{scale}BD AS DECIMAL({precision}, {scale}))"


def round_to_units(estimate: str, exact: str) -> str:
    """Round `estimate` to the nearest integer, falling back to `exact` if its error could change the result."""
    return f"""CASE
        WHEN abs({estimate} - rint({estimate})) < 0.5D - abs({estimate}) * {_ESTIMATE_ERROR}
            THEN bigint(rint({estimate}))
        WHEN abs({estimate}) < {_MAX_ESTIMATE} THEN {exact}
        ELSE bigint(signum({estimate}) * {_MAX_ESTIMATE})
    END"""


def divide_half_away(numerator: str, denominator: str) -> str:
    """Divide two decimals and round to an integer, half away from zero. The denominator must be positive."""
    return f"(((({numerator}) * 2BD) div ({denominator}) + if({numerator} < 0, -1, 1)) div 2)"


def quotient_units(numerator: str, denominator: str, scale: int) -> str:
    """Return the quotient of two exact numbers in units of 10^-scale; null if the denominator is zero."""
    estimate = f"(try_divide(double({numerator}), double({denominator})) * 1E{scale})"
    return round_to_units(
        estimate, divide_half_away(f"({numerator}) * {10**scale}BD", denominator)
    )


def quotient(numerator: str, denominator: str, precision: int, scale: int) -> str:
    """The exact quotient, half away from zero; null if undefined or too large for the type."""
    return from_units(quotient_units(numerator, denominator, scale), precision, scale)


def percent(part: str, total: str, precision: int, scale: int) -> str:
    """Compute 100 * part / total, with the same rounding and null handling as `quotient`."""
    return from_units(quotient_units(part, total, scale + 2), precision, scale)


def percent_change(new: str, old: str, precision: int, scale: int) -> str:
    """Compute 100 * (new - old) / old, with the same rounding and null handling as `quotient`."""
    return percent(f"{new} - {old}", old, precision, scale)


def is_storable(rate: str) -> str:
    """Check whether `round_rate` converts a double to a positive decimal(18,8)."""
    return f"({rate} >= 5E-9 AND {rate} < 1E10)"


def round_rate(rate: str) -> str:
    """Round the exact binary value of a storable double to 8 decimal places, ties to even.

    `round` and `bround` use the decimal string representation instead. Scaling by 10^8 can itself round to a
    tie, which is then broken by the product's rounding error. That error is exact, because the fraction is
    split into high and low parts whose products both fit in a double (Dekker, 1971).
    """
    fraction = f"({rate} - floor({rate}))"
    scaled = f"({fraction} * 1E8)"
    high_part = f"double(float({fraction}))"
    error = f"({high_part} * 1E8 - {scaled}) + ({fraction} - {high_part}) * 1E8"
    tie_correction = (
        f"if({scaled} - floor({scaled}) = 0.5D, signum({error}) * 0.25D, 0D)"
    )
    return from_units(
        f"floor({rate}) * 100000000 + bigint(rint({scaled} + {tie_correction}))"
    )
