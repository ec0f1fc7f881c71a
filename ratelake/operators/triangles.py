"""Triangulation checks on the rates of each source and day: A/C should equal A/B times B/C.

Every check runs within one source and day, so the currency dimension bounds the group size.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelake.functions.codes import CURRENCY_PAIR
from ratelake.functions.exact import from_units, quotient_units, to_units
from ratelake.functions.sql import literal
from ratelake.operators.currencies import filter_pairs, normalize_codes
from ratelake.operators.dealing import choose_num_partitions
from ratelake.schemas import RATE_KEY, PAIR_KEY, SOURCE_DAY_KEY

# A triangle is inconsistent at a deviation of 0.001 percent or more. Expressed in millionths of a percent.
TRIANGLE_DEVIATION_THRESHOLD = 1000

# A cycle's product may differ from 1 by less than this due to rounding alone.
CYCLE_TOLERANCE = 1e-5

# In a sort, a row with its adjacency lists takes about as much memory as this many plain rate rows.
_NEIGHBOURS_WEIGHT = 3


def check_triangulation(
    daily_df: DataFrame, base: str = "EUR", via: str = "SEK", quote: str = "NOK"
) -> DataFrame:
    """Compare base/quote with base/via times via/quote on every day that has all three rates."""
    base, via, quote = normalize_codes([base, via, quote])
    legs_df = _pivot_legs(
        daily_df,
        {
            "stored_rate": (base, quote),
            "first_leg": (base, via),
            "second_leg": (via, quote),
        },
    )
    deviation = _deviation_expr(
        to_units("stored_rate"), to_units("first_leg"), to_units("second_leg")
    )
    return legs_df.selectExpr("*", f"{deviation} AS gap").selectExpr(
        *SOURCE_DAY_KEY,
        "stored_rate",
        "try_cast(first_leg * second_leg AS DECIMAL(18, 8)) AS calculated_rate",
        f"{from_units('gap', 18, 6)} AS difference_pct",
        f"gap < {TRIANGLE_DEVIATION_THRESHOLD} AS consistent",
    )


def compute_cycle_products(
    daily_df: DataFrame, start: str = "EUR", second: str = "NOK", third: str = "SEK"
) -> DataFrame:
    """Multiply the rates around a three-currency cycle on every day that has all three rates."""
    start, second, third = normalize_codes([start, second, third])
    legs_df = _pivot_legs(
        daily_df, {"a": (start, second), "b": (second, third), "c": (third, start)}
    )
    # In units of 10^-24. Evaluated only for products below 2; larger ones may need 54 digits.
    exact_product = " * ".join(
        f"CAST({to_units(leg)} AS DECIMAL(18, 0))" for leg in "abc"
    )
    is_consistent = (
        f"abs({exact_product} - {10**24}BD) < {10**24}BD * {CYCLE_TOLERANCE}BD"
    )
    return legs_df.selectExpr(
        "*", "double(a) * double(b) * double(c) AS cycle_product"
    ).selectExpr(
        *SOURCE_DAY_KEY,
        "cycle_product",
        f"if(cycle_product < 2, {is_consistent}, false) AS consistent",
    )


def audit_triangulation(daily_df: DataFrame) -> DataFrame:
    """Check each rate against every triangle through a third currency, and return the rates that fail any.

    An incorrect rate fails all of its own triangles but only one of each adjacent rate's, so a row is `suspect`
    when it has at least two and all fail. Counts the input first to size the partitions.
    """
    # Double precision is enough to filter out triangles well below the threshold, which is nearly all of them.
    needs_exact_check = f"abs(units * 1E8 - double(first_leg) * second_leg) >= units * {TRIANGLE_DEVIATION_THRESHOLD * 0.9}D"
    return (
        _with_adjacent_rates(daily_df)
        .selectExpr("*", "posexplode(leaving_to) AS (place, via)")
        .selectExpr("*", "int(array_position(arriving_from, via)) - 1 AS onward")
        .selectExpr(
            "*", "leaving[place] AS first_leg", "get(arriving, onward) AS second_leg"
        )
        .filter(needs_exact_check)
        .selectExpr(
            *RATE_KEY,
            f"{from_units('units')} AS exchange_rate",
            "size(array_intersect(leaving_to, arriving_from)) AS triangles",
            f"{_deviation_expr('units', 'first_leg', 'second_leg')} AS gap",
        )
        .groupBy(*RATE_KEY, "exchange_rate", "triangles")
        .agg(
            F.expr(
                f"int(count_if(gap >= {TRIANGLE_DEVIATION_THRESHOLD})) AS broken_triangles"
            ),
            F.expr(f"{from_units('max(gap)', 18, 6)} AS worst_gap_pct"),
        )
        .filter("broken_triangles > 0")
        .selectExpr("*", "triangles >= 2 AND broken_triangles = triangles AS suspect")
    )


def _with_adjacent_rates(daily_df: DataFrame) -> DataFrame:
    """Return each rate A/C, in units, with that day's rates from A and to C. Shuffles once, by source and day."""
    base_window, quote_window = (
        f"OVER (PARTITION BY source_id, rate_date, {column})" for column in PAIR_KEY
    )
    return (
        daily_df.selectExpr(*RATE_KEY, f"{to_units('exchange_rate')} AS units")
        .repartition(
            choose_num_partitions(
                daily_df.sparkSession, _NEIGHBOURS_WEIGHT * daily_df.count()
            ),
            *SOURCE_DAY_KEY,
        )
        .selectExpr(
            "*",
            f"collect_list(quote_currency) {base_window} AS leaving_to",
            f"collect_list(units) {base_window} AS leaving",
            f"collect_list(base_currency) {quote_window} AS arriving_from",
            f"collect_list(units) {quote_window} AS arriving",
        )
    )


def _pivot_legs(daily_df: DataFrame, pairs: Mapping[str, tuple[str, str]]) -> DataFrame:
    """Pivot the named pairs into columns, with one row per source and day that has all of them."""
    bases, quotes = zip(*pairs.values())
    columns = (
        F.expr(
            f"max(exchange_rate) FILTER (WHERE {CURRENCY_PAIR} = {literal(f'{base}/{quote}')}) AS {name}"
        )
        for name, (base, quote) in pairs.items()
    )
    return (
        filter_pairs(daily_df, bases, quotes)
        .groupBy(*SOURCE_DAY_KEY)
        .agg(*columns)
        .dropna()
    )


def _deviation_expr(stored: str, first_leg: str, second_leg: str) -> str:
    """Build SQL for 100 * |stored - first_leg * second_leg| / stored in millionths, given rates in units."""
    abs_error = f"abs({stored} * 100000000BD - CAST({first_leg} AS DECIMAL(18, 0)) * {second_leg})"
    return quotient_units(abs_error, stored, scale=0)
