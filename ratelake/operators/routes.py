"""Euro rates for currencies that are quoted only against other currencies."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelake.config import PIVOT_CURRENCY
from ratelake.operators.ticks import get_latest_ticks, with_rate_date
from ratelake.schemas import RATE_KEY, SOURCE_DAY_KEY
from ratelake.workspace import materialize

_NODE_KEY = [*SOURCE_DAY_KEY, "currency"]


def build_closing_rate_edges(ticks_df: DataFrame) -> DataFrame:
    """Return each day's closing rates as graph edges from `currency` to `target`, in both directions.

    A direction with no quoted closing rate uses the inverse of the opposite direction.
    """
    closing_df = get_latest_ticks(
        with_rate_date(ticks_df.filter("base_currency != quote_currency")), RATE_KEY
    )
    bidirectional_edges = (
        "stack(2, base_currency, quote_currency, exchange_rate, true, "
        "quote_currency, base_currency, 1 / exchange_rate, false) AS (currency, target, rate, is_quoted)"
    )
    return (
        closing_df.selectExpr(*SOURCE_DAY_KEY, bidirectional_edges)
        .groupBy(*_NODE_KEY, "target")
        .agg(F.expr("max_by(rate, is_quoted) AS rate"))
    )


def find_pivot_routes(edges_df: DataFrame) -> DataFrame:
    """Return the shortest path from the pivot to every reachable currency, with the resulting cross rate.

    Ties are broken alphabetically by route. This is a breadth-first search over all sources and days at
    once, with one join per leg, until the frontier is empty. The number of currency codes in ticks is
    unbounded, so a day's graph is never collected into a single task.
    """
    edges_df = materialize(edges_df)
    first_legs_df = edges_df.filter(F.col("currency") == PIVOT_CURRENCY).selectExpr(
        *SOURCE_DAY_KEY,
        "target AS currency",
        "array(currency, target) AS route",
        "rate AS eur_rate"
    )
    candidate_edges_df = edges_df.filter(F.col("target") != PIVOT_CURRENCY)
    levels = [first_legs_df]
    while not levels[-1].isEmpty():
        # Edges are bidirectional, so a step can only revisit nodes from the last two levels.
        levels.append(
            materialize(
                _expand_frontier(
                    levels[-1], candidate_edges_df, reduce(DataFrame.union, levels[-2:])
                )
            )
        )
    return reduce(DataFrame.union, levels).selectExpr(
        *_NODE_KEY,
        "size(route) - 1 AS legs",
        "array_join(route, '>') AS route",
        "eur_rate"
    )


def _expand_frontier(
    frontier_df: DataFrame, edges_df: DataFrame, visited_df: DataFrame
) -> DataFrame:
    return (
        frontier_df.join(edges_df, _NODE_KEY)
        .selectExpr(
            *SOURCE_DAY_KEY,
            "target AS currency",
            "array_append(route, target) AS route",
            "eur_rate * rate AS eur_rate"
        )
        .join(visited_df, _NODE_KEY, "left_anti")
        .groupBy(*_NODE_KEY)
        .agg(
            F.expr("min(route) AS route"), F.expr("min_by(eur_rate, route) AS eur_rate")
        )
    )
