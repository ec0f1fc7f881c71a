"""Compare routes, cycles and fitted rates on random rate graphs with exhaustive search and a dense solver."""

import math
import random
from itertools import pairwise, permutations

import numpy as np
import pytest

from ratelake.operators.rate_matrices import find_arbitrage_cycles, fit_consistent_rates
from ratelake.operators.routes import build_closing_rate_edges, find_pivot_routes
from ratelake.operators.ticks import filter_valid_ticks
from tests.support import daily, day, make_df, make_timestamp, collect_sorted_rows

RATE_LEVELS = {
    "CZK": 25.0,
    "DKK": 8.0,
    "EUR": 1.0,
    "NOK": 10.0,
    "PLN": 4.0,
    "RON": 5.0,
    "SEK": 12.5,
}


@pytest.fixture(scope="module")
def books() -> dict:
    """Generate rates by day and currency pair, varying graph density, noise and whether EUR is present."""
    rng, books_by_date = random.Random(6), {}
    for n in range(150):
        codes, density = rng.sample(sorted(RATE_LEVELS), rng.randint(2, 7)), rng.choice(
            (0.15, 0.4, 1)
        )
        noise = rng.choice((0, 0.00001, 0.02))
        books_by_date[day(n)] = {
            (a, b): round(
                RATE_LEVELS[b] / RATE_LEVELS[a] * (1 + rng.uniform(-noise, noise)), 8
            )
            for a, b in permutations(codes, 2)
            if rng.random() < density
        }
    return books_by_date


@pytest.fixture(scope="module")
def rates(spark, books):
    return daily(
        spark,
        [
            (date, "/".join(pair), rate)
            for date, book in books.items()
            for pair, rate in book.items()
        ],
    )


def route_product(book: dict, route: list | tuple) -> float:
    return math.prod(book.get(leg, 0) for leg in pairwise(route))


def test_best_arbitrage_cycle_matches_exhaustive_search(books, rates):
    cycles = [
        (*nodes, nodes[0])
        for legs in (2, 3, 4)
        for nodes in permutations(RATE_LEVELS, legs)
    ]
    best = {
        date: max(route_product(book, cycle) for cycle in cycles)
        for date, book in books.items()
    }
    actual = collect_sorted_rows(
        find_arbitrage_cycles(rates), "rate_date", "best_product", "route", "legs"
    )
    assert {date: value for date, value, _, _ in actual} == pytest.approx(
        {k: v for k, v in best.items() if v > 1.00001}
    )
    assert {legs for *_, legs in actual} == {2, 3, 4}
    for date, value, route, legs in actual:
        nodes = route.split(">")
        assert (
            nodes[0] == nodes[-1] == min(nodes)
            and len(set(nodes)) == len(nodes) - 1 == legs
        )
        assert route_product(books[date], nodes) == pytest.approx(value, rel=1e-12)


def test_fitted_rates_match_least_squares_solution(books, rates):
    expected = {}
    for date, book in books.items():
        reachable = {"EUR"}
        for _ in RATE_LEVELS:
            reachable.update(*(pair for pair in book if reachable.intersection(pair)))
        codes, pairs = sorted(reachable - {"EUR"}), [
            pair for pair in book if pair[0] in reachable
        ]
        if codes:
            design_matrix = [
                [(code == quote) - (code == base) for code in codes]
                for base, quote in pairs
            ]
            log_rates = np.linalg.lstsq(
                design_matrix, [math.log(book[pair]) for pair in pairs]
            )[0]
            expected |= {
                (date, code, sum(code in p for p in pairs)): math.exp(v)
                for code, v in zip(codes, log_rates)
            }
    actual = collect_sorted_rows(
        fit_consistent_rates(rates), "rate_date", "currency", "pair_rows", "fitted_rate"
    )
    assert {row[:3]: row[3] for row in actual} == pytest.approx(expected, rel=1e-10)


def test_pivot_routes_are_shortest_with_lexicographic_tie_break(spark, books):
    closes = [
        (n * 1440, pair, rate)
        for n, book in enumerate(books.values())
        for pair, rate in book.items()
    ]
    ticks = [
        (n, 1, make_timestamp(start + 1439), *pair, rate)
        for n, (start, pair, rate) in enumerate(closes)
    ]
    earlier_ticks = [
        (10_000 + n, 1, make_timestamp(start), *pair, 99.0)
        for n, (start, pair, _) in enumerate(closes)
    ]
    routes_df = find_pivot_routes(
        build_closing_rate_edges(
            filter_valid_ticks(make_df(spark, "rate_ticks", ticks * 2 + earlier_ticks))
        )
    )

    non_eur_codes = sorted(RATE_LEVELS.keys() - {"EUR"})
    sorted_routes = [
        ("EUR", *nodes)
        for legs in range(1, 7)
        for nodes in permutations(non_eur_codes, legs)
    ]
    expected = {}
    for date, book in books.items():
        edges = {(b, a): 1 / rate for (a, b), rate in book.items()} | book
        best_routes = {
            route[-1]: route
            for route in reversed(sorted_routes)
            if route_product(edges, route)
        }
        expected |= {
            (date, code, len(r) - 1, ">".join(r)): route_product(edges, r)
            for code, r in best_routes.items()
        }
    actual = collect_sorted_rows(
        routes_df, "rate_date", "currency", "legs", "route", "eur_rate"
    )
    assert {row[:4]: row[4] for row in actual} == pytest.approx(expected)
    assert len(actual) == len(expected) and max(row[2] for row in actual) >= 4


def test_route_tie_break_compares_codes_not_joined_strings(spark):
    edges = [("EUR", "A"), ("EUR", "A1"), ("A", "Z"), ("A1", "Z"), ("Z", "Z")]
    ticks_df = make_df(
        spark,
        "rate_ticks",
        [(n, 1, make_timestamp(), *edge, 2.0) for n, edge in enumerate(edges)],
    )
    routes_df = find_pivot_routes(
        build_closing_rate_edges(filter_valid_ticks(ticks_df))
    ).filter("currency = 'Z'")
    assert collect_sorted_rows(routes_df, "route", "eur_rate") == [("EUR>A>Z", 4)]
