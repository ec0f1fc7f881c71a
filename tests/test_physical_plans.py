"""Tests for physical plan properties that affect scalability."""

import re

import pytest

from ratelake.plans import monitoring, quality, rates, sales, year_to_date
from ratelake.plans.directory import PLANS
from tests.support import get_physical_plan, settings

REPORT_MODULES = {
    module.__name__ for module in (monitoring, quality, rates, sales, year_to_date)
}
REPORTS = [name for name, plan in PLANS.items() if plan.__module__ in REPORT_MODULES]


@pytest.fixture
def plan_of(spark, small_data):
    """Yield a function that returns a physical plan by name, with auto-broadcast disabled to simulate large tables."""
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        },
    ):
        yield lambda name: get_physical_plan(PLANS[name](spark, small_data))


@pytest.mark.parametrize("name", REPORTS)
def test_no_forced_broadcast_cross_join_row_udf_or_global_window(plan_of, name):
    plan = plan_of(name)
    assert not re.search("Broadcast|CartesianProduct|BatchEvalPython", plan)
    assert not re.search(r"Window .*\n.*Sort .*\n.*SinglePartition", plan)


@pytest.mark.parametrize(
    "name",
    [
        "cross_rates",
        "ytd_metrics",
        "rolling_volatility",
        "frozen_rate_runs",
        "triangulation_check",
        "latest_rates",
    ],
)
def test_plan_has_single_shuffle(plan_of, name):
    assert plan_of(name).count("Exchange") == 1


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("rate_lookup", "EqualTo(rate_date,2024-12-15)"),
        ("rate_range_scan", "In(quote_currency, [NOK,PLN,SEK])"),
        ("ytd_snapshot", "EqualTo(quote_currency,NOK)"),
        ("ytd_leaderboard", "EqualTo(base_currency,EUR)"),
        ("daily_change", "GreaterThanOrEqual(rate_date,2024-11-16)"),
        ("euro_moves_from_quotes", "LessThanOrEqual(rate_date,2024-12-16)"),
    ],
)
def test_filters_are_pushed_down_and_audit_columns_are_pruned(plan_of, name, pushed):
    plan = plan_of(name)
    assert pushed in plan and "created_at" not in plan and "received_at" not in plan
