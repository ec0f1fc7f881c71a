import re
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F
from ratelake.operators.ytd import ytd_metrics
from ratelake.plans import quality
from ratelake.plans.directory import PLANS
from ratelake.plans.rates import latest_rates
from ratelake.plans.starting_points import open_warehouse
from ratelake.plans.year_to_date import latest_ytd
from ratelake.sources.tables import read_table
from ratelake.warehouse import facts
from ratelake.warehouse.star import Warehouse
from tests.support import (
    assert_ytd_is_current,
    column,
    daily,
    day,
    make_df,
    make_timestamp,
    get_physical_plan,
    collect_sorted_rows,
    make_rate_series,
)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    seeded_warehouse = Warehouse(spark, str(tmp_path), run_time=make_timestamp())
    seeded_warehouse.seed_currencies()
    seeded_warehouse.import_history(make_rate_series(spark, [11, 12, 10, 13]))
    return seeded_warehouse


def make_staged_rates(spark, *records):
    """Build a DataFrame of EUR-based staged rates for source 1 from (batch, date, currency, rate) tuples."""
    rows = (
        (n, batch_id, 1, rate_date, "eur", currency, rate)
        for n, (batch_id, rate_date, currency, rate) in enumerate(records)
    )
    return make_df(spark, "staged_rates", rows)


def test_ytd_batch_replaces_all_pairs_on_its_dates(spark, warehouse):
    facts.replace_ytd_dates(
        warehouse,
        ytd_metrics(daily(spark, [(day(0), "EUR/SEK", 1), (day(2), "EUR/SEK", 1)])),
    )
    assert column(warehouse.ytd.read(), "quote_currency") == [
        "SEK",
        "NOK",
        "SEK",
        "NOK",
    ]
    facts.rebuild_ytd(warehouse)
    assert_ytd_is_current(warehouse)


@pytest.mark.parametrize(("grain", "buckets"), [("day", 2), ("month", 1), ("year", 2)])
def test_date_filtered_reports_prune_partitions(spark, tmp_path, grain, buckets):
    dates = (date(2023, 5, 31), date(2024, 11, 30), date(2024, 12, 15))
    rates = daily(spark, [(rate_date, "EUR/NOK", 11) for rate_date in dates])
    Warehouse(spark, str(tmp_path), grain, buckets=buckets).import_history(rates)
    for plan_name, expected_count in {
        "rate_lookup": 1,
        "rate_range_scan": 2,
        "daily_change": 2,
        "ytd_month_ends": 1,
    }.items():
        report = PLANS[plan_name](spark, str(tmp_path))
        assert re.search(
            rf"PartitionFilters: \[.*rate_{grain}",
            get_physical_plan(report, "formatted"),
        )
        assert report.count() == expected_count and not any(
            f"rate_{grain}=2023" in path for path in report.inputFiles()
        )


def test_missing_ytd_fact_table_is_treated_as_empty(spark, tmp_path):
    Warehouse(spark, str(tmp_path)).import_daily(make_rate_series(spark, [1, 2]))
    assert collect_sorted_rows(quality.load_summary(spark, str(tmp_path))) == [
        (2, 0, day(1), 1)
    ]
    assert collect_sorted_rows(
        quality.ytd_audit(spark, str(tmp_path)), "missing_rows", "reported_avg_rate"
    ) == [(2, None)]


def test_real_warehouse_sets_created_at_to_current_time(spark, tmp_path):
    start_time = datetime.now(UTC)
    real_warehouse = open_warehouse(spark, str(tmp_path), None)
    real_warehouse.seed_currencies()
    assert (
        real_warehouse.currencies.read()
        .filter(F.col("created_at") >= start_time)
        .count()
        == 7
    )
